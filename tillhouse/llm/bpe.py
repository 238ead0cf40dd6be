"""BPE encoding and decoding, with a precomputed lexicon of the corpus's frequent words.

Spark counts all words. The most frequent are encoded once and compiled into a transducer, which every
executor memory-maps. Tasks look words up in it and apply BPE merges only on a miss. The lexicon is purely
an optimisation: token ids and decoded texts match those of the ``tokenizers`` library.
"""

from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.bpe_model import SHORT_WORD_BYTES, BpeModel
from tillhouse.llm.documents import select_texts
from tillhouse.llm.ranking import top_rows
from tillhouse.llm.tasks import Columns, derive_columns, map_blocks
from tillhouse.llm.transducer import Transducer, compile_transducer
from tillhouse.llm.words import utf8_bytes
from tillhouse.schemas import INT, LONG, STRING, columns
from tillhouse.storage import write_shared_file

LEXICON_WORDS = 100_000
BLOCK_BYTES = 2 * 2**20

IDS_SCHEMA = columns(ids=ArrayType(INT))
DECODED_SCHEMA = columns(decoded=STRING)

_model = lru_cache(maxsize=1)(BpeModel)


def _count_words(definition: bytes, block: pa.RecordBatch) -> Columns:
    distinct_words, word_indices = _model(definition).words(block["text"])
    return {"word": distinct_words, "occurrences": np.bincount(word_indices.values)}


def word_counts(docs: DataFrame, tokenizer_path: Path) -> DataFrame:
    """Count the ``occurrences`` of each normalised ``word``. Each task pre-aggregates before the shuffle."""
    count_block = partial(_count_words, Path(tokenizer_path).read_bytes())
    partial_counts = map_blocks(
        select_texts(docs).select("text"),
        "text",
        count_block,
        columns(word=STRING, occurrences=LONG),
        BLOCK_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


@dataclass(frozen=True)
class LexiconTokenizer:
    """A tokenizer definition and the ``SparkFiles`` name of the lexicon distributed to executors.

    Encoding and decoding return exactly one row per input row, regardless of its id. Null text is treated as
    empty and has no token ids. Special tokens map to their ids, and nothing is added, truncated or padded.
    """

    definition: bytes = field(repr=False)
    lexicon: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: Path, lexicon_words: int = LEXICON_WORDS
    ) -> "LexiconTokenizer":
        """Build the lexicon from the top ``lexicon_words`` short, repeated words, breaking ties lexicographically."""
        spark = docs.sparkSession
        definition = Path(tokenizer_path).read_bytes()
        model = _model(definition)
        occurrences = F.col("occurrences")
        is_candidate = (occurrences > 1) & (F.octet_length("word") <= SHORT_WORD_BYTES)
        top_words = top_rows(
            word_counts(docs, tokenizer_path).filter(is_candidate),
            occurrences,
            "word",
            lexicon_words,
        )
        words = top_words.select("word").toArrow()["word"].combine_chunks()
        compiled = compile_transducer(
            dict(zip(words.tolist(), model.merge(words).to_arrow().tolist()))
        )
        path = write_shared_file(spark, ".npy", compiled)
        spark.sparkContext.addFile(path)
        return cls(definition, path.rpartition("/")[2])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each document's full text."""
        return derive_columns(
            select_texts(docs), "text", self._encode, IDS_SCHEMA, BLOCK_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``decoded`` text. Null arrays count as empty; null and unknown ``ids`` are skipped."""
        return derive_columns(
            encoded.select("doc_id", F.col("ids").cast("array<long>")),
            "ids",
            self._decode,
            DECODED_SCHEMA,
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token ``ids`` and their ``decoded`` text in a single pass."""
        return derive_columns(
            select_texts(docs),
            "text",
            self._encode_and_decode,
            columns(IDS_SCHEMA, DECODED_SCHEMA),
            BLOCK_BYTES,
        )

    def _encode(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        model = _model(self.definition)
        distinct_words, word_indices = model.words(texts)
        in_lexicon, ids = Transducer(SparkFiles.get(self.lexicon)).translate(
            utf8_bytes(distinct_words)
        )
        miss_indices = np.flatnonzero(~in_lexicon)
        return {
            "ids": word_indices.expand(
                ids.replace(
                    miss_indices, model.merge(distinct_words.take(miss_indices))
                )
            ).to_arrow()
        }

    def _decode(self, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"decoded": _model(self.definition).spell(ids)}

    def _encode_and_decode(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        encoded = self._encode(texts)
        return encoded | self._decode(encoded["ids"])
