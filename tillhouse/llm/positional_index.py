"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document into segments of bounded size, each with one posting list per term.
This spreads frequent terms across all segments, so building the index needs no shuffle and a search shuffles
only the posting lists of its query terms. Text is tokenised by :func:`tillhouse.llm.words.split_terms`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.documents import DOC_KEY, select_keyed_texts, whole_text
from tillhouse.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from tillhouse.llm.tasks import Columns, iter_blocks, map_partitions, ship_library
from tillhouse.llm.words import split_terms
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import BOOLEAN, INT, LONG, STRING, columns
from tillhouse.storage import materialize

SEGMENT_BYTES = 4 * 2**20
# Query items are broadcast and searched in blocks of roughly this many bytes.
ITEM_BLOCK_BYTES = 16 * 2**20
CANDIDATE_BATCH_SIZE = 2**18

_POSTING_SCHEMA = columns(term=STRING, positions=ArrayType(INT))
_EXTENT_SCHEMA = columns(first_position=LONG, n_words=LONG)
_MATCH_SCHEMA = columns(item_id=STRING, start=LONG, end=LONG, exact=BOOLEAN)

# Each posting is packed into one sortable integer: term_id * _TERM_STRIDE + position.
_TERM_STRIDE = 2**32


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block_idx, block in enumerate(iter_blocks(batches, "text", SEGMENT_BYTES)):
        segment_id = TaskContext.get().partitionId() * 2**32 + block_idx
        terms, words = split_terms(block["text"])
        sorted_postings = np.sort(
            words.values.astype(np.int64) * _TERM_STRIDE + np.arange(len(words.values))
        )
        posting_lists = Ragged(
            sorted_postings.astype(np.int32),
            lengths_to_offsets(np.bincount(words.values)),
        )
        postings = {"term": terms, "positions": posting_lists.to_arrow()}
        documents = {key: block[key] for key in DOC_KEY}
        documents |= {"first_position": words.bounds[:-1], "n_words": words.lengths}
        for data_cols, null_cols, n_rows in (postings, documents, len(terms)), (
            documents,
            postings,
            len(block),
        ):
            yield data_cols | dict.fromkeys(null_cols, pa.nulls(n_rows)) | {
                "segment": np.full(n_rows, segment_id)
            }


class _QueryItems(NamedTuple):
    ids: pa.StringArray
    terms: pa.StringArray
    words: Ragged


class _PostingLists:
    """One segment's posting lists for the terms in a block of query items."""

    def __init__(self, postings: pa.Table, terms: pa.StringArray):
        posting_lists = Ragged.from_arrow(postings["positions"].combine_chunks())
        term_ids = pc.index_in(postings["term"], terms).to_numpy().astype(np.int64)
        # Sentinels at both ends match no term and ensure that every binary search finds a neighbour.
        sentinels = [-_TERM_STRIDE, (len(terms) + 1) * _TERM_STRIDE]
        self._sorted = np.sort(
            np.concatenate(
                [
                    np.repeat(term_ids * _TERM_STRIDE, posting_lists.lengths)
                    + posting_lists.values,
                    sentinels,
                ]
            )
        )
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[term_ids] = posting_lists.lengths

    def positions(self, term_ids: np.ndarray) -> Ragged:
        postings = self._sorted[
            concat_ranges(
                np.searchsorted(self._sorted, term_ids * _TERM_STRIDE),
                self.counts[term_ids],
            )
        ]
        return Ragged(
            postings % _TERM_STRIDE, lengths_to_offsets(self.counts[term_ids])
        )

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment end if none."""
        return (
            self._sorted[
                np.searchsorted(self._sorted[:-1], term_ids * _TERM_STRIDE + positions)
            ]
            - term_ids * _TERM_STRIDE
        )

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative value if none."""
        return (
            self._sorted[
                np.searchsorted(self._sorted[1:], term_ids * _TERM_STRIDE + positions)
            ]
            - term_ids * _TERM_STRIDE
        )


def _find_phrase_occurrences(
    posting_lists: _PostingLists, phrases: np.ndarray, lengths: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index, start and end of each match. Each row of ``phrases`` is padded with its last term."""
    rarity_order = np.minimum(
        np.argsort(posting_lists.counts[phrases], axis=1, kind="stable"),
        lengths[:, None] - 1,
    )
    anchors = posting_lists.positions(
        phrases[np.arange(len(phrases)), rarity_order[:, 0]]
    )
    phrase_idx = anchors.owners
    anchor_pos = anchors.values
    for offsets in rarity_order.T[1:]:
        shift = (offsets - rarity_order[:, 0])[phrase_idx]
        min_pos = anchor_pos + shift - slop * (shift < 0)
        in_range = (
            posting_lists.next_from(phrases[phrase_idx, offsets[phrase_idx]], min_pos)
            <= min_pos + slop
        )
        phrase_idx = phrase_idx[in_range]
        anchor_pos = anchor_pos[in_range]

    # All terms are near the anchor. Check their order by finding the shortest in-order span through it.
    first_pos = anchor_pos
    last_pos = anchor_pos
    anchor_offset = rarity_order[phrase_idx, 0]
    length = lengths[phrase_idx]
    for step in range(1, phrases.shape[1]):
        left = anchor_offset - step
        right = anchor_offset + step
        first_pos = np.where(
            left >= 0,
            posting_lists.last_before(phrases[phrase_idx, left.clip(0)], first_pos),
            first_pos,
        )
        last_pos = np.where(
            right < length,
            posting_lists.next_from(
                phrases[phrase_idx, right.clip(0, length - 1)], last_pos + 1
            ),
            last_pos,
        )
    within_slop = last_pos - first_pos < length + slop
    return phrase_idx[within_slop], first_pos[within_slop], last_pos[within_slop] + 1


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group. The three rows of ``spans`` are group, start and end."""
    groups, starts, ends = spans[:, np.lexsort(spans[1::-1])]
    running_max_end = np.maximum.accumulate(groups * _TERM_STRIDE + ends)
    new_span_idx = np.flatnonzero(
        groups * _TERM_STRIDE + starts >= np.concatenate([[0], running_max_end])[:-1]
    )
    return np.stack(
        [
            groups[new_span_idx],
            starts[new_span_idx],
            np.maximum.reduceat(ends, new_span_idx),
        ]
    )


def _search_segment(
    postings: pa.Table, documents: pa.Table, items: _QueryItems, window: int, slop: int
) -> Columns:
    posting_lists = _PostingLists(postings, items.terms)
    documents = documents.sort_by("first_position")
    doc_starts = documents["first_position"].to_numpy()
    windows, lengths = items.words.windows(window)
    term_freqs = posting_lists.counts[items.words.values]
    min_freqs = term_freqs[windows.values]
    for offset in range(1, window):
        min_freqs = np.minimum(
            min_freqs, term_freqs[windows.values + np.minimum(offset, lengths - 1)]
        )
    candidates = np.flatnonzero(min_freqs)
    item_idx = windows.owners

    spans = [np.empty((3, 0), np.int64)]
    for batch_slice in iter_batch_slices(
        min_freqs[candidates] + window, CANDIDATE_BATCH_SIZE
    ):
        window_idx = candidates[batch_slice]
        word_idx = windows.values[window_idx, None] + np.minimum(
            np.arange(window), lengths[window_idx, None] - 1
        )
        phrase_idx, start, end = _find_phrase_occurrences(
            posting_lists,
            items.words.values[word_idx].astype(np.int64),
            lengths[window_idx],
            slop,
        )
        group = 2 * item_idx[window_idx[phrase_idx]] + (
            end - start == lengths[window_idx[phrase_idx]]
        )
        in_one_document = np.searchsorted(
            doc_starts, start, "right"
        ) == np.searchsorted(doc_starts, end - 1, "right")
        spans.append(
            _merge_overlapping_spans(np.stack([group, start, end])[:, in_one_document])
        )

    group, start, end = _merge_overlapping_spans(np.hstack(spans))
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    match_keys = {key: documents[key].take(doc_idx) for key in DOC_KEY} | {
        "item_id": items.ids.take(group // 2)
    }
    return match_keys | {
        "start": start - doc_starts[doc_idx],
        "end": end - doc_starts[doc_idx],
        "exact": group % 2 == 1,
    }


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Postings and documents share one table, so a task retry replaces both together."""

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index every word of every row in ``docs`` and write the index to ``folder``, which must not exist."""
        texts = select_keyed_texts(docs)
        schema = columns(
            texts.select(DOC_KEY).schema.toNullable(),
            _EXTENT_SCHEMA,
            _POSTING_SCHEMA,
            segment=LONG,
        )
        writer = map_partitions(texts, _index_segments, schema).write.option(
            "parquet.enable.dictionary", "false"
        )
        writer.parquet(folder, compression="zstd")
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.parquet(folder))

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``, with the term's word ``positions`` in the segment, ascending."""
        return self.entries.where(F.isnotnull("term")).select(
            "segment", *_POSTING_SCHEMA.names
        )

    @property
    def documents(self) -> DataFrame:
        """Each indexed row with its ``segment``, its ``first_position`` in that segment and its ``n_words``."""
        return self.entries.where(F.isnotnull("n_words")).select(
            "segment", *DOC_KEY, *_EXTENT_SCHEMA.names
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Search for every ``window``-word n-gram in ``items`` (``item_id``, ``text``); shorter items are used whole.

        An n-gram matches when its words occur in order with at most ``slop`` intervening words in total; the match
        is ``exact`` if there are none. Returns ``DOC_KEY``, ``item_id`` as a string (empty if null), ``exact`` and
        the word offsets ``start`` and ``end`` (exclusive). Overlapping matches with the same item and ``exact``
        value are merged into one row.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop not negative")
        items = materialize(
            items.select(
                *[whole_text(F.col(name)).alias(name) for name in ("item_id", "text")]
            )
        )
        (total_bytes,) = items.select(
            F.sum(F.octet_length("item_id") + F.octet_length("text") + 1)
        ).first()
        n_blocks = math.ceil((total_bytes or 1) / ITEM_BLOCK_BYTES)
        block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        return union_by_name(
            self._search_block(items.where(block_id == i).distinct(), window, slop)
            for i in range(n_blocks)
        )

    def _search_block(self, block: DataFrame, window: int, slop: int) -> DataFrame:
        spark = block.sparkSession
        ship_library(spark)
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        terms, words = split_terms(texts)
        broadcast_items = spark.sparkContext.broadcast(_QueryItems(ids, terms, words))
        schema = columns(self.documents.select(DOC_KEY).schema, _MATCH_SCHEMA)

        def search_cogroup(postings: pa.Table, documents: pa.Table) -> pa.Table:
            segment_matches = _search_segment(
                postings, documents, broadcast_items.value, window, slop
            )
            return pa.table(segment_matches, schema=to_arrow_schema(schema))

        query_terms = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))
        postings = self.postings.join(query_terms, "term", "left_semi").groupBy(
            "segment"
        )
        documents = (
            self.documents.where(F.col("n_words") > 0)
            .toDF(*self.documents.columns)
            .groupBy("segment")
        )
        matches = materialize(
            postings.cogroup(documents).applyInArrow(search_cogroup, schema)
        )
        broadcast_items.destroy()
        return matches
