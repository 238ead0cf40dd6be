import hashlib
import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tillhouse.llm import jobs
from tillhouse.llm.bpe import LexiconTokenizer
from tillhouse.llm.bpe_model import BpeModel
from tillhouse.llm.transducer import Transducer, compile_transducer
from tillhouse.llm.vocabularies import resolve_tokenizer_path
from tillhouse.llm.words import utf8_bytes


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(spark, tokenizer, data_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(tokenizer, [text for _, text in docs])
        )
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, data_dir).collect(), expected)


def test_sample_matches_reference(spark, library, shops):
    assert_matches_reference(spark, library, shops["medium"])


SPECIAL_TOKEN_DOCS = [
    (
        200,
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> it's WE'LL !!'s 2021",
    )
] * 2


@pytest.mark.parametrize(
    "docs",
    [edge_case_documents() + SPECIAL_TOKEN_DOCS, [(1, None)], []],
    ids=["odd", "null", "empty"],
)
def test_edge_cases_match_reference(spark, library, tmp_path, docs):
    assert_matches_reference(spark, library, write_tables(tmp_path, docs))


def test_bpe_merges_match_reference_for_unicode_and_random_text(path, library):
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode // 8)
        if not 0xD800 <= codepoint < 0xE000
    ]
    fragments = [
        *characters[:0x370],
        *characters[0x2000:0x2030],
        *"Σσ'aaeest   \n" * 40,
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [f"a{character}1 {character}!" for character in characters]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "ha", "thein", "!.")
        for size in range(120)
    ]
    model = BpeModel(path.read_bytes())
    distinct_words, words = model.words(pa.array(texts))
    actual = words.expand(model.merge(distinct_words)).to_arrow().tolist()
    assert [
        text
        for text, ids, expected_ids in zip(
            texts, actual, reference_token_ids(library, texts)
        )
        if ids != expected_ids
    ] == []


def test_lexicon_from_another_corpus_produces_same_ids(spark, path, library):
    tokenizer = LexiconTokenizer.compile(
        create_df(spark, [(1, generate_text(2000, 1))]), path, lexicon_words=20
    )
    text = f"{generate_text(300, 2)} Unseen wörds"
    assert collect_sorted_rows(tokenizer.encode(create_df(spark, [(1, text)]))) == [
        (1, reference_token_ids(library, [text])[0])
    ]
    encoded_df = create_df(
        spark,
        [(1, [3306, None, -1, 99_999, 49_407]), (2, None), (3, [])],
        "doc_id long, list array<int>",
    )
    decoded_df = tokenizer.decode(encoded_df.withColumn("ids", encoded_df["list"]))
    assert collect_sorted_rows(decoded_df) == [
        (1, "hello</w> <|endoftext|>"),
        (2, ""),
        (3, ""),
    ]


def build_transducer(tmp_path, ids_by_word):
    (tmp_path / "lexicon.npy").write_bytes(compile_transducer(ids_by_word))
    return Transducer(str(tmp_path / "lexicon.npy"))


def test_transducer_accepts_exactly_the_lexicon_words(tmp_path):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(1500)}
    )
    ids_by_word = {
        word: rng.choices(range(3), k=rng.randint(1, 3))
        for word in rng.sample(words, 400)
    }
    in_lexicon, ids = build_transducer(tmp_path, ids_by_word).translate(
        utf8_bytes(pa.array(words))
    )
    assert in_lexicon.tolist() == [word in ids_by_word for word in words]
    assert ids.to_arrow().tolist() == [ids_by_word.get(word, []) for word in words]


def test_transducer_shares_suffixes(tmp_path):
    stems = {"walk": 1, "jump": 2, "read": 3}
    suffixes = {"ing": 4, "ers": 5}
    ids_by_word = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert (
        build_transducer(tmp_path, ids_by_word).arcs
        == len("walkjumpread") + len("ingers") + 1
    )
