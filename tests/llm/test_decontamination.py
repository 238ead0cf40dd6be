import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tillhouse.llm import jobs, positional_index
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def word_ngrams(text, n):
    words = split_words(text)
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def brute_force_contamination(docs, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in word_ngrams(text, 10):
            items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + n])):
                    matched_positions.update(range(start, start + n))
                    matched_items |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_items
        ), digest, bool(matched_positions)


def assert_matches_reference(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    benchmark = read_table_rows(data_dir, "benchmark", "item_id", "text")
    actual = (
        jobs.benchmark_contamination(spark, data_dir).drop("n_near_items").collect()
    )
    assert_same_rows(actual, brute_force_contamination(docs, benchmark))
    return actual


def test_sample_matches_reference(spark, shops):
    assert any(
        row.contaminated for row in assert_matches_reference(spark, shops["medium"])
    )


def test_edge_cases_match_reference(spark, tmp_path):
    passage = generate_text(30, 9)
    benchmark = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, None),
        (2, "?!"),
        (None, "two"),
        (3, "a a"),
    ]
    benchmark += [
        (4, "日本語 😀"),
        (5, generate_text(250_000, 1)[-200:]),
        (6, "one one two"),
    ]
    docs = [
        *edge_case_documents(),
        (200, passage.upper().replace(" ", " -- ")),
        (201, " ".join(passage.split()[:9])),
    ]
    assert_matches_reference(spark, write_tables(tmp_path, docs, benchmark))


@pytest.mark.parametrize(
    "docs, benchmark", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_tables(spark, tmp_path, docs, benchmark):
    assert_matches_reference(spark, write_tables(tmp_path, docs, benchmark))


def test_search_returns_phrase_and_proximity_match_spans(spark, tmp_path):
    docs = [
        (1, "so the quick brown fox ran"),
        (2, "the quick very brown fox"),
        (3, "the brown quick fox"),
    ]
    docs += [(4, "the quick"), (5, "brown fox"), (6, "the very quick very brown fox")]
    PositionalIndex.build(create_df(spark, docs).coalesce(1), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        create_df(spark, [(7, "The quick, brown fox!")], BENCHMARK_SCHEMA),
        window=4,
        slop=1,
    )
    assert collect_sorted_rows(matches_df.drop("text_hash")) == [
        (1, "7", 1, 5, True),
        (2, "7", 0, 5, False),
    ]


def test_proximity_search_with_frequent_words_and_multiple_item_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_BYTES", 100)
    rng = random.Random(4)
    docs = [
        (doc_id, " ".join(rng.choices("abcd", [6, 3, 2, 1], k=rng.randint(0, 14))))
        for doc_id in range(300)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(1, 8))))
        for item_id in range(20)
    ]

    def contains_ngram(words, ngram, slop):
        windows = (
            iter(words[start : start + len(ngram) + slop])
            for start in range(len(words))
        )
        return any(all(word in window for word in ngram) for window in windows)

    def find_matching_items(text, slop):
        return {
            str(item_id)
            for item_id, item in items
            if any(
                contains_ngram(split_words(text), ngram, slop)
                for ngram in word_ngrams(item, 5)
            )
        }

    index = PositionalIndex.build(create_df(spark, docs), str(tmp_path / "index"))
    result_df = measure_contamination(
        index, create_df(spark, items, BENCHMARK_SCHEMA), window=5, slop=2
    )
    expected = [
        (
            doc_id,
            sorted(find_matching_items(text, 0)),
            sorted(find_matching_items(text, 2) - find_matching_items(text, 0)),
        )
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(result_df, "doc_id", "items", "near_items") == expected
