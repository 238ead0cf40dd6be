import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
    write_tables,
)
from tillhouse.llm import jobs
from tillhouse.llm.token_counts import (
    AllocationRule,
    attribute_tokens,
    field_sections,
    line_sections,
)
from tillhouse.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function that computes reference token offsets using another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(offsets, spans, rule):
    token_counts = [0.0] * len(spans)
    boundary_counts = [0] * len(spans)
    for token_start, token_end in offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(spans)
        }
        overlaps = {i: size for i, size in overlaps.items() if size > 0}
        section_by_rule = {
            "FIRST": min(overlaps),
            "LAST": max(overlaps),
            "LARGEST": max(overlaps, key=overlaps.get),
        }
        for i, size in overlaps.items():
            token_counts[i] += (
                i == section_by_rule[rule.name]
                if rule.name in section_by_rule
                else size / (token_end - token_start)
            )
            boundary_counts[i] += len(overlaps) > 1
    return [
        (i, *spans[i], token_counts[i], boundary_counts[i], len(offsets))
        for i in range(len(spans))
    ]


@pytest.mark.parametrize("rule", AllocationRule)
def test_allocation_matches_brute_force_on_random_section_boundaries(
    spark, ranks, offsets_of, rule
):
    rng, docs, expected = random.Random(5), [], []
    for doc_id in range(80):
        text = f"{generate_text(4, doc_id)}internationally 日本語😀 <|endoftext|> é  \n\n it's"
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=14)), len(text)]
        spans = list(zip(boundaries, boundaries[1:]))
        docs.append((doc_id, [("part", text[start:end]) for start, end in spans]))
        expected += [
            (doc_id, *row)
            for row in brute_force_token_counts(offsets_of(text), spans, rule)
        ]
    docs_df = create_df(
        spark, docs, "doc_id long, parts array<struct<name string, text string>>"
    )
    assert_same_rows(
        attribute_tokens(docs_df, F.col("parts"), ranks, rule).drop("name").collect(),
        expected,
    )


def test_boundary_token_is_reported_for_both_fields(spark, ranks):
    docs_df = create_df(
        spark,
        [(1, "Hello", "world"), (2, None, None)],
        "doc_id long, title string, body string",
    )
    result_df = attribute_tokens(docs_df, field_sections(["title", "body"], " "), ranks)
    assert collect_sorted_rows(result_df) == [
        (1, 0, "title", 0, 6, 1, 1, 2),
        (1, 1, "body", 6, 11, 1, 1, 2),
        (2, 0, "title", 0, 1, 1, 0, 1),
        (2, 1, "body", 1, 1, 0, 0, 1),
    ]


def test_line_sections_are_named_by_line_type(spark, ranks):
    docs_df = create_df(spark, [(1, "# Head\n\n- item\na | b\ntext"), (2, None)])
    actual = collect_sorted_rows(
        attribute_tokens(docs_df, line_sections(F.col("text")), ranks),
        "doc_id",
        "end",
        "name",
    )
    assert actual == [
        (1, 8, "heading"),
        (1, 15, "list_item"),
        (1, 21, "table_row"),
        (1, 25, "prose"),
        (2, 0, None),
    ]


def assert_token_totals_match(spark, offsets_of, data_dir):
    result_df = jobs.section_token_counts(spark, data_dir)
    expected = Counter()
    assert "Exchange" not in get_executed_plan(result_df)
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        expected[doc_id] += len(offsets_of(text))
    assert_same_rows(
        result_df.groupBy("doc_id").sum("n_tokens").collect(), expected.items()
    )


def test_sample_token_totals_match_reference(spark, offsets_of, shops):
    assert_token_totals_match(spark, offsets_of, shops["small"])


LONG_WHITESPACE_DOCS = [
    (size, "a" + "\n" * size + " b" + " " * size)
    for size in (999, 1000, 1001, 1002, 2001, 1_100_000)
]


@pytest.mark.parametrize(
    "docs",
    [edge_case_documents() + LONG_WHITESPACE_DOCS, [(1, None)], []],
    ids=["odd", "null", "empty"],
)
def test_edge_case_token_totals_match_reference(spark, offsets_of, tmp_path, docs):
    assert_token_totals_match(spark, offsets_of, write_tables(tmp_path, docs))
