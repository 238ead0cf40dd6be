"""All credentials in this file are fake test values and grant no access."""

import hashlib
import random
import re

import pytest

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
from tillhouse.llm.credentials import find_credentials, redact_credentials

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
OPAQUE = "madeUp0Secret/" * 3
HEX = "0123456789abcdef" * 2

STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_strong_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def assert_matches_reference(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = find_strong_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    result_df = jobs.secret_scan(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )
    actual = [
        (*row[:5], re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans))
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            build_expected_row(*doc)
            for doc in read_table_rows(data_dir, "documents", "doc_id", "text")
        ],
    )


def generate_fuzz_documents():
    fragments = [
        "password",
        "Token",
        "API_KEY",
        "toKen",
        "user",
        "pin",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ]
    fragments += ["😀", "é", "abc", "12345"]
    fragments += [
        "abcdef",
        ACCESS_KEY,
        ACCESS_KEY[:19],
        HEX[:23],
        HEX,
        OPAQUE,
        "://",
        "@",
        "=",
        " = ",
    ]
    rng = random.Random(7)
    return [(1000 + i, "".join(rng.choices(fragments, k=60))) for i in range(400)]


def test_sample_matches_reference(spark, shops):
    assert_matches_reference(spark, shops["medium"])


def test_edge_cases_match_reference(spark, tmp_path):
    docs = [(200, f"😀 token={HEX}")] * 2 + [(200, ACCESS_KEY), (None, HEX)]
    docs += [(201, "user=al passwd=abcdefg " * 20_000)]
    assert_matches_reference(
        spark,
        write_tables(
            tmp_path, edge_case_documents() + generate_fuzz_documents() + docs
        ),
    )


def test_empty_table(spark, tmp_path):
    assert_matches_reference(spark, write_tables(tmp_path))


LINKING_CASES = {
    f"id {ACCESS_KEY} and {OPAQUE}": [("access", ACCESS_KEY), ("opaque", OPAQUE)],
    f"only {OPAQUE}": [],
    f"see https://docs.example/page or {OPAQUE} user": [],
    "user=alice host=db.example": [],
    "pin: 4711": [],
    "user=alice\npin: 4711": [("user", "user=alice"), ("weak_assign", "pin: 4711")],
    "Server=db.example:5432;Password=abc": [
        ("endpoint", "Server=db.example:5432"),
        ("weak_assign", "Password=abc"),
    ],
    "postgres://alice:s3same@db.example/shop": [
        ("user", "alice"),
        ("url_password", "s3same"),
        ("endpoint", "db.example"),
    ],
    "user=alice\n\npin: 4711": [],
    "user=alice\n[other]\npin: 4711": [],
    "user=alice"
    + " " * 200
    + "pin: 4711": [("user", "user=alice"), ("weak_assign", "pin: 4711")],
    "user=alice" + " " * 201 + "pin: 4711": [],
    f"{ACCESS_KEY}\n\n{OPAQUE}": [("access", ACCESS_KEY)],
}


@pytest.fixture(scope="module")
def parts(spark):
    return collect_sorted_rows(
        find_credentials(create_df(spark, list(enumerate(LINKING_CASES)))),
        "doc_id",
        "start",
        "end",
        "kind",
    )


@pytest.mark.parametrize("number", range(len(LINKING_CASES)))
def test_weak_matches_require_nearby_counterpart_in_same_scope(parts, number):
    text = list(LINKING_CASES)[number]
    assert [
        (kind, text[start:end])
        for doc_id, start, end, kind in parts
        if doc_id == number
    ] == LINKING_CASES[text]


def test_redaction_replaces_exactly_the_detected_spans(spark):
    long_text = (
        f"{generate_text(100_000, 3)} 😀 {HEX} " + "and secret=abcdefg " * 20_000
    )
    texts = [
        None,
        "",
        HEX,
        "x" * 224 + HEX,
        long_text,
        *LINKING_CASES,
        *[text for _, text in generate_fuzz_documents()],
    ]
    docs_df = create_df(spark, list(enumerate(texts)))
    masked_texts = [text and list(text) for text in texts]
    for doc_id, start, end in collect_sorted_rows(
        find_credentials(docs_df), "doc_id", "start", "end"
    ):
        masked_texts[doc_id][start:end] = "\0" * (end - start)
    expected = [
        (i, text and re.sub("\0+", "[REDACTED]", "".join(text)))
        for i, text in enumerate(masked_texts)
    ]
    redacted_df = redact_credentials(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected
