import base64
import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
import sentencepiece

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tillhouse.llm import jobs, quality
from tillhouse.llm.vocabularies import resolve_tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def run_and_check_quality(spark, data_dir):
    actual = jobs.fertility_quality(spark, data_dir).collect()
    expected = [
        reference_base_counts(*doc)
        for doc in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row.kept is False for row in actual if row.base_failed)
    return actual


def test_sample_matches_reference_counts_and_quality_labels(spark, shops):
    predictions = {
        row.doc_id: row.kept
        for row in run_and_check_quality(spark, shops["medium"])
        if not row.base_failed
    }
    labeled_predictions = [
        (predictions[doc_id], label)
        for doc_id, label in read_table_rows(
            shops["medium"], "labels", "doc_id", "quality"
        )
        if doc_id in predictions
    ]
    assert (
        mean(prediction for prediction, label in labeled_predictions if label) >= 0.99
    )
    assert (
        mean(prediction for prediction, label in labeled_predictions if not label)
        <= 0.2
    )


BOUNDARY_DOCS = [(200, generate_text(49, 6)), (201, generate_text(50, 6))]
BOUNDARY_DOCS += [
    (202, "a " * 25 + generate_text(25, 6)),
    (203, "a " * 26 + generate_text(25, 6)),
]


@pytest.mark.parametrize(
    "docs",
    [edge_case_documents() + BOUNDARY_DOCS, [(1, None)], []],
    ids=["odd", "null", "empty"],
)
def test_edge_cases_match_reference(spark, tmp_path, docs):
    run_and_check_quality(spark, write_tables(tmp_path, docs))


def test_metrics_match_full_text_tokenization(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))

    def entropy(tokens):
        return -sum(
            count / len(tokens) * math.log2(count / len(tokens))
            for count in Counter(tokens).values()
        )

    def compute_expected_metrics(doc_id, text):
        ids = model.encode(" ".join(text.split()))
        windows = [ids[: offset + 100][-100:] for offset in range(0, len(ids), 100)]
        counts = (
            len("".join(text.split())),
            sum(map(str.isalnum, text)),
            sum(map(model.is_byte, ids)),
        )
        return (
            doc_id,
            *[count / len(ids) for count in counts],
            mean(map(entropy, windows)),
        )

    docs = list(
        enumerate([generate_text(7, 1), generate_text(333, 2), "ᚠᚢᚦ runes 42 𓀀𓀁 " * 9])
    )
    metric_rows = quality.compute_quality_metrics(
        create_df(spark, docs), [path]
    ).collect()
    actual = [
        (row.doc_id, *[row[name][0] for name in quality.METRIC_COLUMNS])
        for row in metric_rows
    ]
    assert_same_rows(actual, [compute_expected_metrics(*doc) for doc in docs])


def test_quality_thresholds_adapt_to_language_and_script(spark):
    rng = random.Random(1)
    latin_to_greek = str.maketrans("abdefghiklmnorstuv", "αβδεφγηικλμνορστυω")
    docs = [(doc_id, generate_text(150, doc_id), "en") for doc_id in range(20)]
    docs += [
        (doc_id, generate_text(150, doc_id).translate(latin_to_greek), None)
        for doc_id in range(20, 25)
    ]
    # Synthetic low-quality text: encoded bytes, symbol-heavy words, encoding corruption and a tiny vocabulary.
    bad_text_by_metric = {
        "chars_per_token": " ".join(
            base64.b16encode(rng.randbytes(1)).decode()[0] + "ǅ" for _ in range(90)
        ),
        "letters_per_token": " ".join(
            f"{word}#;$~" for word in generate_text(150, 30).split()
        ),
        "fallback_share": " ".join(
            word + chr(rng.randrange(0x10000, 0x10200))
            for word in generate_text(150, 31).split()
        ),
        "token_entropy": " ".join(
            "".join(rng.choices(["the", "ing"], k=6)) for _ in range(150)
        ),
    }
    docs += [
        (100 + i, text, "en") for i, text in enumerate(bad_text_by_metric.values())
    ]
    docs_df = create_df(spark, docs, "doc_id long, text string, lang string")
    results_by_id = {
        row.doc_id: row
        for row in quality.assess_quality(
            docs_df, jobs.quality_vocabulary_paths()
        ).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(25)
    )
    assert results_by_id[20].script == "Greek"
    assert all(
        metric in results_by_id[100 + i].out_of_band
        for i, metric in enumerate(bad_text_by_metric)
    )
