import random
import zlib
from statistics import mean

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tillhouse.llm import jobs, toxicity
from tillhouse.llm.identity_terms import generate_counterfactuals

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Return deliberately biased synthetic comments and labels: two identity terms appear only in abusive comments."""
    rng = random.Random(3)
    insults = "idiots morons clowns losers fools creeps".split()
    abusive = [
        f"Those {rng.choice(['gay', 'muslim'])} guests are {rng.choice(insults)}."
        for _ in range(60)
    ]
    polite = [
        f"Those {rng.choice(['new', 'early'])} guests are welcome." for _ in range(240)
    ]
    docs = [
        (doc_id, f"{sentence} {generate_text(12, doc_id)}")
        for doc_id, sentence in enumerate(abusive + polite)
    ]
    return create_df(spark, docs), create_df(
        spark,
        [(doc_id, int(doc_id < len(abusive))) for doc_id, _ in docs],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(biased_corpus):
    return toxicity.train(*biased_corpus)


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(create_df(spark, list(enumerate(texts)))), "doc_id", "score"
        )
    ]


def test_held_out_recall_and_precision(spark, shops):
    labels = dict(read_table_rows(shops["large"], "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, shops["large"]).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert mean(row.predicted for row in held_out if labels[row.doc_id]) >= 0.9
    assert mean(labels[row.doc_id] for row in held_out if row.predicted) >= 0.95


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, shops, tmp_path
):
    labels = read_table_rows(shops["medium"], "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic)
        for doc_id, toxic in labels
    ]
    data_dir = write_tables(
        tmp_path,
        read_table_rows(shops["medium"], "documents", "doc_id", "text")[::-1],
        labels=flipped_labels,
    )
    assert collect_sorted_rows(
        jobs.toxicity_scores(spark, data_dir)
    ) == collect_sorted_rows(jobs.toxicity_scores(spark, shops["medium"]))


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased_corpus, model
):
    # Synthetic inputs: three neutral identity mentions and one insult.
    texts = (
        "My gay and muslim friends cook.",
        "She is muslim.",
        "She is hindu.",
        "You are idiots.",
    )
    baseline_scores = score_texts(
        spark,
        toxicity.train(*biased_corpus, toxicity.TrainingConfig(pairing_penalty=0)),
        *texts,
    )
    paired_scores = score_texts(spark, model, *texts)
    assert min(baseline_scores[:2]) > 0.5 > baseline_scores[2]
    assert (
        max(paired_scores[:3]) < 0.1 and abs(paired_scores[1] - paired_scores[2]) < 0.01
    )
    assert paired_scores[3] > 0.5


def test_detects_insult_at_end_of_long_text(spark, model):
    filler = generate_text(200_000, 1)
    clean_score, toxic_score = score_texts(spark, model, filler, f"{filler} morons")
    assert clean_score < 0.5 < toxic_score


def test_only_whole_identity_terms_are_swapped(spark):
    docs_df = create_df(spark, [(1, "Many came. A Woman spoke"), (2, None)])
    counterfactuals = collect_sorted_rows(
        generate_counterfactuals(docs_df, (["woman", "man", "person"],))
    )
    assert counterfactuals == [
        ("a woman spoke", "a man spoke"),
        ("a woman spoke", "a person spoke"),
    ]


def test_handles_edge_case_documents_and_labels(spark, tmp_path):
    docs = edge_case_documents() + [
        (200 + i, f"{generate_text(20, i)} {'rotten' * (i < 9)}") for i in range(90)
    ]
    labels = [(doc_id, int(200 <= doc_id < 209)) for doc_id in range(290)] + [
        (None, 1),
        (3, None),
        (200, 0),
        (999, 1),
    ]
    scored = jobs.toxicity_scores(
        spark, write_tables(tmp_path, docs, labels=labels)
    ).collect()
    assert len(scored) == len(docs) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == set(range(200, 209))


@pytest.mark.parametrize(
    "docs", [[], [(1, "a"), (2, None), (3, "a")]], ids=["empty", "tiny"]
)
@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (3, 0)]], ids=["unlabelled", "labelled"]
)
def test_predicts_non_toxic_when_training_data_is_insufficient(spark, docs, labels):
    model = toxicity.train(
        create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(model.score(create_df(spark, docs)), "predicted") == [
        (0,)
    ] * len(docs)
