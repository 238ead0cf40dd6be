import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    write_tables,
)


def test_pipeline_applies_each_stage(spark, tmp_path):
    passage = generate_text(20, 100)
    docs = [(doc_id, generate_text(200, doc_id)) for doc_id in range(20)]
    docs += [
        (20, "too short"),
        (21, docs[0][1].replace(" ", "  ")),
        (22, generate_text(200, 22) + passage),
    ]
    # Fake password for testing.
    docs += [(23, f"{generate_text(200, 23)}password=opensesame")]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, docs, [(1, passage)]), str(tmp_path / "out")
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    dropped_ids = [
        set(range(24)) - {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}
        for df in stage_dfs
    ]
    assert dropped_ids == [{20}, {20, 21}, {20, 21, 22}, {20, 21, 22}, {20, 21, 22}]
    assert collect_sorted_rows(stage_dfs[3], "doc_id", "text") == [
        *docs[:20],
        (23, f"{generate_text(200, 23)}[REDACTED]"),
    ]
    assert all(row.n_tokens == len(row.ids) > 200 for row in encoded_df.collect())


def test_near_duplicates_are_removed_without_a_large_broadcast(tight_session, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [(doc_id, f"note number {doc_id % 50_000}") for doc_id in range(50_010)],
    )
    docs_df = tight_session.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        tight_session, docs_df, data_dir
    )
    assert sorted(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == list(range(50_000))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("number, rows_left", list(enumerate([6, 12, 14, 15, 15])))
def test_each_stage_handles_edge_cases(
    spark, tmp_path, no_broadcasts, number, rows_left
):
    null_string = F.lit(None).cast("string")
    null_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": null_string.cast("long"),
    }
    docs_df = create_df(spark, edge_case_documents()).withColumns(null_columns)
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs_df, write_tables(tmp_path, benchmark=[(1, "one two")])
    )
    assert len(result_df.collect()) == rows_left
    assert number == 4 or result_df.dtypes == docs_df.dtypes


def test_redaction_updates_n_chars(spark):
    # Fake token for testing.
    rows = [(1, "token=abcdefgh!", 15), (2, "plain", None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert collect_sorted_rows(corpus_pipeline.redact_secrets(spark, docs_df, "")) == [
        (1, "[REDACTED]!", 11),
        (2, "plain", None),
    ]
