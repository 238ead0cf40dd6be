"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ri ton mel ka su dor fen li mo sta ver un ing the an".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash fingerprint root kept score ids row doc pages start end kind count digest payload".split()
CONFLICTING_COLUMNS += ["sections"]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic multiline text from random syllables."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, blank, short, unusual and very long texts, plus duplicate rows and null and duplicate ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "a a a a a",
        "x" * 70_000,
        generate_text(250_000, 1),
    ]
    texts += [
        "İstanbul ΟΔΟΣ Straße é 日本語 😀 no break \x00 \x1c \x85 end",
        "line\n\nline\n line\nline",
    ]
    duplicate = (100, generate_text(80, 2))
    return [
        *enumerate(texts),
        duplicate,
        duplicate,
        (101, generate_text(80, 3)),
        (101, generate_text(80, 4)),
        (None, generate_text(80, 5)),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns to expose collisions with the operators' internal column names."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_tables(data_dir, documents=(), benchmark=(), pages=(), labels=()) -> str:
    """Write the input tables as Parquet with the conflicting columns added, and return the directory path."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (documents, {"doc_id": long_type, "text": string_type}),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
        "labels": (labels, {"doc_id": long_type, "toxic": pa.int32()}),
    }
    for name, (rows, schema) in tables.items():
        columns = {
            column: pa.array([row[i] for row in rows], data_type)
            for i, (column, data_type) in enumerate(schema.items())
        }
        conflicting_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["clash"] * len(rows), string_type)
        )
        pq.write_table(
            pa.table(columns | conflicting_columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
