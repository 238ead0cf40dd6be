"""The document schema shared by all operators, and helpers for filtering a corpus by document key.

Operators read only ``doc_id`` and ``text``, so other columns cannot collide with their internal ones.
Null text is treated as empty. A document's key is its id plus a hash of its text: rows with a null
or reused id are each evaluated on their own text, and duplicate rows get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast
from tillhouse.storage import materialize

DOC_KEY = ["doc_id", "text_hash"]


def whole_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text(F.col("text")).alias("text"))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` and any ``extra_columns`` for every row."""
    text = whole_text(F.col("text"))
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_columns
    )


def as_build_side(keys: DataFrame) -> DataFrame:
    """Materialize ``keys`` as a hash join's build side, so the wide side is not sorted, nor shuffled if they broadcast."""
    materialized = materialize(keys)
    return materialized.hint(
        "broadcast" if fits_broadcast(materialized) else "shuffle_hash"
    )


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on ``DOC_KEY``. Keys grow with the corpus, so they are not broadcast; texts are shuffled once, unsorted."""
    keys = materialize(keys.select(DOC_KEY)).hint("shuffle_hash")
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(whole_text(docs["text"])) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys``, keeping all columns."""
    return _join_on_doc_key(docs, keys, "left_anti")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys``, chosen deterministically if duplicates differ in other columns."""
    rows = select_keyed_texts(
        _join_on_doc_key(docs, keys, "left_semi"), F.struct("*").alias("row")
    )
    return (
        rows.groupBy(DOC_KEY)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        .select("row.*")
    )
