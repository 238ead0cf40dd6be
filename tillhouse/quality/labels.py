"""Detect and normalize labels that differ only in case or accents.

Spark compares strings exactly, whereas many databases use a case- and accent-insensitive collation.
These functions report where the two would disagree, and normalize labels so that both group them alike.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import EVENT_TYPES, PRODUCT_KEY
from tillhouse.storage import materialize

EVENT_LABEL_COLUMNS = ["country", "device", "type"]
ITEM_LABEL_COLUMNS = ["brand", "category"]


def find_spelling_variants(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return each spelling that has a variant in its column, with the most frequent one as ``preferred``."""
    unpivoted = df.unpivot([], list(label_cols), "column_name", "spelling").filter(
        F.isnotnull("spelling")
    )
    spellings = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(
        spellings.withColumn("folded", fold_case_and_accents("spelling"))
    )
    groups = spellings.groupBy("column_name", "folded").agg(
        F.sum("row_count").alias("group_rows"),
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "preferred"
        ),
    )
    variants = spellings.join(groups, ["column_name", "folded"]).filter(
        F.col("row_count") < F.col("group_rows")
    )
    return variants.drop("folded")


def harmonize_labels(
    df: DataFrame, label_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Replace every label in ``label_cols`` with its preferred spelling."""
    corrections = materialize(
        find_spelling_variants(df, label_cols).filter(
            F.col("spelling") != F.col("preferred")
        )
    )
    corrected = df
    for name in label_cols:
        column_corrections = corrections.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "preferred"
        )
        corrected = lookup_join(
            corrected, column_corrections, [name], "left", spread_by=[row_id]
        )
        corrected = corrected.withColumn(name, F.coalesce("preferred", name)).drop(
            "preferred"
        )
    return corrected.select(df.columns)


def _normalize_event_types(events: DataFrame) -> DataFrame:
    """Normalize known event types to the spelling the load filters on, even if another is more frequent."""
    spellings = materialize(events.select("type").distinct()).withColumn(
        "standard", fold_case_and_accents("type")
    )
    known_types = materialize(spellings.filter(F.col("standard").isin(EVENT_TYPES)))
    joined = lookup_join(events, known_types, ["type"], "left", spread_by=["load_seq"])
    return joined.withColumn("type", F.coalesce("standard", "type")).select(
        events.columns
    )


def harmonize_shop(events: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return events and items with one spelling for every label that the load compares or groups by."""
    events = harmonize_labels(
        _normalize_event_types(events), EVENT_LABEL_COLUMNS, "load_seq"
    )
    return events, materialize(harmonize_labels(items, PRODUCT_KEY, "item_id"))
