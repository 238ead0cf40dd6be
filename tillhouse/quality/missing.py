"""Missing value counts, their daily history, and proposed imputations for missing countries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import day_of, seconds_between
from tillhouse.operators.asof import asof_join
from tillhouse.operators.checks import count_missing_values
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.cleaning import filter_missing_country, filter_with_country
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    EVENT_SCHEMA,
    ITEM_SCHEMA,
    LONG,
    STRING,
    USER_SCHEMA,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

SUMMARY = "missing_value_summary"
HISTORY = Table(
    "missing_value_history",
    columns(
        load_day=DATE,
        column_name=STRING,
        missing_count=LONG,
        day_rows=LONG,
        missing_share=DOUBLE,
    ),
    upsert_key=("load_day", "column_name"),
)


def summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values in every column of ``tables``, scanning each table once."""
    return union_by_name(
        count_missing_values(df).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "missing_count",
            (F.col("missing_count") > 0).alias("has_missing"),
        )
        for table_name, df in tables.items()
    )


def staging_summary(events: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Return the :func:`summary` of the sixteen source columns in the staging tables."""
    return summary(
        {
            "events": events.select(EVENT_SCHEMA.names),
            "items": items.select(ITEM_SCHEMA.names),
            "users": users.select(USER_SCHEMA.names),
        }
    )


def filter_affected_columns(report: DataFrame) -> DataFrame:
    """Filter a summary or history to the rows that report missing values."""
    return report.filter(F.col("missing_count") > 0)


def record_daily_counts(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each load day's counts into the history and return the rows that report missing values.

    Reprocessing a day replaces its earlier counts.
    """
    deduplicated = feed.distinct().withColumn("load_day", day_of("received_at"))
    daily_counts = count_missing_values(
        deduplicated, EVENT_SCHEMA.names, by=["load_day"]
    ).withColumnRenamed("row_count", "day_rows")
    warehouse.append(
        HISTORY,
        daily_counts.withColumn(
            "missing_share", safe_divide("missing_count", "day_rows")
        ),
    )
    return filter_affected_columns(warehouse.read(HISTORY))


def propose_missing_countries(events: DataFrame) -> DataFrame:
    """For each event missing a country, return the user's last known country and its age in seconds."""
    events_without_country = materialize(
        filter_missing_country(events).select("load_seq", "user_id", "date")
    )
    return asof_join(
        events_without_country,
        filter_with_country(events),
        ["user_id"],
        "date",
        ["load_seq", "country"],
    ).select(
        *events_without_country.columns,
        F.col("match.country").alias("proposed_country"),
        F.col("match.load_seq").alias("source_load_seq"),
        seconds_between("match.date", "date").alias("age_seconds"),
    )
