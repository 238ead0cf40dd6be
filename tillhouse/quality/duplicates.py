"""Rows that were logged or delivered more than once, exactly or nearly."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.dedup import find_duplicates
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.operators.spans import merge_spans
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import EVENT_SCHEMA, EVENT_KEY, SESSION_KEY
from tillhouse.storage import materialize

ACTION_KEY = [name for name in EVENT_KEY if name != "date"]


def find_duplicate_rows(df: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """The whole rows that occur more than once in a table and the deliveries for it."""
    return find_duplicates(union_by_name([df, *deliveries]), df.columns)


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return events duplicated on all seven source columns, ignoring events without a country."""
    return find_duplicate_rows(filter_with_country(events).select(EVENT_SCHEMA.names))


def _filter_multi_country_sessions(events: DataFrame) -> DataFrame:
    """Keep the few events in sessions with multiple countries. The session key is hashed so null ids also match."""
    hashed = events.withColumn("_session", F.xxhash64(*SESSION_KEY))
    multi_country_sessions = materialize(
        find_duplicates(hashed.select("_session", "country").distinct(), ["_session"])
    )
    return lookup_join(
        hashed,
        multi_country_sessions,
        ["_session"],
        "left_semi",
        spread_by=["load_seq"],
    )


def find_country_conflicts(events: DataFrame) -> DataFrame:
    """Return events whose duplicates have conflicting countries.

    Cleaning deduplicates without the country and keeps the first row, while :func:`find_duplicate_events`
    compares the country too. These rows are therefore dropped without appearing in the duplicate report.
    """
    candidates = _filter_multi_country_sessions(filter_with_country(events))
    per_country = candidates.groupBy(*EVENT_KEY, "country").agg(
        F.min("load_seq").alias("first_seq"), F.count("*").alias("copies")
    )
    per_event = per_country.groupBy(EVENT_KEY).agg(
        F.min("first_seq").alias("kept_load_seq"),
        F.min_by("country", "first_seq").alias("kept_country"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("country_count"),
        (F.sum("copies") - F.min_by("copies", "first_seq")).alias("overruled_rows"),
    )
    return per_event.filter(F.col("country_count") > 1).select(
        "kept_load_seq",
        "user_id",
        "type",
        "kept_country",
        "row_count",
        "country_count",
        "overruled_rows",
    )


def find_retry_bursts(
    events: DataFrame, gap: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Return bursts of retries of the same action, with at most ``gap`` between consecutive attempts.

    Most events have no same-day neighbour within ``gap``, so they are filtered out first unless near midnight.
    """
    event_time, max_gap = F.col("date"), F.lit(gap)
    window = Window.partitionBy(*ACTION_KEY, day_of(event_time)).orderBy(event_time)
    has_neighbour = (F.lag(event_time).over(window) >= event_time - max_gap) | (
        F.lead(event_time).over(window) <= event_time + max_gap
    )
    deduped = (
        filter_with_country(events)
        .filter(all_not_null("user_id", "date"))
        .select(EVENT_KEY)
        .distinct()
    )
    attempts = deduped.withColumn(
        "close",
        has_neighbour | (day_of(event_time - max_gap) != day_of(event_time + max_gap)),
    )
    spans = attempts.filter("close").select(
        *ACTION_KEY,
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        F.lit(1).alias("attempts")
    )
    bursts = merge_spans(spans, ACTION_KEY, gap, ["attempts"]).filter(
        F.col("attempts") > 1
    )
    return bursts.withColumnsRenamed(
        {"started_at": "first_time", "ended_at": "last_time"}
    )
