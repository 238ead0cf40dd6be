"""Deduplicate the feed, using a watermark to bound the state size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import is_blank
from tillhouse.functions.times import epoch_seconds, within_interval
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import (
    EVENT_SCHEMA,
    EVENT_KEY,
    NEW_EVENTS,
    STRING,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_append_stream

EVENT_TIME_TOLERANCE = timedelta(hours=24)

UNIQUE_EVENTS = Table("unique_feed_events", EVENT_SCHEMA)
EXCLUDED_FEED_ROWS = Table(
    "feed_rows_set_aside", columns(NEW_EVENTS.schema, reason=STRING)
)


def on_time() -> Column:
    """Return whether ``date`` is within ``EVENT_TIME_TOLERANCE`` of ``received_at``; null if ``date`` is null."""
    return within_interval("date", "received_at", EVENT_TIME_TOLERANCE)


def with_event_time(feed: DataFrame) -> DataFrame:
    """Filter to on-time rows and add a watermarked ``event_time``. The stream must be in ``received_at`` order.

    One event may be ahead of its arrival time by the full tolerance and the next equally far behind, so the
    watermark delay is just over twice the tolerance. This ensures no on-time row is dropped as late.
    """
    watermark_delay = 2 * EVENT_TIME_TOLERANCE + timedelta(seconds=1)
    on_time_events = feed.filter(on_time()).withColumn(
        "event_time", F.timestamp_seconds(epoch_seconds("date"))
    )
    return on_time_events.withWatermark(
        "event_time", f"{watermark_delay.total_seconds():.0f} seconds"
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each on-time event with a country once, in its first batch.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas partial aggregation combines
    them before the shuffle. The aggregate re-emits an event whenever it recurs, so batch times filter those out.
    """
    events = with_event_time(filter_with_country(feed)).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated = events.groupBy(*EVENT_KEY, "event_time").agg(
        F.min_by("country", F.struct("received_at", "load_seq")).alias("country"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return deduplicated.filter("is_new").select(EVENT_SCHEMA.names)


def get_excluded_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that :func:`deduplicate_events` excludes as invalid, with the ``reason``."""
    reason = (
        F.when(F.isnull("date"), "undated")
        .when(~on_time(), "not_on_time")
        .when(is_blank("country"), "no_country")
    )
    return feed.withColumn("reason", reason).filter(F.isnotnull("reason"))


def start(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Start the queries that write unique events and excluded rows. ``every`` is the trigger interval."""
    streams = [
        (deduplicate_events(feed), UNIQUE_EVENTS),
        (get_excluded_rows(feed), EXCLUDED_FEED_ROWS),
    ]
    return [
        start_append_stream(stream, warehouse, table, every)
        for stream, table in streams
    ]
