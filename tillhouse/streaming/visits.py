"""Sessionize each user's streaming events into visits using an inactivity gap.

Spark's ``session_window`` emits a visit only after the watermark closes it and shuffles all of a user's
rows to one task. Here open visits are written immediately, then extended or merged as rows arrive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import epoch_seconds
from tillhouse.operators.joins import all_not_null, semi_join_null_safe, union_by_name
from tillhouse.operators.spans import merge_spans
from tillhouse.schemas import LONG, PURCHASE, STRING, TIMESTAMP_NTZ, Table, columns
from tillhouse.sources.day_partitions import build_day_filter_from_earliest
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedup import on_time

INACTIVITY_GAP = timedelta(minutes=30)
COUNT_COLUMNS = ["event_count", "purchase_events"]

COUNTED_ROWS = Table(
    "visit_rows",
    columns(load_seq=LONG, user_id=LONG, type=STRING, date=TIMESTAMP_NTZ),
    by_day_of="date",
)
# Extending a visit changes its key; the old row is then replaced by a tombstone with an event_count of 0.
VISITS = Table(
    "visits",
    columns(
        user_id=LONG,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        event_count=LONG,
        purchase_events=LONG,
    ),
    upsert_key=("user_id", "started_at", "ended_at"),
    by_day_of="ended_at",
)


def read_visits(warehouse: Warehouse, day_filter: Column | None = None) -> DataFrame:
    """Return the current visits, optionally only those whose end day matches ``day_filter``."""
    return warehouse.read(VISITS, day_filter).filter(F.col("event_count") > 0)


def extend_visits(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    """Merge the batch's on-time rows into each user's stored visits, regardless of arrival order."""
    valid_events = (
        rows.filter(all_not_null("user_id") & on_time())
        .select(COUNTED_ROWS.columns)
        .distinct()
    )
    new_events = warehouse.insert_absent(
        COUNTED_ROWS, valid_events, ["load_seq"], batch
    )
    # Pre-aggregate into time buckets of INACTIVITY_GAP: a user's events in one bucket always belong to the same visit.
    partial_visits = new_events.groupBy(
        "user_id", F.floor(epoch_seconds("date") / INACTIVITY_GAP.total_seconds())
    ).agg(
        F.min("date").alias("started_at"),
        F.max("date").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("type") == PURCHASE).alias("purchase_events"),
    )
    recent_visits = read_visits(
        warehouse,
        build_day_filter_from_earliest(
            new_events, F.col("date") - F.lit(INACTIVITY_GAP)
        ),
    )
    candidate_visits = semi_join_null_safe(
        recent_visits, new_events.select("user_id").distinct(), ["user_id"]
    )
    merged = merge_spans(
        partial_visits.select(VISITS.columns).unionByName(candidate_visits),
        ["user_id"],
        INACTIVITY_GAP,
        COUNT_COLUMNS,
    )
    tombstones = candidate_visits.withColumns(dict.fromkeys(COUNT_COLUMNS, F.lit(0)))
    changes = (
        union_by_name([merged, tombstones])
        .groupBy(*VISITS.upsert_key)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    warehouse.append(VISITS, changes, batch)
