"""Incrementally load whole days of the feed into the stored clean log and star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_blank
from tillhouse.functions.times import day_of
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import (
    anti_join_null_safe,
    union_by_name,
    key_range_filter,
)
from tillhouse.plans import feed_facts, star
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import (
    CLEAN_EVENTS,
    DATE,
    EVENT_KEY,
    FACT_SALES,
    LONG,
    NEW_EVENTS,
    REVENUE,
    Table,
    columns,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.day_partitions import build_day_filter
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

# The ledger records what was received each day and how much of it was loaded into the warehouse.
ARRIVAL_METRICS_SCHEMA = columns(load_day=DATE, received=LONG, quarantined=LONG)
LOAD_METRICS_SCHEMA = columns(
    inserted=LONG, late=LONG, new_facts=LONG, new_revenue=REVENUE
)
LEDGER = Table(
    "load_ledger",
    columns(ARRIVAL_METRICS_SCHEMA, columns(duplicates=LONG), LOAD_METRICS_SCHEMA),
    upsert_key=("load_day",),
)

PLANNED_DAYS = Table("load_planned_days", ARRIVAL_METRICS_SCHEMA)
ACCEPTED_EVENTS = Table(
    "load_accepted_events", columns(NEW_EVENTS.schema, load_day=DATE)
)


def load_new_days(
    warehouse: Warehouse, feed: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Load the ``received_at`` days that are new or have new rows, and return the full ledger.

    ``feed`` must hold all rows received so far for each of its days. All pending days are loaded in one
    pass; an event is attributed to the first day it arrived, as if the days were loaded sequentially. The
    planned days are written first and the ledger last, so an interrupted load is resumed with the
    same days before the next one begins.
    """
    feed = feed.withColumn("load_day", day_of("received_at"))
    _load_planned_days(warehouse, feed, items, users)
    counts = [
        F.count("*").alias("received"),
        F.count_if(is_blank("country")).alias("quarantined"),
    ]
    arrival_metrics = feed.groupBy("load_day").agg(*counts)
    pending_days = materialize(
        anti_join_null_safe(
            arrival_metrics, warehouse.read(PLANNED_DAYS), ARRIVAL_METRICS_SCHEMA.names
        )
    )
    if not pending_days.isEmpty():
        warehouse.append(PLANNED_DAYS, pending_days)
        _load_planned_days(warehouse, feed, items, users)
    return warehouse.read(LEDGER)


def _load_planned_days(
    warehouse: Warehouse, feed: DataFrame, items: DataFrame, users: DataFrame
) -> None:
    batch = warehouse.pending(PLANNED_DAYS, LEDGER)
    if not batch:
        return
    planned_days = warehouse.read_batch(PLANNED_DAYS, batch)
    received = feed.filter(
        F.col("load_day").isin([row.load_day for row in planned_days.collect()])
    )
    # A filter on a timestamp's day cannot skip files, but a range filter on load_seq, which increases with the days, can.
    received = received.filter(key_range_filter(received, "load_seq"))
    events = keep_first(
        filter_with_country(received), EVENT_KEY, "load_day", "load_seq"
    )
    existing = warehouse.read(CLEAN_EVENTS, build_day_filter(received, "date"))
    inserted = warehouse.append(
        ACCEPTED_EVENTS, anti_join_null_safe(events, existing, EVENT_KEY), batch
    )

    def append_to_star() -> None:
        feed_facts.add_dates(warehouse, inserted, batch)
        feed_facts.append_purchase_facts(
            warehouse, inserted, batch, items, users, star.SALE_KEY
        )

    run_in_parallel(
        warehouse.spark,
        append_to_star,
        lambda: feed_facts.quarantine_missing_country(warehouse, received, batch),
        lambda: warehouse.insert_absent(CLEAN_EVENTS, inserted, EVENT_KEY, batch),
    )
    sales = warehouse.read_batch(FACT_SALES, batch).withColumnRenamed(
        "loaded_on", "load_day"
    )
    warehouse.append(
        LEDGER,
        _build_ledger_rows(planned_days, warehouse.read(LEDGER), inserted, sales),
        batch,
    )


def _build_ledger_rows(
    planned_days: DataFrame, ledger: DataFrame, inserted: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build a ledger row for each planned day, adding this load's metrics to the existing totals."""
    event_metrics = {
        "inserted": F.lit(1),
        "late": (day_of("date") < F.col("load_day")).cast("int"),
    }
    sale_metrics = {"new_facts": F.lit(1), "new_revenue": F.col("price_in_usd")}
    entries = union_by_name(
        [ledger, inserted.withColumns(event_metrics), sales.withColumns(sale_metrics)]
    )
    load_metrics = entries.groupBy("load_day").agg(
        *[F.sum(name).alias(name) for name in LOAD_METRICS_SCHEMA.names]
    )
    daily_metrics = planned_days.join(load_metrics, "load_day", "left").fillna(0)
    return daily_metrics.withColumn(
        "duplicates", F.col("received") - F.col("quarantined") - F.col("inserted")
    )
