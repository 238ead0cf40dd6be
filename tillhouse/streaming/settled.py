"""Append-only finalized daily revenue, for consumers that cannot handle corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sum_money
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import all_not_null
from tillhouse.plans.cleaning import filter_with_country, filter_by_type
from tillhouse.plans.updates import get_current_items
from tillhouse.schemas import EVENT_KEY, PURCHASE, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize
from tillhouse.streaming.batches import start_append_stream, start_foreach_batch
from tillhouse.streaming.dedup import (
    EXCLUDED_FEED_ROWS,
    get_excluded_rows,
    with_event_time,
)
from tillhouse.streaming.totals import DAILY_REVENUE

FINALIZED_REVENUE = Table("settled_revenue", DAILY_REVENUE.schema)
EXCLUDED_REVENUE_ROWS = Table("settled_revenue_set_aside", EXCLUDED_FEED_ROWS.schema)


def aggregate_finalized_daily_units(feed: DataFrame) -> DataFrame:
    """Return an append-mode stream of on-time ``units`` per item and day, emitted once the watermark passes the day."""
    purchases = with_event_time(
        filter_by_type(filter_with_country(feed), PURCHASE).filter(
            all_not_null("user_id", "item_id")
        )
    )
    deduplicated = purchases.groupBy(*EVENT_KEY, "event_time").count()
    return deduplicated.groupBy(F.window("event_time", "1 day"), "item_id").agg(
        day_of(F.min("date")).alias("sale_day"), F.count("*").alias("units")
    )


def _append_finalized_revenue(
    warehouse: Warehouse, days: DataFrame, batch: str, *, items: DataFrame
) -> None:
    # Materialize first so the batch runs to completion and commits its state even if the join needs none of its rows.
    priced = materialize(days).join(
        get_current_items(warehouse, items).filter(all_not_null("price_in_usd")),
        "item_id",
    )
    totals = priced.groupBy("sale_day", "category").agg(
        F.sum("units").alias("purchases"),
        sum_money(F.col("units") * F.col("price_in_usd")).alias("revenue"),
    )
    warehouse.append(FINALIZED_REVENUE, totals, batch)


def start(
    feed: DataFrame, warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Start appending each finalized day's revenue per category. The feed must be in ``received_at`` order.

    Purchases that are undated, not on time or missing a country go to a side table with the exclusion reason.
    """
    return [
        start_foreach_batch(
            aggregate_finalized_daily_units(feed),
            warehouse,
            "settled",
            partial(_append_finalized_revenue, items=items),
            every,
            mode="append",
        ),
        start_append_stream(
            get_excluded_rows(filter_by_type(feed, PURCHASE)),
            warehouse,
            EXCLUDED_REVENUE_ROWS,
            every,
        ),
    ]
