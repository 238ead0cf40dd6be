"""Micro-batch handlers that keep running totals exact despite late or duplicate rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import day_of, hour_start
from tillhouse.operators.checks import flag_orphan_keys
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.plans import star, updates
from tillhouse.schemas import (
    AMOUNT,
    DATE,
    EVENT_SCHEMA,
    EVENT_KEY,
    LONG,
    NEW_EVENTS,
    REVENUE,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

COUNTED_SALES = Table(
    "daily_revenue_sales",
    columns(EVENT_SCHEMA, category=STRING, price_in_usd=AMOUNT),
    by_day_of="date",
)
DAILY_REVENUE = Table(
    "daily_revenue",
    columns(sale_day=DATE, category=STRING, purchases=LONG, revenue=REVENUE),
    upsert_key=("sale_day", "category"),
)

COUNTED_INSERTS = Table(
    "feed_health_inserts", NEW_EVENTS.schema, by_day_of="received_at"
)
FEED_HEALTH = Table(
    "feed_health",
    columns(
        hour_start=TIMESTAMP_NTZ,
        delivered=LONG,
        inserts=LONG,
        missing_country=LONG,
        unknown_item=LONG,
        unknown_user=LONG,
        undated=LONG,
        late=LONG,
    ),
    upsert_key=("hour_start",),
)


def add_revenue(
    warehouse: Warehouse, rows: DataFrame, batch: str, *, items: DataFrame
) -> None:
    """Add previously uncounted sales to the running totals by sale day and category."""
    sales = star.extract_sales(
        rows.filter(all_not_null("date")), updates.get_current_items(warehouse, items)
    )
    new_sales = warehouse.insert_absent(COUNTED_SALES, sales, EVENT_KEY, batch)
    increment_columns = {
        "sale_day": day_of("date"),
        "purchases": F.lit(1),
        "revenue": F.col("price_in_usd"),
    }
    warehouse.accumulate(DAILY_REVENUE, new_sales.withColumns(increment_columns), batch)


def count_defects(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    *,
    items: DataFrame,
    users: DataFrame
) -> None:
    """Add the batch to the hourly health counts. A redelivered row counts only as ``delivered``."""
    items, users = updates.get_current_dimensions(warehouse, items, users)
    inserts = warehouse.insert_absent(
        COUNTED_INSERTS, rows.distinct(), ["load_seq"], batch
    )
    inserts = flag_orphan_keys(
        inserts, items, "item_id", "unknown_item", row_id="load_seq"
    )
    inserts = flag_orphan_keys(
        inserts, users, "user_id", "unknown_user", row_id="load_seq"
    )
    flags = {
        "inserts": F.lit(True),
        "missing_country": is_blank("country"),
        "undated": F.isnull("date"),
        "late": F.col("received_at") - F.col("date") > F.lit(LATE_ARRIVAL_THRESHOLD),
    }
    flagged = union_by_name(
        [inserts.withColumns(flags), rows.withColumn("delivered", F.lit(True))]
    )
    counts = [
        coalesce_zero(F.col(name).cast("long")).alias(name)
        for name in FEED_HEALTH.columns[1:]
    ]
    warehouse.accumulate(
        FEED_HEALTH,
        flagged.select(hour_start("received_at").alias("hour_start"), *counts),
        batch,
    )
