"""Incrementally refresh the customer mart, matching a full rebuild while writing only changed rows.

Sums are additive but distinct counts are not, so the sales and sessions that have already been
processed are stored alongside the mart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import union_by_name, with_merge_action
from tillhouse.plans.marts import CUSTOMER_KEY, filter_with_session
from tillhouse.schemas import (
    AMOUNT,
    EVENT_SCHEMA,
    EVENT_KEY,
    LONG,
    REVENUE,
    STRING,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_SCHEMA = columns(user_id=LONG, country=STRING, device=STRING)

PROCESSED_SALES = Table(
    "customer_mart_sales", columns(EVENT_SCHEMA, price_in_usd=AMOUNT), by_day_of="date"
)
PROCESSED_SESSIONS = Table(
    "customer_mart_sessions", columns(CUSTOMER_SCHEMA, ga_session_id=LONG)
)
CUSTOMER_TOTALS = Table(
    "customer_mart_totals",
    columns(
        CUSTOMER_SCHEMA, total_sessions=LONG, total_revenue=REVENUE, purchases=LONG
    ),
    upsert_key=tuple(CUSTOMER_KEY),
)


def totals_to_mart(totals: DataFrame) -> DataFrame:
    """Convert stored totals to the customer mart schema, replacing the purchase count with the mean purchase value."""
    averaged = totals.withColumn("purchases", safe_divide("total_revenue", "purchases"))
    return averaged.withColumnRenamed("purchases", "avg_purchase_value")


def _accumulate_pending_totals(warehouse: Warehouse) -> None:
    delivery_id = warehouse.pending(PROCESSED_SALES, CUSTOMER_TOTALS)
    if not delivery_id:
        return
    new_sales = warehouse.read_batch(PROCESSED_SALES, delivery_id)
    sessions = new_sales.select(PROCESSED_SESSIONS.columns).distinct()
    new_sessions = warehouse.insert_absent(
        PROCESSED_SESSIONS, sessions, ["ga_session_id", *CUSTOMER_KEY], delivery_id
    )
    sale_metrics = {
        "total_sessions": F.lit(0),
        "total_revenue": F.col("price_in_usd"),
        "purchases": F.lit(1),
    }
    increments = union_by_name(
        [
            new_sales.withColumns(sale_metrics),
            new_sessions.withColumn("total_sessions", F.lit(1)),
        ]
    )
    warehouse.accumulate(CUSTOMER_TOTALS, increments, delivery_id)


def merge_sales(warehouse: Warehouse, sales: DataFrame, delivery_id: str) -> DataFrame:
    """Merge the unprocessed ``sales`` and return the full mart, with the ``action`` taken on each row.

    Deliveries must arrive in ``load_seq`` order, as the first of a sale's duplicates determines its country.
    An earlier delivery that was interrupted is completed first.
    """
    _accumulate_pending_totals(warehouse)
    warehouse.insert_absent(
        PROCESSED_SALES, filter_with_session(sales), EVENT_KEY, delivery_id
    )
    _accumulate_pending_totals(warehouse)
    previous_totals = warehouse.read_before(CUSTOMER_TOTALS, delivery_id)
    return totals_to_mart(
        with_merge_action(
            warehouse.read(CUSTOMER_TOTALS), previous_totals, CUSTOMER_KEY
        )
    )
