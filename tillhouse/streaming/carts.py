"""Match streaming add-to-cart events to subsequent purchases.

For a hot user-item key, a stream-stream join would pair every add-to-cart with every purchase in its
one-hour window, and would emit unmatched events only after the watermark. Instead, an as-of join matches
each event to its next purchase, and the stored outcome is updated if an earlier purchase arrives late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import within_interval
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import all_not_null, semi_join_null_safe, union_by_name
from tillhouse.plans.cleaning import filter_by_type
from tillhouse.schemas import (
    ADD_TO_CART,
    BOOLEAN,
    LONG,
    PURCHASE,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from tillhouse.sources.day_partitions import build_day_filter
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedup import on_time

CONVERSION_WINDOW = timedelta(hours=1)
USER_ITEM_KEY = ["user_id", "item_id"]

CART_ACTIONS = Table(
    "cart_actions",
    columns(date=TIMESTAMP_NTZ, user_id=LONG, item_id=LONG, type=STRING),
    by_day_of="date",
)
CART_OUTCOMES = Table(
    "cart_outcomes",
    columns(
        user_id=LONG,
        item_id=LONG,
        carted_at=TIMESTAMP_NTZ,
        purchased_at=TIMESTAMP_NTZ,
        converted=BOOLEAN,
    ),
    upsert_key=("user_id", "item_id", "carted_at"),
    by_day_of="carted_at",
)


def match_carts(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    """Upsert outcomes for new add-to-cart events, and for existing ones that now match a first or earlier purchase."""
    valid_events = (
        filter_by_type(rows, ADD_TO_CART, PURCHASE)
        .filter(all_not_null(*USER_ITEM_KEY) & on_time())
        .select(CART_ACTIONS.columns)
        .distinct()
    )
    new_events = warehouse.insert_absent(
        CART_ACTIONS, valid_events, CART_ACTIONS.columns, batch
    )
    day_filter = build_day_filter(new_events, "date", margin=CONVERSION_WINDOW.days + 1)

    existing_outcomes = warehouse.read(CART_OUTCOMES, day_filter).withColumnRenamed(
        "carted_at", "date"
    )
    affected_outcomes = semi_join_null_safe(
        existing_outcomes,
        filter_by_type(new_events, PURCHASE).select(USER_ITEM_KEY).distinct(),
        USER_ITEM_KEY,
    )
    carts = union_by_name(
        [affected_outcomes, filter_by_type(new_events, ADD_TO_CART).drop("type")]
    )
    matched = asof_join(
        carts,
        filter_by_type(warehouse.read(CART_ACTIONS, day_filter), PURCHASE),
        USER_ITEM_KEY,
        "date",
        [],
        forward=True,
    )

    first_purchase_at = F.least(
        "purchased_at",
        F.when(
            within_interval("date", "match.date", CONVERSION_WINDOW),
            F.col("match.date"),
        ),
    )
    changed = matched.filter(
        F.isnull("converted") | ~first_purchase_at.eqNullSafe(F.col("purchased_at"))
    )
    outcome_columns = {
        "carted_at": F.col("date"),
        "purchased_at": first_purchase_at,
        "converted": first_purchase_at.isNotNull(),
    }
    warehouse.append(CART_OUTCOMES, changed.withColumns(outcome_columns), batch)
