"""Restate stored facts after item and user changes so that they match a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.plans import star
from tillhouse.schemas import (
    DIM_ITEM,
    DIM_USERS,
    FACT_SALES,
    LONG,
    REVENUE,
    STRING,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

ITEM_ATTRIBUTES = ["price_in_usd", "brand", "category"]
DENORMALIZED_COLUMNS = [*ITEM_ATTRIBUTES, "ltv"]

# Change log of the facts affected by each delivery, with their new values (null for deletes).
RESTATEMENTS = Table(
    "fact_restatements",
    columns(FACT_SALES.schema, action=STRING, revenue_change=REVENUE),
)
APPLIED_RESTATEMENTS = Table(
    "fact_restatements_applied", columns(action=STRING, count=LONG)
)


def _find_stale_facts(
    facts: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Return updates and deletes for facts whose denormalized values no longer match the dimensions."""
    df = facts.withColumn("before", F.struct(*DENORMALIZED_COLUMNS)).drop(
        *DENORMALIZED_COLUMNS
    )
    df = lookup_join(
        df,
        items.select("item_id", *ITEM_ATTRIBUTES),
        ["item_id"],
        "left",
        spread_by=["fact_id"],
    )
    df = lookup_join(
        df, users.select("user_id", "ltv"), ["user_id"], "left", spread_by=["fact_id"]
    )
    has_price = F.isnotnull("price_in_usd")
    change_columns = {
        "action": F.when(has_price, "updated").otherwise("deleted"),
        "revenue_change": coalesce_zero(F.col("price_in_usd"))
        - F.col("before.price_in_usd"),
        **{name: F.when(has_price, F.col(name)) for name in DENORMALIZED_COLUMNS},
    }
    return df.filter(F.col("before") != F.struct(*DENORMALIZED_COLUMNS)).withColumns(
        change_columns
    )


def _compute_restatements(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    items = warehouse.read(DIM_ITEM)
    users = warehouse.read(DIM_USERS)
    sales = star.extract_sales(events, items).withColumn("date_id", F.col("date"))
    inserts = star.build_facts(
        warehouse.absent(FACT_SALES, sales, star.SALE_KEY), users
    )
    inserts = inserts.withColumns(
        {"action": F.lit("inserted"), "revenue_change": F.col("price_in_usd")}
    )
    return union_by_name(
        [_find_stale_facts(warehouse.read(FACT_SALES), items, users), inserts]
    ).select(RESTATEMENTS.columns)


def _apply_pending(warehouse: Warehouse) -> None:
    if batch := warehouse.pending(RESTATEMENTS, APPLIED_RESTATEMENTS):
        changes = warehouse.read_batch(RESTATEMENTS, batch)
        unchanged = warehouse.read(FACT_SALES).join(changes, "fact_id", "left_anti")
        warehouse.replace(
            FACT_SALES,
            union_by_name([unchanged, changes.filter(F.col("action") != "deleted")]),
        )
        warehouse.append(APPLIED_RESTATEMENTS, changes.groupBy("action").count(), batch)


def restate(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Update or delete facts to match the stored dimensions, and insert newly priced sales from ``events``.

    Returns every fact with its ``action`` and ``revenue_change`` from the latest non-empty restatement.
    Changes are logged before the fact table is modified, so a crash in between loses neither the changes
    nor the report. Sales by changed users span nearly all days, so the whole table is rewritten.
    """
    _apply_pending(warehouse)
    restatements = materialize(_compute_restatements(warehouse, events))
    if not restatements.isEmpty():
        warehouse.append(RESTATEMENTS, restatements)
        _apply_pending(warehouse)

    changes = warehouse.read_batch(RESTATEMENTS, warehouse.last_batch(RESTATEMENTS))
    defaults = {"action": F.lit("unchanged"), "revenue_change": F.lit(0).cast(REVENUE)}
    return changes.unionByName(
        warehouse.read(FACT_SALES)
        .join(changes, "fact_id", "left_anti")
        .withColumns(defaults)
    )
