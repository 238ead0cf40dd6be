"""Enforce foreign key and not-null constraints on the feed. Rejected inserts are quarantined until an update fixes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.checks import flag_orphan_keys
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.plans import star
from tillhouse.schemas import FACT_SALES, NEW_EVENTS, PURCHASE, STRING, Table, columns
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

# ``reason`` is the original rejection reason; ``final_reason`` is the result of the latest validation.
ACCEPTED_INSERTS = Table(
    "accepted_inserts",
    columns(NEW_EVENTS.schema, reason=STRING),
    by_day_of="received_at",
)
REJECTED_INSERTS = Table(
    "refused_inserts",
    columns(ACCEPTED_INSERTS.schema, final_reason=STRING),
    by_day_of="received_at",
)


def _validate_inserts(
    inserts: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Set ``final_reason`` to the first constraint that each insert violates, if any."""
    item_lookup = items.select("item_id", F.isnull("price_in_usd").alias("unpriced"))
    flagged = flag_orphan_keys(
        inserts, users, "user_id", "unknown_user", row_id="load_seq"
    )
    flagged = lookup_join(
        flagged, item_lookup, ["item_id"], "left", spread_by=["load_seq"]
    )
    is_item_purchase = (F.col("type") == PURCHASE) & F.isnotnull("item_id")
    reason = (
        F.when(F.isnotnull("item_id") & F.isnull("unpriced"), "unknown_item")
        .when(F.col("unknown_user"), "unknown_user")
        .when(is_item_purchase & F.isnull("user_id"), "no_user_id")
        .when(is_item_purchase & F.col("unpriced"), "no_price")
    )
    return materialize(
        flagged.withColumn("final_reason", reason).drop("unknown_user", "unpriced")
    )


def _write_accepted_inserts(
    warehouse: Warehouse,
    inserts: DataFrame,
    batch: str | None,
    items: DataFrame,
    users: DataFrame,
) -> None:
    facts = star.build_facts(
        star.get_priced_purchases(inserts, items), users, star.ORIGIN_FEED
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_absent(ACCEPTED_INSERTS, inserts, ["load_seq"], batch),
        lambda: warehouse.insert_absent(FACT_SALES, facts, ["fact_id"], batch),
    )


def enforce(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    *,
    items: DataFrame,
    users: DataFrame,
) -> None:
    """Write each insert once to the accepted or rejected table. Accepted sales also go to the fact table."""
    validated = _validate_inserts(rows.distinct(), items, users).withColumn(
        "reason", F.col("final_reason")
    )
    run_in_parallel(
        warehouse.spark,
        lambda: _write_accepted_inserts(
            warehouse, validated.filter(F.isnull("reason")), batch, items, users
        ),
        lambda: warehouse.insert_absent(
            REJECTED_INSERTS,
            validated.filter(F.isnotnull("reason")),
            ["load_seq"],
            batch,
        ),
    )


def replay_rejected_inserts(
    warehouse: Warehouse, items: DataFrame, users: DataFrame
) -> None:
    """Revalidate rejected inserts. Those that now pass are written before being removed from the rejected table."""
    validated = _validate_inserts(
        warehouse.read(REJECTED_INSERTS).withColumnRenamed(
            "final_reason", "last_reason"
        ),
        items,
        users,
    )
    if not validated.filter("NOT final_reason <=> last_reason").isEmpty():
        _write_accepted_inserts(
            warehouse, validated.filter(F.isnull("final_reason")), None, items, users
        )
        warehouse.replace(
            REJECTED_INSERTS, validated.filter(F.isnotnull("final_reason"))
        )


def check_completeness(warehouse: Warehouse, feed: DataFrame) -> None:
    """Raise ``DataError`` unless every insert in ``feed`` appears exactly once across the accepted and rejected tables."""
    stored_inserts = union_by_name(
        map(warehouse.read, (ACCEPTED_INSERTS, REJECTED_INSERTS))
    ).select("load_seq", F.lit(True).alias("kept"))
    counts = (
        union_by_name([stored_inserts, feed.select("load_seq")])
        .groupBy("load_seq")
        .agg(F.count("kept").alias("places"))
    )
    if mismatch_count := counts.filter(F.col("places") != 1).count():
        raise DataError(
            f"{mismatch_count} inserts are not stored or refused exactly once"
        )


def get_rejected_inserts(warehouse: Warehouse) -> DataFrame:
    """Return all initially rejected inserts, with ``price_in_usd`` for those since loaded into the fact table."""
    prices = (
        warehouse.read(FACT_SALES)
        .filter(star.fact_origin() == star.ORIGIN_FEED)
        .select("load_seq", "price_in_usd")
    )
    replayed = (
        warehouse.read(ACCEPTED_INSERTS)
        .filter(F.isnotnull("reason"))
        .join(prices, "load_seq", "left")
    )
    return union_by_name([warehouse.read(REJECTED_INSERTS), replayed])
