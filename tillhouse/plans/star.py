"""Build the star schema: a sales fact table with user, item and date dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.times import calendar_fields, day_of
from tillhouse.operators.checks import find_key_violations
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import all_not_null, lookup_join
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.plans.cleaning import (
    clean_event_log,
    latest_event_candidates,
    filter_by_type,
)
from tillhouse.schemas import (
    DATE,
    DIM_ITEM,
    FACT_SALES,
    PRODUCT_KEY,
    PURCHASE,
    USER_SCHEMA,
)
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

# Natural key of a sale.
SALE_KEY = ["date_id", "user_id", "ga_session_id", "item_id", "device"]

# Row origin: the initial event log or the incremental feed.
ORIGIN_HISTORY = "history"
ORIGIN_FEED = "feed"


def build_user_profiles(clean_events: DataFrame) -> DataFrame:
    """Return each user's ``country``, ``device`` and ``last_event_at`` from their latest event.

    Null timestamps sort first; ties are broken by the highest ``load_seq``.
    """
    latest = keep_last(
        clean_events.filter(all_not_null("user_id")), ["user_id"], "date", "load_seq"
    )
    return latest.select(
        "user_id", "country", "device", F.col("date").alias("last_event_at")
    )


def build_user_dimension(users: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Left join users to their profiles. Most users have no events and get null profile columns."""
    return users.select(USER_SCHEMA.names).join(
        build_user_profiles(clean_events), "user_id", "left"
    )


def build_shop_user_dimension(shop: ShopReader) -> DataFrame:
    """Run :func:`build_user_dimension` for a shop without cleaning its entire event log."""
    return build_user_dimension(shop.users, latest_event_candidates(shop.events))


def validate_items(items: DataFrame) -> DataFrame:
    """Return ``items``, or raise if ``item_id`` is not a primary key. Duplicate ids would fan out the sales join."""
    violation = find_key_violations(items.select("item_id"), "item_id").first()
    if violation:
        raise DataError(
            f"item_id is not a primary key: {violation.key_value} is {violation.problem}"
        )
    return items


def write_item_dimension(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Validate the items and overwrite the item dimension, which omits variants."""
    return warehouse.replace(DIM_ITEM, validate_items(items))


def build_date_dimension(events: DataFrame) -> DataFrame:
    """Return one row per distinct event timestamp, with its calendar fields."""
    timestamps = (
        events.filter(all_not_null("date"))
        .select(F.col("date").alias("date_id"))
        .distinct()
    )
    return timestamps.withColumns(calendar_fields("date_id"))


def get_priced_purchases(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return purchases that have a user id and a priced item, enriched with the item's product and price."""
    purchases = filter_by_type(events, PURCHASE).filter(
        all_not_null("user_id", "item_id")
    )
    priced_items = items.filter(all_not_null("price_in_usd")).select(
        "item_id", *PRODUCT_KEY, "price_in_usd"
    )
    return lookup_join(purchases, priced_items, ["item_id"], spread_by=["load_seq"])


def extract_sales(events: DataFrame, items: DataFrame) -> DataFrame:
    """Extract sales from a raw event log. Only purchase events are read and shuffled."""
    return get_priced_purchases(clean_event_log(events), items)


def extract_shop_sales(shop: ShopReader) -> DataFrame:
    """Run :func:`extract_sales` on a shop's event log."""
    return extract_sales(shop.events, shop.items)


def read_stored_sales(warehouse: Warehouse) -> DataFrame:
    """Read stored facts in the format of :func:`extract_sales`, so reports need not read and clean the log again."""
    warehouse.require(FACT_SALES, DIM_ITEM)
    facts = warehouse.read(FACT_SALES).withColumnRenamed("date_id", "date").drop("ltv")
    return lookup_join(
        facts,
        warehouse.read(DIM_ITEM).select("item_id", "name"),
        ["item_id"],
        spread_by=["fact_id"],
    )


def to_fact_rows(enriched_purchases: DataFrame, origin: str) -> DataFrame:
    """Add the surrogate key and calendar fields to purchases enriched with item and user attributes.

    ``date_id`` is the event timestamp, so no join with the date dimension is needed. The log and
    the feed number their rows independently, so ``fact_id`` is ``load_seq`` for log rows and
    ``-load_seq - 1`` for feed rows. This needs no counter and is deterministic across replays.
    """
    if origin == ORIGIN_FEED:
        lineage = {
            "fact_id": F.bitwise_not("load_seq"),
            "loaded_on": day_of("received_at"),
        }
    else:
        lineage = {"fact_id": F.col("load_seq"), "loaded_on": F.lit(None).cast(DATE)}
    return enriched_purchases.withColumns(
        {**lineage, "date_id": F.col("date"), **calendar_fields("date")}
    )


def build_facts(
    purchases: DataFrame, users: DataFrame, origin: str = ORIGIN_HISTORY
) -> DataFrame:
    """Build fact rows from priced purchases. Sales by unknown users are kept with a null ``ltv``."""
    user_ltv = users.select("user_id", "ltv")
    if not fits_broadcast(user_ltv):
        # A salted join reads its input twice, so materialize it to avoid a second scan of the log.
        purchases = materialize(purchases)
    return to_fact_rows(
        lookup_join(purchases, user_ltv, ["user_id"], "left", spread_by=["load_seq"]),
        origin,
    )


def fact_origin() -> Column:
    """Return a column indicating whether a stored fact came from the event log or the feed."""
    return F.when(F.col("fact_id") == F.col("load_seq"), ORIGIN_HISTORY).otherwise(
        ORIGIN_FEED
    )


def write_facts(
    warehouse: Warehouse, purchases: DataFrame, users: DataFrame
) -> DataFrame:
    """Overwrite the fact table with facts built from the given priced purchases."""
    return warehouse.replace(FACT_SALES, build_facts(purchases, users))


def rejection_reason() -> Column:
    """Return a purchase's first rejection reason, or null if valid. Requires the ``listed`` flag from the item join."""
    return (
        F.when(F.isnull("item_id"), "no_item_id")
        .when(F.isnull("listed"), "unknown_item")
        .when(F.isnull("user_id"), "no_user_id")
        .when(F.isnull("price_in_usd"), "no_price")
    )


def get_rejected_purchases(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return purchases that cannot be loaded as facts, with their rejection ``reason`` and item price."""
    item_lookup = items.select("item_id", "price_in_usd", F.lit(True).alias("listed"))
    purchases = lookup_join(
        filter_by_type(events, PURCHASE),
        item_lookup,
        ["item_id"],
        "left",
        spread_by=["load_seq"],
    )
    return (
        purchases.withColumn("reason", rejection_reason())
        .filter(all_not_null("reason"))
        .drop("listed")
    )
