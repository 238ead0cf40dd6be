"""Entry points for the batch loads.

Each job reads a shop's tables from ``data_dir``. Jobs that write tables do so under ``out_dir``, or
in a scratch warehouse if it is omitted, and return their result as read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    cleaning,
    compaction,
    daily_load,
    day_folders,
    event_ids,
    mart_refresh,
    marts,
    refresh,
    restatement,
    star,
    updates,
    user_history,
)
from tillhouse.plans.starting import merge_deliveries, init_star
from tillhouse.schemas import (
    DIM_DATE,
    DIM_ITEM,
    DIM_USERS,
    EVENT_TABLES,
    FACT_SALES,
    ITEM_UPDATES,
    NEW_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
    USER_UPDATES,
    Table,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse


def _load_mart_sources(
    warehouse: Warehouse, data_dir: str, *dimensions: Table
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored facts and the current items and users. The log is read only if the warehouse has no facts yet."""
    shop = ShopReader(warehouse.spark, data_dir)
    init_star(warehouse, shop, FACT_SALES, *dimensions)
    return warehouse.read(FACT_SALES), *updates.get_current_dimensions(
        warehouse, shop.items, shop.users
    )


def quarantine_missing_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move the events without a country to a quarantine table, unchanged, for later inspection."""
    return cleaning.write_quarantine(
        Warehouse.open(spark, out_dir), ShopReader(spark, data_dir).events
    )


def clean_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated log, excluding rows without a country, and verify that no duplicates remain."""
    clean_df = cleaning.write_clean_events(
        Warehouse.open(spark, out_dir), ShopReader(spark, data_dir).events
    )
    cleaning.assert_no_duplicates(clean_df)
    return clean_df


def assign_event_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign consecutive ids from 1 to the log's events in load order, then continue the sequence for the feed."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    event_ids.number_events(warehouse, shop.events, star.ORIGIN_HISTORY)
    event_ids.number_events(warehouse, shop.feed.distinct(), star.ORIGIN_FEED)
    return warehouse.read(event_ids.NUMBERED_EVENTS).select(
        "origin", "load_seq", "event_id"
    )


def dim_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the user dimension, with the country and device of each user's latest clean event."""
    dimension = star.build_shop_user_dimension(ShopReader(spark, data_dir))
    return (
        Warehouse.open(spark, out_dir)
        .replace(DIM_USERS, dimension)
        .drop("last_event_at")
    )


def user_context_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's country and device history with validity intervals (SCD Type 2)."""
    shop = ShopReader(spark, data_dir)
    versions = user_history.build_user_history(
        cleaning.clean_event_log(shop.events), shop.users
    )
    return Warehouse.open(spark, out_dir).replace(user_history.USER_HISTORY, versions)


def dim_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the catalogue's primary key and write the item dimension without the variant column."""
    return star.write_item_dimension(
        Warehouse.open(spark, out_dir), ShopReader(spark, data_dir).items
    )


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: each distinct event timestamp with its year, month, day and weekday."""
    dimension = star.build_date_dimension(
        cleaning.filter_with_country(ShopReader(spark, data_dir).events)
    )
    return Warehouse.open(spark, out_dir).replace(DIM_DATE, dimension)


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one fact for each clean purchase, with its item, user and calendar fields."""
    shop = ShopReader(spark, data_dir)
    return star.write_facts(
        Warehouse.open(spark, out_dir), star.extract_shop_sales(shop), shop.users
    ).drop("loaded_on")


def fact_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean purchases excluded from the fact table, each with its rejection reason."""
    shop = ShopReader(spark, data_dir)
    rejected = star.get_rejected_purchases(
        cleaning.clean_event_log(shop.events), shop.items
    )
    report = rejected.select(
        "load_seq", "reason", "user_id", "item_id", "date", "price_in_usd"
    )
    return Warehouse.open(spark, out_dir).save_report("fact_rejects", report)


def customer_purchase_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the customer mart as a view over the facts: purchases by user, country and device, highest revenue first."""
    facts, _, _ = _load_mart_sources(Warehouse.open(spark, out_dir), data_dir)
    return marts.register_mart_view(
        marts.CUSTOMER_MART, marts.build_customer_mart(facts)
    )


def sales_by_item_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the product mart as a view over the facts: units, revenue and mean price, most sold first."""
    facts, items, _ = _load_mart_sources(
        Warehouse.open(spark, out_dir), data_dir, DIM_ITEM
    )
    return marts.register_mart_view(
        marts.PRODUCT_MART, marts.build_product_mart(facts, items)
    )


def user_ltv_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the lifetime-value mart as a view over the facts: reported LTV alongside observed purchases."""
    facts, _, users = _load_mart_sources(Warehouse.open(spark, out_dir), data_dir)
    return marts.register_mart_view(marts.LTV_MART, marts.build_ltv_mart(facts, users))


def publish_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three marts as tables and reconcile each mart's revenue against the fact table."""
    warehouse = Warehouse.open(spark, out_dir)
    facts, items, users = _load_mart_sources(warehouse, data_dir, DIM_ITEM)
    return marts.reconcile_revenue(
        warehouse, marts.write_marts(warehouse, facts, items, users), facts
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the whole star schema, report key violations and list the stored tables with their sizes."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    for table in STAGING_TABLES:
        shop.check_schema(table)
    refresh.refresh_star(warehouse, shop.events, shop.items, shop.users)
    refresh.check_star(warehouse)
    return refresh.summarize_tables(refresh.read_star(warehouse))


def star_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each key and not-null constraint of the stored star schema, building it if needed."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    if not warehouse.has(*STAR_TABLES):
        refresh.refresh_star(warehouse, shop.events, shop.items, shop.users)
    return refresh.check_star(warehouse)


def incremental_daily_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the feed into the stored clean log and fact table, and return the per-day ledger."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    init_star(warehouse, shop, *EVENT_TABLES)
    return daily_load.load_new_days(warehouse, shop.feed, shop.items, shop.users)


def reload_late_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sales partitioned by day, add the feed's sales, and report which partitions were rewritten."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    day_folders.init_partitions(warehouse, star.extract_shop_sales(shop))
    delivery_id = shop.delivery(NEW_EVENTS)
    day_folders.reload_partitions(
        warehouse, star.extract_sales(shop.feed, shop.items), delivery_id
    )
    return day_folders.build_partition_report(warehouse, delivery_id)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the customer mart from the log if needed, then merge the feed's sales into it."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    if not warehouse.has(mart_refresh.CUSTOMER_TOTALS):
        mart_refresh.merge_sales(
            warehouse, star.extract_shop_sales(shop), star.ORIGIN_HISTORY
        )
    return mart_refresh.merge_sales(
        warehouse, star.extract_sales(shop.feed, shop.items), shop.delivery(NEW_EVENTS)
    )


def merge_item_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the item table from the catalogue and upsert the delivered item updates into it."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    updates.init_state_table(warehouse, updates.CURRENT_ITEMS, shop.items)
    return updates.merge_updates(
        warehouse, updates.CURRENT_ITEMS, shop.item_updates, shop.delivery(ITEM_UPDATES)
    )


def merge_user_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the user table and upsert the delivered users and lifetime values into it."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    updates.init_state_table(warehouse, updates.CURRENT_USERS, shop.users)
    delivery_id = shop.delivery(USER_UPDATES)
    return updates.merge_updates(
        warehouse, updates.CURRENT_USERS, shop.user_updates, delivery_id, shop.events
    )


def restate_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate the delivered item and user changes to the dimensions and facts, and report the action taken on each fact."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    init_star(warehouse, shop, DIM_ITEM, DIM_USERS, FACT_SALES)
    merge_deliveries(warehouse, shop)
    restated = restatement.restate(warehouse, shop.events)
    return restated.select(
        "load_seq",
        "action",
        "user_id",
        "item_id",
        *restatement.DENORMALIZED_COLUMNS,
        "revenue_change",
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed day by day into the event log and the facts, compact both, and return per-day statistics."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    run_in_parallel(
        spark,
        lambda: init_star(warehouse, shop, FACT_SALES),
        lambda: compaction.init_event_log(warehouse, shop.events),
    )
    compaction.load_feed_by_day(
        warehouse,
        shop.feed,
        *updates.get_current_dimensions(warehouse, shop.items, shop.users),
    )
    return compaction.compact(warehouse)


def sales_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the feed's purchases as of their event time, so that later price changes do not restate revenue."""
    shop = ShopReader(spark, data_dir)
    return updates.purchases_at_historic_price(shop.feed, shop.items, shop.item_updates)
