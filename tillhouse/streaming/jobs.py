"""Entry points that bring each streaming table up to date with the feed in ``data_dir``.

Each job resumes from its checkpoint, processes the available data and stops. Tables and checkpoints are
stored under ``out_dir``, or in a scratch warehouse if it is not set.

Most jobs read the feed files in place, in any order. The two with watermarked state first partition
new files by day, unless ``in_order`` indicates that they already arrive in ``received_at`` order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.sizes import estimate_size_bytes
from tillhouse.plans import feed_facts, marts, star, updates
from tillhouse.plans.starting import (
    merge_deliveries,
    init_current_state_tables,
    init_star,
)
from tillhouse.schemas import DIM_DATE, DIM_USERS, EVENT_TABLES, FACT_SALES, NEW_EVENTS
from tillhouse.session import run_in_parallel
from tillhouse.sources.feed import read_feed
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse
from tillhouse.streaming import (
    carts,
    constraints,
    dedup,
    live_dimensions,
    settled,
    star_updates,
    totals,
    visits,
)
from tillhouse.streaming.batches import BatchFunction, start_foreach_batch
from tillhouse.streaming.deliveries import (
    StartQueries,
    by_day_received,
    process_feed_in_order,
    in_halves_by_load_order,
)
from tillhouse.streaming.state import state_sized_for


def _process_backlog(
    shop: ShopReader, warehouse: Warehouse, job: str, process_batch: BatchFunction
) -> None:
    start_foreach_batch(
        read_feed(shop.spark, shop.feed_pattern), warehouse, job, process_batch
    ).awaitTermination()


def _process_backlog_in_arrival_order(
    shop: ShopReader,
    warehouse: Warehouse,
    job: str,
    start: StartQueries,
    in_order: bool,
) -> None:
    feed_bytes = estimate_size_bytes(shop.feed) if shop.has(NEW_EVENTS) else 0

    def start_with_sized_state(
        feed: DataFrame, trigger_interval: str | None
    ) -> list[StreamingQuery]:
        with state_sized_for(feed.sparkSession, feed_bytes):
            return list(start(feed, trigger_interval))

    if in_order:
        per_file_stream = read_feed(shop.spark, shop.feed_pattern, batch_bytes=1)
        run_in_parallel(
            shop.spark,
            *[
                query.awaitTermination
                for query in start_with_sized_state(per_file_stream, None)
            ]
        )
    else:
        process_feed_in_order(
            shop.feed_pattern, warehouse, job, by_day_received, start_with_sized_state
        )


def stream_purchase_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every purchase in the feed directly to the fact table, without cleaning, and return those facts."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    _process_backlog(
        shop,
        warehouse,
        "purchases",
        partial(star_updates.append_purchases, items=shop.items, users=shop.users),
    )
    return warehouse.read(FACT_SALES).filter(F.isnotnull("loaded_on")).drop("fact_id")


def stream_to_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load historical data, stream the feed into the same fact table, and return the union of the three marts."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    init_star(warehouse, shop, DIM_DATE, *marts.SOURCE_TABLES)
    marts.register_current_marts(warehouse)
    _process_backlog(
        shop,
        warehouse,
        "marts",
        partial(star_updates.feed_marts, items=shop.items, users=shop.users),
    )
    return marts.union_marts({name: spark.table(name) for name in marts.MART_NAMES})


def stream_live_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update items and users while streaming, and enrich each purchase with their values as of its arrival."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    init_current_state_tables(warehouse, shop)
    _process_backlog(
        shop, warehouse, "live", live_dimensions.LiveDimensionProcessor(shop)
    )
    output_columns = [
        "load_seq",
        "status",
        "user_id",
        "item_id",
        "date_id",
        "price_in_usd",
        "brand",
        "category",
        "ltv",
    ]
    return live_dimensions.get_purchase_statuses(warehouse).select(output_columns)


def replay_refused_inserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reject inserts that violate foreign key or not-null constraints, then replay those fixed by dimension updates."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    feed_snapshot = shop.feed
    _process_backlog(
        shop,
        warehouse,
        "inserts",
        partial(constraints.enforce, items=shop.items, users=shop.users),
    )
    merge_deliveries(warehouse, shop)
    constraints.replay_rejected_inserts(
        warehouse,
        warehouse.read(updates.CURRENT_ITEMS),
        warehouse.read(updates.CURRENT_USERS),
    )
    constraints.check_completeness(warehouse, feed_snapshot)
    output_columns = [
        "load_seq",
        "user_id",
        "item_id",
        "type",
        "date",
        "reason",
        "final_reason",
        "price_in_usd",
    ]
    return constraints.get_rejected_inserts(warehouse).select(output_columns)


def stream_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add new event timestamps to the date dimension. ``added`` flags the rows that came from the feed."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    init_star(warehouse, shop, DIM_DATE)
    _process_backlog(shop, warehouse, "dates", feed_facts.add_dates)
    return (
        warehouse.read(DIM_DATE, with_batch=True)
        .withColumn("added", F.isnotnull(BATCH_COLUMN))
        .drop(BATCH_COLUMN)
    )


def stream_warehouse_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the star schema to match a full load of the event log and feed, restarting the stream halfway."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    process_batch = partial(
        star_updates.extend_star, items=shop.items, users=shop.users
    )

    def start(feed: DataFrame, trigger_interval: str | None) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                feed, warehouse, "star", process_batch, trigger_interval
            )
        ]

    init_star(warehouse, shop, *EVENT_TABLES)
    process_feed_in_order(
        shop.feed_pattern,
        warehouse,
        "star",
        in_halves_by_load_order,
        start,
        restart_between=True,
    )
    output_columns = [
        "load_seq",
        "user_id",
        "item_id",
        "ga_session_id",
        "country",
        "device",
        "date_id",
        "price_in_usd",
        "ltv",
    ]
    return warehouse.read(FACT_SALES).select(
        star.fact_origin().alias("origin"), *output_columns
    )


def stream_user_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the user dimension with the country and device from each user's latest event."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    star_updates.init_user_dimension(warehouse, shop.events, shop.users)
    # Row order within a batch does not matter, so process all pending files in one batch.
    backlog = read_feed(spark, shop.feed_pattern, batch_bytes=None)
    start_foreach_batch(
        backlog, warehouse, "profiles", star_updates.update_profiles
    ).awaitTermination()
    return warehouse.read(DIM_USERS).select(
        "user_id", "country", "device", "last_event_at"
    )


def stream_dedup_bounded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Deduplicate on-time events, keeping only a few days of keys in state. Excluded rows go to a separate table."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)

    def start(feed: DataFrame, trigger_interval: str | None) -> list[StreamingQuery]:
        return dedup.start(feed, warehouse, trigger_interval)

    _process_backlog_in_arrival_order(shop, warehouse, "dedup", start, in_order)
    return warehouse.read(dedup.UNIQUE_EVENTS)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain revenue by day and category. A late-arriving sale updates the total for its event date."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    _process_backlog(
        shop, warehouse, "revenue", partial(totals.add_revenue, items=shop.items)
    )
    return warehouse.read(totals.DAILY_REVENUE)


def stream_settled_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Emit each day's final on-time revenue by category once, when no more on-time sales can arrive for it."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)

    def start(feed: DataFrame, trigger_interval: str | None) -> list[StreamingQuery]:
        return settled.start(feed, warehouse, shop.items, trigger_interval)

    _process_backlog_in_arrival_order(shop, warehouse, "settled", start, in_order)
    return warehouse.read(settled.FINALIZED_REVENUE)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of redelivered, incomplete, orphaned and late rows for alerting."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    _process_backlog(
        shop,
        warehouse,
        "health",
        partial(totals.count_defects, items=shop.items, users=shop.users),
    )
    return warehouse.read(totals.FEED_HEALTH)


def stream_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize events into visits that end after more than 30 minutes of inactivity, ignoring session IDs."""
    warehouse = Warehouse.open(spark, out_dir)
    _process_backlog(
        ShopReader(spark, data_dir), warehouse, "visits", visits.extend_visits
    )
    return visits.read_visits(warehouse)


def stream_cart_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track whether and when each add-to-cart event converted to a purchase within one hour."""
    warehouse = Warehouse.open(spark, out_dir)
    _process_backlog(ShopReader(spark, data_dir), warehouse, "carts", carts.match_carts)
    return warehouse.read(carts.CART_OUTCOMES)
