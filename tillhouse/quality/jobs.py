"""Entry points for the data quality reports.

Each job reads a shop's tables from ``data_dir``. Jobs that save a report write it under ``out_dir``,
or to a temporary warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import marts, star
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.quality import audit, duplicates, keys, labels, missing
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse


def quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nine quality checks on the staging tables and save their pass/fail results."""
    shop = ShopReader(spark, data_dir)
    report = audit.run_checks(shop.events, shop.items, shop.users)
    return Warehouse.open(spark, out_dir).save_report("quality_audit", report)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per event day across stages, from the raw log to the fact table."""
    shop = ShopReader(spark, data_dir)
    return audit.count_rows_by_stage(shop.events, shop.items)


def inactive_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users that an inner join with the cleaned events would drop."""
    shop = ShopReader(spark, data_dir)
    return audit.compute_inactive_share(shop.events, shop.users)


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's arrival delays per day, to help choose a streaming watermark."""
    return audit.compute_arrival_delays(ShopReader(spark, data_dir).feed)


def missing_value_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save missing value counts per staging column; the view ``columns_with_missing_values`` lists affected columns."""
    shop = ShopReader(spark, data_dir)
    summary = missing.staging_summary(shop.events, shop.items, shop.users)
    saved_summary = Warehouse.open(spark, out_dir).save_report(missing.SUMMARY, summary)
    missing.filter_affected_columns(saved_summary).createOrReplaceTempView(
        "columns_with_missing_values"
    )
    return saved_summary


def missing_value_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the feed's daily missing value counts, to show when a source began to degrade."""
    return missing.record_daily_counts(
        Warehouse.open(spark, out_dir), ShopReader(spark, data_dir).feed
    )


def recover_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the user's last known country for each quarantined event."""
    return missing.propose_missing_countries(ShopReader(spark, data_dir).events)


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that the log holds more than once, with their number of copies."""
    return duplicates.find_duplicate_events(ShopReader(spark, data_dir).events)


def duplicate_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item rows that the catalogue and its deliveries together hold more than once."""
    shop = ShopReader(spark, data_dir)
    return duplicates.find_duplicate_rows(shop.items, shop.item_updates)


def duplicate_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user rows that the user table and its deliveries together hold more than once."""
    shop = ShopReader(spark, data_dir)
    return duplicates.find_duplicate_rows(shop.users, shop.user_updates)


def dedup_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events with conflicting countries that deduplication has to resolve."""
    return duplicates.find_country_conflicts(ShopReader(spark, data_dir).events)


def retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events retried within five seconds, which deduplication keeps because their timestamps differ."""
    return duplicates.find_retry_bursts(ShopReader(spark, data_dir).events)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and user ids that would violate the primary key if the updates were appended."""
    shop = ShopReader(spark, data_dir)
    item_conflicts = keys.find_append_conflicts(
        "items", shop.items, shop.item_updates, "item_id"
    )
    return item_conflicts.unionByName(
        keys.find_append_conflicts("users", shop.users, shop.user_updates, "user_id")
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that reference a nonexistent item or user."""
    shop = ShopReader(spark, data_dir)
    return keys.find_orphan_events(shop.events, shop.items, shop.users)


def star_integrity_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and save the feed's purchases that violate the fact table's constraints."""
    shop = ShopReader(spark, data_dir)
    dim_date = star.build_date_dimension(filter_with_country(shop.events))
    return keys.validate_purchases(
        Warehouse.open(spark, out_dir), shop.feed, shop.users, shop.items, dim_date
    )


def text_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and purchase strings that exceed the star schema's column widths."""
    shop = ShopReader(spark, data_dir)
    return keys.find_width_violations(shop.events, shop.items)


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels that differ only in case or accents, with their preferred spelling."""
    shop = ShopReader(spark, data_dir)
    events_and_items = shop.events.unionByName(shop.items, allowMissingColumns=True)
    return labels.find_spelling_variants(
        events_and_items, labels.EVENT_LABEL_COLUMNS + labels.ITEM_LABEL_COLUMNS
    )


def harmonized_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart as a database with a case- and accent-insensitive collation would."""
    shop = ShopReader(spark, data_dir)
    events, items = labels.harmonize_shop(shop.events, shop.items)
    return marts.build_product_mart(star.extract_sales(events, items), items)
