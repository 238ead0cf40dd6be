"""Full loads of the star schema and marts from staging tables or CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.functions.money import sum_money
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import cleaning, marts, staging, star
from tillhouse.quality import duplicates, keys, labels, missing
from tillhouse.schemas import (
    DIM_DATE,
    DIM_ITEM,
    DIM_USERS,
    FACT_SALES,
    QUARANTINE,
    REVENUE,
    SHOP_EVENTS,
    SHOP_ITEMS,
    SHOP_USERS,
    STAR_TABLES,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse

REVENUE_COLUMNS = {
    FACT_SALES.name: "price_in_usd",
    marts.CUSTOMER_MART: "total_revenue",
    marts.PRODUCT_MART: "total_revenue",
    marts.LTV_MART: "total_revenue",
}


def refresh_star(
    warehouse: Warehouse, events: DataFrame, items: DataFrame, users: DataFrame
) -> None:
    """Overwrite the quarantine, clean event, dimension and fact tables.

    The event log is cleaned once; downstream steps read only the columns they need from the stored result.
    """
    clean_events, dim_item = run_in_parallel(
        warehouse.spark,
        lambda: cleaning.write_clean_events(warehouse, events),
        lambda: star.write_item_dimension(warehouse, items),
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            DIM_USERS, star.build_user_dimension(users, clean_events)
        ),
        lambda: warehouse.replace(DIM_DATE, star.build_date_dimension(clean_events)),
        lambda: star.write_facts(
            warehouse, star.get_priced_purchases(clean_events, dim_item), users
        ),
    )


def check_star(warehouse: Warehouse) -> DataFrame:
    """Check the star schema's key and not-null constraints, then save and return the report."""
    tables = map(warehouse.read, (FACT_SALES, DIM_USERS, DIM_ITEM, DIM_DATE))
    return warehouse.save_report(keys.STAR_REPORT, keys.count_star_violations(*tables))


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the tables written by :func:`refresh_star`, keyed by name."""
    return {table.name: warehouse.read(table) for table in STAR_TABLES}


def write_quality_reports(
    warehouse: Warehouse, events: DataFrame, items: DataFrame, users: DataFrame
) -> None:
    """Write the missing-value, duplicate and foreign-key reports for the staging tables."""
    reports = {
        missing.SUMMARY: missing.staging_summary(events, items, users),
        "duplicate_event_rows": duplicates.find_duplicate_events(events),
        "duplicate_item_rows": duplicates.find_duplicate_rows(items),
        "duplicate_user_rows": duplicates.find_duplicate_rows(users),
        "orphan_events": keys.find_orphan_events(events, items, users),
    }
    warehouse.save_reports(reports)


def load_from_csv(
    warehouse: Warehouse,
    events_folder: str,
    items_folder: str,
    users_folder: str,
    csv: CsvFormat = CsvFormat(),
    harmonize_labels: bool = False,
) -> DataFrame:
    """Load the CSV files into staging tables, then run :func:`load_from_staging`."""
    run_in_parallel(
        warehouse.spark,
        lambda: staging.load_csv(warehouse, staging.EVENTS, events_folder, csv),
        lambda: staging.load_csv(warehouse, staging.ITEMS, items_folder, csv),
        lambda: staging.load_csv(warehouse, staging.USERS, users_folder, csv),
    )
    return load_from_staging(warehouse, harmonize_labels)


def load_from_staging(
    warehouse: Warehouse, harmonize_labels: bool = False
) -> DataFrame:
    """Rebuild the quality reports, star schema and marts from the staging tables.

    With ``harmonize_labels``, labels that differ only in case or accents are treated as equal, as they
    are in many databases. Returns the :func:`summarize_tables` summary of the output tables.
    """
    warehouse.require(*[source.table for source in staging.CSV_SOURCES])
    events = warehouse.read(staging.EVENTS.table).select(SHOP_EVENTS.columns)
    items = warehouse.read(staging.ITEMS.table).select(SHOP_ITEMS.columns)
    users = warehouse.read(staging.USERS.table).select(SHOP_USERS.columns)
    if harmonize_labels:
        events, items = labels.harmonize_shop(events, items)
    run_in_parallel(
        warehouse.spark,
        lambda: refresh_star(warehouse, events, items, users),
        lambda: write_quality_reports(warehouse, events, items, users),
    )
    mart_tables, _ = run_in_parallel(
        warehouse.spark,
        lambda: marts.write_marts(warehouse, *map(warehouse.read, marts.SOURCE_TABLES)),
        lambda: check_star(warehouse),
    )
    star_tables = read_star(warehouse)
    star_tables["quarantine_missing_country"] = star_tables.pop(QUARANTINE.name)
    return summarize_tables(star_tables | mart_tables)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and, if it holds sales, its total ``revenue``."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        revenue = (
            sum_money(REVENUE_COLUMNS[name])
            if name in REVENUE_COLUMNS
            else F.lit(None).cast(REVENUE)
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())
