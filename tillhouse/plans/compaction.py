"""Load the feed day by day into an event log and the fact table, then compact the loads for any Parquet reader."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import star
from tillhouse.schemas import (
    DATE,
    FACT_SALES,
    REVENUE,
    SHOP_EVENTS,
    STRING,
    Table,
    columns,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.day_partitions import list_day_partitions, day_partitioned_writer
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import create_scratch_folder, scratch_scope

# Every event as it was inserted. ``origin`` is needed because the log and the feed number their rows independently.
EVENT_LOG = Table(
    "event_log",
    columns(SHOP_EVENTS.schema, origin=STRING, loaded_on=DATE),
    by_day_of="date",
)
REPORTED_TABLES = {"events": EVENT_LOG, "fact_sales": FACT_SALES}


def init_event_log(warehouse: Warehouse, events: DataFrame) -> None:
    warehouse.start(
        EVENT_LOG,
        lambda: events.withColumns(
            {"origin": F.lit(star.ORIGIN_HISTORY), "loaded_on": F.lit(None)}
        ),
    )


def _append_by_day(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: list[str]
) -> None:
    """Append the rows not yet in ``table``, one load per ``loaded_on``. A rerun after a failure appends the remaining days."""
    spark = warehouse.spark
    with scratch_scope(spark):
        staging_path = f"{create_scratch_folder(spark)}/days"
        day_partitioned_writer(
            warehouse.absent(table, df.select(table.columns), keys), "loaded_on"
        ).parquet(staging_path)
        for partition_path in list_day_partitions(spark, staging_path, lambda _: True):
            warehouse.append(
                table, spark.read.schema(table.schema).parquet(partition_path)
            )


def load_feed_by_day(
    warehouse: Warehouse, feed: DataFrame, items: DataFrame, users: DataFrame
) -> None:
    """Append each feed insert to the event log and each priced purchase to the facts, exactly once and without cleaning."""
    inserts = feed.distinct().withColumns(
        {"origin": F.lit(star.ORIGIN_FEED), "loaded_on": day_of("received_at")}
    )
    facts = star.build_facts(
        star.get_priced_purchases(inserts, items), users, star.ORIGIN_FEED
    )
    run_in_parallel(
        warehouse.spark,
        lambda: _append_by_day(warehouse, EVENT_LOG, inserts, ["load_seq", "origin"]),
        lambda: _append_by_day(warehouse, FACT_SALES, facts, ["fact_id"]),
    )


def compact(warehouse: Warehouse) -> DataFrame:
    """Compact both tables and return per-day statistics as seen by a plain Parquet reader that is unaware of loads."""
    run_in_parallel(
        warehouse.spark,
        *[partial(warehouse.compact, table) for table in REPORTED_TABLES.values()],
    )

    def read_raw_parquet(name: str, table: Table) -> DataFrame:
        df = warehouse.spark.read.schema(table.schema).parquet(
            warehouse.path(table.name)
        )
        report_cols = {
            "table_name": F.lit(name),
            "event_day": day_of(table.by_day_of),
            "file": F.col("_metadata.file_path"),
        }
        return df.withColumns(report_cols)

    combined = union_by_name(
        read_raw_parquet(name, table) for name, table in REPORTED_TABLES.items()
    )
    return combined.groupBy("table_name", "event_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.sum("price_in_usd").cast(REVENUE).alias("revenue"),
        F.count_distinct("file").alias("files"),
    )
