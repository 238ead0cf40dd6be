"""Sales in Hive-style ``sale_day=YYYY-MM-DD`` partitions, for readers that expect one directory per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import anti_join_null_safe, all_not_null
from tillhouse.schemas import (
    AMOUNT,
    DATE,
    EVENT_KEY,
    SHOP_EVENTS,
    STRING,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

SALE_SCHEMA = columns(
    SHOP_EVENTS.schema, category=STRING, name=STRING, brand=STRING, price_in_usd=AMOUNT
)
# ``delivery`` identifies the delivery that added the sale, and is null for sales from the initial load.
SALES_BY_DAY = Table(
    "sales_by_day", columns(SALE_SCHEMA, delivery=STRING, sale_day=DATE)
)
STAGED_DAYS = Table("sales_by_day_staged", SALES_BY_DAY.schema)
REPLACED_DAYS = Table("sales_by_day_replaced", columns(sale_day=DATE))


def _with_partition_day(sales: DataFrame, delivery_id: str | None) -> DataFrame:
    added_cols = {
        "delivery": F.lit(delivery_id).cast(STRING),
        "sale_day": day_of("date"),
    }
    return (
        sales.filter(all_not_null("date"))
        .withColumns(added_cols)
        .select(SALES_BY_DAY.columns)
    )


def _overwrite_partitions(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite only the day partitions present in ``sales``."""
    writer = sales.hint("rebalance", "sale_day").write.partitionBy("sale_day")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        warehouse.path(SALES_BY_DAY.name), mode="overwrite"
    )


def _filter_affected_partitions(existing: DataFrame, sales: DataFrame) -> DataFrame:
    days = [day for (day,) in sales.select("sale_day").distinct().collect()]
    return existing.filter(F.col("sale_day").isin(days))


def _commit_staged_partitions(warehouse: Warehouse) -> None:
    if delivery_id := warehouse.pending(STAGED_DAYS, REPLACED_DAYS):
        staged = warehouse.read_batch(STAGED_DAYS, delivery_id)
        _overwrite_partitions(warehouse, staged)
        warehouse.append(
            REPLACED_DAYS, staged.select("sale_day").distinct(), delivery_id
        )


def read_partitions(warehouse: Warehouse) -> DataFrame:
    """Read the sales from all day partitions."""
    return warehouse.spark.read.schema(SALES_BY_DAY.schema).parquet(
        warehouse.path(SALES_BY_DAY.name)
    )


def init_partitions(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write the initial day partitions, unless a delivery has already been staged."""
    if not warehouse.has(STAGED_DAYS):
        _overwrite_partitions(warehouse, _with_partition_day(sales, None))


def reload_partitions(warehouse: Warehouse, sales: DataFrame, delivery_id: str) -> None:
    """Add the ``sales`` that are not stored yet, rewriting only the partitions with new rows.

    The complete replacement partitions are staged before any is overwritten. If the overwrite is
    interrupted, the next call retries it from the staged copy, so no existing sale is lost.
    """
    _commit_staged_partitions(warehouse)
    incoming = materialize(_with_partition_day(sales, delivery_id))
    existing = read_partitions(warehouse)
    new_sales = anti_join_null_safe(
        incoming, _filter_affected_partitions(existing, incoming), EVENT_KEY
    )
    warehouse.append(
        STAGED_DAYS,
        _filter_affected_partitions(existing, new_sales).unionByName(new_sales),
        delivery_id,
    )
    _commit_staged_partitions(warehouse)


def build_partition_report(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Read back the partitions and report how the latest delivery, ``delivery_id``, affected each."""
    sales = read_partitions(warehouse)
    partition_stats = sales.groupBy("sale_day").agg(
        F.count_if(~F.col("delivery").eqNullSafe(delivery_id)).alias("rows_before"),
        F.count("*").alias("rows_after"),
        sum_money("price_in_usd").alias("revenue_after"),
    )
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    action = (
        F.when(rows_before == 0, "created")
        .when(rows_after > rows_before, "rewritten")
        .otherwise("untouched")
    )
    return partition_stats.withColumn("action", action)
