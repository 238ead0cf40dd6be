"""Day partitioning and partition pruning, so that an incremental load reads only the affected days."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.storage import list_partition_values

PARTITION_COLUMN = "part_day"
# The partition value that Spark writes for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Predicate on a partition value, such as 2021-01-31, that returns whether to read the partition.
DayFilter = Callable[[str], bool]


def day_partitioned_writer(df: DataFrame, time_col: str) -> DataFrameWriter:
    """Return a writer that partitions ``df`` by day on ``time_col``."""
    # Rebalancing keeps the file count per day low and splits days that are too large for one task.
    return (
        df.withColumn(PARTITION_COLUMN, day_of(time_col))
        .hint("rebalance", PARTITION_COLUMN)
        .write.partitionBy(PARTITION_COLUMN)
    )


def build_day_filter(df: DataFrame, time_col: str, margin: int = 0) -> DayFilter:
    """Build a filter for the days in ``df`` and ``margin`` days either side. Collects one value per day to the driver."""
    day = day_of(time_col)
    days_with_margin = df.select(
        F.explode_outer(F.sequence(day - margin, day + margin)).alias("day")
    ).distinct()
    partition_values = {
        value or NULL_PARTITION
        for (value,) in days_with_margin.select(F.col("day").cast("string")).collect()
    }
    return lambda value: value in partition_values


def build_day_filter_from_earliest(df: DataFrame, time_col: Column) -> DayFilter:
    """Build a filter for the day of the earliest ``time_col`` value in ``df`` and all later days."""
    (first_day,) = df.select(day_of(F.min(time_col)).cast("string")).first()
    return (
        lambda value: first_day is not None
        and value != NULL_PARTITION
        and value >= first_day
    )


def list_day_partitions(
    spark: SparkSession, base_dir: str, day_filter: DayFilter
) -> list[str]:
    """List the partition paths under ``base_dir`` that match ``day_filter``."""
    return [
        f"{base_dir}/{PARTITION_COLUMN}={value}"
        for value in list_partition_values(spark, base_dir, PARTITION_COLUMN)
        if day_filter(value)
    ]
