"""Row numbers, running sums and exact quantiles without sorting a whole group in one task.

Rows are range-partitioned. Each partition is processed independently and then offset by the total of
the preceding partitions, so only one row per partition passes through a single task.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.storage import materialize


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_slice`` and an ``_id`` that increases within it.

    Range bounds are sampled, so the result is materialized to keep partitions stable across two reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1 as ``output_col``. ``order_by`` must have no ties."""
    partitioned = _materialize_range_partitions(df, order_by)
    partition_sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = partition_sizes.select(
        "_slice", (last_row_number - F.col("_last_id")).alias("_offset")
    )
    row_number = F.col("_id") + F.col("_offset")
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, including the current row, for each entry of ``sums``. ``order_by`` must have no ties."""
    partitioned = _materialize_range_partitions(df, order_by)
    totals = partitioned.groupBy("_slice").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_slice",
        *[
            coalesce_zero(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in sums
        ],
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (F.sum(value).over(running_window) + F.col(f"_before_{name}")).alias(name)
        for name, value in sums.items()
    ]
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, *running_sums
    )


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], value_col: str, bucket_width: int = 100
) -> DataFrame:
    """Given a ``count`` per distinct value, add the cumulative count ``at_or_below`` and the group's ``size``.

    Values are integers or decimals, so fixed-width buckets have a bounded number of rows and can serve as
    partitions without sampling. Each bucket starts with an offset row holding the total count of lower buckets.
    """
    bucketed = counts.withColumn("_band", F.floor(F.col(value_col) / bucket_width))
    bucket_counts = bucketed.groupBy(*by, "_band").agg(F.sum("count").alias("count"))
    bucket_window = Window.partitionBy(*by).orderBy("_band")
    offset_rows = bucket_counts.withColumns(
        {
            "count": F.sum("count").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "size": F.sum("count").over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    running_window = Window.partitionBy(*by, "_band").orderBy(
        F.asc_nulls_first(value_col)
    )
    totals = {
        "at_or_below": F.sum("count").over(running_window),
        "size": F.first("size").over(running_window),
    }
    return (
        union_by_name([bucketed, offset_rows])
        .withColumns(totals)
        .filter(all_not_null(value_col))
        .drop("_band")
    )


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    interpolate: bool = False,
) -> DataFrame:
    """Given a ``count`` per distinct value, return one row per group with a quantile for each of ``probabilities``.

    The p-quantile is the smallest value whose cumulative fraction of the group is at least p. With
    ``interpolate`` it is the double interpolated at the zero-based position ``p * (n - 1)`` instead. Nulls
    are ignored. Spark's ``percentile`` would collect all values of a group in one task's memory.
    """
    cumulative_counts = with_cumulative_counts(
        counts.filter(all_not_null(value_col)), by, value_col
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("at_or_below") >= rank, F.col(value_col)))

    def quantile(probability: Decimal) -> Column:
        if not interpolate:
            return value_at_rank(F.col("size") * probability)
        rank = (F.col("size") - 1) * probability + 1
        lower = value_at_rank(F.floor(rank)).cast("double")
        upper = value_at_rank(rank).cast("double")
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return cumulative_counts.groupBy(*by).agg(
        *[quantile(Decimal(str(p))).alias(name) for name, p in probabilities.items()]
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``place``. Each task keeps only its local top ``n``."""
    if not by:
        df = df.orderBy(*order_by).limit(n)
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= n)
