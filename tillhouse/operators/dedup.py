"""Deduplication by key and duplicate detection.

Deduplication uses aggregates rather than windows: with map-side partial aggregation, even a
huge group shuffles only one row per task. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import find_hot_keys, with_salt


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    agg_by_func: Callable,
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    value_cols = [name for name in df.columns if name not in keys]
    # One aggregate per column lets the optimizer prune unused columns.
    agg_exprs = [
        (agg_func(name) if (name,) == order_by else agg_by_func(name, sort_key)).alias(
            name
        )
        for name in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Tied rows must be identical."""
    return _keep_one_per_key(df, keys, order_by, F.min, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key; nulls sort lowest. Tied rows must be identical."""
    return _keep_one_per_key(df, keys, order_by, F.max, F.max_by)


def drop_outdated(
    df: DataFrame, keys: Sequence[str], time_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Keep all rows at each key's latest ``time_col``. A few older rows may remain.

    Hot keys are salted by ``spread_by`` and keep the latest rows per salt. Spark drops outdated
    rows within each task before the shuffle.
    """
    latest_window = Window.partitionBy(*keys, "_salt").orderBy(F.desc(time_col))
    ranked = with_salt(df, find_hot_keys(df, keys), keys, spread_by).withColumn(
        "_rank", F.rank().over(latest_window)
    )
    return ranked.filter(F.col("_rank") == 1).select(df.columns)


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The combinations of ``keys`` that occur more than once, with their ``duplicate_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )
