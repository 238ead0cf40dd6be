"""As-of join: match each row to the nearest preceding or following row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.storage import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add ``match``: the latest ``right`` row with the same keys at or before each ``left`` row's ``time_col``.

    ``match`` is a struct of ``time_col`` and ``value_cols``, or null if there is no such row. Ties go to the
    highest ``value_cols``, in the order given. With ``forward``, the match is the earliest row at or after
    that time, and ties go to the lowest values. Null keys and timestamps never match.

    Two window passes avoid a range join. The first finds the match carried into each day, using one row
    per key and day. The second scans only the days present in ``left``, using one row per timestamp. Window
    partitions are thus bounded by the number of days, or of distinct timestamps in a day, regardless of skew.
    """
    agg_func, sort_order = (
        (F.min, F.desc_nulls_first) if forward else (F.max, F.asc_nulls_first)
    )
    is_valid = all_not_null(*keys, time_col)
    day = day_of(time_col).alias("_day")
    day_keys = [*keys, "_day"]
    candidates = right.filter(is_valid).select(
        *keys, time_col, day, F.struct(time_col, *value_cols).alias("match")
    )
    probes = left.filter(is_valid).select(
        *keys, time_col, day, F.lit(True).alias("_asked")
    )
    agg_exprs = [agg_func("match").alias("match"), F.max("_asked").alias("_asked")]

    cross_day_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_day = union_by_name([candidates, probes]).groupBy(day_keys).agg(*agg_exprs)
    initial_matches = materialize(
        by_day.withColumn("match", agg_func("match").over(cross_day_window))
        .filter("_asked")
        .drop("_asked")
    )

    same_day_candidates = lookup_join(
        candidates,
        initial_matches.select(day_keys),
        day_keys,
        "left_semi",
        spread_by=["match"],
    )
    by_timestamp = (
        union_by_name([same_day_candidates, probes])
        .groupBy(time_col, *day_keys)
        .agg(*agg_exprs)
    )
    intraday_window = (
        Window.partitionBy(day_keys)
        .orderBy(sort_order(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        union_by_name([by_timestamp, initial_matches])
        .withColumn("match", agg_func("match").over(intraday_window))
        .filter("_asked")
    )
    matches = materialize(matches.select(*keys, time_col, "match"))
    return lookup_join(left, matches, [*keys, time_col], "left", spread_by=left.columns)
