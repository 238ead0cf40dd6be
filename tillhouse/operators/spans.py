"""Merge overlapping or nearby time spans (gaps and islands), as used in sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of


def _merge_spans_within_group(
    spans: DataFrame,
    group_cols: Sequence[str],
    max_gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("started_at", "ended_at")
    merge_cutoff = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    flagged = spans.withColumn("_opens", F.col("started_at") > merge_cutoff)
    numbered = flagged.withColumn("_run", F.count_if("_opens").over(window))
    merged = numbered.groupBy(*group_cols, "_run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return merged.drop("_run")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) that are at most ``max_gap`` apart.

    ``count_cols`` are summed across merged spans. Spans should be distinct, so aggregate duplicates first.

    Spans are first merged within each day. Only results near midnight, at most two per key and day,
    then share a partition in a second window, so a hot key is never processed entirely in one task.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    # A span that crosses midnight is exploded to one row per day, but counted only on the first.
    by_day = spans.withColumn("_day", F.explode(F.sequence(day_of(start), day_of(end))))
    first_day_counts = {
        name: F.when(F.col("_day") == day_of(start), F.col(name)).otherwise(0)
        for name in count_cols
    }
    daily_spans = _merge_spans_within_group(
        by_day.withColumns(first_day_counts), [*keys, "_day"], max_gap, count_cols
    ).drop("_day")
    is_far_from_midnight = day_of(start - F.lit(max_gap)) == day_of(
        end + F.lit(max_gap)
    )
    salted = daily_spans.withColumn("_alone", F.when(is_far_from_midnight, start))
    return _merge_spans_within_group(
        salted, [*keys, "_alone"], max_gap, count_cols
    ).drop("_alone")
