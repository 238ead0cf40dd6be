"""Top-k selection for DataFrames with a very large number of partitions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage import materialize


def top_rows(df: DataFrame, weight: Column, tie_breaker: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the highest ``weight``, which must be positive.

    A plain sort and limit collects ``limit`` rows from every partition. Pre-filtering with a log-scale histogram
    of a few hundred buckets reduces that to roughly ``limit`` rows across all partitions.
    """
    materialized = materialize(df)
    bucket = F.floor(4 * F.log2(weight))
    histogram = sorted(materialized.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, cumulative_counts)
            if total >= limit
        ),
        None,
    )
    candidates = (
        materialized if cutoff is None else materialized.filter(bucket >= cutoff)
    )
    return candidates.orderBy(weight.desc(), tie_breaker).limit(limit)
