"""Choose the number of state store partitions for a stream based on its feed size.

Every micro-batch loads and commits every partition of every stateful operator, even an empty one, and Spark
never coalesces them as it does in a batch job. A session's shuffle partitions are sized for its largest
tables; with that many, processing a day of the feed would be dominated by checkpoint I/O.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Measured against the stored size of the whole feed. The watermark keeps only a few days of it in state.
FEED_BYTES_PER_PARTITION = 64 * 2**20

_query_start_lock = Lock()


def estimate_state_partitions(spark: SparkSession, feed_bytes: int) -> int:
    """Return the partition count: one per core, or more for a large feed, capped at the session's shuffle partitions."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(feed_bytes / FEED_BYTES_PER_PARTITION),
    )
    return min(target_partitions, int(spark.conf.get(PARTITIONS_SETTING)))


@contextmanager
def state_sized_for(spark: SparkSession, feed_bytes: int) -> Iterator[None]:
    """Apply :func:`estimate_state_partitions` to queries started in this block. Resumed queries keep their partition count.

    A query copies the session config on startup, so the block need not wait for it to finish.
    """
    with _query_start_lock:
        previous_partitions = spark.conf.get(PARTITIONS_SETTING, None)
        spark.conf.set(PARTITIONS_SETTING, estimate_state_partitions(spark, feed_bytes))
        try:
            yield
        finally:
            if previous_partitions is None:
                spark.conf.unset(PARTITIONS_SETTING)
            else:
                spark.conf.set(PARTITIONS_SETTING, previous_partitions)
