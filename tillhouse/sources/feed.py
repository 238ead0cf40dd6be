"""Read the event feed as a stream of Parquet files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import NEW_EVENTS

# Maximum micro-batch size for a stateless stream, which bounds the work lost to a failure.
MAX_BATCH_BYTES = 64 * 2**30


def read_feed(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the files in ``input_dir``, oldest first, using the feed's declared schema.

    Each micro-batch reads at least one file, or all pending files if ``batch_bytes`` is None.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(NEW_EVENTS.schema).options(**options).parquet(input_dir)
    )
