"""Write a stream to warehouse tables in labelled micro-batches.

Spark retries an uncommitted batch with the same rows and batch ID. Every write includes that ID in its
label, and the warehouse skips labels it has already committed, which gives exactly-once semantics.

State that must outlive any watermark, such as the sales already counted, is stored in tables
partitioned by day rather than in the state store. A batch reads only the partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import scratch_scope

BatchFunction = Callable[[Warehouse, DataFrame, str], object]


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: BatchFunction,
    trigger_interval: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(warehouse, batch_df, batch)``, resuming from the checkpoint of ``job``.

    The query processes the available data and stops, or keeps running if given a ``trigger_interval``
    such as "1 minute". The checkpoint is stored in the warehouse, alongside the tables it belongs to.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(warehouse, batch_df, f"{job}-{batch_id:08d}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.path(f"progress/{job}"))
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends ``stream``, which may be stateful, to ``table``."""

    def append_batch(_: Warehouse, batch_df: DataFrame, batch: str) -> None:
        if warehouse.holds(table, batch):
            # Spark must recompute a retried batch to restore its state and watermark.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.append(table, batch_df, batch)

    return start_foreach_batch(
        stream, warehouse, table.name, append_batch, trigger_interval
    )
