"""Replay a backlog of unordered files to streaming queries that require ordered input."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import day_of
from tillhouse.session import run_in_parallel
from tillhouse.sources.feed import read_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import list_committed_folders, move, list_partition_values
from tillhouse.streaming.batches import start_foreach_batch

# Starts queries on a stream. The second argument is their trigger interval, as in ``start_foreach_batch``.
StartQueries = Callable[[DataFrame, str | None], Sequence[StreamingQuery]]
# Returns the delivery partition value for each backlog row. Deliveries are processed in lexicographic order.
DeliveryPartitioner = Callable[[DataFrame], Column]


def by_day_received(_: DataFrame) -> Column:
    """Partition by arrival day. The watermark advances between deliveries, limiting extra state to one day of keys."""
    return day_of("received_at")


def in_halves_by_load_order(backlog: DataFrame) -> Column:
    (median_load_seq,) = backlog.select(F.percentile_approx("load_seq", 0.5)).first()
    return (F.col("load_seq") > F.lit(median_load_seq)).cast("int")


def process_feed_in_order(
    feed_folder: str,
    warehouse: Warehouse,
    job: str,
    partitioner: DeliveryPartitioner,
    start_queries: StartQueries,
    restart_between: bool = False,
) -> None:
    """Partition the feed files that are new to ``job`` into deliveries and process them sequentially.

    The staged copy is deleted or archived after processing. An interrupted call resumes where it stopped.
    """
    spark = warehouse.spark
    folder = warehouse.path(f"deliveries/{job}")

    def stage_backlog(_: Warehouse, backlog: DataFrame, batch: str) -> None:
        if not any(
            name.startswith(batch) for name in list_committed_folders(spark, folder)
        ):
            staging_path = warehouse.own.claim(
                spark, f"{folder}/{batch}.{uuid.uuid4().hex[:8]}"
            )
            backlog.withColumn("delivery", partitioner(backlog)).write.partitionBy(
                "delivery"
            ).parquet(staging_path)

    def process_deliveries(deliveries: list[tuple[str, str]]) -> None:
        queries = start_queries(
            read_feed(spark, f"{folder}/*/landed.*", batch_bytes=None), "0 seconds"
        )
        try:
            for backlog, delivery in [(None, None), *deliveries]:
                if delivery:
                    move(
                        spark,
                        f"{folder}/{backlog}/delivery={delivery}",
                        f"{folder}/{backlog}/landed.{delivery}",
                    )
                # Call processAllAvailable twice: the first call may rely on a file listing started before the move.
                for _ in range(2):
                    run_in_parallel(
                        spark, *[query.processAllAvailable for query in queries]
                    )
        finally:
            for query in queries:
                query.stop()

    start_foreach_batch(
        read_feed(spark, feed_folder, batch_bytes=None),
        warehouse,
        f"{job}_backlog",
        stage_backlog,
    ).awaitTermination()
    backlogs = list_committed_folders(spark, folder)
    pending = [
        (name, partition)
        for name in backlogs
        for partition in list_partition_values(spark, f"{folder}/{name}", "delivery")
    ]
    for deliveries in (
        [[delivery] for delivery in pending]
        if restart_between and pending
        else [pending]
    ):
        process_deliveries(deliveries)
    for name in backlogs:
        warehouse.retire(f"deliveries/{job}/{name}")
