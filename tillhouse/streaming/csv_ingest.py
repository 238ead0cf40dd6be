"""Ingest event CSV files from a landing folder into staging, exactly once per file."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.staging import EVENTS
from tillhouse.schemas import LONG, STRING, TIMESTAMP_NTZ, Table, columns
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import (
    BAD_SHAPE,
    BAD_VALUE,
    LOADED,
    read_lines,
    to_records,
)
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse
from tillhouse.streaming.batches import start_foreach_batch

FILE_LEDGER = Table(
    "events_file_ledger",
    columns(
        file_name=STRING,
        records=LONG,
        bad_shape=LONG,
        bad_value=LONG,
        loaded=LONG,
        last_date=TIMESTAMP_NTZ,
        last_load_seq=LONG,
    ),
)


def _get_last_load_seq(warehouse: Warehouse, batch: str) -> int:
    """Return the highest ``load_seq`` assigned before ``batch``, by an earlier batch or the last full load."""
    # The ledger is written last. If it contains the latest staging batch, use it to avoid scanning staging.
    latest_batch = warehouse.last_batch(EVENTS.table)
    (max_load_seq,) = (
        warehouse.read_batch(FILE_LEDGER, latest_batch)
        .select(F.max("last_load_seq"))
        .first()
    )
    if latest_batch and max_load_seq is None:
        staged = union_by_name(
            warehouse.read(table, with_batch=True)
            for table in (EVENTS.table, EVENTS.rejects)
        )
        (max_load_seq,) = (
            staged.filter(~F.col(BATCH_COLUMN).eqNullSafe(batch))
            .select(F.max("load_seq"))
            .first()
        )
    return max_load_seq or 0


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, batch: str, *, csv: CsvFormat
) -> None:
    """Append the valid and rejected records from complete files, then write one ledger row per file."""
    load_seq = F.col("load_seq") + _get_last_load_seq(warehouse, batch)
    records = to_records(lines, EVENTS.fields, csv).withColumn("load_seq", load_seq)
    is_valid = F.col("status") == LOADED
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(EVENTS.table, records.filter(is_valid), batch),
        lambda: warehouse.append(EVENTS.rejects, records.filter(~is_valid), batch),
    )
    file_stats = records.groupBy("file_name").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(F.col("status") == status).alias(status)
            for status in (BAD_SHAPE, BAD_VALUE, LOADED)
        ],
        F.max(F.when(is_valid, F.col("date"))).alias("last_date"),
        F.max("load_seq").alias("last_load_seq"),
    )
    warehouse.append(FILE_LEDGER, file_stats, batch)


def start_csv_ingest(
    warehouse: Warehouse,
    folder: str,
    csv: CsvFormat = CsvFormat(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that ingests new files from ``folder``. Files must be placed there atomically."""
    lines = read_lines(warehouse.spark.readStream, folder, csv)
    return start_foreach_batch(
        lines, warehouse, "csv_ingest", partial(ingest_lines, csv=csv), trigger_interval
    )
