"""Named Parquet tables under one root folder, with writes that are safe to retry after a failure.

A table is a folder of :mod:`loads <tillhouse.sources.loads>`. Writes are atomic, a job can read the
table it is overwriting, and batch writes are idempotent. After a write completes, the folder contains
only active loads, so any Parquet client can read it; a table with an upsert key must be compacted
first. Each table supports one writer at a time, and a write may invalidate DataFrames previously
read from that table.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.checks import content_checksum
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import (
    anti_join_null_safe,
    semi_join_null_safe,
    key_range_filter,
)
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.schemas import STRING, Table, columns
from tillhouse.session import run_in_parallel
from tillhouse.sources.day_partitions import (
    PARTITION_COLUMN,
    DayFilter,
    list_day_partitions,
    day_partitioned_writer,
    build_day_filter,
)
from tillhouse.sources.loads import Load, get_active_loads, select_batches_to_compact
from tillhouse.storage import (
    RunFolderTracker,
    list_committed_folders,
    glob,
    materialize,
    create_scratch_folder,
)

# Stored column with the label of the batch that wrote each row. Null for a table's initial rows.
BATCH_COLUMN = "load_batch"
# Archive location for superseded folders written by earlier runs.
SUPERSEDED = "_superseded"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root`` for one job run. A missing table reads as empty.

    Setting ``run`` makes a long load resumable: a restart with the same run name skips
    the tables it has already overwritten.
    """

    spark: SparkSession
    root: str
    run: str | None = None
    own: RunFolderTracker = field(
        default_factory=RunFolderTracker, init=False, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to an empty one that is deleted when the application exits."""
        return cls(spark, root or create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, *tables: Table) -> bool:
        return all(self._loads(table.name) for table in tables)

    def require(self, *tables: Table) -> None:
        """Raise ``DataError`` if any of ``tables`` is missing."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise DataError(
                f"{self.root} lacks {', '.join(missing)}; run a full load first"
            )

    def holds(self, table: Table, batch: str) -> bool:
        """Return whether ``batch`` is committed. A job's last batch is always tracked; older ones until compaction."""
        return any(batch in load.labels for load in self._loads(table.name))

    def last_batch(self, table: Table) -> str | None:
        """Return the label of the table's latest load, if any."""
        return next(
            (load.labels[-1] for load in reversed(self._loads(table.name))), None
        )

    def pending(self, first_table: Table, last_table: Table) -> str | None:
        """Return the batch, if any, that a multi-step load wrote to ``first_table`` but not to ``last_table``."""
        started_batch = self.last_batch(first_table)
        return (
            started_batch
            if started_batch and not self.holds(last_table, started_batch)
            else None
        )

    def read(
        self,
        table: Table,
        day_filter: DayFilter | None = None,
        with_batch: bool = False,
    ) -> DataFrame:
        """Read the current rows, optionally pruned by ``day_filter``. ``with_batch`` includes ``BATCH_COLUMN``."""
        df = self._combine(table, self._loads(table.name), day_filter)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def read_before(self, table: Table, batch: str) -> DataFrame:
        """Read the table as it was before ``batch``, or its current state if that batch is not a separate load."""
        loads = takewhile(
            lambda load: load.labels != (batch,) or load.first < load.last,
            self._loads(table.name),
        )
        return self._combine(table, list(loads)).drop(BATCH_COLUMN)

    def read_batch(self, table: Table, batch: str | None) -> DataFrame:
        """Read the rows written by ``batch``."""
        loads = [load for load in self._loads(table.name) if batch in load.labels]
        return (
            self._combine(table, loads)
            .filter(F.col(BATCH_COLUMN) == batch)
            .drop(BATCH_COLUMN)
        )

    def absent(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, using a null-safe anti join.

        A partitioned table is pruned to the days in ``df``, so equal keys must share a day. Other tables are
        filtered to the range of the first key in ``df``. If ``df`` is small, the existing rows are not shuffled.
        """
        if not self.has(table):
            return df
        df = materialize(df)
        if table.by_day_of:
            existing_keys = self.read(
                table, build_day_filter(df, table.by_day_of)
            ).select(*keys)
        else:
            existing_keys = (
                self.read(table).filter(key_range_filter(df, keys[0])).select(*keys)
            )
        if fits_broadcast(df.select(*keys)) and not fits_broadcast(existing_keys):
            existing_keys = semi_join_null_safe(existing_keys, df, keys)
        return anti_join_null_safe(df, existing_keys, keys)

    def start(self, table: Table, build_initial_df: Callable[[], DataFrame]) -> None:
        """Write the table's initial load if it has none, preserving any batches already appended."""
        if all(load.first for load in self._loads(table.name)):
            self._write(
                table,
                _add_batch_column(table, build_initial_df(), None),
                Load.new(0, 0, "start"),
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        label = f"run.{self.run}" if self.run else "start"
        if not (self.run and self.holds(table, label)):
            self._write(
                table,
                _add_batch_column(table, df, None),
                Load.new(0, self._next_number(table), label),
            )
        return self._combine(table, self._tidy(table)[:1]).drop(BATCH_COLUMN)

    def append(
        self, table: Table, df: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Append ``df``, or upsert it if the table has an upsert key, and return the batch's stored rows.

        An already committed ``batch`` is not written again. Its stored rows are returned,
        so downstream steps of a retried load see the same data as the first attempt.
        """
        batch = batch or f"batch-{uuid.uuid4().hex[:8]}"
        if not self.holds(table, batch):
            load_number = self._next_number(table)
            self._write(
                table,
                _add_batch_column(table, df, batch),
                Load.new(load_number, load_number, batch),
            )
        while loads_to_compact := select_batches_to_compact(self._tidy(table)):
            self._write(
                table,
                self._combine(table, loads_to_compact),
                Load.folding(loads_to_compact),
            )
        return self.read_batch(table, batch)

    def insert_absent(
        self, table: Table, df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> DataFrame:
        """Append and return the rows of ``df`` whose keys are not in the table. See :meth:`absent`."""
        return self.append(
            table, self.absent(table, df.select(table.columns), keys), batch
        )

    def accumulate(self, table: Table, increments: DataFrame, batch: str) -> DataFrame:
        """Add ``increments`` to the running totals by key and return the updated totals."""
        keys = table.upsert_key
        sum_exprs = [
            F.sum(name).alias(name) for name in table.columns if name not in keys
        ]
        batch_totals = increments.groupBy(*keys).agg(*sum_exprs)
        existing_totals = semi_join_null_safe(self.read(table), batch_totals, keys)
        return self.append(
            table,
            batch_totals.unionByName(existing_totals).groupBy(*keys).agg(*sum_exprs),
            batch,
        )

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report table ``name``, using the schema of ``df``."""
        return self.replace(Table(name, df.schema), df)

    def save_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save independent reports in parallel and return the stored DataFrames by name."""
        tasks = [partial(self.save_report, name, df) for name, df in reports.items()]
        return dict(zip(reports, run_in_parallel(self.spark, *tasks)))

    def read_report(self, name: str) -> DataFrame:
        """Read the rows last written by :meth:`save_report`."""
        loads = self._loads(name)
        if not loads:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(self.path(f"{name}/{loads[0].name}")).drop(
            BATCH_COLUMN
        )

    def compact(self, table: Table) -> None:
        """Compact all loads of a table into one. The originals are removed only if the checksums match."""
        loads = self._loads(table.name)
        if len(loads) > 1:
            df = self._combine(table, loads)
            compacted_load = Load.folding(loads)
            self._write(table, df, compacted_load)
            if content_checksum(
                self._combine(table, [compacted_load])
            ) != content_checksum(df):
                self.retire(f"{table.name}/{compacted_load.name}")
                raise DataError(f"the compacted copy of {table.name} differs from it")
        self._tidy(table)

    def retire(self, folder: str) -> None:
        """Delete a folder under the root if this run created it; otherwise archive it under ``SUPERSEDED``."""
        self.own.remove_or_keep(
            self.spark, self.path(folder), self.path(f"{SUPERSEDED}/{folder}")
        )

    def superseded(self, name: str) -> list[str]:
        """List a table's archived folders. They are excluded from all reads."""
        return glob(self.spark, self.path(f"{SUPERSEDED}/{name}/*"))

    def _loads(self, name: str) -> list[Load]:
        return get_active_loads(
            [
                Load.parse(folder)
                for folder in list_committed_folders(self.spark, self.path(name))
            ]
        )

    def _next_number(self, table: Table) -> int:
        return max((load.last for load in self._loads(table.name)), default=0) + 1

    def _tidy(self, table: Table) -> list[Load]:
        """Delete or archive the table's superseded and uncommitted loads, and return the active ones."""
        loads = self._loads(table.name)
        folder_names = {
            folder.rpartition("/")[2]
            for folder in glob(self.spark, self.path(f"{table.name}/load=*"))
        }
        for name in folder_names - {load.name for load in loads}:
            self.retire(f"{table.name}/{name}")
        return loads

    def _combine(
        self, table: Table, loads: list[Load], day_filter: DayFilter | None = None
    ) -> DataFrame:
        """Merge ``loads`` on read. Only loads after the first are deduplicated to the latest row per upsert key."""
        if not table.upsert_key or len(loads) < 2:
            return self._scan(table, loads, day_filter).select(
                *table.columns, BATCH_COLUMN
            )
        base = self._scan(table, loads[:1], day_filter)
        updates = self._scan(table, loads[1:], day_filter)
        latest = (
            keep_last(updates, table.upsert_key, "load") if len(loads) > 2 else updates
        )
        return (
            anti_join_null_safe(base, updates, table.upsert_key)
            .unionByName(latest)
            .select(*table.columns, BATCH_COLUMN)
        )

    def _scan(
        self, table: Table, loads: Sequence[Load], day_filter: DayFilter | None
    ) -> DataFrame:
        schema = columns(
            table.schema,
            **{BATCH_COLUMN: STRING, "load": STRING},
            **({PARTITION_COLUMN: STRING} if table.by_day_of else {}),
        )
        folders = [self.path(f"{table.name}/{load.name}") for load in loads]
        if day_filter:
            folders = [
                partition
                for folder in folders
                for partition in list_day_partitions(self.spark, folder, day_filter)
            ]
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table.name))
            .parquet(*folders)
        )

    def _write(self, table: Table, df: DataFrame, load: Load) -> None:
        folder = self.own.claim(self.spark, self.path(f"{table.name}/{load.name}"))
        writer = (
            day_partitioned_writer(df, table.by_day_of) if table.by_day_of else df.write
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        log.info("stored %s", folder)


def _add_batch_column(table: Table, df: DataFrame, batch: str | None) -> DataFrame:
    typed_columns = [
        F.col(column.name).cast(column.dataType) for column in table.schema
    ]
    return df.select(*typed_columns, F.lit(batch).cast(STRING).alias(BATCH_COLUMN))
