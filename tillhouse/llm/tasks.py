"""Helpers for running this package's numpy and Arrow code in Spark tasks, on row blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.ragged import iter_batch_slices
from tillhouse.schemas import columns
from tillhouse.storage import write_shared_file

# Processing a block takes tens of times its size in memory.
BLOCK_SIZE = 2**20

Columns = Mapping[str, Iterable]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to current and future executors, so that it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        write_shared_file(spark, ".zip", zip_buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. ``func`` must yield mappings of column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_cols in func(batches):
            yield from pa.Table.from_pydict(
                dict(output_cols), arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most ``block_size`` bytes or list elements in ``column``. Oversized rows are never split."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for batch_slice in iter_batch_slices(
            length_func(batch[column]).fill_null(0).to_numpy(), block_size
        ):
            yield batch[batch_slice]


def map_blocks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each block produced by :func:`iter_blocks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_blocks(batches, column, block_size)), schema
    )


def derive_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    derived_schema: StructType,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Replace ``column`` with the ``derived_schema`` columns that ``func`` computes from it, one row per input row."""
    passthrough_schema = df.drop(column).schema

    def process_block(block: pa.RecordBatch) -> Columns:
        return {name: block[name] for name in passthrough_schema.names} | dict(
            func(block[column])
        )

    return map_blocks(
        df,
        column,
        process_block,
        columns(passthrough_schema, derived_schema),
        block_size,
    )
