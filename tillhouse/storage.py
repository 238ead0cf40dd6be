"""Scratch tables and folder operations missing from the DataFrame API, for any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_enclosing_folder: ContextVar[str | None] = ContextVar(
    "enclosing_scratch_folder", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    return [marker.split("/")[-2] for marker in glob(spark, f"{parent}/*/_SUCCESS")]


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions in ``table_path``."""
    return [
        folder.rpartition("=")[2] for folder in glob(spark, f"{table_path}/{column}=*")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder atomically."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


class RunFolderTracker:
    """Tracks the folders created by one run, so that the run never deletes any others."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> str:
        """Register ``path`` as a folder this run is about to create. It must not exist yet."""
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def remove_or_keep(self, spark: SparkSession, path: str, archive_path: str) -> None:
        """Delete ``path`` if this run created it; otherwise move it to ``archive_path``."""
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if path in self._paths:
            fs.delete(hadoop_path, True)
            self._paths.remove(path)
        else:
            fs.mkdirs(_resolve_hadoop_path(spark, archive_path)[1].getParent())
            move(spark, path, archive_path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _create_folder(spark: SparkSession, parent: str | None) -> str:
    folder = f"{parent or _get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if not parent:
        fs.deleteOnExit(hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage. It is deleted no later than Spark application exit."""
    return _create_folder(spark, _enclosing_folder.get())


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a uniquely named file to shared storage. It is deleted when the Spark application exits."""
    path = f"{_create_folder(spark, None)}/tillhouse-{uuid.uuid4().hex}{suffix}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in a streaming job."""
    folder = create_scratch_folder(spark)
    token = _enclosing_folder.set(folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
