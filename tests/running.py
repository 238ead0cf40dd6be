"""Test helpers for running jobs in isolated sessions, incrementally and concurrently."""

import inspect
import shutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import wraps
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import all_jobs
from tillhouse.schemas import ITEM_UPDATES, STAGING_TABLES, USER_UPDATES
from tillhouse.storage import create_scratch_folder

# Disable auto-broadcast to exercise large-table joins, and use a non-UTC zone to expose time zone dependencies.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def create_isolated_session(
    spark: SparkSession, conf: dict[str, str] | None = None
) -> SparkSession:
    session = spark.newSession()
    for key, value in (conf or {}).items():
        session.conf.set(key, value)
    return session


def run_incrementally(
    spark: SparkSession,
    job_name: str,
    source_dir: str,
    batches: list[pa.Table],
    table: str = "new_events",
) -> DataFrame:
    """Copy the other inputs from ``source_dir``, run the job after appending each batch to ``table``, and return the last result."""
    data_dir = create_scratch_folder(spark)
    out_dir = create_scratch_folder(spark)
    for name in {
        input_table.name
        for input_table in (*STAGING_TABLES, ITEM_UPDATES, USER_UPDATES)
    } - {table}:
        shutil.copy(f"{source_dir}/{name}.parquet", data_dir)
    landing_dir = Path(data_dir, f"{table}.parquet")
    landing_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
        result_df = all_jobs()[job_name](spark, data_dir, out_dir)
    return result_df


def side_by_side(test: Callable) -> Callable:
    """Run all selected cases of a parametrized test in a thread pool when pytest reaches the first one.

    Small jobs spend most of their time in single-threaded query planning. Each case still reports
    its own result. The test must not use function-scoped fixtures.
    """
    futures: dict[str, Future] = {}

    @wraps(test)
    def wrapper(request, **kwargs):
        if not futures:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        futures[item.nodeid] = pool.submit(
                            test, **kwargs | item.callspec.params
                        )
        futures[request.node.nodeid].result()

    request_param = inspect.Parameter(
        "request", inspect.Parameter.POSITIONAL_OR_KEYWORD
    )
    wrapper.__signature__ = inspect.Signature(
        [request_param, *inspect.signature(test).parameters.values()]
    )
    return wrapper
