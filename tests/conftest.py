import os

import pytest

from tests.shops import generate_edge_case_tables, write_shop
from tillhouse.session import LOCAL_DISK_SETTINGS, build_session
from tillhouse.sources.warehouse import Warehouse

# The skew tests read stages and completed tasks from the event log; other large events are excluded.
SQL_EVENTS = [
    "SQLExecutionStart",
    "SQLAdaptiveExecutionUpdate",
    "SQLAdaptiveSQLMetricUpdates",
]
EXCLUDED_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in SQL_EVENTS
]
EXCLUDED_EVENTS += [
    "SparkListenerJobStart",
    "SparkListenerTaskStart",
    "SparkListenerStageCompleted",
]
EVENT_LOG_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("event_log")),
    }
    session = build_session("local[*]", settings | LOCAL_DISK_SETTINGS | EVENT_LOG_CONF)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shops(tmp_path_factory):
    """Return shop dataset directories by name: three scale factors, an edge-case dataset and an empty dataset."""
    sample_dir = os.environ.get("TEST_DATA_DIR")
    if not sample_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        "small": f"{sample_dir}/sf0.001",
        "medium": f"{sample_dir}/sf0.01",
        "large": f"{sample_dir}/sf0.1",
        "odd": write_shop(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
        "empty": write_shop(tmp_path_factory.mktemp("empty"), {}),
    }
