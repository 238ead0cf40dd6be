"""Data skew tests: no single task reads all rows for a hot key, as measured by Spark's event log."""

import json
import shutil
import time
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.running import create_isolated_session
from tests.shops import NOON, write_shop
from tillhouse.cli import all_jobs
from tillhouse.operators import joins
from tillhouse.schemas import PURCHASE
from tillhouse.sources.shop import ShopReader

NUM_ROWS = 45_000
# Simulate a large cluster: no automatic broadcasts, no partition coalescing, and a busy day exceeds one partition.
SKEW_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
JOBS = [
    "clean_events",
    "assign_event_ids",
    "dim_users",
    "user_context_history",
    "fact_sales",
    "customer_purchase_summary",
    "quality_audit",
    "orphan_events",
    "recover_missing_country",
    "dedup_country_conflicts",
    "retry_bursts",
    "sales_at_historic_price",
    "session_summary",
    "sessions_per_user",
    "purchase_funnel",
    "cart_to_purchase_time",
    "rolling_active_users",
    "automated_traffic_detection",
    "stream_purchase_facts",
    "stream_dedup_bounded",
    "stream_visits",
    "stream_cart_conversion",
]
NAIVE_JOB = "window_by_user"


def write_skewed_shop(output_dir: Path, sample_dir: str) -> str:
    """Write a skewed sample: a third of the events duplicate one purchase, and another third share its session."""
    events = pq.read_table(f"{sample_dir}/shop_events.parquet").to_pylist()[:NUM_ROWS]
    items = pq.read_table(f"{sample_dir}/shop_items.parquet").to_pylist()
    hot_session = {"user_id": 1, "ga_session_id": 1}
    priced_item_id = next(item["item_id"] for item in items if item["price_in_usd"])
    purchase = {
        "country": "US",
        "device": "mobile",
        "type": PURCHASE,
        "item_id": priced_item_id,
        "date": NOON.replace(month=2),
    }
    events = [
        row | [{}, hot_session, hot_session | purchase][i % 3]
        for i, row in enumerate(events)
    ]
    feed = [row | {"received_at": row["date"] or NOON} for row in events]
    write_shop(
        output_dir, {"shop_events": events, "new_events": feed, "shop_items": items}
    )
    for table in ("shop_users", "item_updates"):
        shutil.copyfile(
            f"{sample_dir}/{table}.parquet", output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def read_event_log(spark) -> Iterator[dict]:
    """Read Spark's event log. It is written asynchronously, so run a marker job and wait for it to appear."""
    spark.sparkContext.setJobDescription("end of the measured jobs")
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    (log_file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    for _ in range(60):
        text = log_file.read_text("utf-8", "ignore")
        if "end of the measured jobs" in text:
            return map(json.loads, text.split("\n")[:-1])
        time.sleep(1)
    raise TimeoutError("the event log did not catch up")


@pytest.fixture(scope="module")
def most_rows_in_a_task(spark, shops, tmp_path_factory) -> dict[str, int]:
    data_dir = write_skewed_shop(tmp_path_factory.mktemp("hot"), shops["medium"])

    def window_by_user(session, input_dir):
        return ShopReader(session, input_dir).events.selectExpr(
            "lag(date) OVER (PARTITION BY user_id ORDER BY date)"
        )

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("measured.job", name)
        job = window_by_user if name == NAIVE_JOB else all_jobs()[name]
        job(create_isolated_session(spark, SKEW_CONF), data_dir).write.format(
            "noop"
        ).mode("append").save()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(joins, "ROWS_PER_SALT", 500)
        list(pool.map(run_job, [*JOBS, NAIVE_JOB]))

    job_by_stage = {}
    max_records_read = defaultdict(int)
    for entry in read_event_log(spark):
        if entry["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[entry["Stage Info"]["Stage ID"]] = entry["Properties"].get(
                "measured.job"
            )
        elif entry["Event"] == "SparkListenerTaskEnd" and (
            job := job_by_stage[entry["Stage ID"]]
        ):
            max_records_read[job] = max(
                max_records_read[job],
                entry["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
            )
    return max_records_read


def test_shuffle_metrics_detect_skew_in_naive_window(most_rows_in_a_task):
    assert most_rows_in_a_task[NAIVE_JOB] >= NUM_ROWS * 2 / 3


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_read_per_task_is_under_a_quarter_of_input(most_rows_in_a_task, job):
    assert 0 < most_rows_in_a_task[job] < NUM_ROWS / 4
