"""Jobs that write tables are idempotent across interruptions and reruns."""

import pytest

from tests.comparing import assert_matches_spec, assert_same_rows, fetch_sql_rows
from tests.running import create_isolated_session, side_by_side
from tillhouse.cli import all_jobs
from tillhouse.plans import updates
from tillhouse.plans.cleaning import EVENTS_WITH_COUNTRY
from tillhouse.schemas import (
    CLEAN_EVENTS,
    DIM_DATE,
    DIM_ITEM,
    DIM_USERS,
    EVENT_KEY,
    FACT_SALES,
    QUARANTINE,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import dedup, settled

BLANK_COUNTRY_PREDICATE = "coalesce(trim(country, ' '), '') = ''"
BLANK_COUNTRY_LOG_SQL = (
    f"SELECT load_seq FROM shop_events WHERE {BLANK_COUNTRY_PREDICATE}"
)
BLANK_COUNTRY_FEED_SQL = (
    f"SELECT load_seq FROM new_events WHERE {BLANK_COUNTRY_PREDICATE}"
)
QUARANTINED_LOG = (QUARANTINE, ["load_seq"], BLANK_COUNTRY_LOG_SQL)
ALL_DATES = (
    DIM_DATE,
    ["date_id"],
    "SELECT DISTINCT date FROM clean_with_feed WHERE date IS NOT NULL",
)
STAR_WITH_FEED = [
    (CLEAN_EVENTS, EVENT_KEY, f"SELECT {', '.join(EVENT_KEY)} FROM clean_with_feed"),
    (
        FACT_SALES,
        ["user_id", "item_id", "date_id"],
        "SELECT user_id, item_id, date FROM sales_with_feed",
    ),
    (
        QUARANTINE,
        ["load_seq"],
        f"{BLANK_COUNTRY_LOG_SQL} UNION ALL {BLANK_COUNTRY_FEED_SQL}",
    ),
    ALL_DATES,
]
REJECTED_FEED_SQL = f"SELECT load_seq FROM new_events WHERE ({BLANK_COUNTRY_PREDICATE} OR load_seq NOT IN (SELECT load_seq FROM on_time))"
RELOADED_USERS_SQL = """
SELECT u.*, e.country, e.device, e.date AS last_event_at FROM merged_users u LEFT JOIN clean e USING (user_id)
QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY e.date DESC NULLS LAST, e.load_seq DESC) = 1
"""

# Tables each job writes in addition to its result, as (table, columns to compare, SQL for the expected rows).
SIDE_TABLES = {
    "quarantine_missing_country": [
        (EVENTS_WITH_COUNTRY, ["load_seq"], "SELECT load_seq FROM located")
    ],
    "clean_events": [QUARANTINED_LOG],
    "assign_event_ids": [],
    "publish_marts": [],
    "warehouse_full_refresh": [
        QUARANTINED_LOG,
        (FACT_SALES, ["load_seq"], "SELECT load_seq FROM sales"),
    ],
    "incremental_daily_load": STAR_WITH_FEED,
    "compact_warehouse": [],
    "restate_facts": [
        (
            DIM_ITEM,
            DIM_ITEM.columns,
            f"SELECT {', '.join(DIM_ITEM.columns)} FROM merged_items",
        ),
        (DIM_USERS, DIM_USERS.columns, RELOADED_USERS_SQL),
    ],
    "reload_late_days": [],
    "incremental_mart_refresh": [],
    "merge_item_updates": [],
    "merge_user_updates": [
        (
            updates.missing_key_table(updates.CURRENT_USERS),
            ["load_seq"],
            "SELECT load_seq FROM user_updates WHERE user_id IS NULL",
        )
    ],
    "missing_value_history": [],
    "stream_purchase_facts": [],
    "stream_dim_date": [],
    "stream_warehouse_restart": STAR_WITH_FEED,
    "stream_to_marts": [
        (FACT_SALES, ["load_seq"], "SELECT load_seq FROM sales_and_inserted")
    ],
    "stream_live_dimensions": [
        (
            updates.CURRENT_USERS,
            ["user_id", "ltv"],
            "SELECT user_id, ltv FROM merged_users",
        )
    ],
    "replay_refused_inserts": [],
    "stream_user_context": [],
    "stream_dedup_bounded": [
        (dedup.EXCLUDED_FEED_ROWS, ["load_seq"], REJECTED_FEED_SQL)
    ],
    "stream_daily_revenue": [],
    "stream_settled_revenue": [
        (
            settled.EXCLUDED_REVENUE_ROWS,
            ["load_seq"],
            f"{REJECTED_FEED_SQL} AND type = 'purchase'",
        )
    ],
    "stream_quality_monitor": [],
    "stream_visits": [],
    "stream_cart_conversion": [],
}


@pytest.fixture(scope="module")
def stop_after_every_write():
    """Interrupt the job the first time each warehouse write succeeds."""
    original_write = Warehouse._write
    interrupted_writes = set()

    def write_then_interrupt(warehouse, table, df, load):
        original_write(warehouse, table, df, load)
        named_labels = [
            label for label in load.labels if not label.startswith("batch-")
        ]
        write_key = (
            warehouse.root,
            table.name,
            0 < load.first < load.last,
            *named_labels,
        )
        if write_key not in interrupted_writes:
            interrupted_writes.add(write_key)
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_write", write_then_interrupt)
        yield


@pytest.mark.parametrize("job", SIDE_TABLES)
@side_by_side
def test_job_recovers_from_interruption_after_each_write(
    spark, shops, stop_after_every_write, job
):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    data_dir = shops["odd"]
    warehouse = Warehouse.open(session)
    completed_runs, interruptions = 0, 0
    while completed_runs < 2:
        try:
            assert_matches_spec(
                all_jobs()[job](session, data_dir, warehouse.root), job, data_dir
            )
            completed_runs += 1
        except Exception as error:
            if "stopped by the test" not in str(error):
                raise
            interruptions += 1

    assert interruptions > 0 and not session.streams.active
    for table, column_names, expected_sql in SIDE_TABLES[job]:
        assert_same_rows(
            warehouse.read(table).select(column_names).collect(),
            fetch_sql_rows(data_dir, expected_sql),
        )
