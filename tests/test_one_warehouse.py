"""Integration tests for jobs that share a warehouse and depend on each other's tables."""

import os
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.running import create_isolated_session, side_by_side
from tests.shops import NOON, create_arrow_table, make_event, item, write_shop
from tillhouse.cli import all_jobs
from tillhouse.plans import jobs as plans
from tillhouse.plans.compaction import EVENT_LOG
from tillhouse.plans.feed_facts import REJECTED_SALES
from tillhouse.schemas import (
    CLEAN_EVENTS,
    FACT_SALES,
    ITEM_UPDATES,
    NEW_EVENTS,
    SHOP_EVENTS,
    USER_UPDATES,
)
from tillhouse.streaming import jobs as streaming

SHOP = {
    "shop_events": [make_event(1)],
    "shop_items": [item(1)],
    "shop_users": [{"user_id": 1}],
}
INPUT_TABLE_BY_JOB = {
    "merge_item_updates": ITEM_UPDATES,
    "merge_user_updates": USER_UPDATES,
    "incremental_mart_refresh": NEW_EVENTS,
    "reload_late_days": NEW_EVENTS,
    "approx_distinct_users": SHOP_EVENTS,
}


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
@side_by_side
def test_new_batch_with_same_size_and_mtime_is_applied_and_replay_is_idempotent(
    spark, tmp_path_factory, job
):
    base_dir = tmp_path_factory.mktemp(job)
    table = INPUT_TABLE_BY_JOB[job]
    data_dir = write_shop(base_dir, SHOP)
    path = base_dir / f"{table.name}.parquet"
    results = []
    file_sizes = set()
    for seq in 2, 3, 3:
        timestamp = NOON + timedelta(days=seq)
        row = make_event(
            seq,
            date=timestamp,
            changed_at=timestamp,
            ltv=Decimal(seq),
            price_in_usd=Decimal(seq),
        )
        pq.write_table(
            create_arrow_table(table.schema, [row]), path, compression="none"
        )
        os.utime(path, (1, 1))
        file_sizes.add(path.stat().st_size)
        results.append(
            collect_sorted_rows(
                all_jobs()[job](spark, data_dir, str(base_dir / "warehouse"))
            )
        )
    assert len(file_sizes) == 1 and results[0] != results[1] == results[2]


@pytest.mark.parametrize("order", [1, -1], ids=["stream first", "daily load first"])
@side_by_side
def test_stream_and_daily_load_write_each_row_exactly_once(
    spark, shops, tmp_path_factory, order
):
    session = create_isolated_session(spark)
    root = str(tmp_path_factory.mktemp(f"both{order}"))
    for job in [streaming.stream_warehouse_restart, plans.incremental_daily_load][
        ::order
    ]:
        job(session, shops["small"], root)
    for table, time_col, expected_view in (FACT_SALES, "date_id", "sales_with_feed"), (
        CLEAN_EVENTS,
        "date",
        "clean_with_feed",
    ):
        stored_df = session.read.parquet(f"{root}/{table.name}").select(
            "user_id", "item_id", time_col
        )
        assert_same_rows(
            stored_df.collect(),
            fetch_sql_rows(
                shops["small"], f"SELECT user_id, item_id, date FROM {expected_view}"
            ),
        )
    fact_ids = collect_sorted_rows(
        session.read.parquet(f"{root}/{FACT_SALES.name}"), "fact_id"
    )
    assert len(set(fact_ids)) == len(fact_ids)


def test_purchase_of_newly_merged_item_propagates_to_all_marts(
    spark, warehouse, tmp_path
):
    incremental_tables = {
        "item_updates": [item(2, "5", load_seq=1, changed_at=NOON)],
        "user_updates": [
            {"load_seq": 1, "user_id": 2, "ltv": Decimal(7), "changed_at": NOON}
        ],
        "new_events": [make_event(1, user_id=2, item_id=2), make_event(2, item_id=3)],
    }
    job_args = (
        spark,
        write_shop(tmp_path / "shop", SHOP | incremental_tables),
        warehouse.root,
    )
    for job in (
        plans.warehouse_full_refresh,
        plans.merge_item_updates,
        plans.merge_user_updates,
    ):
        job(*job_args)
    streaming.stream_purchase_facts(*job_args)
    assert collect_sorted_rows(
        plans.sales_by_item_category(*job_args), "name", "total_revenue"
    ) == [("item 1", 10), ("item 2", 5)]
    assert collect_sorted_rows(
        plans.user_ltv_summary(*job_args), "user_id", "lifetime_value"
    ) == [(1, None), (2, 7)]
    assert collect_sorted_rows(
        plans.customer_purchase_summary(*job_args), "total_revenue"
    ) == [(5,), (10,)]
    assert (
        collect_sorted_rows(
            plans.publish_marts(*job_args), "revenue", "revenue_left_out"
        )
        == [(15, 0)] * 3
    )
    assert collect_sorted_rows(
        warehouse.read(REJECTED_SALES), "load_seq", "reason"
    ) == [(2, "unknown_item")]


def test_replay_updates_rejection_reason_even_if_no_insert_succeeds(spark, tmp_path):
    incremental_tables = {
        "item_updates": [item(2, None, load_seq=1, changed_at=NOON)],
        "new_events": [make_event(1, item_id=2)],
    }
    rejected_df = streaming.replay_refused_inserts(
        spark, write_shop(tmp_path, SHOP | incremental_tables)
    )
    assert collect_sorted_rows(rejected_df, "reason", "final_reason") == [
        ("unknown_item", "no_price")
    ]


def test_repeated_refresh_does_not_duplicate_facts_for_any_reader(
    spark, shops, warehouse
):
    counts = [
        plans.fact_sales(spark, shops["small"], warehouse.root).count()
        for _ in range(2)
    ]
    assert counts == [pq.read_table(warehouse.path(FACT_SALES.name)).num_rows] * 2


def test_compaction_merges_loads_and_removes_superseded_files(
    spark, warehouse, tmp_path
):
    new_events = [
        make_event(seq, received_at=NOON + timedelta(days=seq)) for seq in range(3)
    ]
    data_dir = write_shop(tmp_path / "shop", SHOP | {"new_events": new_events})
    file_listings = []
    for _ in range(2):
        report_df = plans.compact_warehouse(spark, data_dir, warehouse.root)
        assert collect_sorted_rows(report_df, "row_count", "files") == [(4, 1)] * 2
        file_listings.append(sorted((tmp_path / "warehouse").rglob("*.parquet")))
    assert (
        len(file_listings[0]) == 2
        and file_listings[0] == file_listings[1]
        and warehouse.superseded(EVENT_LOG.name) == []
    )
