"""Streaming results do not depend on how the feed is split into micro-batches."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import shops as made_up
from tests.comparing import assert_matches_spec, collect_sorted_rows, fetch_sql_rows
from tests.running import (
    STRESS_CONF,
    create_isolated_session,
    run_incrementally,
    side_by_side,
)
from tests.shops import NOON, create_arrow_table, make_event
from tillhouse.plans import feed_facts
from tillhouse.schemas import ADD_TO_CART, DIM_DATE, DIM_USERS, FACT_SALES, NEW_EVENTS
from tillhouse.sources.feed import read_feed
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import carts, dedup, jobs, settled, star_updates, visits
from tillhouse.streaming.batches import start_foreach_batch
from tillhouse.streaming.deliveries import by_day_received, process_feed_in_order
from tillhouse.streaming.state import (
    FEED_BYTES_PER_PARTITION,
    PARTITIONS_SETTING,
    estimate_state_partitions,
)

ORDER_INDEPENDENT_JOBS = [
    "stream_purchase_facts",
    "stream_dim_date",
    "stream_daily_revenue",
    "stream_quality_monitor",
    "stream_visits",
    "stream_cart_conversion",
    "stream_to_marts",
    "stream_live_dimensions",
    "replay_refused_inserts",
]
ORDER_COLUMN_BY_JOB = {
    "stream_warehouse_restart": "load_seq",
    "stream_user_context": "load_seq",
    "stream_dedup_bounded": "received_at",
    "stream_settled_revenue": "received_at",
}


def noon_plus(**offset):
    return NOON + timedelta(**offset)


@pytest.mark.parametrize("shop", ["odd", "medium"])
@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
@side_by_side
def test_out_of_order_feed_matches_spec_across_restarts(spark, shops, job, shop):
    session = create_isolated_session(spark, STRESS_CONF if shop == "odd" else None)
    events = pq.read_table(f"{shops[shop]}/new_events.parquet")
    result = run_incrementally(
        session, job, shops[shop], [events[offset::3] for offset in range(3)]
    )
    assert_matches_spec(result, job, shops[shop])


@pytest.mark.parametrize("job, order", ORDER_COLUMN_BY_JOB.items())
@side_by_side
def test_ordered_feed_matches_spec_across_incremental_runs(spark, shops, job, order):
    events = pq.read_table(f"{shops['odd']}/new_events.parquet")
    events = events.sort_by([(order, "ascending"), ("load_seq", "ascending")])
    result = run_incrementally(
        create_isolated_session(spark),
        job,
        shops["odd"],
        [events[:400][::-1], events[400:][::-1]],
    )
    assert_matches_spec(result, job, shops["odd"])


def test_backlog_is_processed_once_in_consecutive_ranges(warehouse, tmp_path):
    batches = []

    def record_batch(_: Warehouse, batch_df, batch_label: str) -> None:
        batches.append(sorted(row.load_seq for row in batch_df.collect()))

    def start_queries(feed, trigger_interval):
        return [
            start_foreach_batch(
                feed, warehouse, "notes", record_batch, trigger_interval
            )
        ]

    for name in "ab":
        events = create_arrow_table(
            NEW_EVENTS.schema,
            [
                make_event(seq, received_at=noon_plus(days=seq // 4))
                for seq in range(40)
            ][::-1],
        )
        pq.write_table(events, tmp_path / f"{name}.parquet")
    for _ in range(2):
        process_feed_in_order(
            f"{tmp_path}/*.parquet", warehouse, "notes", by_day_received, start_queries
        )
    assert batches == [
        sorted([*range(first, first + 4)] * 2) for first in range(0, 40, 4)
    ]
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_stream_recovers_from_incomplete_first_offset_write(spark, shops, warehouse):
    temp_offset_file = Path(
        warehouse.path("progress/revenue/offsets/.0.unfinished.tmp")
    )
    temp_offset_file.parent.mkdir(parents=True)
    temp_offset_file.touch()
    result = jobs.stream_daily_revenue(spark, shops["odd"], warehouse.root)
    assert_matches_spec(result, "stream_daily_revenue", shops["odd"])


def test_dedup_state_is_bounded_to_three_days_of_keys(spark, shops, warehouse):
    queries = []

    def start_queries(feed, trigger_interval):
        queries.extend(dedup.start(feed, warehouse, trigger_interval))
        return queries

    process_feed_in_order(
        ShopReader(spark, shops["medium"]).feed_pattern,
        warehouse,
        "dedup",
        by_day_received,
        start_queries,
    )
    state_metrics = [
        progress.stateOperators[0]
        for progress in queries[0].recentProgress
        if progress.stateOperators
    ]
    daily_counts = fetch_sql_rows(
        shops["medium"], "SELECT count(*) FROM on_time GROUP BY received_at::DATE"
    )
    assert len(daily_counts) >= 14
    assert (
        max(state.numRowsTotal + state.numRowsRemoved for state in state_metrics)
        <= 3 * max(daily_counts)[0]
    )


@pytest.mark.parametrize(
    "job, module",
    [("stream_settled_revenue", settled), ("stream_dedup_bounded", dedup)],
)
def test_small_feed_uses_fewer_state_partitions_than_session_setting(
    spark, tmp_path, monkeypatch, job, module
):
    cores = spark.sparkContext.defaultParallelism
    queries = []
    original_start = module.start
    session = create_isolated_session(spark, {PARTITIONS_SETTING: str(3 * cores)})

    def start_spy(*args):
        queries.extend(original_start(*args))
        return queries

    monkeypatch.setattr(module, "start", start_spy)
    feed = [
        make_event(day, date=noon_plus(days=day), received_at=noon_plus(days=day))
        for day in (0, 5)
    ]
    data_dir = made_up.write_shop(
        tmp_path, {"new_events": feed, "shop_items": [made_up.item(1)]}
    )
    result = getattr(jobs, job)(session, data_dir)
    assert not result.isEmpty()
    assert_matches_spec(result, job, data_dir)
    state_metrics = [
        state
        for progress in queries[0].recentProgress
        for state in progress.stateOperators
    ]
    assert {state.numShufflePartitions for state in state_metrics} == {cores}
    assert session.conf.get(PARTITIONS_SETTING) == str(3 * cores)


def test_state_partitions_scale_with_feed_size_up_to_session_setting(spark):
    cores = spark.sparkContext.defaultParallelism
    session = create_isolated_session(spark, {PARTITIONS_SETTING: str(3 * cores)})
    partition_counts = [
        estimate_state_partitions(session, scale * cores * FEED_BYTES_PER_PARTITION)
        for scale in (0, 2, 9)
    ]
    assert partition_counts == [cores, 2 * cores, 3 * cores]


def test_ordered_files_are_read_without_staging(spark, shops, warehouse, tmp_path):
    events = pq.read_table(f"{shops['small']}/new_events.parquet").sort_by(
        "received_at"
    )
    (tmp_path / "new_events.parquet").mkdir()
    for file_index, offset in enumerate(range(0, len(events), 250)):
        path = tmp_path / "new_events.parquet" / f"{file_index}.parquet"
        pq.write_table(events[offset : offset + 250], path)
        os.utime(path, (file_index + 1, file_index + 1))
    result = jobs.stream_dedup_bounded(
        spark, str(tmp_path), warehouse.root, in_order=True
    )
    assert_matches_spec(result, "stream_dedup_bounded", shops["small"])
    assert not Path(warehouse.path("deliveries")).exists()


def test_files_scanned_per_batch_do_not_grow_with_table_size(
    spark, warehouse, monkeypatch
):
    files_scanned, original_scan = [], Warehouse._scan

    def scan_spy(self, table, loads, days):
        df = original_scan(self, table, loads, days)
        files_scanned[-1] += len(df.inputFiles()) if days else 0
        return df

    monkeypatch.setattr(Warehouse, "_scan", scan_spy)
    items = made_up.items(spark, made_up.item(1))
    users = made_up.users(spark)
    for day in range(20):
        files_scanned.append(0)
        batch_df = made_up.feed(
            spark,
            *[make_event(seq, date=noon_plus(days=seq)) for seq in (day, day + 1)],
        )
        feed_facts.add_dates(warehouse, batch_df, f"day-{day}")
        star_updates.append_purchases(
            warehouse, batch_df, f"day-{day}", items=items, users=users
        )
    assert files_scanned == [0] + [2] * 19
    for table in DIM_DATE, FACT_SALES:
        assert spark.read.parquet(warehouse.path(table.name)).count() == 21
        assert len(list(Path(warehouse.path(table.name)).iterdir())) == 6


def test_late_event_merges_two_visits(spark, warehouse):
    visits.extend_visits(
        warehouse,
        made_up.feed(spark, make_event(1), make_event(2, date=noon_plus(hours=1))),
        "a",
    )
    assert visits.read_visits(warehouse).count() == 2
    visits.extend_visits(
        warehouse,
        made_up.feed(
            spark,
            make_event(1),
            make_event(3, date=noon_plus(minutes=30), type=ADD_TO_CART),
        ),
        "b",
    )
    assert collect_sorted_rows(visits.read_visits(warehouse)) == [
        (1, NOON, noon_plus(hours=1), 3, 2)
    ]


def test_cart_outcome_is_updated_as_purchases_arrive(spark, warehouse):
    events = [
        make_event(1, type=ADD_TO_CART),
        *[make_event(seq, date=noon_plus(minutes=seq)) for seq in (61, 60, 10, 20)],
    ]
    outcomes = []
    for batch_id, event in enumerate(events):
        carts.match_carts(warehouse, made_up.feed(spark, event), f"batch-{batch_id}")
        outcomes += collect_sorted_rows(
            warehouse.read(carts.CART_OUTCOMES), "purchased_at"
        )
    assert outcomes == [
        (None,),
        (None,),
        (noon_plus(minutes=60),),
        (noon_plus(minutes=10),),
        (noon_plus(minutes=10),),
    ]


def test_duplicate_and_late_events_do_not_update_profile(spark, warehouse):
    history = made_up.events(spark, make_event(1), make_event(2, device="tablet"))
    star_updates.init_user_dimension(
        warehouse, history, made_up.users(spark, (1, None, None))
    )
    stale_events = made_up.feed(
        spark,
        make_event(1, country="DE"),
        make_event(2, country="FR", date=noon_plus(seconds=-1)),
    )
    star_updates.update_profiles(warehouse, stale_events, "a")
    assert collect_sorted_rows(warehouse.read(DIM_USERS), "country", "device") == [
        ("US", "tablet")
    ]
    star_updates.update_profiles(
        warehouse, made_up.feed(spark, make_event(3, country="SE", device=None)), "b"
    )
    assert collect_sorted_rows(warehouse.read(DIM_USERS), "country", "device") == [
        ("SE", None)
    ]


def test_bounded_dedup_evicts_only_expired_keys(spark, warehouse, tmp_path):
    def ingest_and_count_state_rows(name: str, *events: dict) -> int:
        pq.write_table(
            create_arrow_table(NEW_EVENTS.schema, events), tmp_path / f"{name}.parquet"
        )
        dedup_query, excluded_query = dedup.start(
            read_feed(spark, f"{tmp_path}/*.parquet"), warehouse
        )
        dedup_query.awaitTermination(), excluded_query.awaitTermination()
        return dedup_query.lastProgress.stateOperators[0].numRowsTotal

    assert (
        ingest_and_count_state_rows(
            "a",
            make_event(1),
            make_event(2, date=noon_plus(days=2), received_at=noon_plus(days=1)),
        )
        == 2
    )
    assert (
        ingest_and_count_state_rows(
            "b",
            make_event(3, received_at=noon_plus(days=1)),
            make_event(4, item_id=2, received_at=noon_plus(days=1)),
        )
        == 3
    )
    assert (
        ingest_and_count_state_rows(
            "c",
            make_event(5, date=noon_plus(days=9)),
            make_event(6, item_id=3, received_at=noon_plus(days=9)),
        )
        == 1
    )
    deduplicated_rows = collect_sorted_rows(
        warehouse.read(dedup.UNIQUE_EVENTS), "date", "item_id"
    )
    assert deduplicated_rows == [
        (NOON, 1),
        (NOON, 2),
        (noon_plus(days=2), 1),
        (noon_plus(days=9), 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(dedup.EXCLUDED_FEED_ROWS), "load_seq", "reason"
    ) == [(6, "not_on_time")]
