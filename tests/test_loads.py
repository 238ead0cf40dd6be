"""Test each batch load rule on a minimal dataset."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.running import run_incrementally, side_by_side
from tests.shops import (
    NOON,
    make_event,
    events,
    feed,
    create_df,
    item,
    items,
    users,
    write_shop,
)
from tillhouse.errors import DataError
from tillhouse.plans import (
    cleaning,
    daily_load,
    day_folders,
    event_ids,
    jobs,
    mart_refresh,
    marts,
    star,
    updates,
)
from tillhouse.quality import keys
from tillhouse.quality.jobs import harmonized_product_sales
from tillhouse.schemas import DIM_ITEM, FACT_SALES, ITEM_UPDATES, QUARANTINE
from tillhouse.specs import load_spec_sql


def day(offset: int):
    return NOON + timedelta(days=offset)


def test_deduplication_never_prefers_row_with_missing_country(spark):
    events_df = events(
        spark,
        make_event(1, country=" "),
        make_event(3, country="DE"),
        make_event(2, country="\t"),
        make_event(4, device=None),
    )
    cleaned_df = cleaning.clean_event_log(events_df)
    assert collect_sorted_rows(cleaned_df, "load_seq", "country") == [
        (2, "\t"),
        (4, "US"),
    ]
    assert collect_sorted_rows(
        cleaning.clean_event_log(cleaned_df)
    ) == collect_sorted_rows(cleaned_df)
    with pytest.raises(DataError, match="more than once"):
        cleaning.assert_no_duplicates(events_df)


def test_dropped_duplicate_does_not_affect_user_profile(spark):
    events_df = events(
        spark,
        make_event(1),
        make_event(2, device=None),
        make_event(3, country="DE"),
        make_event(4, user_id=2, date=None),
    )
    dim_user_df = star.build_user_dimension(
        users(spark, (1,), (2,), (3,)), cleaning.latest_event_candidates(events_df)
    )
    assert collect_sorted_rows(dim_user_df, "user_id", "country", "device") == [
        (1, "US", None),
        (2, "US", "mobile"),
        (3, None, None),
    ]


def test_customer_and_ltv_marts_define_total_sessions_differently(spark):
    events_df = events(
        spark,
        make_event(1),
        make_event(2, item_id=2),
        make_event(3, ga_session_id=None),
    )
    sales_df = star.extract_sales(events_df, items(spark, item(1, "1"), item(2, "2")))
    assert collect_sorted_rows(marts.build_customer_mart(sales_df)) == [
        (1, "US", "mobile", 1, Decimal(3), 1.5)
    ]
    assert collect_sorted_rows(
        marts.build_ltv_mart(sales_df, users(spark, (1,), (2,)))
    ) == [(1, None, 2, Decimal(3), 1.5)]


@pytest.mark.parametrize("name, measure", marts.SERVING_ORDER.items())
def test_marts_are_queryable_by_name_and_sorted_by_measure(spark, shops, name, measure):
    getattr(jobs, name)(spark, shops["small"])
    values = [row[measure] for row in spark.sql(f"SELECT * FROM {name}").collect()]
    assert values == sorted(values, reverse=True) and len(set(values)) > 1


def test_purchases_are_counted_regardless_of_majority_casing(spark, tmp_path):
    event_rows = [
        make_event(seq, user_id=seq, type=event_type)
        for seq, event_type in enumerate(["Purchase", "Purchase", "purchase"])
    ]
    mart_df = harmonized_product_sales(
        spark,
        write_shop(tmp_path, {"shop_events": event_rows, "shop_items": [item(1)]}),
    )
    assert collect_sorted_rows(mart_df, "purchase_count") == [(3,)]


def test_duplicate_item_id_fails_load_before_writing(spark, warehouse):
    with pytest.raises(DataError, match="1 is repeated"):
        star.write_item_dimension(warehouse, items(spark, item(1), item(1)))
    assert not warehouse.has(DIM_ITEM)


def test_staging_schema_mismatch_fails_refresh(spark, tmp_path):
    data_dir = write_shop(tmp_path, {})
    pq.write_table(pa.table({"user_id": ["1"]}), tmp_path / "shop_users.parquet")
    with pytest.raises(
        DataError, match="shop_users lacks the declared columns user_id:bigint, ltv"
    ):
        jobs.warehouse_full_refresh(spark, data_dir)


def test_full_refresh_overwrites_existing_data(spark, shops, warehouse):
    jobs.incremental_daily_load(spark, shops["odd"], warehouse.root)
    inventory_df = jobs.warehouse_full_refresh(spark, shops["empty"], warehouse.root)
    assert collect_sorted_rows(inventory_df, "row_count") == [(0,)] * 6
    assert warehouse.read(FACT_SALES).isEmpty()


def test_every_star_schema_constraint_reports_violations(spark):
    orphan = {"fact_id": 1, "user_id": 9, "item_id": 9, "date_id": NOON}
    facts_df = create_df(spark, FACT_SALES.schema, [{"fact_id": 1}, orphan])
    dates_df = create_df(spark, "date_id timestamp_ntz", [(None,)])
    report_df = keys.count_star_violations(
        facts_df, users(spark, (1,), (1,)), items(spark, item(None)), dates_df
    )
    assert [row.violations > 0 for row in report_df.collect()] == [True] * 10


def test_rejected_purchases_are_stored_with_each_violated_rule(spark, warehouse):
    feed_df = feed(
        spark,
        make_event(1),
        make_event(2, user_id=None, item_id=9),
        make_event(2, user_id=None, item_id=9),
    )
    dates_df = star.build_date_dimension(feed_df)
    keys.validate_purchases(
        warehouse, feed_df, users(spark, (1,)), items(spark, item(1)), dates_df
    )
    rejected_df = warehouse.read_report(keys.REJECTED_PURCHASES)
    assert collect_sorted_rows(rejected_df, "load_seq", "rule_name") == [
        (2, "item_key"),
        (2, "user_id_null"),
    ]


def test_event_ids_are_stable_across_loads(spark, warehouse):
    event_ids.number_events(
        warehouse,
        events(spark, make_event(50), make_event(20), make_event(30, country=None)),
        "log",
    )
    event_ids.number_events(
        warehouse, events(spark, make_event(50), make_event(10)), "log"
    )
    assert collect_sorted_rows(
        warehouse.read(event_ids.NUMBERED_EVENTS), "event_id", "load_seq"
    ) == [(1, 20), (2, 50), (3, 10)]


def test_incremental_and_single_batch_loads_produce_same_ledger(spark, warehouse):
    first_day = [make_event(1), make_event(1), make_event(2, country="")]
    second_day = [
        make_event(3, received_at=day(1)),
        make_event(4, ga_session_id=None, received_at=day(1)),
    ]
    items_df = items(spark, item(1))
    users_df = users(spark)
    for batch in (first_day[1:], first_day, first_day + second_day, second_day):
        incremental_df = daily_load.load_new_days(
            warehouse, feed(spark, *batch), items_df, users_df
        )
    single_batch_df = daily_load.load_new_days(
        warehouse.open(spark), feed(spark, *first_day, *second_day), items_df, users_df
    )
    expected = [
        (date(2021, 1, 4), 3, 1, 1, 1, 0, 1, Decimal(10)),
        (date(2021, 1, 5), 2, 0, 1, 1, 1, 1, Decimal(10)),
    ]
    assert (
        collect_sorted_rows(incremental_df)
        == collect_sorted_rows(single_batch_df)
        == expected
    )
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "load_seq") == [(2,)]


def test_only_partitions_with_new_sales_are_rewritten(spark, warehouse):
    def list_partition_files(sale_day: str) -> list[Path]:
        return list(
            Path(
                warehouse.path(day_folders.SALES_BY_DAY.name), f"sale_day={sale_day}"
            ).glob("*.parquet")
        )

    def build_sales(*rows: dict):
        return star.extract_sales(events(spark, *rows), items(spark, item(1)))

    day_folders.init_partitions(
        warehouse, build_sales(make_event(1), make_event(2, date=day(1)))
    )
    unchanged_files = list_partition_files("2021-01-04")
    stale_files = list_partition_files("2021-01-05")
    day_folders.reload_partitions(
        warehouse,
        build_sales(
            make_event(7),
            make_event(8, date=day(1), user_id=2),
            make_event(9, date=day(2)),
        ),
        "late",
    )
    assert (
        list_partition_files("2021-01-04") == unchanged_files
        and list_partition_files("2021-01-05") != stale_files
    )
    assert collect_sorted_rows(
        day_folders.build_partition_report(warehouse, "late"),
        "rows_before",
        "rows_after",
        "action",
    ) == [
        (0, 1, "created"),
        (1, 1, "untouched"),
        (1, 2, "rewritten"),
    ]


def test_zero_price_sale_in_existing_session_updates_mart(spark, warehouse):
    for seq, action in enumerate(["inserted", "updated"]):
        sales_df = star.extract_sales(
            events(spark, make_event(seq, date=day(seq))), items(spark, item(1, "0"))
        )
        mart_df = mart_refresh.merge_sales(warehouse, sales_df, action)
        assert collect_sorted_rows(mart_df) == [
            (1, "US", "mobile", 1, Decimal(0), 0.0, action)
        ]


def test_stale_update_in_later_batch_is_ignored(spark, warehouse):
    def merge_batch(batch_id: str, *rows: dict):
        updates_df = create_df(spark, ITEM_UPDATES.schema, rows)
        merged_df = updates.merge_updates(
            warehouse, updates.CURRENT_ITEMS, updates_df, batch_id
        )
        return collect_sorted_rows(merged_df, "price_in_usd", "action")

    updates.init_state_table(
        warehouse, updates.CURRENT_ITEMS, items(spark, item(1, "10"))
    )
    assert merge_batch("a", item(1, None, load_seq=1, changed_at=day(2))) == [
        (None, "updated")
    ]
    assert merge_batch("b", item(1, "30", load_seq=2, changed_at=day(1))) == [
        (None, "unchanged")
    ]


@pytest.mark.parametrize(
    "job, table, needs_load_order, about_the_last_step",
    [
        ("incremental_mart_refresh", "new_events", True, ["action"]),
        ("reload_late_days", "new_events", False, ["action", "rows_before"]),
        ("merge_item_updates", "item_updates", False, ["action"]),
        ("merge_user_updates", "user_updates", False, ["action"]),
    ],
)
@side_by_side
def test_three_incremental_batches_match_single_batch(
    spark, shops, job, table, needs_load_order, about_the_last_step
):
    rows = pq.read_table(f"{shops['odd']}/{table}.parquet")
    rows, batch_size = rows.sort_by("load_seq") if needs_load_order else rows, len(
        rows
    ) // 3
    result_df = run_incrementally(
        spark,
        job,
        shops["odd"],
        [rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]],
        table,
    )
    query = f"SELECT * EXCLUDE ({', '.join(about_the_last_step)}) FROM ({load_spec_sql('plans', job)})"
    assert_matches_sql(
        result_df.drop(*about_the_last_step).toArrow(), query, shops["odd"]
    )
