"""End-to-end CLI tests, from CSV ingestion to a published database. All records are synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.shops import create_arrow_table, make_event
from tillhouse.cli import all_jobs, main
from tillhouse.errors import DataError
from tillhouse.plans.staging import EVENTS
from tillhouse.schemas import NEW_EVENTS

EXPORT = {
    "events": [
        "user_id,ga_session_id,country,device,type,item_id,date",
        "1,1,US,mobile,purchase,1,2021-01-04 12:00:00",
        "1,1,US,mobile,purchase,001,2021-01-04 12:00:00",
        "1,1,,mobile,view_item,1,2021-01-04 11:00:00",
        "9,,DE,desktop,purchase,1,2021-01-05 12:00:00",
        "not an event",
    ],
    "items": [
        "id,name,brand,variant,category,price_in_usd",
        '1,"Cap, red",Acme,,Hats,10.00',
    ],
    "users": ["id,ltv,date", "1,25.50,2020-12-01 08:00:00", "2,0,"],
}


@pytest.fixture
def export(tmp_path):
    for name, records in EXPORT.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text("\n".join(records))
    return [str(tmp_path / name) for name in EXPORT]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_run_prints_or_writes_result(spark, shops, tmp_path, capsys):
    main(["run", "quality_audit", shops["odd"], "--warehouse", str(tmp_path)])
    assert (
        "events_duplicates_after" in capsys.readouterr().out
        and (tmp_path / "quality_audit").is_dir()
    )
    main(
        ["run", "category_revenue", shops["odd"], "--result", str(tmp_path / "result")]
    )
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "result")), "category_revenue", shops["odd"]
    )
    with pytest.raises(SystemExit, match="uses no warehouse"):
        main(["run", "purchase_funnel", shops["odd"], "--warehouse", str(tmp_path)])


def test_ingests_csv_and_feed_then_publishes_database(
    spark, warehouse, export, tmp_path, capsys
):
    for _ in range(2):
        main(["load-csv", *export, warehouse.root, "--run", "first"])
    assert collect_sorted_rows(spark.table("user_ltv_summary")) == [
        (1, Decimal("25.50"), 1, Decimal(10), 10.0)
    ]
    assert collect_sorted_rows(
        warehouse.read(EVENTS.rejects), "line_no", "raw_text"
    ) == [(6, "not an event")]
    assert collect_sorted_rows(
        warehouse.read_report("orphan_events"), "key_column", "missing_id"
    ) == [("user_id", 9)]
    assert collect_sorted_rows(
        warehouse.read_report("duplicate_event_rows"), "duplicate_count"
    ) == [(2,)]

    (tmp_path / "feed").mkdir()
    pq.write_table(
        create_arrow_table(
            NEW_EVENTS.schema, [make_event(1), make_event(2, user_id=2)]
        ),
        tmp_path / "feed" / "a.parquet",
    )
    main(["follow", str(tmp_path / "feed"), warehouse.root])
    capsys.readouterr()
    main(
        [
            "sql",
            warehouse.root,
            "SELECT sum(total_revenue) + (SELECT count(*) FROM users) FROM user_ltv_summary",
        ]
    )
    assert "22.00" in capsys.readouterr().out
    main(["publish", warehouse.root, "shop"])
    assert collect_sorted_rows(spark.table("shop.fact_sales"), "user_id") == [
        (1,),
        (2,),
        (9,),
    ]
    assert collect_sorted_rows(spark.table("shop.sales_by_item_category")) == [
        ("Hats", "Cap, red", "Acme", 2, Decimal(20), 10.0)
    ]

    main(["superseded", warehouse.root, "dim_item", "user_ltv_summary"])
    (superseded_dir,) = capsys.readouterr().out.split()
    assert warehouse.path("_superseded/user_ltv_summary") in superseded_dir


def test_watched_files_are_appended_to_staging_and_included_in_rebuild(
    spark, warehouse, export, tmp_path
):
    main(["load-csv", *export, warehouse.root])
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "more.csv").write_text(
        "2;1;us;mobile;PURCHASE;1;2021-01-06 12:00:00\n" * 2
    )
    main(
        [
            "watch-csv",
            str(tmp_path / "landing"),
            warehouse.root,
            "--separator",
            ";",
            "--header-lines",
            "0",
        ]
    )
    assert collect_sorted_rows(warehouse.read(EVENTS.table), "load_seq") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
    main(["rebuild", warehouse.root, "--merge-spellings"])
    assert collect_sorted_rows(
        spark.table("customer_purchase_summary"), "user_id", "country"
    ) == [(1, "US"), (2, "US")]


def test_follow_requires_existing_star_schema(spark, warehouse, tmp_path):
    with pytest.raises(DataError, match="run a full load first"):
        main(["follow", str(tmp_path), warehouse.root])
