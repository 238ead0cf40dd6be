from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.running import create_isolated_session
from tests.shops import NOON, create_df
from tillhouse import storage
from tillhouse.errors import DataError
from tillhouse.plans.serving import publish_table
from tillhouse.schemas import LONG, TIMESTAMP_NTZ, Table, columns
from tillhouse.session import run_in_parallel
from tillhouse.sources.day_partitions import build_day_filter
from tillhouse.sources.loads import Load, get_active_loads, select_batches_to_compact
from tillhouse.sources.warehouse import Warehouse

PLAIN_TABLE = Table("plain", columns(key=LONG, value=LONG))
UPSERT_TABLE = Table("keyed", PLAIN_TABLE.schema, upsert_key=("key",))
PARTITIONED_TABLE = Table(
    "dated", columns(key=LONG, time=TIMESTAMP_NTZ), by_day_of="time"
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, PLAIN_TABLE.schema, rows)


def read_raw_parquet(warehouse, table):
    return collect_sorted_rows(
        warehouse.spark.read.parquet(warehouse.path(table.name)), *table.columns
    )


def test_unwritten_table_is_empty(warehouse):
    assert not warehouse.has(PLAIN_TABLE)
    assert (
        warehouse.read(PLAIN_TABLE).schema == PLAIN_TABLE.schema
        and warehouse.read(PLAIN_TABLE).isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        warehouse.read_report("plain")


def test_table_can_be_overwritten_with_its_own_rows(warehouse, pairs):
    warehouse.replace(PLAIN_TABLE, pairs((1, 1)))
    warehouse.append(PLAIN_TABLE, pairs((2, 2)), "a")
    warehouse.replace(PLAIN_TABLE, warehouse.read(PLAIN_TABLE).filter("key = 2"))
    assert collect_sorted_rows(warehouse.read(PLAIN_TABLE)) == [(2, 2)]
    assert not warehouse.holds(PLAIN_TABLE, "a")
    assert (
        read_raw_parquet(warehouse, PLAIN_TABLE) == [(2, 2)]
        and warehouse.superseded("plain") == []
    )


def test_overwrite_archives_loads_from_previous_run(spark, warehouse, pairs):
    warehouse.replace(PLAIN_TABLE, pairs((1, 1)))
    uncommitted_dir = Path(warehouse.path(f"plain/{Load.new(0, 2, 'start').name}"))
    pairs((9, 9)).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    Warehouse(spark, warehouse.root).replace(PLAIN_TABLE, pairs((2, 2)))
    assert read_raw_parquet(warehouse, PLAIN_TABLE) == [(2, 2)]
    assert [
        collect_sorted_rows(spark.read.parquet(path), "key")
        for path in warehouse.superseded("plain")
    ] == [[(1,)], [(9,)]]


def test_initial_load_is_written_once_and_preserves_existing_batches(warehouse, pairs):
    warehouse.append(PLAIN_TABLE, pairs((2, 2)), "a")
    warehouse.start(PLAIN_TABLE, lambda: pairs((1, 1)))
    warehouse.start(PLAIN_TABLE, lambda: pairs((3, 3)))
    assert collect_sorted_rows(warehouse.read(PLAIN_TABLE)) == [(1, 1), (2, 2)]


def test_compaction_bounds_directory_count_and_write_amplification():
    loads, batches_rewritten, max_active_loads = [], 0, 0
    for batch_id in range(1, 20_001):
        loads.append(Load.new(batch_id, batch_id, f"job-{batch_id}"))
        while to_compact := select_batches_to_compact(loads):
            batches_rewritten += to_compact[-1].last - to_compact[0].first + 1
            loads = get_active_loads([*loads, Load.folding(to_compact)])
        max_active_loads = max(max_active_loads, len(loads))
    assert max_active_loads < 36 and batches_rewritten < 4 * 20_000
    assert [load.first for load in loads] == [1] + [
        load.last + 1 for load in loads[:-1]
    ]


def test_compacted_batch_is_not_reapplied(warehouse, pairs):
    warehouse.accumulate(UPSERT_TABLE, pairs((0, 1)), "stopped-1")
    for batch_id in range(9):
        warehouse.accumulate(UPSERT_TABLE, pairs((1, 1)), f"busy-{batch_id}")
    assert collect_sorted_rows(
        warehouse.accumulate(UPSERT_TABLE, pairs((0, 1)), "stopped-1")
    ) == [(0, 1)]
    assert collect_sorted_rows(warehouse.read(UPSERT_TABLE)) == [(0, 1), (1, 9)]
    assert len(list(Path(warehouse.path(UPSERT_TABLE.name)).iterdir())) == 3


def test_compaction_rolls_back_on_data_mismatch(warehouse, pairs, monkeypatch):
    warehouse.replace(PLAIN_TABLE, pairs((1, 1)))
    warehouse.append(PLAIN_TABLE, pairs((2, 2)))
    original_write = Warehouse._write
    monkeypatch.setattr(
        Warehouse,
        "_write",
        lambda self, table, df, load: original_write(self, table, df.limit(1), load),
    )
    with pytest.raises(DataError, match="differs"):
        warehouse.compact(PLAIN_TABLE)
    assert read_raw_parquet(warehouse, PLAIN_TABLE) == [(1, 1), (2, 2)]


def test_failed_write_is_not_visible_to_readers(spark, warehouse, pairs):
    warehouse.replace(PLAIN_TABLE, pairs((1, 1)))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(PLAIN_TABLE, failing_df)
    assert collect_sorted_rows(warehouse.read(PLAIN_TABLE)) == [(1, 1)]
    assert (
        collect_sorted_rows(warehouse.replace(PLAIN_TABLE, pairs((2, 2))))
        == collect_sorted_rows(warehouse.read(PLAIN_TABLE))
        == [(2, 2)]
    )


def test_named_run_skips_completed_writes(warehouse, pairs):
    monday = replace(warehouse, run="monday")
    tuesday = replace(warehouse, run="tuesday")
    monday.replace(PLAIN_TABLE, pairs((1, 1)))
    assert collect_sorted_rows(monday.replace(PLAIN_TABLE, pairs((2, 2)))) == [(1, 1)]
    assert collect_sorted_rows(tuesday.replace(PLAIN_TABLE, pairs((2, 2)))) == [(2, 2)]


def test_upserts_are_idempotent_even_after_compaction(warehouse, pairs):
    warehouse.replace(UPSERT_TABLE, pairs((1, 1), (2, 2), (None, 3)))
    warehouse.append(UPSERT_TABLE, pairs((2, 20), (None, 30)), "a")
    warehouse.append(UPSERT_TABLE, pairs((2, None), (4, 4)), "b")
    expected = [(1, 1), (2, None), (4, 4), (None, 30)]
    assert collect_sorted_rows(warehouse.read(UPSERT_TABLE)) == expected
    assert collect_sorted_rows(warehouse.append(UPSERT_TABLE, pairs((9, 9)), "a")) == [
        (2, 20),
        (None, 30),
    ]
    assert collect_sorted_rows(warehouse.read_before(UPSERT_TABLE, "b")) == [
        (1, 1),
        (2, 20),
        (None, 30),
    ]
    warehouse.compact(UPSERT_TABLE)
    assert collect_sorted_rows(warehouse.append(UPSERT_TABLE, pairs((9, 9)), "b")) == [
        (2, None),
        (4, 4),
    ]
    assert (
        collect_sorted_rows(warehouse.read(UPSERT_TABLE))
        == read_raw_parquet(warehouse, UPSERT_TABLE)
        == expected
    )


def test_totals_accumulate_once_per_batch(warehouse, pairs):
    for batch_label in "aab":
        warehouse.accumulate(
            UPSERT_TABLE, pairs((1, 1), (1, 2), (None, 5)), batch_label
        )
    assert collect_sorted_rows(warehouse.read(UPSERT_TABLE)) == [(1, 6), (None, 10)]


def test_partitions_are_pruned_to_days_of_incoming_rows(spark, warehouse):
    existing_rows = [
        (1, NOON),
        (2, NOON + timedelta(days=1)),
        (3, NOON + timedelta(days=2)),
        (4, None),
    ]
    warehouse.replace(
        PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE.schema, existing_rows)
    )
    assert (
        len(list(Path(warehouse.path(PARTITIONED_TABLE.name)).glob("*/part_day=*")))
        == 4
    )
    for file in Path(warehouse.path(PARTITIONED_TABLE.name)).glob(
        "*/part_day=2021-01-06/*.parquet"
    ):
        file.write_text("damaged for the test, so that reading it would fail")
    incoming_df = create_df(
        spark, PARTITIONED_TABLE.schema, [(1, NOON), (5, NOON), (4, None)]
    )
    assert collect_sorted_rows(
        warehouse.read(PARTITIONED_TABLE, build_day_filter(incoming_df, "time")), "key"
    ) == [(1,), (4,)]
    assert collect_sorted_rows(
        warehouse.read(
            PARTITIONED_TABLE, build_day_filter(incoming_df, "time", margin=1)
        ),
        "key",
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        warehouse.insert_absent(
            PARTITIONED_TABLE, incoming_df, PARTITIONED_TABLE.columns, "a"
        )
    ) == [(5, NOON)]


def test_anti_joins_small_batch_against_large_table(spark):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}
    )
    warehouse = Warehouse.open(session)
    warehouse.replace(
        PLAIN_TABLE,
        session.range(100_000).selectExpr("nullif(id, 5) AS key", "id AS value"),
    )
    small_df = create_df(session, PLAIN_TABLE.schema, [(4, 0), (5, 0), (None, 0)])
    assert collect_sorted_rows(warehouse.absent(PLAIN_TABLE, small_df, ["key"])) == [
        (5, 0)
    ]


def test_published_tables_can_be_read_with_sql_from_another_session(
    spark, warehouse, pairs
):
    warehouse.replace(UPSERT_TABLE, pairs((1, 1)))
    warehouse.append(UPSERT_TABLE, pairs((1, 2)))
    warehouse.replace(PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE.schema, []))
    for table in (UPSERT_TABLE, UPSERT_TABLE, PARTITIONED_TABLE):
        publish_table(warehouse, table, "published")
    assert collect_sorted_rows(
        spark.newSession().sql("SELECT * FROM published.keyed")
    ) == [(1, 2)]
    warehouse.append(UPSERT_TABLE, pairs((1, 3)))
    assert collect_sorted_rows(
        spark.newSession().sql("SELECT * FROM published.keyed")
    ) == [(1, 3)]
    assert (
        spark.table("published.dated").dtypes
        == warehouse.read(PARTITIONED_TABLE).dtypes
    )


def test_rejects_invalid_batch_label_and_upsert_key(warehouse, pairs):
    with pytest.raises(ValueError, match="folder name"):
        warehouse.append(PLAIN_TABLE, pairs((1, 1)), "../elsewhere")
    with pytest.raises(ValueError, match="must be in the key"):
        replace(PARTITIONED_TABLE, upsert_key=("key",))


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    file, *_ = storage.materialize(pairs((1, 1))).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    unscoped_dir = storage.create_scratch_folder(spark)
    with storage.scratch_scope(spark):
        (scoped_dir,) = run_in_parallel(
            spark, lambda: storage.create_scratch_folder(spark)
        )
        assert Path(scoped_dir).is_dir()
    assert Path(unscoped_dir).is_dir() and not Path(scoped_dir).exists()


def test_parallel_steps_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
