from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import collect_sorted_rows
from tests.shops import NOON, create_arrow_table, make_event, item, items, users
from tillhouse.plans import daily_load
from tillhouse.schemas import NEW_EVENTS


def test_already_loaded_days_are_counted_but_not_reprocessed(
    spark, warehouse, tmp_path
):
    def write_and_load(**files: pa.Table) -> list[tuple]:
        for name, table in files.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        feed_df = spark.read.schema(NEW_EVENTS.schema).parquet(f"{tmp_path}/*.parquet")
        ledger_df = daily_load.load_new_days(
            warehouse, feed_df, items(spark, item(1)), users(spark)
        )
        return collect_sorted_rows(ledger_df, "received", "new_facts")

    next_noon = NOON + timedelta(days=1)
    monday_events = create_arrow_table(NEW_EVENTS.schema, [make_event(1)])
    tuesday_events = create_arrow_table(
        NEW_EVENTS.schema, [make_event(2, date=next_noon, received_at=next_noon)]
    )
    assert write_and_load(monday=monday_events) == [(1, 1)]
    # Deliberately give this column the wrong type so that any load that decodes it fails.
    corrupt_events = monday_events.drop_columns("device").append_column(
        "device", pa.array([0.5])
    )
    assert write_and_load(monday=corrupt_events, tuesday=tuesday_events) == [
        (1, 1),
        (1, 1),
    ]
