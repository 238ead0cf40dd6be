"""Factories for synthetic test rows and complete shop datasets."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas

INPUT_TABLES = [
    *schemas.STAGING_TABLES,
    schemas.NEW_EVENTS,
    schemas.ITEM_UPDATES,
    schemas.USER_UPDATES,
]
NOON = datetime(2021, 1, 4, 12)

COUNTRIES = [
    "US",
    "US",
    "US",
    "DE",
    "DE",
    "FR",
    "us",
    "Ús",
    " US",
    "\t",
    " ",
    "x" * 51,
    "",
    "  ",
    None,
]
DEVICES = [
    "mobile",
    "mobile",
    "mobile",
    "desktop",
    "Mobile",
    "",
    "\U0001f4f1" * 50,
    None,
]
TYPES = [
    *[schemas.PURCHASE] * 4,
    *[schemas.ADD_TO_CART] * 3,
    schemas.VIEW_ITEM,
    schemas.BEGIN_CHECKOUT,
    schemas.REMOVE_FROM_CART,
    "Purchase",
    None,
]
PRICES = [
    *map(
        Decimal,
        ["0", "0.01", "9.99", "10", "10", "25", "49.99", "100", "1234.56", "-5"],
    ),
    None,
]
# Offsets in seconds on both sides of every time threshold used by the jobs.
TIME_STEPS_SECONDS = [0, 0, 1, 5, 6, 10, 11, 1800, 1801, 3600, 3601, 5400]


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts, where missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_event(load_seq: int, **values) -> dict:
    """Build a purchase event with no arrival delay, overriding the defaults with ``values``."""
    defaults = {
        "user_id": 1,
        "ga_session_id": 1,
        "country": "US",
        "device": "mobile",
        "item_id": 1,
        "date": NOON,
    }
    return (
        {
            "load_seq": load_seq,
            "type": schemas.PURCHASE,
            "received_at": values.get("date") or NOON,
        }
        | defaults
        | values
    )


def item(item_id: int | None, price: str | None = "10", **values) -> dict:
    defaults = {"name": f"item {item_id}", "brand": "brand", "category": "category"}
    return (
        {"item_id": item_id, "price_in_usd": price and Decimal(price)}
        | defaults
        | values
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.SHOP_EVENTS.schema, rows)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.NEW_EVENTS.schema, rows)


def items(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.ITEM_SCHEMA, rows)


def users(spark: SparkSession, *rows) -> DataFrame:
    return create_df(spark, schemas.USER_SCHEMA, rows)


def write_shop(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table.schema, tables.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a low-cardinality shop dataset that covers combinations of nulls, ties and duplicates.

    Timestamps cluster around day and year boundaries and the March DST gap in Los Angeles.
    """
    rng = random.Random(seed)
    choice = rng.choice
    history_base_times = [
        datetime(2020, 11, 1, 1, 30),
        datetime(2020, 12, 31, 23, 59, 55),
        NOON,
        datetime(2021, 1, 9, 23, 30),
    ]
    feed_base_times = [
        datetime(2021, 3, 9, 8),
        datetime(2021, 3, 13, 23, 30),
        datetime(2021, 3, 14, 2, 29, 55),
    ]

    def random_timestamp(base_times):
        return choice(base_times) + timedelta(seconds=choice(TIME_STEPS_SECONDS))

    def random_event(base_times, previous_events):
        if previous_events and rng.random() < 0.25:
            return choice(previous_events) | {"country": choice(COUNTRIES)}
        user_id = choice([None, 1, 1, 1, 2, rng.randrange(60), rng.randrange(60)])
        return {
            "user_id": user_id,
            "ga_session_id": choice(
                [None, *[10**12 + (user_id or 0) // 3 * 4 + rng.randrange(3)] * 6]
            ),
            "country": choice(COUNTRIES),
            "device": choice(DEVICES),
            "type": choice(TYPES),
            "item_id": choice(
                [None, 1, 1, rng.randrange(18), rng.randrange(18), rng.randrange(18)]
            ),
            "date": random_timestamp(base_times) if rng.random() < 0.93 else None,
        }

    def random_item(item_id):
        return {
            "item_id": item_id,
            "name": choice(["Cap", "cap", "Café", "Cafe", "n" * 101, None]),
            "brand": choice(["Acme", "ACME", "Acme ", None]),
            "variant": choice(["S", "", " ", None]),
            "category": choice(["Hats", "Hats", "hats", "Mugs", "", None]),
            "price_in_usd": choice(PRICES),
        }

    def random_user(user_id):
        return {
            "user_id": user_id,
            "ltv": choice(PRICES),
            "date": choice([None, *history_base_times, *history_base_times]),
        }

    def random_updates(row_factory, existing_rows):
        rows = [
            choice(
                [
                    choice(existing_rows),
                    row_factory(
                        choice([None, 1, rng.randrange(len(existing_rows) + 6)])
                    ),
                ]
            )
            for _ in range(60)
        ]
        return [
            row | {"load_seq": seq, "changed_at": random_timestamp(feed_base_times)}
            for seq, row in enumerate(rows)
        ]

    history_events, feed_events = [], []
    for seq in range(1500):
        history_events.append(
            random_event([*history_base_times, feed_base_times[2]], history_events)
            | {"load_seq": 3 * seq}
        )
    for seq in range(900):
        row = random_event(feed_base_times, choice([history_events, feed_events]))
        delay = timedelta(
            seconds=choice(
                [
                    0,
                    0.5,
                    2,
                    2,
                    -90,
                    3600,
                    3600.001,
                    86400,
                    86400.001,
                    -86400,
                    -86401,
                    9e5,
                ]
            )
        )
        feed_events.append(
            row
            | {
                "load_seq": 2 * seq,
                "received_at": (row["date"] or feed_base_times[0]) + delay,
            }
        )
    feed_events += rng.choices(feed_events, k=90)
    item_rows = [random_item(item_id) for item_id in range(2, 16)] + [item(1)]
    user_rows = [random_user(user_id) for user_id in range(1, 50)]
    tables = {
        "shop_events": history_events,
        "new_events": feed_events,
        "shop_items": item_rows,
        "shop_users": user_rows,
        "item_updates": random_updates(random_item, item_rows),
        "user_updates": random_updates(random_user, user_rows),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
