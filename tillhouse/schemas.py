"""Explicit schemas for the shop's input tables and the star schema. Schema inference is not used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
REVENUE = DecimalType(20, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    If ``upsert_key`` is set, a new row replaces the existing row with the same key.
    If ``by_day_of`` is set, the table is partitioned by day on that column.
    """

    name: str
    schema: StructType
    upsert_key: tuple[str, ...] = ()
    by_day_of: str | None = None

    def __post_init__(self) -> None:
        if self.upsert_key and self.by_day_of and self.by_day_of not in self.upsert_key:
            raise ValueError(
                f"{self.name}: {self.by_day_of} must be in the key, or a row could change partition"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


EVENT_SCHEMA = columns(
    user_id=LONG,
    ga_session_id=LONG,
    country=STRING,
    device=STRING,
    type=STRING,
    item_id=LONG,
    date=TIMESTAMP_NTZ,
)
ITEM_SCHEMA = columns(
    item_id=LONG,
    name=STRING,
    brand=STRING,
    variant=STRING,
    category=STRING,
    price_in_usd=AMOUNT,
)
USER_SCHEMA = columns(user_id=LONG, ltv=AMOUNT, date=TIMESTAMP_NTZ)
LOAD_ORDER = columns(load_seq=LONG)

# Event type values.
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
EVENT_TYPES = [VIEW_ITEM, ADD_TO_CART, REMOVE_FROM_CART, BEGIN_CHECKOUT, PURCHASE]

# Deduplication key for events; country is deliberately excluded. The date comes first because
# Spark sorts fastest when the leading column is nearly unique.
EVENT_KEY = ["date", "user_id", "ga_session_id", "item_id", "type", "device"]
# Session ids are not unique across users, so the key includes the user id.
SESSION_KEY = ["user_id", "ga_session_id"]
# The variants of a product are separate items that share these columns.
PRODUCT_KEY = ["category", "name", "brand"]

SHOP_EVENTS = Table("shop_events", columns(LOAD_ORDER, EVENT_SCHEMA))
SHOP_ITEMS = Table("shop_items", ITEM_SCHEMA)
SHOP_USERS = Table("shop_users", USER_SCHEMA)
STAGING_TABLES = (SHOP_EVENTS, SHOP_ITEMS, SHOP_USERS)

NEW_EVENTS = Table(
    "new_events", columns(LOAD_ORDER, EVENT_SCHEMA, received_at=TIMESTAMP_NTZ)
)
OUTLET_EVENTS = Table("outlet_events", SHOP_EVENTS.schema)
ITEM_UPDATES = Table(
    "item_updates", columns(LOAD_ORDER, ITEM_SCHEMA, changed_at=TIMESTAMP_NTZ)
)
USER_UPDATES = Table(
    "user_updates", columns(LOAD_ORDER, USER_SCHEMA, changed_at=TIMESTAMP_NTZ)
)

QUARANTINE = Table("events_with_missing_country", SHOP_EVENTS.schema)
CLEAN_EVENTS = Table("clean_events", SHOP_EVENTS.schema, by_day_of="date")
DIM_USERS = Table(
    "dim_users",
    columns(USER_SCHEMA, country=STRING, device=STRING, last_event_at=TIMESTAMP_NTZ),
    upsert_key=("user_id",),
)
DIM_ITEM = Table(
    "dim_item",
    columns(
        item_id=LONG, name=STRING, category=STRING, brand=STRING, price_in_usd=AMOUNT
    ),
    upsert_key=("item_id",),
)
DIM_DATE = Table(
    "dim_date",
    columns(date_id=TIMESTAMP_NTZ, year=INT, month=INT, day=INT, day_of_week=STRING),
    by_day_of="date_id",
)
FACT_SALES = Table(
    "fact_sales",
    columns(
        fact_id=LONG,
        load_seq=LONG,
        user_id=LONG,
        item_id=LONG,
        price_in_usd=AMOUNT,
        brand=STRING,
        category=STRING,
        device=STRING,
        country=STRING,
        ltv=AMOUNT,
        ga_session_id=LONG,
        date_id=TIMESTAMP_NTZ,
        month=INT,
        day=INT,
        day_of_week=STRING,
        loaded_on=DATE,
    ),
    by_day_of="date_id",
)
STAR_TABLES = (QUARANTINE, CLEAN_EVENTS, DIM_USERS, DIM_ITEM, DIM_DATE, FACT_SALES)
# Star schema tables that grow with event volume.
EVENT_TABLES = (QUARANTINE, CLEAN_EVENTS, DIM_DATE, FACT_SALES)
