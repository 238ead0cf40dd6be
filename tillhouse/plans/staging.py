"""Load the event, item and user CSV exports into typed staging tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.schemas import (
    EVENT_SCHEMA,
    ITEM_SCHEMA,
    LOAD_ORDER,
    LONG,
    STRING,
    USER_SCHEMA,
    Table,
    columns,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import LOADED, read_lines, to_records
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

MISSING_KEY = "missing_key"
DUPLICATE_KEY = "repeated_key"

# Lineage columns that trace each record back to its source file and line.
SOURCE_POSITION_SCHEMA = columns(LOAD_ORDER, file_name=STRING, line_no=LONG)


@dataclass(frozen=True)
class CsvSource:
    """A CSV source definition: its fields in file order and an optional primary key."""

    name: str
    fields: StructType
    primary_key: str | None = None

    @property
    def table(self) -> Table:
        return Table(self.name, columns(SOURCE_POSITION_SCHEMA, self.fields))

    @property
    def rejects(self) -> Table:
        return Table(
            f"{self.name}_rejects",
            columns(SOURCE_POSITION_SCHEMA, status=STRING, raw_text=STRING),
        )


EVENTS = CsvSource("events", EVENT_SCHEMA)
ITEMS = CsvSource("items", ITEM_SCHEMA, primary_key="item_id")
USERS = CsvSource("users", USER_SCHEMA, primary_key="user_id")
CSV_SOURCES = (EVENTS, ITEMS, USERS)


def _enforce_primary_key(records: DataFrame, key: str) -> DataFrame:
    """Mark parsed records as rejected if their key is null or duplicates an earlier record's key.

    Only the keys are shuffled. Full records are joined only to the duplicate keys, which are usually few.
    """
    is_parsed = F.col("status") == LOADED
    by_key = records.filter(is_parsed & all_not_null(key)).groupBy(key)
    duplicate_keys = by_key.agg(
        F.min("load_seq").alias("first_seq"), F.count("*").alias("uses")
    ).filter("uses > 1")
    status = (
        F.when(~is_parsed, F.col("status"))
        .when(F.isnull(key), MISSING_KEY)
        .when(F.col("load_seq") > F.col("first_seq"), DUPLICATE_KEY)
        .otherwise(LOADED)
    )
    joined = lookup_join(
        records, materialize(duplicate_keys), [key], "left", spread_by=["load_seq"]
    )
    return joined.withColumn("status", status).select(records.columns)


def load_csv(
    warehouse: Warehouse, source: CsvSource, folder: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Overwrite a staging table with the valid records in ``folder`` and return it.

    Invalid records overwrite the rejects table, with their file, line number, raw text and reason.
    If several records share a primary key, only the first is loaded.
    """
    lines = read_lines(warehouse.spark.read, folder, csv)
    records = to_records(lines, source.fields, csv, keep_text=bool(source.primary_key))
    if source.primary_key:
        records = _enforce_primary_key(records, source.primary_key)
    staged, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            source.table, records.filter(F.col("status") == LOADED)
        ),
        lambda: warehouse.replace(
            source.rejects, records.filter(F.col("status") != LOADED)
        ),
    )
    return staged


def read_load_status(warehouse: Warehouse, source: CsvSource) -> DataFrame:
    """Return each stored record's source position and ``status``, plus its values if it was loaded."""
    loaded = warehouse.read(source.table).withColumn("status", F.lit(LOADED))
    return union_by_name([warehouse.read(source.rejects).drop("raw_text"), loaded])
