"""Read a shop's input tables, each a ``<name>.parquet`` file or directory under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.errors import DataError
from tillhouse.operators.checks import content_checksum
from tillhouse.schemas import Table
from tillhouse.storage import glob


@dataclass(frozen=True)
class ShopReader:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return bool(glob(self.spark, self.path(table)))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def delivery(self, table: Table) -> str:
        """Return an idempotency key for the table's current contents, so a load can detect input it has already applied."""
        return f"{table.name}-{content_checksum(self.read(table))}"

    def check_schema(self, table: Table) -> None:
        """Raise ``DataError`` if a declared column is missing from the files or has a different type.

        Without this check, a missing column would silently be read as null.
        """
        actual_types = {
            field.name: field.dataType
            for field in self.spark.read.parquet(self.path(table)).schema
        }
        mismatched_fields = [
            field.simpleString()
            for field in table.schema
            if actual_types.get(field.name) != field.dataType
        ]
        if mismatched_fields:
            raise DataError(
                f"{table.name} lacks the declared columns {', '.join(mismatched_fields)}"
            )

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.SHOP_EVENTS)

    @property
    def items(self) -> DataFrame:
        return self.read(schemas.SHOP_ITEMS)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.SHOP_USERS)

    @property
    def feed(self) -> DataFrame:
        """Events that arrived after the initial log. May contain exact duplicates from redelivery."""
        return self.read(schemas.NEW_EVENTS)

    @property
    def feed_pattern(self) -> str:
        """The feed's path as a glob pattern, which Spark needs in order to stream it when it is a single file."""
        return f"{self.folder}/{{{schemas.NEW_EVENTS.name}.parquet}}"

    @property
    def item_updates(self) -> DataFrame:
        return self.read(schemas.ITEM_UPDATES)

    @property
    def user_updates(self) -> DataFrame:
        return self.read(schemas.USER_UPDATES)
