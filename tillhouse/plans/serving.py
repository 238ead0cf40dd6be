"""Expose the warehouse to SQL users as temporary views, or as persistent views in a catalog such as a Hive metastore."""

from tillhouse.plans import marts, staging
from tillhouse.schemas import STAR_TABLES, Table
from tillhouse.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views for the staging and star tables, and for the marts over the current facts."""
    warehouse.require(*STAR_TABLES)
    staged = [
        table
        for source in staging.CSV_SOURCES
        for table in (source.table, source.rejects)
        if warehouse.has(table)
    ]
    for table in (*staged, *STAR_TABLES):
        warehouse.read(table).createOrReplaceTempView(table.name)
    marts.register_current_marts(warehouse)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(warehouse: Warehouse, table: Table, database: str) -> None:
    """Compact the table and create the view ``<database>.<table>`` over its directory, so later loads are visible too."""
    warehouse.compact(table)
    source = f"parquet.{_quote_identifier(warehouse.path(table.name))}"
    if table.upsert_key:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(_quote_identifier, table.upsert_key))} ORDER BY load DESC)"
        source = (
            f"(SELECT *, {row_number_sql} AS recency FROM {source}) WHERE recency = 1"
        )
    if warehouse.read(table).isEmpty():
        # An empty table may have no files to infer the schema from.
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in table.schema
        ]
        query = f"SELECT {', '.join(null_columns)} LIMIT 0"
    else:
        query = (
            f"SELECT {', '.join(map(_quote_identifier, table.columns))} FROM {source}"
        )
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(table.name)} AS {query}"
    )


def publish(warehouse: Warehouse, database: str) -> None:
    """Write the marts from the current star schema, then publish both as catalog views in ``database``."""
    warehouse.require(*STAR_TABLES)
    mart_tables = marts.write_marts(
        warehouse, *map(warehouse.read, marts.SOURCE_TABLES)
    )
    for table in (
        *STAR_TABLES,
        *[Table(name, mart.schema) for name, mart in mart_tables.items()],
    ):
        publish_table(warehouse, table, database)
