"""Load feed rows into the star schema. Streaming and daily loads share these steps, so both can write to one warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.plans import star
from tillhouse.plans.cleaning import filter_missing_country
from tillhouse.plans.updates import get_current_dimensions
from tillhouse.schemas import (
    DIM_DATE,
    FACT_SALES,
    NEW_EVENTS,
    QUARANTINE,
    STRING,
    Table,
    columns,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse

REJECTED_SALES = Table("fact_sales_refused", columns(NEW_EVENTS.schema, reason=STRING))


def add_dates(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    """Insert the event timestamps missing from the date dimension, with all their calendar fields."""
    warehouse.insert_absent(
        DIM_DATE, star.build_date_dimension(rows), ["date_id"], batch
    )


def quarantine_missing_country(
    warehouse: Warehouse, rows: DataFrame, batch: str
) -> None:
    """Quarantine rows without a country, skipping those already quarantined by an earlier batch."""
    warehouse.insert_absent(
        QUARANTINE, filter_missing_country(rows), QUARANTINE.columns, batch
    )


def append_purchase_facts(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    items: DataFrame,
    users: DataFrame,
    dedup_keys: Sequence[str],
) -> None:
    """Insert each purchase in the distinct ``rows`` as a fact, or record it with its rejection reason.

    Facts that match an existing one on ``dedup_keys`` are skipped. Items and users are re-read from
    the warehouse; ``items`` and ``users`` are fallbacks used only while it has none.
    """
    items, users = get_current_dimensions(warehouse, items, users)
    facts = star.build_facts(
        star.get_priced_purchases(rows, items), users, star.ORIGIN_FEED
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_absent(FACT_SALES, facts, dedup_keys, batch),
        lambda: warehouse.insert_absent(
            REJECTED_SALES,
            star.get_rejected_purchases(rows, items),
            ["load_seq"],
            batch,
        ),
    )
