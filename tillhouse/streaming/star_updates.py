"""Micro-batch handlers that incrementally update the fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import feed_facts, marts, star
from tillhouse.plans.cleaning import (
    clean_event_log,
    latest_event_candidates,
    filter_with_country,
)
from tillhouse.schemas import CLEAN_EVENTS, DIM_USERS, EVENT_KEY, SHOP_EVENTS, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse

LATEST_USER_EVENTS = Table(
    "dim_users_closing_events", SHOP_EVENTS.schema, by_day_of="date"
)


def append_purchases(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    *,
    items: DataFrame,
    users: DataFrame
) -> None:
    """Append a fact for every inserted purchase, without cleaning. Only redelivered inserts are skipped."""
    feed_facts.append_purchase_facts(
        warehouse, rows.distinct(), batch, items, users, ["fact_id"]
    )


def feed_marts(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    *,
    items: DataFrame,
    users: DataFrame
) -> None:
    """Load the batch's dates, then its purchases, and re-register the mart views over the updated fact table."""
    feed_facts.add_dates(warehouse, rows, batch)
    append_purchases(warehouse, rows, batch, items=items, users=users)
    marts.register_current_marts(warehouse)


def extend_star(
    warehouse: Warehouse,
    rows: DataFrame,
    batch: str,
    *,
    items: DataFrame,
    users: DataFrame
) -> None:
    """Clean the rows as the full load does, insert the events and their dates, then append the new sales.

    Batches must arrive in ``load_seq`` order so that deduplication keeps the first loaded row.
    """
    run_in_parallel(
        warehouse.spark,
        lambda: feed_facts.quarantine_missing_country(warehouse, rows, batch),
        lambda: feed_facts.add_dates(warehouse, filter_with_country(rows), batch),
        lambda: warehouse.insert_absent(
            CLEAN_EVENTS, clean_event_log(rows), EVENT_KEY, batch
        ),
    )
    feed_facts.append_purchase_facts(
        warehouse, clean_event_log(rows), batch, items, users, star.SALE_KEY
    )


def init_user_dimension(
    warehouse: Warehouse, events: DataFrame, users: DataFrame
) -> None:
    """Initialize the user dimension and the event table that :func:`update_profiles` uses to detect duplicates."""
    warehouse.start(LATEST_USER_EVENTS, lambda: latest_event_candidates(events))
    warehouse.start(
        DIM_USERS,
        lambda: star.build_user_dimension(users, warehouse.read(LATEST_USER_EVENTS)),
    )


def update_profiles(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    """Upsert the users whose latest event is in this batch. Batches must arrive in ``load_seq`` order.

    A new event with the same timestamp as the stored one replaces it, but a duplicate of an earlier event
    must not. Only events at a user's latest timestamp are ambiguous in this way, so only those are stored.
    """
    new_events = warehouse.insert_absent(
        LATEST_USER_EVENTS, latest_event_candidates(rows), EVENT_KEY, batch
    )
    existing_users = warehouse.read(DIM_USERS).select(
        "user_id", "ltv", "date", F.col("last_event_at").alias("stored_at")
    )
    candidate_updates = existing_users.join(
        star.build_user_profiles(new_events), "user_id"
    )
    warehouse.append(
        DIM_USERS,
        candidate_updates.filter("stored_at IS NULL OR last_event_at >= stored_at"),
        batch,
    )
