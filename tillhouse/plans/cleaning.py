"""Clean the event log: quarantine rows without a country, then deduplicate the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.text import is_blank
from tillhouse.operators.dedup import drop_outdated, find_duplicates, keep_first
from tillhouse.operators.joins import all_not_null, lookup_join
from tillhouse.schemas import CLEAN_EVENTS, EVENT_KEY, QUARANTINE, SHOP_EVENTS, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

EVENTS_WITH_COUNTRY = Table("events_with_country", SHOP_EVENTS.schema)


def filter_with_country(events: DataFrame) -> DataFrame:
    """Return the events that have a country."""
    return events.filter(~is_blank("country"))


def filter_missing_country(events: DataFrame) -> DataFrame:
    """Return the events with a missing country, which belong in quarantine."""
    return events.filter(is_blank("country"))


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events whose type exactly matches one of ``event_types``."""
    return events.filter(F.col("type").isin(*event_types))


def clean_event_log(events: DataFrame) -> DataFrame:
    """Drop events without a country and deduplicate the rest, keeping the first loaded row.

    Filters on event key columns, such as the type, can still be pushed down to the scan.
    """
    return keep_first(filter_with_country(events), EVENT_KEY, "load_seq")


def latest_event_candidates(events: DataFrame) -> DataFrame:
    """Return the clean events at each user's latest timestamp, plus a few earlier ones. The rest are pruned before cleaning."""
    user_events = filter_with_country(events).filter(all_not_null("user_id"))
    return clean_event_log(
        drop_outdated(user_events, ["user_id"], "date", spread_by=["load_seq"])
    )


def write_quarantine(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write events with and without a country to separate tables, reconcile row counts, and return the quarantined rows."""
    quarantined_count, valid_count, input_count = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(QUARANTINE, filter_missing_country(events)).count(),
        lambda: warehouse.replace(
            EVENTS_WITH_COUNTRY, filter_with_country(events)
        ).count(),
        events.count,
    )
    if quarantined_count + valid_count != input_count:
        raise DataError(
            f"{quarantined_count} quarantined and {valid_count} remaining events do not add up to {input_count}"
        )
    return warehouse.read(QUARANTINE)


def write_clean_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write the quarantined and the clean events, and return the clean ones."""
    clean_events, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(CLEAN_EVENTS, clean_event_log(events)),
        lambda: warehouse.replace(QUARANTINE, filter_missing_country(events)),
    )
    return clean_events


def assert_no_duplicates(events: DataFrame) -> None:
    """Raise ``DataError`` on duplicate events. Only hashes are shuffled; events that share one are then compared on the full key."""
    hashed = events.withColumn("_hash", F.xxhash64(*EVENT_KEY))
    duplicate_hashes = materialize(find_duplicates(hashed, ["_hash"]))
    duplicate_count = find_duplicates(
        lookup_join(
            hashed, duplicate_hashes, ["_hash"], "left_semi", spread_by=["load_seq"]
        ),
        EVENT_KEY,
    ).count()
    if duplicate_count:
        raise DataError(f"{duplicate_count} events still occur more than once")
