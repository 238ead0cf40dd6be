"""Apply item and user updates. Each update is a full snapshot of one record as of ``changed_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.asof import asof_join
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import (
    anti_join_null_safe,
    all_not_null,
    lookup_join,
    union_by_name,
    with_merge_action,
)
from tillhouse.plans.cleaning import latest_event_candidates, filter_by_type
from tillhouse.plans.star import build_user_dimension
from tillhouse.schemas import (
    CLEAN_EVENTS,
    DIM_ITEM,
    DIM_USERS,
    ITEM_UPDATES,
    PURCHASE,
    USER_SCHEMA,
    USER_UPDATES,
    Table,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

# Columns that order the versions of a record; higher values are newer.
VERSION_COLUMNS = ["changed_at", "load_seq"]

CURRENT_ITEMS = Table("current_items", ITEM_UPDATES.schema, upsert_key=("item_id",))
CURRENT_USERS = Table("current_users", USER_UPDATES.schema, upsert_key=("user_id",))


def missing_key_table(table: Table) -> Table:
    """Return the quarantine table for updates to ``table`` that have a null key."""
    return Table(f"{table.name}_keyless_updates", table.schema)


def init_state_table(warehouse: Warehouse, table: Table, snapshot: DataFrame) -> None:
    """Write a table's initial snapshot unless the table exists. Versions are null, so any update is newer."""
    warehouse.start(
        table, lambda: snapshot.withColumns(dict.fromkeys(VERSION_COLUMNS, F.lit(None)))
    )


def _read_first_existing(
    warehouse: Warehouse, *tables: Table, otherwise: DataFrame
) -> DataFrame:
    return next(
        (warehouse.read(table) for table in tables if warehouse.has(table)), otherwise
    )


def get_current_items(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Return the warehouse's current items, falling back to ``items`` if it has no item table."""
    return _read_first_existing(warehouse, DIM_ITEM, CURRENT_ITEMS, otherwise=items)


def get_current_dimensions(
    warehouse: Warehouse, items: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current items and users, each with a fallback as in :func:`get_current_items`."""
    return get_current_items(warehouse, items), _read_first_existing(
        warehouse, DIM_USERS, CURRENT_USERS, otherwise=users
    )


def _with_profiles(
    warehouse: Warehouse, users: DataFrame, events: DataFrame | None
) -> DataFrame:
    """Add profile columns. Existing users keep their profile; new users are backfilled from earlier events."""
    profiles = warehouse.read(DIM_USERS).drop(*USER_SCHEMA.names[1:])
    new_users = materialize(users.join(profiles, "user_id", "left_anti"))
    event_log = (
        warehouse.read(CLEAN_EVENTS)
        if events is None or warehouse.has(CLEAN_EVENTS)
        else events
    )
    new_user_events = lookup_join(
        event_log,
        new_users.select("user_id"),
        ["user_id"],
        "left_semi",
        spread_by=["load_seq"],
    )
    return union_by_name(
        [
            users.join(profiles, "user_id"),
            build_user_dimension(
                new_users, latest_event_candidates(materialize(new_user_events))
            ),
        ]
    )


def _upsert_into_dimension(
    warehouse: Warehouse, table: Table, events: DataFrame | None
) -> None:
    """Upsert new and changed rows from ``table`` into the corresponding dimension, if it exists."""
    dimension = {CURRENT_ITEMS: DIM_ITEM, CURRENT_USERS: DIM_USERS}[table]
    if warehouse.has(dimension):
        common_columns = [name for name in dimension.columns if name in table.columns]
        updated = (
            warehouse.read(table)
            .filter(all_not_null(*VERSION_COLUMNS))
            .select(common_columns)
        )
        changed = materialize(
            anti_join_null_safe(updated, warehouse.read(dimension), common_columns)
        )
        if not changed.isEmpty():
            upserts = (
                changed
                if dimension == DIM_ITEM
                else _with_profiles(warehouse, changed, events)
            )
            warehouse.append(dimension, upserts)


def apply_updates(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    delivery: str,
    events: DataFrame | None = None,
) -> None:
    """Upsert the latest update for each key into ``table`` and the corresponding dimension.

    Stored rows keep their version, so a stale update in a later delivery is ignored. Only newer
    updates are appended: existing files are not modified, so a crash cannot lose rows. The raw
    ``events`` are used to build profiles for new users if the warehouse has no clean events table.
    """
    key = list(table.upsert_key)
    latest = keep_last(updates.filter(all_not_null(*key)), key, *VERSION_COLUMNS)
    joined = latest.join(
        warehouse.read(table).select(*key, F.struct(*VERSION_COLUMNS).alias("stored")),
        key,
        "left",
    )
    upserts = joined.filter(
        F.isnull("stored") | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
    )
    null_key_updates = updates.filter(~all_not_null(*key))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(table, upserts, delivery),
        lambda: warehouse.insert_absent(
            missing_key_table(table), null_key_updates, table.columns, delivery
        ),
    )
    _upsert_into_dimension(warehouse, table, events)


def merge_updates(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    delivery: str,
    events: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`apply_updates` and return the full table with each row's merge ``action`` for this delivery."""
    apply_updates(warehouse, table, updates, delivery, events)
    previous_state = warehouse.read_before(table, delivery).drop(*VERSION_COLUMNS)
    return with_merge_action(
        warehouse.read(table).drop(*VERSION_COLUMNS), previous_state, table.upsert_key
    )


def with_state_as_of(
    df: DataFrame,
    time_col: str,
    key: str,
    fields: list[str],
    initial_states: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Add the values of ``fields`` for each row's ``key`` as of ``time_col``, or nulls if the key was unknown then."""
    initial_values = initial_states.select(key, F.struct(*fields).alias("first"))
    with_initial = lookup_join(
        df, initial_values, [key], "left", spread_by=["load_seq"]
    )
    joined = asof_join(
        with_initial,
        updates.withColumnRenamed("changed_at", time_col),
        [key],
        time_col,
        ["load_seq", *fields],
    )
    state = F.when(F.isnull("match"), F.col("first")).otherwise(
        F.col("match").dropFields(time_col, "load_seq")
    )
    return joined.select(*df.columns, *[state[name].alias(name) for name in fields])


def with_effective_price(
    df: DataFrame, items: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the item's price as of ``date`` (``price_then``, effective from ``price_since``) and ``price_now``."""
    versions = union_by_name(
        [items.withColumn("first_price", F.col("price_in_usd")), updates]
    ).filter(all_not_null("item_id"))
    prices = versions.groupBy("item_id").agg(
        F.max("first_price").alias("first_price"),
        F.max_by("price_in_usd", F.struct(*VERSION_COLUMNS)).alias("price_now"),
    )
    changes = updates.withColumnRenamed("changed_at", "date")
    with_prices = lookup_join(df, prices, ["item_id"], "left", spread_by=df.columns)
    return asof_join(
        with_prices, changes, ["item_id"], "date", ["load_seq", "price_in_usd"]
    ).select(
        *df.columns,
        F.when(F.isnull("match"), F.col("first_price"))
        .otherwise(F.col("match.price_in_usd"))
        .alias("price_then"),
        F.col("match.date").alias("price_since"),
        "price_now",
    )


def purchases_at_historic_price(
    feed: DataFrame, items: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each purchase in the feed with its price at event time and its current price."""
    purchases = filter_by_type(feed, PURCHASE).filter(all_not_null("item_id", "date"))
    return with_effective_price(
        purchases.select("load_seq", "item_id", "date").distinct(), items, updates
    )
