"""Initialize the warehouse tables a job depends on, unless an earlier load has created them."""

from functools import partial

from tillhouse.plans import cleaning, star, updates
from tillhouse.schemas import (
    CLEAN_EVENTS,
    DIM_DATE,
    DIM_ITEM,
    DIM_USERS,
    FACT_SALES,
    ITEM_UPDATES,
    QUARANTINE,
    USER_UPDATES,
    Table,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse


def init_star(warehouse: Warehouse, shop: ShopReader, *tables: Table) -> None:
    """Initialize any missing ``tables`` from the shop's event log and the current items and users."""
    items, users = updates.get_current_dimensions(warehouse, shop.items, shop.users)
    builders = {
        QUARANTINE: lambda: cleaning.filter_missing_country(shop.events),
        CLEAN_EVENTS: lambda: cleaning.clean_event_log(shop.events),
        DIM_ITEM: lambda: star.validate_items(items),
        DIM_USERS: lambda: star.build_user_dimension(
            users, cleaning.latest_event_candidates(shop.events)
        ),
        DIM_DATE: lambda: star.build_date_dimension(
            cleaning.filter_with_country(shop.events)
        ),
        FACT_SALES: lambda: star.build_facts(
            star.extract_sales(shop.events, items), users
        ),
    }
    run_in_parallel(
        warehouse.spark,
        *[partial(warehouse.start, table, builders[table]) for table in tables]
    )


def init_current_state_tables(warehouse: Warehouse, shop: ShopReader) -> None:
    """Initialize the current-state tables that item and user updates are merged into."""
    updates.init_state_table(warehouse, updates.CURRENT_ITEMS, shop.items)
    updates.init_state_table(warehouse, updates.CURRENT_USERS, shop.users)


def merge_deliveries(warehouse: Warehouse, shop: ShopReader) -> None:
    """Apply all of the shop's item and user updates."""

    def merge(target: Table, source: Table) -> None:
        updates.apply_updates(
            warehouse, target, shop.read(source), shop.delivery(source), shop.events
        )

    init_current_state_tables(warehouse, shop)
    table_pairs = (updates.CURRENT_ITEMS, ITEM_UPDATES), (
        updates.CURRENT_USERS,
        USER_UPDATES,
    )
    run_in_parallel(warehouse.spark, *[partial(merge, *pair) for pair in table_pairs])
