"""A gapless surrogate key for events, continued from one delivery to the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.ordered import with_row_numbers
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import LONG, SHOP_EVENTS, STRING, Table, columns
from tillhouse.sources.warehouse import Warehouse

NUMBERED_EVENTS = Table(
    "numbered_events", columns(SHOP_EVENTS.schema, origin=STRING, event_id=LONG)
)


def number_events(warehouse: Warehouse, events: DataFrame, origin: str) -> DataFrame:
    """Append the events that have a country and no id yet, assigning ids in load order after the current maximum.

    ``load_seq`` must be unique within ``events``; ``origin`` identifies the sequence that it belongs to.
    Assigned ids never change. Returns the newly numbered events.
    """
    existing = warehouse.read(NUMBERED_EVENTS)
    new_events = filter_with_country(events).join(
        existing.filter(F.col("origin") == origin), "load_seq", "left_anti"
    )
    numbered = with_row_numbers(
        new_events.select(SHOP_EVENTS.columns), ["load_seq"], "number"
    )
    event_id = F.col("number") + coalesce_zero(
        existing.select(F.max("event_id")).scalar()
    )
    return warehouse.append(
        NUMBERED_EVENTS,
        numbered.withColumns({"origin": F.lit(origin), "event_id": event_id}),
    )
