"""Process the event feed and the item and user updates on a shared timeline."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.plans import star, updates
from tillhouse.plans.cleaning import filter_by_type
from tillhouse.plans.feed_facts import REJECTED_SALES
from tillhouse.schemas import FACT_SALES, PURCHASE
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize


@dataclass(frozen=True)
class LiveDimensionProcessor:
    """Micro-batch handler that rereads dimension updates in every batch, so they can arrive while the stream runs."""

    shop: ShopReader

    def __call__(self, warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
        max_received_at = materialize(
            rows.select(F.max("received_at").alias("now"))
        ).scalar()
        updates_by_table = {
            updates.CURRENT_ITEMS: self.shop.item_updates,
            updates.CURRENT_USERS: self.shop.user_updates,
        }
        merge_tasks = [
            partial(
                updates.apply_updates,
                warehouse,
                table,
                changes.filter(F.col("changed_at") <= max_received_at),
                batch,
            )
            for table, changes in updates_by_table.items()
        ]
        run_in_parallel(
            warehouse.spark,
            partial(self._add_purchases, warehouse, rows, batch),
            *merge_tasks
        )

    def _add_purchases(self, warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
        """Load purchases using as-of joins on ``received_at``, since a batch can span many dimension updates."""
        shop = self.shop
        purchases = materialize(filter_by_type(rows, PURCHASE).distinct())
        items, item_updates = (
            df.withColumn("listed", F.lit(True))
            for df in (shop.items, shop.item_updates)
        )
        item_columns = ["listed", "price_in_usd", "brand", "category"]
        enriched = materialize(
            updates.with_state_as_of(
                purchases, "received_at", "item_id", item_columns, items, item_updates
            )
        )
        enriched = enriched.withColumn("reason", star.rejection_reason())
        valid_sales = enriched.filter(F.isnull("reason"))
        sales_with_ltv = updates.with_state_as_of(
            valid_sales,
            "received_at",
            "user_id",
            ["ltv"],
            shop.users,
            shop.user_updates,
        )
        warehouse.insert_absent(
            FACT_SALES,
            star.to_fact_rows(sales_with_ltv, star.ORIGIN_FEED),
            ["fact_id"],
            batch,
        )
        warehouse.insert_absent(
            REJECTED_SALES, enriched.filter(F.isnotnull("reason")), ["load_seq"], batch
        )


def get_purchase_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each feed purchase with its ``status``: 'loaded' (with its fact columns) or the rejection reason."""
    loaded = (
        warehouse.read(FACT_SALES)
        .filter(star.fact_origin() == star.ORIGIN_FEED)
        .withColumn("status", F.lit("loaded"))
    )
    return union_by_name(
        [
            loaded,
            warehouse.read(REJECTED_SALES).withColumnsRenamed(
                {"reason": "status", "date": "date_id"}
            ),
        ]
    )
