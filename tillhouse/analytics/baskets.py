"""Market basket analysis of items purchased in the same session."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.joins import all_not_null, lookup_join
from tillhouse.plans.cleaning import filter_with_country, filter_by_type
from tillhouse.schemas import PURCHASE, SESSION_KEY
from tillhouse.storage import materialize


def build_session_baskets(events: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the distinct catalogue ``items`` purchased per session. Basket size is bounded by the catalogue size."""
    purchases = filter_by_type(filter_with_country(events), PURCHASE).filter(
        all_not_null(*SESSION_KEY)
    )
    matched_purchases = lookup_join(
        purchases,
        items.select("item_id"),
        ["item_id"],
        "left_semi",
        spread_by=["load_seq"],
    )
    baskets = matched_purchases.groupBy(SESSION_KEY).agg(
        F.collect_set("item_id").alias("items")
    )
    return materialize(
        baskets.select(F.monotonically_increasing_id().alias("basket"), "items")
    )


def compute_pair_lift(baskets: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute ``lift`` for item pairs in at least ``min_baskets`` baskets; above 1 means a positive association."""
    itemsets = frequent_sets(baskets, min_baskets, max_size=2)
    first_item = F.col("items")[0]
    second_item = F.col("items")[1]
    pairs = itemsets.filter(F.size("items") == 2).select(
        first_item.alias("item_a"), second_item.alias("item_b"), "baskets"
    )
    for side, other_side in ("ab", "ba"):
        item_counts = (
            itemsets.filter(F.size("items") == 1)
            .select(first_item, "baskets")
            .toDF(f"item_{side}", f"baskets_{side}")
        )
        pairs = lookup_join(
            pairs, item_counts, [f"item_{side}"], spread_by=[f"item_{other_side}"]
        )
    lift = safe_divide("baskets", "baskets_a") * baskets.count() / F.col("baskets_b")
    return pairs.select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction("0.0005"),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    total_baskets = baskets.count()
    itemsets = frequent_sets(
        baskets, max(min_baskets, math.ceil(min_support * total_baskets)), max_size
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("item_set"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
