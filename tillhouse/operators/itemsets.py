"""Frequent itemset mining with a maximum itemset size, extending by one item at a time.

MLlib's FP-growth cannot limit itemset size: three identical orders of forty items would produce
2**40 itemsets. Here a *projection* represents all baskets that contain the frequent itemset ``items``
and share the same ``tail`` of higher candidate items. Only frequent itemsets are extended, and only by
items that were frequent with their parent itemset. Extensions are counted map-side before the shuffle.

The largest baskets are not projected. An itemset with support ``n`` is still discovered when any
``n - 1`` baskets are excluded; bitmasks then identify which excluded baskets also contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.storage import materialize

MASK_BITS = 63


def _split_off_largest_baskets(
    baskets: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return all but the ``n`` largest baskets, and a bitmask per item of the excluded baskets containing it."""
    largest = baskets.orderBy(F.size("items").desc(), "basket").select("basket").take(n)
    size_rank = F.array_position(
        F.lit([row.basket for row in largest]).cast("array<bigint>"), F.col("basket")
    )
    ranked = baskets.withColumn("place", size_rank.cast("int"))
    bits = ranked.filter("place > 0").select(
        F.explode("items").alias("item"), F.expr("shiftleft(1L, place - 1) AS bit")
    )
    return ranked.filter("place = 0"), bits.groupBy("item").agg(
        F.bit_or("bit").alias("item_mask")
    )


def _frequent_extensions(
    extensions: DataFrame, masks: DataFrame, min_support_count: int
) -> DataFrame:
    counts = extensions.groupBy("items", "item", "mask").agg(
        F.sum("weight").alias("weight")
    )
    with_masks = lookup_join(counts, masks, ["item"], "left", spread_by=["items"])
    mask = F.col("mask").bitwiseAND(coalesce_zero("item_mask"))
    support = with_masks.select(
        "items",
        "item",
        mask.alias("mask"),
        (F.col("weight") + F.bit_count(mask)).alias("baskets"),
    )
    return support.filter(F.col("baskets") >= min_support_count)


def _project_extensions(extensions: DataFrame, frequent: DataFrame) -> DataFrame:
    """Build a projection for each frequent extension, with the subsequent frequent items as its tail."""
    pruned = lookup_join(
        extensions.drop("mask"), frequent, ["items", "item"], spread_by=["projection"]
    )
    siblings = pruned.groupBy("projection", "items", "weight").agg(
        F.sort_array(F.collect_list(F.struct("item", "mask"))).alias("siblings")
    )
    extended = siblings.select(
        "*", F.posexplode("siblings").alias("at", "added")
    ).select(
        F.array_append("items", F.col("added.item")).alias("items"),
        F.col("added.mask").alias("mask"),
        F.slice("siblings.item", F.col("at") + 2, F.size("siblings")).alias("tail"),
        "weight",
    )
    merged = (
        extended.filter(F.size("tail") > 0)
        .groupBy("items", "mask", "tail")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(merged.withColumn("projection", F.monotonically_increasing_id()))


def frequent_sets(
    baskets: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Return all itemsets of up to ``max_size`` items that occur in at least ``min_support_count`` baskets.

    ``baskets`` must be materialized, with a unique numeric ``basket`` ID and its distinct ``items``.
    The result has the sorted ``items`` and their exact support count in ``baskets``.
    """
    remaining_baskets, masks = _split_off_largest_baskets(
        baskets, min(min_support_count - 1, MASK_BITS)
    )
    projections = remaining_baskets.select(
        F.col("basket").alias("projection"),
        F.array().cast(baskets.schema["items"].dataType).alias("items"),
        F.lit(2**MASK_BITS - 1).alias("mask"),
        F.col("items").alias("tail"),
        F.lit(1).alias("weight"),
    )
    levels = []
    for size in range(1, max_size + 1):
        extensions = projections.withColumn("item", F.explode("tail")).drop("tail")
        frequent = materialize(
            _frequent_extensions(extensions, masks, min_support_count)
        )
        levels.append(
            frequent.select(
                F.array_append("items", F.col("item")).alias("items"), "baskets"
            )
        )
        if size < max_size:
            projections = _project_extensions(extensions, frequent)
    return union_by_name(levels)
