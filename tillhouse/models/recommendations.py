"""Item recommendations based on popularity and each user's category affinity.

An item's score is the probability that the user's next action is in its category, times the item's
share of that category. The first factor uses the shop average as a prior and shifts towards the
user's own history as it grows, so cold-start users get the best sellers.

To avoid cross joining users with the catalogue, items are ranked in candidate pools (the ``shelf``
column): one per category and one global. A user's best unpurchased items must be near the top of the
global pool or of a category they have interacted with, so scoring only those gives the exact top N.
Users are repartitioned according to the candidate count, so memory per task does not grow with the event log.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.plans.cleaning import filter_by_type
from tillhouse.schemas import ADD_TO_CART, PURCHASE, STRING
from tillhouse.storage import materialize

USER_ITEM_KEY = ["user_id", "item_id"]

# Prior strength: the total interest at which a user's history has the same weight as the shop average.
PRIOR_INTEREST = 20
# Target number of candidates for a task to group and sort, at roughly 250 bytes each.
CANDIDATES_PER_TASK = 500_000


def _explode_candidate_pools(by_category: bool) -> Column:
    global_pool = F.struct(
        F.lit(False).alias("of_category"), F.lit(None).cast(STRING).alias("category")
    )
    category_pool = F.struct(F.lit(True).alias("of_category"), "category")
    return F.explode(
        F.array(global_pool, category_pool) if by_category else F.array(global_pool)
    )


def build_interactions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``interest`` per user and item: 1 for any event, plus 1 if added to cart, plus 1 if ``bought``."""
    user_events = events.filter(all_not_null("user_id"))
    enriched = lookup_join(
        user_events,
        items.select("item_id", "category"),
        ["item_id"],
        spread_by=["load_seq"],
    )
    carted, bought = (
        F.max(F.col("type").eqNullSafe(event_type).cast("int"))
        for event_type in (ADD_TO_CART, PURCHASE)
    )
    interactions = enriched.groupBy(*USER_ITEM_KEY, "category").agg(
        (1 + carted + bought).alias("interest"), bought.alias("bought")
    )
    return materialize(interactions)


def _estimate_num_partitions(history: DataFrame, by_category: bool, places: int) -> int:
    """Estimate the partitions needed for ``places`` candidates per user and pool, plus extras for purchased items."""
    pooled_history = history.withColumn("shelf", _explode_candidate_pools(by_category))
    num_user_pools = F.approx_count_distinct(F.xxhash64("user_id", "shelf"))
    (num_candidates,) = pooled_history.select(
        places * num_user_pools + 2 * coalesce_zero(F.sum("bought"))
    ).first()
    return max(
        history.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_candidates / CANDIDATES_PER_TASK),
    )


def _build_recommendations(
    history: DataFrame,
    items: DataFrame,
    popularity_col: str,
    by_category: bool,
    places: int,
) -> DataFrame:
    item_popularity = history.groupBy("item_id").agg(
        F.sum(popularity_col).alias("appeal")
    )
    pool_items = items.join(item_popularity, "item_id", "left").select(
        "item_id",
        coalesce_zero("appeal").alias("appeal"),
        _explode_candidate_pools(by_category).alias("shelf"),
    )
    pool_window = Window.partitionBy("shelf")
    position = F.row_number().over(pool_window.orderBy(F.desc("appeal"), "item_id"))
    ranked_items = materialize(
        pool_items.withColumns(
            {"position": position, "shelf_appeal": F.sum("appeal").over(pool_window)}
        )
    )

    num_partitions = _estimate_num_partitions(history, by_category, places)
    by_user = history.repartition(num_partitions, "user_id")
    affinities = (
        by_user.withColumn("shelf", _explode_candidate_pools(by_category))
        .groupBy("user_id", "shelf")
        .agg(
            F.sum(F.when(F.col("shelf.of_category"), F.col("interest"))).alias("taste"),
            F.sum("bought").alias("owned"),
        )
    )
    candidate_positions = affinities.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("owned").cast("int") + places))
    )
    prior_score = PRIOR_INTEREST * safe_divide(
        "appeal", ranked_items.select(F.max("shelf_appeal")).scalar()
    )
    score = coalesce_zero(prior_score) + coalesce_zero(
        F.col("taste") * safe_divide("appeal", "shelf_appeal")
    )
    candidates = lookup_join(
        candidate_positions, ranked_items, ["shelf", "position"], spread_by=["user_id"]
    ).select(*USER_ITEM_KEY, score.alias("score"))

    # There are at most three rows per user and item. They are shuffled only if the pools were too large to broadcast.
    combined = union_by_name(
        [candidates, by_user.filter("bought = 1").select(*USER_ITEM_KEY, "bought")]
    ).repartition(num_partitions, "user_id")
    scored = combined.groupBy(USER_ITEM_KEY).agg(
        F.max("score").alias("score"), F.count("bought").alias("owned")
    )
    top_items = top_n_per_group(
        scored.filter("owned = 0"),
        [F.desc("score"), F.asc("item_id")],
        places,
        by=["user_id"],
    )
    return top_items.select("user_id", "place", "item_id")


def recommend(history: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` unpurchased items for each user in the output of :func:`build_interactions`."""
    return _build_recommendations(
        history, items, "interest", by_category=True, places=places
    )


def best_sellers(history: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """Return baseline recommendations: each user's top unpurchased items by number of buyers."""
    return _build_recommendations(
        history, items, "bought", by_category=False, places=places
    )


def evaluate(
    recs_by_method: dict[str, DataFrame], holdout_events: DataFrame
) -> DataFrame:
    """Count each method's recommendations and hits (recommended items that the user later purchased)."""
    recs = union_by_name(
        df.select(F.lit(method).alias("method"), *USER_ITEM_KEY)
        for method, df in recs_by_method.items()
    )
    purchases = (
        filter_by_type(holdout_events, PURCHASE)
        .select(*USER_ITEM_KEY, F.lit(True).alias("hit"))
        .distinct()
    )
    # Purchases are much smaller, so use them as the hash join's build side and avoid sorting the recommendations.
    labelled = recs.join(purchases.hint("shuffle_hash"), USER_ITEM_KEY, "left")
    return labelled.groupBy("method").agg(
        F.count("*").alias("listed"), F.count("hit").alias("hits")
    )
