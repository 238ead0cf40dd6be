"""Comparisons of reported lifetime value (``ltv``) with activity in the event log.

Events and sales are aggregated per user before they are joined to the user table, so every join has
one row per key on both sides and highly active users cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    coalesce_zero,
    safe_divide,
    sales_measures,
    sum_money,
)
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import all_not_null, join_null_safe, lookup_join
from tillhouse.operators.ordered import with_cumulative_counts, exact_quantiles
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import REVENUE
from tillhouse.storage import materialize

QUARTILES = {"p25": 0.25, "median_ltv": 0.5, "p75": 0.75}


def _weighted_correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two centered columns, weighted by ``count``."""

    def weighted_product_sum(left: str, right: str) -> Column:
        return F.sum(F.col("count") * F.col(left) * F.col(right))

    return F.try_divide(
        weighted_product_sum(x, y),
        F.sqrt(weighted_product_sum(x, x) * weighted_product_sum(y, y)),
    )


def compute_revenue_correlation(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of ``ltv`` and revenue, for all users and for buyers.

    Users with the same pair of values are aggregated into one weighted row, which avoids skew from
    the majority at (0, 0).
    """
    measures = ["ltv", "revenue"]
    user_revenue = sales.groupBy("user_id").agg(
        sum_money("price_in_usd").alias("revenue")
    )
    users_with_ltv = users.filter(all_not_null("ltv")).join(
        user_revenue, "user_id", "left"
    )
    populations = F.when(F.isnull("revenue"), F.lit(["all"])).otherwise(
        F.lit(["all", "buyers"])
    )
    members = users_with_ltv.select(
        F.explode(populations).alias("population"),
        "ltv",
        coalesce_zero("revenue").alias("revenue"),
    )
    pairs = materialize(members.groupBy(members.columns).count())

    group_cols = ["population", "measure"]
    unpivoted = pairs.unpivot(["population", "count"], measures, "measure", "value")
    ranked = with_cumulative_counts(
        unpivoted.groupBy(*group_cols, "value").agg(F.sum("count").alias("count")),
        group_cols,
        "value",
    )
    means = unpivoted.groupBy(group_cols).agg(
        safe_divide(F.sum(F.col("value") * F.col("count")), F.sum("count")).alias(
            "mean"
        )
    )
    # Give tied values their average rank, then subtract the overall mean rank.
    centered_rank = F.col("at_or_below") - (F.col("count") + F.col("size")) / 2
    centered = ranked.join(means, group_cols).select(
        *group_cols,
        "value",
        (F.col("value") - F.col("mean")).alias("deviation"),
        centered_rank.alias("rank"),
    )
    centered = materialize(centered)

    for measure in measures:
        renames = {
            "value": measure,
            "deviation": f"{measure}_deviation",
            "rank": f"{measure}_rank",
        }
        measure_lookup = (
            centered.filter(F.col("measure") == measure)
            .drop("measure")
            .withColumnsRenamed(renames)
        )
        pairs = lookup_join(
            pairs, measure_lookup, ["population", measure], spread_by=measures
        )
    both_have_variance = (F.min("ltv") < F.max("ltv")) & (
        F.min("revenue") < F.max("revenue")
    )
    correlations = pairs.groupBy("population").agg(
        F.sum("count").alias("users"),
        F.when(
            both_have_variance,
            _weighted_correlation("ltv_deviation", "revenue_deviation"),
        ).alias("pearson"),
        F.when(
            both_have_variance, _weighted_correlation("ltv_rank", "revenue_rank")
        ).alias("spearman"),
    )
    all_populations = users.sparkSession.range(1).select(
        F.explode(F.lit(["all", "buyers"])).alias("population")
    )
    return all_populations.join(correlations, "population", "left").withColumn(
        "users", coalesce_zero("users")
    )


def summarize_high_value_activity(
    users: DataFrame, events: DataFrame, sales: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Summarize sessions and purchase frequency for users at or above the given ``quantile`` of positive ``ltv``."""
    positive_ltv_users = users.filter(F.col("ltv") > 0)
    threshold = exact_quantiles(
        positive_ltv_users.groupBy("ltv").count(), [], "ltv", {"threshold": quantile}
    )
    session_counts = (
        filter_with_country(events)
        .groupBy("user_id")
        .agg(F.count_distinct("ga_session_id").alias("sessions"))
    )
    day = day_of("date")
    purchase_stats = sales.groupBy("user_id").agg(
        *sales_measures(),
        F.count_distinct(day).alias("purchase_days"),
        F.datediff(F.max(day), F.min(day)).alias("span"),
    )
    high_ltv_users = positive_ltv_users.filter(F.col("ltv") >= threshold.scalar())
    return (
        high_ltv_users.join(session_counts, "user_id", "left")
        .join(purchase_stats, "user_id", "left")
        .select(
            "user_id",
            "ltv",
            *[
                coalesce_zero(name).alias(name)
                for name in ("sessions", "purchases", "revenue", "purchase_days")
            ],
            safe_divide("span", F.col("purchase_days") - 1).alias("avg_days_between"),
        )
    )


def summarize_ltv_by_country(dim_users: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and exact quartiles of ``ltv`` per country. Users without events have a null country."""
    counts = materialize(dim_users.groupBy("country", "ltv").count())
    ltv_count = F.sum(F.when(F.isnotnull("ltv"), F.col("count")))
    ltv_sum = F.sum(F.col("ltv") * F.col("count"))
    totals = counts.groupBy("country").agg(
        F.sum("count").alias("users"),
        coalesce_zero(ltv_count).alias("users_with_ltv"),
        ltv_sum.cast(REVENUE).alias("total_ltv"),
        safe_divide(ltv_sum, ltv_count).alias("avg_ltv"),
    )
    quartiles = exact_quantiles(counts, ["country"], "ltv", QUARTILES, interpolate=True)
    return join_null_safe(totals, quartiles, ["country"], "left")
