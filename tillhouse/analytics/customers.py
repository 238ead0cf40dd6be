"""Customer analytics: revenue ranking, RFM scores, cohort retention and profile mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.trends import filter_dated_sales
from tillhouse.functions.money import safe_divide, sales_measures, sum_money
from tillhouse.functions.times import week_start
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.operators.ordered import exact_quantiles, with_running_sums
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import REVENUE
from tillhouse.storage import materialize

QUINTILES = {"first": 0.2, "second": 0.4, "third": 0.6, "fourth": 0.8}


def rank_buyers_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank buyers by descending revenue and add cumulative revenue and cumulative revenue share."""
    buyers = materialize(
        sales.groupBy("user_id").agg(sum_money("price_in_usd").alias("revenue"))
    )
    sum_exprs = {"place": F.lit(1), "cumulative_revenue": F.col("revenue")}
    ranked = with_running_sums(buyers, [F.desc("revenue"), "user_id"], sum_exprs)
    return ranked.withColumns(
        {
            "cumulative_revenue": F.col("cumulative_revenue").cast(REVENUE),
            "cumulative_share": safe_divide(
                "cumulative_revenue", buyers.select(F.sum("revenue")).scalar()
            ),
        }
    )


def compute_buyer_metrics(sales: DataFrame) -> DataFrame:
    """Compute ``purchases``, ``revenue``, ``purchase_days`` and ``recency_days`` per buyer from dated sales.

    Recency is relative to the shop's latest sale rather than the current date, so reruns are deterministic.
    """
    buyers = (
        filter_dated_sales(sales)
        .groupBy("user_id")
        .agg(
            *sales_measures(),
            F.count_distinct("sale_day").alias("purchase_days"),
            F.max("sale_day").alias("last_day"),
        )
    )
    buyers = materialize(buyers)
    last_sale_day = buyers.select(F.max("last_day")).scalar()
    return buyers.withColumn(
        "recency_days", F.datediff(last_sale_day, "last_day")
    ).drop("last_day")


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Count repurchases (``returns``) by days since the buyer's previous purchase day, with their cumulative share."""
    purchase_days = filter_dated_sales(sales).select("user_id", "sale_day").distinct()
    previous_sale_day = F.lag("sale_day").over(
        Window.partitionBy("user_id").orderBy("sale_day")
    )
    repurchases = purchase_days.withColumn(
        "gap_days", F.datediff("sale_day", previous_sale_day)
    ).filter(all_not_null("gap_days"))
    gap_counts = repurchases.groupBy("gap_days").agg(
        F.count("*").alias("returns"), F.count_distinct("user_id").alias("buyers")
    )
    running_total, grand_total = (
        F.sum("returns").over(window)
        for window in (Window.orderBy("gap_days"), Window.partitionBy())
    )
    return gap_counts.withColumn(
        "cumulative_share", safe_divide(running_total, grand_total)
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile for recency, frequency and monetary value (RFM).

    A score is 1 plus the number of quintile cutoffs the value strictly exceeds, with recency negated.
    Twelve cutoffs are enough to score every buyer, which avoids a global sort of the buyers.
    """
    buyers = compute_buyer_metrics(sales).select(
        "user_id",
        "recency_days",
        F.col("purchase_days").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = buyers.select(
        [
            metric.cast(REVENUE).alias(score_name)
            for score_name, metric in metrics.items()
        ]
    )
    value_counts = (
        metric_values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quintile_rows = exact_quantiles(value_counts, ["score"], "merit", QUINTILES).take(
        len(metrics)
    )
    quintiles = {score_name: cutoffs for score_name, *cutoffs in quintile_rows}
    return buyers.withColumns(
        {
            score_name: sum(
                (
                    (metric > cutoff).cast("int")
                    for cutoff in quintiles.get(score_name, [])
                ),
                F.lit(1),
            )
            for score_name, metric in metrics.items()
        }
    )


def find_context_mismatches(sales: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Return buyers with purchases whose country or device differs from their user dimension record."""
    profiles = dim_users.select(
        "user_id",
        *[F.col(name).alias(f"profile_{name}") for name in ("country", "device")],
    )
    sales_by_context = sales.groupBy("user_id", "country", "device").agg(
        *sales_measures()
    )
    country_mismatch = ~F.col("country").eqNullSafe(F.col("profile_country"))
    device_mismatch = ~F.col("device").eqNullSafe(F.col("profile_device"))
    buyers = (
        sales_by_context.join(profiles, "user_id")
        .groupBy(profiles.columns)
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(F.when(country_mismatch, F.col("purchases")).otherwise(0)).alias(
                "other_country"
            ),
            F.sum(F.when(device_mismatch, F.col("purchases")).otherwise(0)).alias(
                "other_device"
            ),
            sum_money(
                F.when(country_mismatch | device_mismatch, F.col("revenue"))
            ).alias("mismatched_revenue"),
        )
    )
    return buyers.filter(F.col("other_country") + F.col("other_device") > 0)


def compute_weekly_cohorts(
    users: DataFrame, events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute weekly active users, buyers, revenue and retention for cohorts defined by first-touch week."""
    user_cohorts = users.filter(all_not_null("date")).select(
        "user_id", week_start("date").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    activity = union_by_name(
        [
            filter_with_country(events).select("user_id", "date"),
            sales.select("user_id", "date", "price_in_usd"),
        ]
    )
    user_weeks = (
        activity.filter(all_not_null("user_id", "date"))
        .groupBy("user_id", week_start("date").alias("week"))
        .agg(F.sum("price_in_usd").alias("spent"))
    )
    cohort_activity = user_weeks.join(user_cohorts, "user_id").filter(
        F.col("week") >= F.col("cohort_week")
    )
    week_number = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    weekly_metrics = cohort_activity.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_users"),
        F.count("spent").alias("buyers"),
        sum_money("spent").alias("revenue"),
    )
    return weekly_metrics.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "cohort_users",
        "active_users",
        "buyers",
        "revenue",
        safe_divide("active_users", "cohort_users").alias("retention"),
    )
