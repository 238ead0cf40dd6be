"""Time series of sales and active users. Rows with a null date are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    coalesce_zero,
    safe_divide,
    sales_measures,
    sum_money,
)
from tillhouse.functions.times import day_of, month_start, weekday_name
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import REVENUE
from tillhouse.storage import materialize

ACTIVITY_WINDOWS = (1, 7, 28)


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null date and add a ``sale_day`` column."""
    return sales.filter(all_not_null("date")).withColumn("sale_day", day_of("date"))


def compute_daily_category_sales(sales: DataFrame) -> DataFrame:
    """Compute daily ``purchases`` and ``revenue`` per category over the sales period, zero-filling days without sales."""
    daily_sales = materialize(
        filter_dated_sales(sales).groupBy("category", "sale_day").agg(*sales_measures())
    )
    gap_filled = union_by_name(
        [daily_sales, build_date_spine(daily_sales, "sale_day", by=["category"])]
    )
    return gap_filled.groupBy("category", "sale_day").agg(
        coalesce_zero(F.sum("purchases")).alias("purchases"),
        sum_money("revenue").alias("revenue"),
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Add rolling 7-day and cumulative revenue to the output of :func:`compute_daily_category_sales`."""
    category_window = Window.partitionBy("category").orderBy("sale_day")
    windows = {
        "revenue_7d": category_window.rowsBetween(-6, 0),
        "revenue_to_date": category_window,
    }
    return compute_daily_category_sales(sales).withColumns(
        {
            name: F.sum("revenue").over(window).cast(REVENUE)
            for name, window in windows.items()
        }
    )


def compute_monthly_trend(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's monthly sales and revenue growth over the previous calendar month."""
    monthly_sales = (
        filter_dated_sales(sales)
        .groupBy(*by, month_start("date").alias("month_start"))
        .agg(*sales_measures())
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(*by).orderBy(month_number).rangeBetween(-1, -1)
    )
    with_previous = monthly_sales.withColumn(
        "previous_revenue", coalesce_zero(F.max("revenue").over(previous_month_window))
    )
    return with_previous.withColumn(
        "growth", safe_divide("revenue", "previous_revenue") - 1
    )


def compute_hour_of_week_sales(sales: DataFrame) -> DataFrame:
    """Compute purchases, buyers and revenue for each of the 168 hours of the week."""
    hour_of_week = (F.weekday("sale_day") * 24 + F.hour("date")).alias("slot")
    all_hours = sales.sparkSession.range(7 * 24, numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    hourly_sales = (
        union_by_name(
            [
                filter_dated_sales(sales).select(
                    hour_of_week, "user_id", "price_in_usd"
                ),
                all_hours,
            ]
        )
        .groupBy("slot")
        .agg(
            F.count("price_in_usd").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            sum_money("price_in_usd").alias("revenue"),
        )
    )
    weekday = (F.col("slot") / 24).cast("int")
    hour = F.col("slot") % 24
    return hourly_sales.select(
        weekday_name(weekday).alias("day_of_week"),
        hour.alias("hour_of_day"),
        *hourly_sales.columns[1:],
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of new users and of users active in the trailing 1, 7 and 28 days.

    Each active day covers a user only until their next one, so they are counted once per window. This
    lets users be pre-aggregated by day and gap length before rows are exploded across the window.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    valid_events = filter_with_country(events).filter(all_not_null("user_id", "date"))
    active_days = valid_events.select("user_id", day_of("date").alias("day")).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = active_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("stands_for"),
        F.isnull(F.lag("day").over(user_window)).alias("is_first"),
    )
    interval_counts = materialize(
        intervals.groupBy(intervals.columns).agg(F.count("*").alias("users"))
    )
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
    )
    conditions = {f"users_{days}d": F.col("age") < days for days in ACTIVITY_WINDOWS}
    conditions["new_users"] = F.col("is_first") & (F.col("age") == 0)
    totals = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        *[
            F.sum(F.when(condition, F.col("users"))).alias(name)
            for name, condition in conditions.items()
        ]
    )
    daily_counts = build_date_spine(interval_counts, "day").join(totals, "day", "left")
    return daily_counts.select(
        F.col("day").alias("event_day"),
        *[coalesce_zero(name).alias(name) for name in conditions],
    )
