"""Forecast daily units per category as shop level x weekday factor x category share.

A single category has too few sales to estimate weekly seasonality or detect a level shift quickly, so
both are estimated from shop-wide sales. The input has one row per category and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.joins import join_null_safe
from tillhouse.storage import materialize

# Exponential decay half-lives, in days, for the shop level and the category share.
LEVEL_HALF_LIFE = 7
SHARE_HALF_LIFE = 56


def backtest(daily_category_sales: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data, returning ``actual``, ``forecast`` and ``baseline``.

    The forecast is the median number of units, which minimises absolute error. The seasonal naive baseline
    repeats the last week before the holdout period.
    """
    age = (
        F.datediff(daily_category_sales.select(F.max("sale_day")).scalar(), "sale_day")
        - horizon
    )
    daily_df = materialize(
        daily_category_sales.withColumns({"age": age, "weekday": F.weekday("sale_day")})
    )
    train_df = daily_df.filter(F.col("age") >= 0)
    units = F.col("purchases")

    shop_sales_df = train_df.groupBy("age", "weekday").agg(
        F.sum(units).alias("purchases")
    )
    # Smooth each weekday with one average day, so that a short history gives factors near 1.
    relative_sales_df = shop_sales_df.withColumn(
        "relative", safe_divide(units, shop_sales_df.select(F.avg(units)).scalar())
    )
    seasonality_df = relative_sales_df.groupBy("weekday").agg(
        ((F.sum("relative") + 1) / (F.count("*") + 1)).alias("factor")
    )
    level_decay, share_decay = (
        F.pow(0.5, F.col("age") / half_life)
        for half_life in (LEVEL_HALF_LIFE, SHARE_HALF_LIFE)
    )
    level = safe_divide(
        F.sum(level_decay * units), F.sum(level_decay * F.col("factor"))
    )
    level_per_weight_df = shop_sales_df.join(seasonality_df, "weekday").select(
        safe_divide(level, F.sum(share_decay * units))
    )

    last_week = [
        F.sum(F.when((F.col("age") < 7) & (F.col("weekday") == day), units))
        for day in range(7)
    ]
    categories_df = (
        train_df.filter(units > 0)
        .groupBy("category")
        .agg(
            F.sum(share_decay * units).alias("weight"),
            F.array(*last_week).alias("last_week"),
        )
    )
    holdout_df = join_null_safe(
        daily_df.filter(F.col("age") < 0), categories_df, ["category"]
    ).join(seasonality_df, "weekday", "left")
    expected_units = (
        coalesce_zero(level_per_weight_df.scalar())
        * F.col("weight")
        * F.coalesce("factor", F.lit(1.0))
    )
    return holdout_df.select(
        "category",
        "sale_day",
        units.alias("actual"),
        # The median of a Poisson distribution is approximately floor(mean + 1/3).
        F.floor(expected_units + 1 / 3).cast("double").alias("forecast"),
        coalesce_zero(F.get("last_week", "weekday")).alias("baseline"),
    )


def evaluate(backtested: DataFrame) -> DataFrame:
    """Return the total units sold and the total absolute error of the forecast and of the baseline."""
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return backtested.select(F.sum("actual").alias("units"), *errors)
