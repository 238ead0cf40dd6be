"""Price elasticity of demand per category, estimated from items whose price has changed.

Uses a Poisson model: an item's expected units at a given price are an item fixed effect, times the shop-wide
units sold while that price was in effect (the exposure), times the price raised to the category's elasticity.
Only within-item variation is used, so neither the popularity of cheap items nor a busy week biases the estimate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.operators.ordered import with_running_sums
from tillhouse.plans.updates import VERSION_COLUMNS, with_effective_price
from tillhouse.storage import materialize

# Power series coefficients for the 97.5% quantile of Student's t, in 1 / degrees of freedom.
T_QUANTILE_SERIES = (1.96, 2.372, 2.823, 2.556, 1.590)


def build_price_points(
    purchases: DataFrame, items: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return, per item and positive price, the ``units`` and ``shop_units`` sold while that price was in effect."""
    sales_df = (
        purchases.where(all_not_null("item_id", "date"))
        .groupBy("date", "item_id")
        .agg(F.count("*").alias("units"))
    )
    sales_df = materialize(sales_df)
    changes_df = updates.where(all_not_null("item_id"))
    timeline_df = union_by_name(
        [sales_df, changes_df.select(F.col("changed_at").alias("date"))]
    )
    timeline_df = timeline_df.groupBy(F.col("date").alias("changed_at")).agg(
        coalesce_zero(F.sum("units")).alias("units")
    )
    running_totals_df = with_running_sums(
        timeline_df, ["changed_at"], {"so_far": F.col("units")}
    )

    prior_units = coalesce_zero(F.col("so_far") - F.col("units"))
    versions_df = union_by_name(
        [items, changes_df.join(running_totals_df, "changed_at")]
    ).withColumn("before", prior_units)
    version_window = Window.partitionBy("item_id").orderBy(*VERSION_COLUMNS)
    period_end_total = F.coalesce(
        F.lead("before").over(version_window), sales_df.select(F.sum("units")).scalar()
    )
    price_periods_df = versions_df.select(
        "item_id",
        F.first("category").over(version_window).alias("category"),
        F.col("price_in_usd").alias("price"),
        (period_end_total - F.col("before")).alias("shop_units"),
    )
    priced_sales_df = with_effective_price(sales_df, items, updates).select(
        "item_id", F.col("price_then").alias("price"), "units"
    )
    price_points = (
        union_by_name([price_periods_df, priced_sales_df])
        .groupBy("item_id", "price")
        .agg(
            F.max("category").alias("category"),
            coalesce_zero(F.sum("units")).alias("units"),
            F.sum("shop_units").alias("shop_units"),
        )
    )
    return price_points.where((F.col("price") > 0) & (F.col("shop_units") > 0))


def estimate_elasticity(price_points: DataFrame) -> DataFrame:
    """Estimate each category's ``elasticity`` and standard error, and classify its ``demand``.

    Demand is 'elastic' when the 95% confidence interval lies below -1, so that a price cut raises revenue, and
    'inelastic' when it lies above. The estimate is null if the likelihood has no maximum.

    Units are not independent: they are clustered in orders, and each item's demand varies from week to week. The
    standard error is therefore at least the leave-one-item-out jackknife estimate, and the interval widens with
    fewer items. A single item has no between-item variance, so its category is always 'unclear'.
    """

    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        """Maximise the conditional likelihood of each item's units across its prices, using Newton's method."""
        item_idx, _ = pd.factorize(pdf.item_id)
        log_price, units, exposure = (
            pdf[name].to_numpy(float) for name in ("log_price", "units", "shop_units")
        )
        item_units = np.bincount(item_idx, units)[item_idx]
        slope, result = 0.0, (None, None)
        for _ in range(25):
            weight = exposure * np.exp(slope * log_price)
            share = weight / np.bincount(item_idx, weight)[item_idx]
            deviation = log_price - np.bincount(item_idx, share * log_price)[item_idx]
            information = np.sum(item_units * share * deviation**2)
            if information < 1e-9:
                break
            step = np.sum(units * deviation) / information
            if abs(step) < 1e-9:
                leverage = (
                    np.bincount(item_idx, item_units * share * deviation**2)
                    / information
                )
                jackknife_deltas = np.bincount(item_idx, units * deviation) / (
                    information * (1 - leverage).clip(1e-3)
                )
                result = slope, max(information**-0.5, np.linalg.norm(jackknife_deltas))
                break
            slope += np.clip(step, -1, 1)
        return pd.DataFrame(
            [(pdf.category.iloc[0], item_idx.max() + 1, int(units.sum()), *result)]
        )

    item_window = Window.partitionBy("item_id")
    is_informative = (F.count("*").over(item_window) > 1) & (
        F.sum("units").over(item_window) > 0
    )
    repriced_df = price_points.withColumns(
        {"informative": is_informative, "log_price": F.log("price")}
    ).where("informative")
    # Each group has one row per item and price, so its size scales with the catalogue, not the purchase log.
    fitted_df = repriced_df.groupBy("category").applyInPandas(
        fit_category,
        "category string, repriced_items bigint, units bigint, elasticity double, std_error double",
    )
    inverse_dof = F.try_divide(F.lit(1), F.col("repriced_items") - 1)
    margin = F.col("std_error") * sum(
        coef * inverse_dof**power for power, coef in enumerate(T_QUANTILE_SERIES)
    )
    demand = F.when(F.col("elasticity") + margin < -1, "elastic").when(
        F.col("elasticity") - margin > -1, "inelastic"
    )
    return fitted_df.withColumn("demand", demand.otherwise("unclear"))
