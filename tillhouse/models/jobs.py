"""Job entry points for the models.

Each job reads a shop's tables from ``data_dir``. Jobs that can be evaluated on holdout data write
their result as ``<job>`` and their metrics as ``<job>_quality`` under ``out_dir``, or to a temporary
warehouse by default. The metrics are also logged and registered as a temp view of the same name.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_buyer_metrics
from tillhouse.analytics.trends import compute_daily_category_sales
from tillhouse.functions.times import time_literal
from tillhouse.models import (
    elasticity,
    forecast,
    ltv,
    propensity,
    recommendations,
    segments,
    traffic,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.cleaning import clean_event_log, filter_by_type
from tillhouse.plans.star import extract_shop_sales
from tillhouse.schemas import OUTLET_EVENTS, PURCHASE
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse

# Models are trained on data before this time and evaluated on the rest.
CUTOFF = "2021-01-01"

log = logging.getLogger(__name__)


def _write_and_evaluate(
    name: str,
    result: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse.open(result.sparkSession, out_dir)
    saved_df = warehouse.save_report(name, result)
    metrics = warehouse.save_report(f"{name}_quality", evaluate(saved_df))
    metrics.createOrReplaceTempView(f"{name}_quality")
    if log.isEnabledFor(logging.INFO):
        log.info("%s quality: %s", name, [row.asDict() for row in metrics.take(10)])
    return saved_df


def ltv_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the lifetime value of newer users from their activity to date."""
    shop = ShopReader(spark, data_dir)
    predictions = ltv.predict(
        shop.users, shop.events, extract_shop_sales(shop), time_literal(cutoff)
    )
    return _write_and_evaluate(
        "ltv_prediction",
        predictions,
        lambda saved_df: ltv.evaluate(saved_df, shop.users),
        out_dir,
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the purchase probability of holdout sessions from their browsing behaviour."""
    shop = ShopReader(spark, data_dir)
    scored = propensity.predict(shop.events, shop.items, time_literal(cutoff))
    return _write_and_evaluate(
        "purchase_propensity", scored, propensity.evaluate, out_dir
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten items per user and compare hits on later purchases with a best-seller baseline."""
    shop = ShopReader(spark, data_dir)
    before_cutoff = F.col("date") < time_literal(cutoff)
    history = recommendations.build_interactions(
        shop.events.filter(before_cutoff), shop.items
    )

    def evaluate(saved_df: DataFrame) -> DataFrame:
        recs_by_method = {
            "personal": saved_df,
            "best_sellers": recommendations.best_sellers(history, shop.items),
        }
        return recommendations.evaluate(
            recs_by_method, shop.events.filter(~before_cutoff)
        )

    return _write_and_evaluate(
        "item_recommendations",
        recommendations.recommend(history, shop.items),
        evaluate,
        out_dir,
    )


def category_sales_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each category's daily units for the last two weeks, alongside actual sales."""
    backtested = forecast.backtest(
        compute_daily_category_sales(extract_shop_sales(ShopReader(spark, data_dir)))
    )
    return _write_and_evaluate(
        "category_sales_forecast", backtested, forecast.evaluate, out_dir
    ).drop("baseline")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segments.assign_segments(
        compute_buyer_metrics(extract_shop_sales(ShopReader(spark, data_dir)))
    )


def _assess_per_storefront(
    shop: ShopReader, shop_events: DataFrame, assess: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assess shop and outlet (if any) events separately, as they have different customers and session IDs."""
    event_logs = {"shop": shop_events} | (
        {"outlet": shop.read(OUTLET_EVENTS)} if shop.has(OUTLET_EVENTS) else {}
    )
    results = run_in_parallel(
        shop.spark, *[partial(assess, events) for events in event_logs.values()]
    )
    return union_by_name(
        result.select(F.lit(name).alias("storefront"), "*")
        for name, result in zip(event_logs, results)
    )


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity: the percent change in units sold for a 1% price increase."""
    shop = ShopReader(spark, data_dir)

    def estimate(events: DataFrame) -> DataFrame:
        purchases = filter_by_type(clean_event_log(events), PURCHASE)
        return elasticity.estimate_elasticity(
            elasticity.build_price_points(purchases, shop.items, shop.item_updates)
        )

    return _assess_per_storefront(
        shop, shop.events.unionByName(shop.feed.drop("received_at")), estimate
    )


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely crawlers and shared accounts, with each one's share of events and purchases."""
    shop = ShopReader(spark, data_dir)
    return _assess_per_storefront(
        shop,
        shop.events,
        lambda events: traffic.detect_suspicious_traffic(events, shop.users),
    )
