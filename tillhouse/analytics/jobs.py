"""Entry points for the analytics jobs.

Each job reads a shop's raw tables from ``data_dir`` and cleans what it needs. Jobs that need only sales
or the user dimension can read them from the warehouse at ``star_dir`` and skip scanning the event log.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    lifetime_value,
    markets,
    products,
    sessions,
    sketches,
    trends,
)
from tillhouse.plans.cleaning import clean_event_log
from tillhouse.plans.marts import build_product_mart
from tillhouse.plans.star import (
    extract_shop_sales,
    read_stored_sales,
    build_shop_user_dimension,
)
from tillhouse.schemas import DIM_USERS, PRODUCT_KEY, SHOP_EVENTS
from tillhouse.sources.shop import ShopReader
from tillhouse.sources.warehouse import Warehouse


def _load_sales(shop: ShopReader, star_dir: str | None) -> DataFrame:
    return (
        read_stored_sales(Warehouse(shop.spark, star_dir))
        if star_dir
        else extract_shop_sales(shop)
    )


def _load_dim_users(shop: ShopReader, star_dir: str | None) -> DataFrame:
    if not star_dir:
        return build_shop_user_dimension(shop)
    warehouse = Warehouse(shop.spark, star_dir)
    warehouse.require(DIM_USERS)
    return warehouse.read(DIM_USERS)


def revenue_by_country_device(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute revenue and revenue share by country and device."""
    return markets.compute_revenue_shares(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def purchase_value_variance(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute the variance of purchase values and of per-buyer averages by country and device."""
    return markets.compute_purchase_variance(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def top_device_by_country(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return the device with the highest revenue in each country."""
    return markets.get_top_devices(_load_sales(ShopReader(spark, data_dir), star_dir))


def order_value_by_market(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Summarize order size and order value by country and device."""
    return markets.summarize_orders(_load_sales(ShopReader(spark, data_dir), star_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Build a sales cube over country, device, category and month, so dashboards only need to filter."""
    return markets.cube(_load_sales(ShopReader(spark, data_dir), star_dir))


def category_revenue(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Rank categories by revenue."""
    return products.rank_categories(_load_sales(ShopReader(spark, data_dir), star_dir))


def best_sellers_in_category(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return the three best-selling products in each category."""
    return products.best_sellers(_load_sales(ShopReader(spark, data_dir), star_dir))


def top_selling_products(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return the three best-selling products in the product mart."""
    shop = ShopReader(spark, data_dir)
    return products.get_top_products(
        build_product_mart(_load_sales(shop, star_dir), shop.items)
    )


def best_category_avg_price(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute the average selling price and list price in the three best-selling categories."""
    shop = ShopReader(spark, data_dir)
    return products.get_top_category_prices(_load_sales(shop, star_dir), shop.items)


def price_band_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Summarize sales by category and price band, including bands with listed items but no sales."""
    shop = ShopReader(spark, data_dir)
    return products.summarize_price_bands(_load_sales(shop, star_dir), shop.items)


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that viewed, carted and bought each item, to find items with low conversion."""
    shop = ShopReader(spark, data_dir)
    return products.compute_item_conversion(shop.events, shop.items)


def daily_category_trend(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative revenue for each category."""
    return trends.compute_daily_trend(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def monthly_product_trend(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute monthly sales and month-over-month growth for each product."""
    return trends.compute_monthly_trend(
        _load_sales(ShopReader(spark, data_dir), star_dir), by=PRODUCT_KEY
    )


def monthly_category_trend(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute monthly sales and month-over-month growth for each category."""
    return trends.compute_monthly_trend(
        _load_sales(ShopReader(spark, data_dir), star_dir), by=["category"]
    )


def weekday_hour_sales(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by weekday and hour, for scheduling campaigns and maintenance."""
    return trends.compute_hour_of_week_sales(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 28-day windows."""
    return trends.count_active_users(ShopReader(spark, data_dir).events)


def ltv_revenue_correlation(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute the correlation between reported lifetime value and revenue in the event log."""
    shop = ShopReader(spark, data_dir)
    return lifetime_value.compute_revenue_correlation(
        shop.users, _load_sales(shop, star_dir)
    )


def high_ltv_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions and purchase frequency for the top decile of customers by lifetime value."""
    shop = ShopReader(spark, data_dir)
    return lifetime_value.summarize_high_value_activity(
        shop.users, shop.events, extract_shop_sales(shop)
    )


def ltv_by_country(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Summarize the distribution of lifetime value by each user's most recent country."""
    return lifetime_value.summarize_ltv_by_country(
        _load_dim_users(ShopReader(spark, data_dir), star_dir)
    )


def buyer_revenue_ranking(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Rank all buyers by revenue to show how concentrated it is among the top buyers."""
    return customers.rank_buyers_by_revenue(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer, for campaign targeting."""
    return customers.compute_rfm_scores(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def repeat_purchase_gaps(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Compute the days between repeat purchases, for scheduling reminders."""
    return customers.compute_repurchase_intervals(
        _load_sales(ShopReader(spark, data_dir), star_dir)
    )


def purchase_context_mismatch(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Find revenue that would be misattributed if reported by the user dimension's country and device."""
    shop = ShopReader(spark, data_dir)
    return customers.find_context_mismatches(
        _load_sales(shop, star_dir), _load_dim_users(shop, star_dir)
    )


def first_touch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for weekly cohorts."""
    shop = ShopReader(spark, data_dir)
    return customers.compute_weekly_cohorts(
        shop.users, shop.events, extract_shop_sales(shop)
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned event log to one row per session."""
    shop = ShopReader(spark, data_dir)
    return sessions.summarize_sessions(shop.events, shop.items)


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions per user by country and device."""
    return sessions.compute_sessions_per_user(
        clean_event_log(ShopReader(spark, data_dir).events)
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure session drop-off through the cart, checkout and purchase funnel."""
    return sessions.compute_funnel(ShopReader(spark, data_dir).events)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's abandoned cart items, for sending reminders."""
    shop = ShopReader(spark, data_dir)
    return sessions.find_abandoned_cart_items(shop.events, shop.items)


def cart_to_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from add-to-cart to purchase for each sold item."""
    shop = ShopReader(spark, data_dir)
    return sessions.compute_cart_to_purchase_times(
        clean_event_log(shop.events), extract_shop_sales(shop)
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared sessions, which likely belong to one shopper or device."""
    return sessions.find_linked_user_groups(ShopReader(spark, data_dir).events)


def co_purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items that are bought together, for cross-selling."""
    shop = ShopReader(spark, data_dir)
    return baskets.compute_pair_lift(
        baskets.build_session_baskets(shop.events, shop.items)
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four items that could be offered as bundles."""
    shop = ShopReader(spark, data_dir)
    return baskets.find_frequent_itemsets(
        baskets.build_session_baskets(shop.events, shop.items)
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily user and session sketches under ``out_dir`` and merge them to estimate distinct counts per period."""
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse.open(spark, out_dir)
    warehouse.append(
        sketches.DAILY_AUDIENCE,
        sketches.build_daily_audience_sketches(shop.events),
        shop.delivery(SHOP_EVENTS),
    )
    return sketches.audience_estimates(warehouse.read(sketches.DAILY_AUDIENCE))


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value percentiles for each monthly cohort in a single pass over the users."""
    return sketches.estimate_ltv_quantiles(ShopReader(spark, data_dir).users)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, items and sessions that account for at least 1% of the event log and would skew a join."""
    return sketches.find_heavy_hitters(
        ShopReader(spark, data_dir).events, ["user_id", "item_id", "ga_session_id"]
    )
