"""Sales by category, product and price band. Result sizes are bounded by the item catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    mean,
    coalesce_zero,
    safe_divide,
    sales_measures,
    sum_money,
)
from tillhouse.operators.joins import all_not_null
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.plans.cleaning import filter_with_country, filter_by_type
from tillhouse.schemas import ADD_TO_CART, PRODUCT_KEY, PURCHASE, SESSION_KEY, VIEW_ITEM

# Maps each price band to its exclusive upper bound.
PRICE_BANDS = {"under_10": 10, "10_to_25": 25, "25_to_50": 50, "50_to_100": 100}
TOP_PRICE_BAND = "100_up"


def _asc_nulls_last(*column_names: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in column_names]


def _priced_items_with_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Left join priced items to their sales totals; ``purchases`` and ``revenue`` are null for unsold items."""
    item_sales = sales.groupBy("item_id").agg(*sales_measures())
    return items.filter(all_not_null("price_in_usd")).join(
        item_sales, "item_id", "left"
    )


def rank_categories(sales: DataFrame) -> DataFrame:
    """Compute each category's revenue, share of total revenue and dense rank."""
    category_sales = sales.groupBy("category").agg(*sales_measures())
    return category_sales.withColumns(
        {
            "revenue_share": safe_divide(
                "revenue", F.sum("revenue").over(Window.partitionBy())
            ),
            "revenue_rank": F.dense_rank().over(Window.orderBy(F.desc("revenue"))),
        }
    )


def best_sellers(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products in each category by units sold, breaking ties by revenue, name and brand."""
    product_sales = sales.groupBy(PRODUCT_KEY).agg(*sales_measures())
    order_by = [
        F.desc("purchases"),
        F.desc("revenue"),
        *_asc_nulls_last("name", "brand"),
    ]
    top_products = top_n_per_group(product_sales, order_by, top_n, by=["category"])
    return top_products.select(
        "category", "place", "name", "brand", "purchases", "revenue"
    )


def get_top_products(product_mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products across all categories by units sold."""
    order_by = [
        F.desc("purchase_count"),
        F.desc("total_revenue"),
        *_asc_nulls_last(*PRODUCT_KEY),
    ]
    return top_n_per_group(product_mart, order_by, top_n).select(
        "place", *PRODUCT_KEY, "purchase_count", "total_revenue"
    )


def get_top_category_prices(
    sales: DataFrame, items: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top categories by units sold, with their average selling price and list price."""
    category_stats = (
        _priced_items_with_sales(sales, items)
        .groupBy("category")
        .agg(
            F.sum("purchases").alias("purchases"),
            safe_divide(F.sum("revenue"), F.sum("purchases")).alias("avg_sold_price"),
            mean("price_in_usd").alias("avg_list_price"),
            F.count("*").alias("listed_items"),
        )
    )
    top_categories = top_n_per_group(
        category_stats.filter(all_not_null("purchases")),
        [F.desc("purchases"), *_asc_nulls_last("category")],
        top_n,
    )
    return top_categories.select("place", *category_stats.columns)


def summarize_price_bands(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize listed items, sold items, purchases and revenue per category and price band."""
    band_cases = [
        F.when(F.col("price_in_usd") < upper_bound, name)
        for name, upper_bound in PRICE_BANDS.items()
    ]
    band = F.coalesce(*band_cases, F.lit(TOP_PRICE_BAND)).alias("price_band")
    return (
        _priced_items_with_sales(sales, items)
        .groupBy("category", band)
        .agg(
            F.count("*").alias("listed_items"),
            F.count("purchases").alias("sold_items"),
            coalesce_zero(F.sum("purchases")).alias("purchases"),
            sum_money("revenue").alias("revenue"),
        )
    )


def compute_item_conversion(events: DataFrame, items: DataFrame) -> DataFrame:
    """Count the sessions that viewed, carted and bought each item, and compute its cart conversion rate."""
    steps = {"viewed": VIEW_ITEM, "carted": ADD_TO_CART, "bought": PURCHASE}
    funnel_events = filter_by_type(filter_with_country(events), *steps.values()).filter(
        all_not_null(*SESSION_KEY, "item_id")
    )
    session_flags = funnel_events.groupBy(*SESSION_KEY, "item_id").agg(
        *[
            F.bool_or(F.col("type") == event_type).alias(step)
            for step, event_type in steps.items()
        ]
    )
    count_cols = [*steps, "carted_and_bought"]
    item_counts = (
        session_flags.withColumn("carted_and_bought", F.col("carted") & F.col("bought"))
        .groupBy("item_id")
        .agg(*[F.count_if(name).alias(name) for name in count_cols])
    )
    return items.join(item_counts, "item_id", "left").select(
        "item_id",
        "name",
        "variant",
        *[coalesce_zero(name).alias(name) for name in count_cols],
        safe_divide("carted_and_bought", "carted").alias("cart_conversion"),
    )
