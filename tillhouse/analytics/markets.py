"""Revenue breakdowns by the country and device recorded on each sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import mean, safe_divide, sales_measures, sum_money
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import all_not_null
from tillhouse.schemas import SESSION_KEY

MARKET_COLUMNS = ["country", "device"]
CUBE_DIMENSIONS = [*MARKET_COLUMNS, "category", "month_start"]


def compute_revenue_shares(sales: DataFrame) -> DataFrame:
    """Compute revenue per country and device, with its share of total and country revenue."""
    market_sales = sales.groupBy(MARKET_COLUMNS).agg(*sales_measures())
    return market_sales.withColumns(
        {
            "share_of_total": safe_divide(
                "revenue", F.sum("revenue").over(Window.partitionBy())
            ),
            "share_of_country": safe_divide(
                "revenue", F.sum("revenue").over(Window.partitionBy("country"))
            ),
        }
    )


def get_top_devices(sales: DataFrame) -> DataFrame:
    """Return the device with the highest revenue in each country. Ties are broken by name, nulls last."""
    sort_key = F.struct(-F.col("revenue"), F.isnull("device"), "device")
    market_sales = sales.groupBy(MARKET_COLUMNS).agg(*sales_measures())
    return market_sales.groupBy("country").agg(
        *[
            F.min_by(name, sort_key).alias(name)
            for name in ("device", "revenue", "purchases")
        ],
        sum_money("revenue").alias("country_revenue"),
    )


def compute_purchase_variance(sales: DataFrame) -> DataFrame:
    """Compute the sample variance of purchase values and of per-buyer averages by country and device.

    Squares are summed as decimals and averages are computed from whole cents, so identical values
    have a variance of exactly 0.
    """
    price = F.col("price_in_usd")
    buyer_sales = sales.groupBy(*MARKET_COLUMNS, "user_id").agg(
        *sales_measures(), F.sum(price * price).alias("squares")
    )
    count = F.sum("purchases")
    revenue = F.sum("revenue")
    variance_numerator = count * F.sum("squares") - revenue * revenue
    buyer_mean = safe_divide(F.col("revenue") * 100, "purchases") / 100
    all_means_equal = (F.count("*") > 1) & (F.min(buyer_mean) == F.max(buyer_mean))
    return buyer_sales.groupBy(MARKET_COLUMNS).agg(
        count.alias("purchases"),
        F.count("*").alias("buyers"),
        safe_divide(revenue, count).alias("avg_value"),
        safe_divide(variance_numerator, count * (count - 1.0)).alias("value_variance"),
        F.when(all_means_equal, 0.0)
        .otherwise(F.var_samp(buyer_mean))
        .alias("buyer_avg_variance"),
    )


def summarize_orders(sales: DataFrame) -> DataFrame:
    """Summarize order count, value and size by country and device. Sales sharing a session and timestamp form an order."""
    orders = (
        sales.filter(all_not_null("date"))
        .groupBy("date", *SESSION_KEY, *MARKET_COLUMNS)
        .agg(*sales_measures())
    )
    return orders.groupBy(MARKET_COLUMNS).agg(
        F.count("*").alias("orders"),
        F.sum("purchases").alias("purchases"),
        sum_money("revenue").alias("revenue"),
        mean("revenue").alias("avg_order_value"),
        F.max("revenue").alias("max_order_value"),
        mean("purchases").alias("avg_order_units"),
    )


def cube(sales: DataFrame) -> DataFrame:
    """Build a sales cube with all subtotals over country, device, category and month.

    ``rolled_up`` is the grouping id: a bitmask of the rolled-up dimensions, from 8 for country to 1 for
    month. Sales are pre-aggregated per buyer and cell before being expanded into the 16 grouping sets.
    """
    buyer_sales = (
        sales.withColumn("month_start", month_start("date"))
        .groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(*sales_measures())
    )
    totals = buyer_sales.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        sum_money("revenue").alias("revenue"),
    )
    return totals.select(
        "rolled_up", *CUBE_DIMENSIONS, "purchases", "buyers", "revenue"
    )
