"""The three data marts, as views and as stored tables. They cover only sales that have a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.money import mean, safe_divide, sales_measures, sum_money
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.schemas import DIM_ITEM, DIM_USERS, FACT_SALES, PRODUCT_KEY, REVENUE
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_MART = "customer_purchase_summary"
PRODUCT_MART = "sales_by_item_category"
LTV_MART = "user_ltv_summary"
MART_NAMES = (CUSTOMER_MART, PRODUCT_MART, LTV_MART)

# The source tables for the sales, items and users inputs, in that order.
SOURCE_TABLES = (FACT_SALES, DIM_ITEM, DIM_USERS)

CUSTOMER_KEY = ["user_id", "country", "device"]

# The descending sort column for a mart's view. Stored marts are not sorted.
SERVING_ORDER = {CUSTOMER_MART: "total_revenue", PRODUCT_MART: "purchase_count"}


def filter_with_session(sales: DataFrame) -> DataFrame:
    """Return the sales that have a session id, which are the ones the marts cover."""
    return sales.filter(all_not_null("ga_session_id"))


def build_customer_mart(sales: DataFrame) -> DataFrame:
    """Aggregate distinct sessions, revenue and mean purchase value by buyer and the sale's country and device."""
    return (
        filter_with_session(sales)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count_distinct("ga_session_id").alias("total_sessions"),
            sum_money("price_in_usd").alias("total_revenue"),
            mean("price_in_usd").alias("avg_purchase_value"),
        )
    )


def build_product_mart(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate units, revenue and mean price by product. Sales are pre-aggregated per item before the join."""
    item_totals = filter_with_session(sales).groupBy("item_id").agg(*sales_measures())
    return (
        item_totals.join(items, "item_id")
        .groupBy(PRODUCT_KEY)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            sum_money("revenue").alias("total_revenue"),
            safe_divide(F.sum("revenue"), F.sum("purchases")).alias("avg_item_price"),
        )
    )


def build_ltv_mart(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Return each known buyer's lifetime value with their purchase metrics.

    Unlike in the customer mart, ``total_sessions`` counts sales here, not distinct sessions.
    """
    user_totals = filter_with_session(sales).groupBy("user_id").agg(*sales_measures())
    return user_totals.join(users, "user_id").select(
        "user_id",
        F.col("ltv").alias("lifetime_value"),
        F.col("purchases").alias("total_sessions"),
        F.col("revenue").alias("total_revenue"),
        safe_divide("revenue", "purchases").alias("avg_purchase_value"),
    )


def build_all_marts(
    sales: DataFrame, items: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Build the three marts, keyed by name."""
    return {
        CUSTOMER_MART: build_customer_mart(sales),
        PRODUCT_MART: build_product_mart(sales, items),
        LTV_MART: build_ltv_mart(sales, users),
    }


def register_mart_view(name: str, mart: DataFrame) -> DataFrame:
    """Register a mart as the temporary view ``name`` and return its rows in serving order."""
    sorted_mart = (
        mart.orderBy(F.desc(SERVING_ORDER[name])) if name in SERVING_ORDER else mart
    )
    sorted_mart.createOrReplaceTempView(name)
    return mart.sparkSession.table(name)


def register_current_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register all marts as views over the currently stored facts and dimensions, and return them keyed by name."""
    return {
        name: register_mart_view(name, mart)
        for name, mart in build_all_marts(*map(warehouse.read, SOURCE_TABLES)).items()
    }


def union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Union all marts into a common schema, with nulls for the columns that a ``mart`` lacks."""
    return union_by_name(
        mart.withColumn("mart", F.lit(name)) for name, mart in marts.items()
    ).select(
        "mart",
        *CUSTOMER_KEY,
        *PRODUCT_KEY,
        "lifetime_value",
        F.coalesce("total_sessions", "purchase_count").alias("total_count"),
        "total_revenue",
        F.coalesce("avg_purchase_value", "avg_item_price").alias("avg_value"),
    )


def write_marts(
    warehouse: Warehouse, sales: DataFrame, items: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Write the marts as tables, register a view over each and return them. ``sales`` is read three times."""
    stored_marts = warehouse.save_reports(build_all_marts(sales, items, users))
    for name, mart in stored_marts.items():
        register_mart_view(name, mart)
    return stored_marts


def reconcile_revenue(
    warehouse: Warehouse, marts: dict[str, DataFrame], sales: DataFrame
) -> DataFrame:
    """Write a report of each mart's row count, its revenue and the sales revenue that it excludes.

    The customer and product marts cover the same sales, so the load fails if their revenue differs.
    """
    aggregations = [
        F.count("*").alias("row_count"),
        sum_money("total_revenue").alias("revenue"),
    ]
    totals = union_by_name(
        mart.select(F.lit(name).alias("mart"), *aggregations)
        for name, mart in marts.items()
    )
    excluded_revenue = sales.select(sum_money("price_in_usd")).scalar() - F.col(
        "revenue"
    )
    report = warehouse.save_report(
        "mart_reconciliation",
        totals.withColumn("revenue_left_out", excluded_revenue.cast(REVENUE)),
    )
    revenue_by_mart = dict(report.select("mart", "revenue").take(len(marts)))
    if revenue_by_mart[CUSTOMER_MART] != revenue_by_mart[PRODUCT_MART]:
        raise DataError(f"the stored marts disagree on revenue: {revenue_by_mart}")
    return report
