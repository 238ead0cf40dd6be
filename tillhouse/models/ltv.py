"""Lifetime value (LTV) prediction from shopping behaviour, using ridge regression on a log scale."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money
from tillhouse.models.features import log_size, assemble_vector
from tillhouse.operators.joins import all_not_null, union_by_name
from tillhouse.schemas import AMOUNT, ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE, VIEW_ITEM
from tillhouse.storage import materialize

EVENT_TYPE_BY_FEATURE = {
    "views": VIEW_ITEM,
    "carts": ADD_TO_CART,
    "checkouts": BEGIN_CHECKOUT,
    "purchases": PURCHASE,
}
MAX_LTV = 10 ** (AMOUNT.precision - AMOUNT.scale)


def _build_user_features(events: DataFrame, sales: DataFrame) -> DataFrame:
    activity = union_by_name(
        [events.select("user_id", "type"), sales.select("user_id", "price_in_usd")]
    )
    counts = [
        F.count_if(F.col("type") == event_type).alias(name)
        for name, event_type in EVENT_TYPE_BY_FEATURE.items()
    ]
    return activity.groupBy("user_id").agg(
        *counts, sum_money("price_in_usd").alias("revenue")
    )


def predict(
    users: DataFrame, events: DataFrame, sales: DataFrame, cutoff: Column
) -> DataFrame:
    """Return ``predicted_ltv`` for active users first seen at or after ``cutoff``, training on earlier users.

    Negative LTVs are refunds or errors and are excluded from training. Predicts 0 if there is no training data.
    """
    active_users = materialize(
        users.filter(all_not_null("date")).join(
            _build_user_features(events, sales), "user_id"
        )
    )
    features = [
        F.col("purchases") > 0,
        F.col("revenue") > 0,
        *map(log_size, [*EVENT_TYPE_BY_FEATURE, "revenue"]),
    ]
    features_df = active_users.withColumn("features", assemble_vector(features))
    train_df = features_df.filter(
        (F.col("date") < cutoff) & (F.col("ltv") >= 0)
    ).withColumn("label", F.log1p("ltv"))
    test_df = features_df.filter(F.col("date") >= cutoff).select("user_id", "features")
    if train_df.isEmpty():
        return test_df.select("user_id", F.lit(0.0).alias("predicted_ltv"))
    model = LinearRegression(regParam=0.01, solver="normal").fit(train_df)
    clipped_log_ltv = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(math.log(MAX_LTV))
    )
    return model.transform(test_df).select(
        "user_id", F.expm1(clipped_log_ltv).alias("predicted_ltv")
    )


def evaluate(predictions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the RMSE of ln(1 + ltv) for the predictions and for the best constant baseline."""
    actual = F.log1p("ltv")
    return predictions.join(users.filter(F.col("ltv") >= 0), "user_id").select(
        F.count("*").alias("users"),
        F.sqrt(F.avg((actual - F.log1p("predicted_ltv")) ** 2)).alias("log_error"),
        F.stddev_pop(actual).alias("constant_log_error"),
    )
