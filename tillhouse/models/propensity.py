"""Purchase propensity of browsing sessions, using logistic regression on views and add-to-cart events."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import mean, safe_divide
from tillhouse.models.features import log_size, assemble_vector
from tillhouse.operators.joins import all_not_null, lookup_join
from tillhouse.operators.ordered import with_running_sums
from tillhouse.plans.cleaning import filter_by_type
from tillhouse.schemas import ADD_TO_CART, PURCHASE, SESSION_KEY, VIEW_ITEM
from tillhouse.storage import materialize

FEATURE_COLUMNS = ["views", "carts", "on_mobile", "price_level"]


def _build_session_features(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return each browsing session's start time, features and label. Purchase events affect only the label."""
    funnel_events = filter_by_type(events, VIEW_ITEM, ADD_TO_CART, PURCHASE).filter(
        all_not_null(*SESSION_KEY, "date")
    )
    priced_events = lookup_join(
        funnel_events,
        items.select("item_id", "price_in_usd"),
        ["item_id"],
        "left",
        spread_by=["load_seq"],
    )
    is_browsing = F.col("type") != PURCHASE
    sessions = priced_events.groupBy(SESSION_KEY).agg(
        F.min(F.when(is_browsing, F.col("date"))).alias("started_at"),
        F.count_if(F.col("type") == VIEW_ITEM).alias("views"),
        F.count_if(F.col("type") == ADD_TO_CART).alias("carts"),
        F.bool_or(is_browsing & F.lower("device").eqNullSafe("mobile")).alias(
            "on_mobile"
        ),
        F.rint(log_size(mean(F.when(is_browsing, F.col("price_in_usd"))))).alias(
            "price_level"
        ),
        F.bool_or(~is_browsing).alias("purchased"),
    )
    return sessions.filter(all_not_null("started_at"))


def predict(events: DataFrame, items: DataFrame, cutoff: Column) -> DataFrame:
    """Return the purchase ``probability`` and actual outcome of each session starting at or after ``cutoff``.

    Training excludes all events at or after ``cutoff``, even from sessions that began earlier. Identical
    examples are merged into one weighted example, so the cost per iteration does not grow with the event log.
    """
    views, carts, on_mobile, price_level = map(F.col, FEATURE_COLUMNS)
    features = assemble_vector(
        [views > 0, carts > 0, log_size(views), log_size(carts), on_mobile, price_level]
    )
    examples = materialize(
        _build_session_features(events.filter(F.col("date") < cutoff), items)
        .groupBy(*FEATURE_COLUMNS, "purchased")
        .count()
    )
    test_df = _build_session_features(events, items).filter(
        F.col("started_at") >= cutoff
    )
    if examples.isEmpty():
        return test_df.select(
            *SESSION_KEY, "purchased", F.lit(0.5).alias("probability")
        )
    train_df = examples.withColumns(
        {"features": features, "label": F.col("purchased").cast("double")}
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(train_df)
    scored = model.transform(test_df.withColumn("features", features))
    return scored.select(
        *SESSION_KEY,
        "purchased",
        vector_to_array(F.col("probability"))[1].alias("probability")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting half, and the expected and actual purchase counts."""
    positives = F.col("bought")
    negatives = F.col("passed")
    counts_by_score = scored.groupBy("probability").agg(
        F.count_if("purchased").alias("bought"),
        F.count_if(~F.col("purchased")).alias("passed"),
    )
    cumulative_counts = with_running_sums(
        counts_by_score, ["probability"], {"passed_so_far": negatives}
    )
    concordant_pairs = F.sum(positives * (F.col("passed_so_far") - negatives / 2))
    return cumulative_counts.select(
        F.sum(positives + negatives).alias("sessions"),
        F.sum(positives).alias("purchases"),
        F.sum((positives + negatives) * F.col("probability")).alias(
            "expected_purchases"
        ),
        safe_divide(
            safe_divide(concordant_pairs, F.sum(positives)), F.sum(negatives)
        ).alias("area_under_roc"),
    )
