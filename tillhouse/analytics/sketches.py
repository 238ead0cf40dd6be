"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive to recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of, month_start
from tillhouse.operators.joins import all_not_null
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import AMOUNT, BINARY, DATE, SESSION_KEY, STRING, Table, columns

# A theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
# Unlike HyperLogLog, it gives the same estimate regardless of input order.
SKETCH_BITS = 14

# Merging sketches never double-counts, so sketches of late or duplicate events can simply be appended.
DAILY_AUDIENCE = Table(
    "daily_audience_sketches",
    columns(day=DATE, country=STRING, users=BINARY, sessions=BINARY),
)


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build theta sketches of users and sessions for each day and country."""
    session_hash = F.when(all_not_null("ga_session_id"), F.xxhash64(*SESSION_KEY))
    valid_events = filter_with_country(events).filter(all_not_null("user_id", "date"))
    return valid_events.groupBy(day_of("date").alias("day"), "country").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.theta_sketch_agg(session_hash, SKETCH_BITS).alias("sessions"),
    )


def audience_estimates(daily: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and sessions per country by day, month and all time."""
    periods = F.create_map(
        F.lit("day"),
        "day",
        F.lit("month"),
        month_start("day"),
        F.lit("all"),
        F.lit(None),
    )
    exploded = daily.select("*", F.explode(periods).alias("grain", "period_start"))
    return exploded.groupBy("grain", "period_start", "country").agg(
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in ("users", "sessions")
        ]
    )


def estimate_ltv_quantiles(users: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive ``ltv`` for each first-touch month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_cents = F.percentile_approx(
        (F.col("ltv") * 100).cast("long"), list(quantiles.values()), int(1 / rank_error)
    )
    by_month = users.filter(F.col("ltv") > 0).groupBy(
        month_start("date").alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("users"),
        *[
            (quantile_cents[i].cast("decimal(10,0)") / 100).cast(AMOUNT).alias(name)
            for i, name in enumerate(quantiles)
        ],
    )


def find_heavy_hitters(
    df: DataFrame, column_names: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find the values that account for at least ``1 / inverse_support`` of a column's non-null rows.

    The first pass uses ``2 * inverse_support`` counters per column to find candidates, with no false
    negatives. The second counts only those candidates, exactly. Both passes shuffle only the counters.
    """
    candidates = df.freqItems(list(column_names), support=0.5 / inverse_support).first()
    key_structs = [
        F.struct(
            F.when(F.isnotnull(name), name).alias("column_name"),
            F.when(F.col(name).isin(values), F.col(name)).alias("key_value"),
        )
        for name, values in zip(column_names, candidates)
    ]
    unpivoted = df.select(F.inline(F.array(*key_structs))).filter(
        all_not_null("column_name")
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("estimated_rows")
    )
    totals = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    )
    return totals.filter(
        all_not_null("key_value")
        & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
    )
