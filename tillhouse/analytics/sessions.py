"""Session metrics and the cart-to-purchase funnel.

Event ordering is expressed with min/max aggregates or as-of joins, so the events of a session or user
are never collected into a list or fully sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_money
from tillhouse.functions.times import seconds_between
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.plans.cleaning import filter_with_country, filter_by_type
from tillhouse.schemas import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    EVENT_KEY,
    PURCHASE,
    SESSION_KEY,
    REMOVE_FROM_CART,
)
from tillhouse.storage import materialize


def _event_time_if_type(*event_types: str) -> Column:
    return F.when(F.col("type").isin(*event_types), F.col("date"))


def _entry_point_aggs() -> list[Column]:
    """Return aggregate expressions for the country and device of a session's earliest event."""
    return [
        F.min_by(name, F.struct("date", "load_seq")).alias(name)
        for name in ("country", "device")
    ]


def _filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a country, session key and timestamp. Duplicates remain, as they do not affect min/max aggregates."""
    return filter_with_country(events).filter(all_not_null(*SESSION_KEY, "date"))


def summarize_sessions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per session in the cleaned event log, with its time range, entry point, activity and sales."""
    session_events = _filter_session_events(events)
    session_bounds = session_events.groupBy(SESSION_KEY).agg(
        F.min("date").alias("started_at"),
        F.max("date").alias("ended_at"),
        *_entry_point_aggs(),
    )
    deduplicated = session_events.select(EVENT_KEY).distinct()
    item_counts = deduplicated.groupBy(*SESSION_KEY, "item_id").agg(
        F.count("*").alias("events"),
        F.count(_event_time_if_type(PURCHASE)).alias("units"),
    )
    with_prices = lookup_join(
        item_counts,
        items.select("item_id", "price_in_usd"),
        ["item_id"],
        "left",
        spread_by=SESSION_KEY,
    )
    activity = with_prices.groupBy(SESSION_KEY).agg(
        F.sum("events").alias("event_count"),
        F.count("item_id").alias("item_count"),
        F.sum(F.when(all_not_null("price_in_usd"), F.col("units")).otherwise(0)).alias(
            "purchases"
        ),
        sum_money(F.col("units") * F.col("price_in_usd")).alias("revenue"),
    )
    return session_bounds.join(activity, SESSION_KEY)


def compute_sessions_per_user(clean_events: DataFrame) -> DataFrame:
    """Compute user and session counts, and average and maximum sessions per user, by country, device and both."""
    session_markets = (
        clean_events.filter(all_not_null(*SESSION_KEY))
        .select(*SESSION_KEY, "country", "device")
        .distinct()
    )
    # Each session now has one row per country and device, so it fits in a single task and
    # the three exploded grains can be deduplicated without another shuffle.
    partitioned = session_markets.repartition(*SESSION_KEY)
    grain = F.col("grain")
    exploded = partitioned.withColumn(
        "grain", F.explode(F.lit(["country", "device", "both"]))
    ).withColumns(
        {
            "country": F.when(grain != "device", F.col("country")),
            "device": F.when(grain != "country", F.col("device")),
        }
    )
    session_counts = (
        exploded.distinct().groupBy("grain", "country", "device", "user_id").count()
    )
    return session_counts.groupBy("grain", "country", "device").agg(
        F.count("*").alias("users"),
        F.sum("count").alias("sessions"),
        F.avg("count").alias("avg_sessions"),
        F.max("count").alias("max_sessions"),
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reached cart, checkout and purchase in that order, by entry country and device.

    A session completes the funnel if it has a checkout between its first add-to-cart and its last purchase.
    """
    session_events = _filter_session_events(events)
    first_cart = F.min(_event_time_if_type(ADD_TO_CART))
    funnel_bounds = (
        filter_by_type(session_events, ADD_TO_CART, PURCHASE)
        .groupBy(SESSION_KEY)
        .agg(
            first_cart.alias("first_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    purchase_sessions = materialize(funnel_bounds.filter("first_cart <= last_purchase"))
    checkouts = lookup_join(
        filter_by_type(session_events, BEGIN_CHECKOUT),
        purchase_sessions,
        SESSION_KEY,
        spread_by=["load_seq"],
    )
    sessions = (
        union_by_name([session_events, checkouts])
        .groupBy(SESSION_KEY)
        .agg(
            *_entry_point_aggs(),
            first_cart.isNotNull().alias("carted"),
            (F.max(_event_time_if_type(BEGIN_CHECKOUT)) >= first_cart).alias(
                "checked_out"
            ),
            F.bool_or(
                F.col("date").between(F.col("first_cart"), F.col("last_purchase"))
            ).alias("purchased"),
        )
    )
    step_aggs = [
        F.count_if(step).alias(step) for step in ("carted", "checked_out", "purchased")
    ]
    counts = sessions.groupBy("country", "device").agg(
        F.count("*").alias("sessions"), *step_aggs
    )
    return counts.withColumn("conversion", safe_divide("purchased", "carted"))


def find_abandoned_cart_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items each user added to the cart and has not since purchased or removed."""
    cart_events = filter_by_type(
        filter_with_country(events),
        ADD_TO_CART,
        REMOVE_FROM_CART,
        BEGIN_CHECKOUT,
        PURCHASE,
    ).filter(all_not_null("user_id", "date"))
    cart_items = cart_events.groupBy("user_id", "item_id").agg(
        F.max(_event_time_if_type(ADD_TO_CART)).alias("last_added_at"),
        F.max(_event_time_if_type(PURCHASE, REMOVE_FROM_CART)).alias("last_emptied_at"),
        F.max(_event_time_if_type(BEGIN_CHECKOUT)).alias("last_checkout_at"),
    )

    def occurred_since_last_add(time_col: str) -> Column:
        return F.coalesce(F.col(time_col) >= F.col("last_added_at"), F.lit(False))

    abandoned = cart_items.filter(
        all_not_null("last_added_at") & ~occurred_since_last_add("last_emptied_at")
    )
    with_prices = lookup_join(
        abandoned,
        items.select("item_id", "price_in_usd"),
        ["item_id"],
        spread_by=["user_id"],
    )
    reached_checkout = occurred_since_last_add("last_checkout_at").alias(
        "reached_checkout"
    )
    return with_prices.select(
        "user_id", "item_id", "last_added_at", reached_checkout, "price_in_usd"
    )


def compute_cart_to_purchase_times(
    clean_events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Match each dated sale to the latest prior add-to-cart for its user and item, and compute the elapsed time."""
    purchases = sales.filter(all_not_null("date")).select(
        "load_seq", "user_id", "item_id", "date", "ga_session_id"
    )
    purchases, cart_adds = materialize(purchases), materialize(
        filter_by_type(clean_events, ADD_TO_CART).select(purchases.columns)
    )
    joined = asof_join(
        purchases,
        cart_adds,
        ["user_id", "item_id"],
        "date",
        ["load_seq", "ga_session_id"],
    )
    same_session = F.coalesce(
        F.col("match.ga_session_id") == F.col("ga_session_id"), F.lit(False)
    )
    return joined.select(
        *purchases.drop("ga_session_id").columns,
        F.col("match.date").alias("carted_at"),
        seconds_between("match.date", "date").alias("wait_seconds"),
        F.when(F.isnotnull("match"), same_session).alias("same_session"),
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Find connected components of users who share session ids, returning each user's ``group_id`` and ``group_size``.

    Each user in a session gets an edge only to that session's minimum user id, which yields the same
    components as linking all pairs.
    """
    user_sessions = materialize(
        events.filter(all_not_null("user_id")).select(SESSION_KEY).distinct()
    )
    by_session = user_sessions.filter(all_not_null("ga_session_id")).groupBy(
        "ga_session_id"
    )
    shared_sessions = by_session.agg(
        F.min("user_id").alias("first_user"), F.count("*").alias("users")
    ).filter("users > 1")
    edges = lookup_join(
        user_sessions, shared_sessions, ["ga_session_id"], spread_by=["user_id"]
    )
    roots = find_component_roots(edges, "user_id", "first_user").toDF(
        "user_id", "group_id"
    )
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    users = user_sessions.select("user_id").distinct().join(roots, "user_id", "left")
    users = users.withColumn("group_id", F.coalesce("group_id", "user_id"))
    with_sizes = lookup_join(
        users, group_sizes, ["group_id"], "left", spread_by=["user_id"]
    )
    return with_sizes.select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
