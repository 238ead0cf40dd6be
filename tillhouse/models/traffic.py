"""Detection of crawlers and shared accounts from session and user activity.

There is no labelled training data, so detection uses rules whose names tell an analyst why a row was flagged.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import day_of, epoch_seconds, hour_start, seconds_between
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.schemas import EVENT_KEY, PURCHASE, SESSION_KEY, VIEW_ITEM
from tillhouse.storage import materialize

COUNT_COLUMNS = ["sessions", "events", "purchases"]


@dataclass(frozen=True)
class TrafficThresholds:
    """Thresholds at which activity is attributed to a crawler or shared account."""

    burst_views: int = 25
    seconds_per_view: float = 2.0
    sweep_views: int = 35
    sweep_view_share: float = 0.85
    crawling_share: float = 0.5
    sessions_per_day: int = 30
    hours_per_day: int = 18
    concurrent_minutes: int = 10


def _flag_suspicious(
    df: DataFrame, level: str, rules_by_suspicion: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Add ``reasons``, the names of all matching rules, and the ``suspicion`` of the first match."""
    checks = [
        (suspicion, rule, condition)
        for suspicion, rules in rules_by_suspicion.items()
        for rule, condition in rules.items()
    ]
    return df.withColumns(
        {
            "level": F.lit(level),
            "suspicion": F.coalesce(
                *[F.when(condition, suspicion) for suspicion, _, condition in checks]
            ),
            "reasons": F.concat_ws(
                ",", *[F.when(condition, rule) for _, rule, condition in checks]
            ),
        }
    )


def _aggregate_session_minutes(events: DataFrame) -> DataFrame:
    """Aggregate events by session and minute, deduplicating first so that retries are not counted.

    Events without a session ID are grouped by user and ``hour`` instead of by session.
    """
    viewed_at = F.when(F.col("type") == VIEW_ITEM, F.col("date"))
    hour = F.when(F.isnull("ga_session_id"), hour_start("date")).alias("hour")
    minute = F.floor(epoch_seconds("date") / 60).alias("minute")
    return (
        events.select(EVENT_KEY)
        .distinct()
        .groupBy(*SESSION_KEY, hour, minute)
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("type") == PURCHASE).alias("purchases"),
            F.count(viewed_at).alias("views"),
            F.min(viewed_at).alias("first_view"),
            F.max(viewed_at).alias("last_view"),
            F.min("date").alias("started_at"),
        )
    )


def _assess_sessions(
    session_minutes: DataFrame, thresholds: TrafficThresholds
) -> DataFrame:
    # Events with neither a user nor a session ID come from many visitors and cannot be attributed.
    attributed = session_minutes.filter(
        F.isnotnull("user_id") | F.isnotnull("ga_session_id")
    )
    sessions = attributed.groupBy(*SESSION_KEY, "hour").agg(
        F.lit(1).cast("long").alias("sessions"),
        *[F.sum(name).alias(name) for name in ("events", "purchases", "views")],
        seconds_between(F.min("first_view"), F.max("last_view")).alias(
            "viewing_seconds"
        ),
        F.min("started_at").alias("started_at"),
    )
    views = F.col("views")
    mostly_views = views >= thresholds.sweep_view_share * F.col("events")
    crawler_rules = {
        "rapid_views": (views >= thresholds.burst_views)
        & (F.col("viewing_seconds") <= thresholds.seconds_per_view * views),
        "views_only": (views >= thresholds.sweep_views)
        & mostly_views
        & (F.col("purchases") == 0),
    }
    return _flag_suspicious(
        materialize(sessions), "session", {"crawler": crawler_rules}
    )


def _assess_users(
    session_minutes: DataFrame, sessions: DataFrame, thresholds: TrafficThresholds
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "crawled")]
    active_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(started_at))")))
    session_stats = sessions.withColumn(
        "crawled", F.when(all_not_null("suspicion"), F.col("events"))
    )
    daily_stats = session_stats.groupBy("user_id", day_of("started_at")).agg(
        *sums, active_hours.alias("hours")
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        *sums,
        F.max("sessions").alias("peak_sessions"),
        F.max("hours").alias("peak_hours"),
    )
    active_sessions = (
        session_minutes.filter(all_not_null(*SESSION_KEY, "minute"))
        .groupBy("user_id", "minute")
        .count()
    )
    concurrent_minutes = (
        active_sessions.filter(F.col("count") > 1)
        .groupBy("user_id")
        .agg(F.count("*").alias("concurrent"))
    )
    users = user_stats.filter(all_not_null("user_id")).join(
        concurrent_minutes, "user_id", "left"
    )
    shared_account_rules = {
        "many_sessions": F.col("peak_sessions") >= thresholds.sessions_per_day,
        "all_hours": F.col("peak_hours") >= thresholds.hours_per_day,
        "concurrent_sessions": F.col("concurrent") >= thresholds.concurrent_minutes,
    }
    crawler_rules = {
        "mostly_crawling": F.col("crawled")
        >= thresholds.crawling_share * F.col("events")
    }
    return _flag_suspicious(
        users,
        "user",
        {"shared_account": shared_account_rules, "crawler": crawler_rules},
    )


def detect_suspicious_traffic(
    events: DataFrame,
    users: DataFrame,
    thresholds: TrafficThresholds = TrafficThresholds(),
) -> DataFrame:
    """Return one row per suspicious session or user, with its ``reasons`` and share of all distinct events.

    A session is a 'crawler' if it views items too quickly ('rapid_views') or has many views and little
    other activity ('views_only'); a user is one if they are mainly active in such sessions ('mostly_crawling').
    A user is a 'shared_account' if they match 'many_sessions' or 'all_hours' on one day, or often have
    'concurrent_sessions'. Events without a session ID are treated as one session per user and ``hour``.
    """
    session_minutes = materialize(_aggregate_session_minutes(events))
    sessions = _assess_sessions(session_minutes, thresholds)
    flagged = materialize(
        union_by_name(
            [sessions, _assess_users(session_minutes, sessions, thresholds)]
        ).filter(all_not_null("suspicion"))
    )
    shares = [
        safe_divide(name, session_minutes.select(F.sum(name)).scalar()).alias(
            f"share_of_{name}"
        )
        for name in COUNT_COLUMNS[1:]
    ]
    with_ltv = lookup_join(
        flagged,
        users.select("user_id", "ltv"),
        ["user_id"],
        "left",
        spread_by=SESSION_KEY,
    )
    return with_ltv.select(
        "level",
        *SESSION_KEY,
        "hour",
        "suspicion",
        "reasons",
        *COUNT_COLUMNS,
        *shares,
        "ltv",
    )
