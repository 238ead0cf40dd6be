"""Load-level audit reports: pass/fail checks, row counts per stage, inactive users and feed latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import day_of, seconds_between
from tillhouse.operators.checks import is_missing, count_missing_values, count_values
from tillhouse.operators.dedup import find_duplicates
from tillhouse.operators.joins import all_not_null, lookup_join, union_by_name
from tillhouse.operators.ordered import exact_quantiles
from tillhouse.plans.cleaning import filter_with_country
from tillhouse.schemas import EVENT_KEY, LONG, PURCHASE


def _run_value_checks(
    events: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Count missing values and foreign-key violations in a single scan of the event log. Returns one row."""
    missing_count = sum(is_missing(events, name).cast(LONG) for name in events.columns)
    value_counts = count_values(
        events,
        {"missing": missing_count, "item": F.col("item_id"), "user": F.col("user_id")},
    )
    parents = {"item": items, "user": users}
    parent_keys = union_by_name(
        df.select(F.lit(name), f"{name}_id").toDF("name", "value")
        for name, df in parents.items()
    )

    def get_row_count(name: str) -> Column:
        return F.when(F.col("name") == name, F.col("row_count"))

    return (
        value_counts.filter(all_not_null("value"))
        .join(parent_keys, ["name", "value"], "left_anti")
        .select(
            F.sum(get_row_count("missing") * F.col("value")).alias("events_missing"),
            *[
                F.sum(get_row_count(name)).alias(f"events_{name}_key")
                for name in parents
            ],
        )
    )


def _run_duplicate_checks(events: DataFrame) -> DataFrame:
    """Count duplicated events before and after cleaning in a single scan of the event log. Returns one row."""
    row_key = [*EVENT_KEY, "country"]
    counts = (
        filter_with_country(events)
        .groupBy(row_key)
        .agg(F.count("*").alias("copies"), F.min("load_seq").alias("load_seq"))
    )
    deduped = counts.groupBy(EVENT_KEY).agg(
        F.min_by("country", "load_seq").alias("country"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
    )
    return (
        deduped.groupBy(row_key)
        .agg(F.count("*").alias("copies"), F.sum("repeated").alias("repeated"))
        .select(
            F.sum("repeated").alias("events_duplicates"),
            F.count_if(F.col("copies") > 1).alias("events_duplicates_after"),
        )
    )


def run_checks(events: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per check with its ``violations`` count. Failed checks never raise, so all checks run."""
    results = [_run_value_checks(events, items, users), _run_duplicate_checks(events)]
    for name, df in ("item", items), ("user", users):
        results.append(
            count_missing_values(df).select(
                F.sum("missing_count").alias(f"{name}s_missing")
            )
        )
        results.append(
            find_duplicates(df, [f"{name}_id"]).select(
                F.count("*").alias(f"{name}s_duplicates")
            )
        )
    report = union_by_name(
        counts.unpivot([], counts.columns, "check_name", "violations")
        for counts in results
    )
    violations = coalesce_zero(F.col("violations"))
    return report.withColumns({"violations": violations, "passed": violations == 0})


def count_rows_by_stage(events: DataFrame, items: DataFrame) -> DataFrame:
    """Count raw, quarantined, duplicate, clean, purchase and fact rows for each event day."""
    counts = events.groupBy(EVENT_KEY).agg(
        F.count("*").alias("raw"), F.count_if(is_blank("country")).alias("blank")
    )
    has_clean_row = F.col("raw") > F.col("blank")
    is_clean_purchase = has_clean_row & (F.col("type") == PURCHASE)
    with_prices = lookup_join(
        counts,
        items.select("item_id", "price_in_usd"),
        ["item_id"],
        "left",
        spread_by=EVENT_KEY,
    )
    return with_prices.groupBy(day_of("date").alias("event_day")).agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("blank").alias("quarantined"),
        (F.sum("raw") - F.sum("blank") - F.count_if(has_clean_row)).alias("duplicates"),
        F.count_if(has_clean_row).alias("clean_rows"),
        F.count_if(is_clean_purchase).alias("purchases"),
        F.count_if(is_clean_purchase & all_not_null("user_id", "price_in_usd")).alias(
            "facts"
        ),
    )


def compute_inactive_share(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and percentage of users who have no event with a country."""
    active_users = (
        filter_with_country(events)
        .select("user_id")
        .distinct()
        .withColumn("active", F.lit(True))
    )
    inactive_count = F.count_if(F.isnull("active"))
    total_count = F.count("*")
    percentage = F.try_divide(
        (100 * inactive_count).cast("decimal(17,0)"), total_count
    ).cast("decimal(7,4)")
    return users.join(active_users, "user_id", "left").select(
        inactive_count.alias("users_without_events"),
        total_count.alias("total_users"),
        percentage.alias("proportion_without_events"),
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Return exact percentiles of arrival delay in seconds per arrival day, ignoring events with no timestamp."""
    inserts = (
        feed.filter(all_not_null("date"))
        .select("load_seq", "date", "received_at")
        .distinct()
    )
    delay = seconds_between("date", "received_at").alias("delay")
    counts = inserts.groupBy(day_of("received_at").alias("load_day"), delay).count()
    quantiles = {
        "p50_seconds": 0.5,
        "p90_seconds": 0.9,
        "p99_seconds": 0.99,
        "max_seconds": 1.0,
    }
    return exact_quantiles(counts, ["load_day"], "delay", quantiles)
