"""Type 2 slowly changing dimension (SCD) that tracks each user's country and device over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import day_of
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import all_not_null
from tillhouse.schemas import LONG, STRING, TIMESTAMP_NTZ, Table, columns
from tillhouse.storage import materialize

USER_HISTORY = Table(
    "dim_users_history",
    columns(
        user_id=LONG,
        version=LONG,
        country=STRING,
        device=STRING,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
    ),
)
USER_DAY_KEY = ["user_id", "day"]


def _daily_context_changes(clean_events: DataFrame) -> DataFrame:
    """Return the first ``context`` (country, device) and each later change per user and day, numbered by ``turn``."""
    dedup_key = ["date", "user_id"]
    context = F.struct("country", "device").alias("context")
    valid_events = clean_events.filter(all_not_null(*dedup_key)).select(
        *dedup_key, "load_seq", context
    )
    deduped = (
        keep_last(valid_events, dedup_key, "load_seq")
        .withColumn("day", day_of("date"))
        .drop("load_seq")
    )
    day_window = Window.partitionBy(USER_DAY_KEY).orderBy("date")
    changes = (
        deduped.withColumn("before", F.lag("context").over(day_window))
        .filter("NOT before <=> context")
        .drop("before")
    )
    return changes.withColumns(
        {
            "turn": F.row_number().over(day_window),
            "until": F.lead("date").over(day_window),
        }
    )


def build_user_history(clean_events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one version per run of a known user's consecutive timestamped events with the same country and device.

    Timestamp ties are broken by the highest ``load_seq``. To avoid skew from very active users, changes
    are detected within each day and versions are then numbered using one summary row per user and day.
    """
    changes = materialize(_daily_context_changes(clean_events))
    user_days = changes.groupBy(USER_DAY_KEY).agg(
        F.count("*").alias("turns"),
        F.min_by("context", "turn").alias("opening"),
        F.max_by("context", "turn").alias("closing"),
        F.min("date").alias("first_at"),
        F.min("until").alias("second_at"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_previous = (
        F.lag("closing").over(user_window).eqNullSafe(F.col("opening")).cast("int")
    )
    user_days = user_days.join(users, "user_id", "left_semi").withColumn(
        "carried", continues_previous
    )
    first_change_at = F.when(F.col("carried") == 1, F.col("second_at")).otherwise(
        F.col("first_at")
    )
    user_days = user_days.select(
        *USER_DAY_KEY,
        "carried",
        coalesce_zero(
            F.sum(F.col("turns") - F.col("carried")).over(preceding_window)
        ).alias("versions_before"),
        F.min(first_change_at).over(following_window).alias("next_version_at"),
    )
    return (
        changes.join(user_days, USER_DAY_KEY)
        .filter(F.col("turn") > F.col("carried"))
        .select(
            "user_id",
            (F.col("versions_before") + F.col("turn") - F.col("carried")).alias(
                "version"
            ),
            "context.*",
            F.col("date").alias("valid_from"),
            F.coalesce("until", "next_version_at").alias("valid_to"),
        )
    )
