"""Primary key, foreign key, not-null and column width checks for the staging tables and star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.checks import (
    flag_orphan_keys,
    find_key_violations,
    label_rule_violations,
    count_values,
    find_overlong_values,
)
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.plans.cleaning import filter_by_type
from tillhouse.schemas import PURCHASE, STRING
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

STAR_REPORT = "star_key_violations"
REJECTED_PURCHASES = "refused_purchases"

# Widths in characters of the star schema's text columns in a relational database.
ITEM_WIDTHS = {"name": 100, "category": 100, "brand": 100}
PURCHASE_WIDTHS = {"country": 50, "device": 50}


def _with_table_name(table_name: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(table_name).alias("table_name"), "*")


def find_append_conflicts(
    table_name: str, existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Return the ids that would violate the table's primary key if ``updates`` were appended."""
    return _with_table_name(
        table_name,
        find_key_violations(
            existing.unionByName(updates.select(existing.columns)), key
        ),
    )


def find_width_violations(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return staged strings that exceed the column widths of a relational copy of the star schema."""
    item_violations = _with_table_name(
        "items", find_overlong_values(items, "item_id", ITEM_WIDTHS)
    )
    return item_violations.unionByName(
        _with_table_name(
            "events",
            find_overlong_values(
                filter_by_type(events, PURCHASE), "load_seq", PURCHASE_WIDTHS
            ),
        )
    )


def find_orphan_events(
    events: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per event and foreign key that has no match in its parent table."""
    flagged = flag_orphan_keys(
        events, users, "user_id", "unknown_user", row_id="load_seq"
    )
    flagged = flag_orphan_keys(
        flagged, items, "item_id", "unknown_item", row_id="load_seq"
    )
    rules = {"item_id": F.col("unknown_item"), "user_id": F.col("unknown_user")}
    violations = label_rule_violations(
        flagged.filter("unknown_item OR unknown_user"), rules, "key_column"
    )
    missing_id = F.when(F.col("key_column") == "item_id", F.col("item_id")).otherwise(
        F.col("user_id")
    )
    return violations.select(
        "load_seq", "key_column", missing_id.alias("missing_id"), "type", "date"
    )


def count_star_violations(
    facts: DataFrame, dim_users: DataFrame, dim_item: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count the rows violating each key and not-null constraint of the star schema, scanning each table once."""
    dimensions = {
        "user_id": ("dim_users", dim_users),
        "item_id": ("dim_item", dim_item),
        "date_id": ("dim_date", dim_date),
    }
    string_cols = {
        name: F.col(name).cast(STRING)
        for name in ("fact_id", "price_in_usd", *dimensions)
    }
    fact_value_counts = count_values(facts, string_cols).withColumnRenamed(
        "row_count", "uses"
    )
    dim_value_counts = [
        count_values(df, {key: string_cols[key]}) for key, (_, df) in dimensions.items()
    ]
    value_counts = (
        union_by_name([fact_value_counts, *dim_value_counts])
        .groupBy("name", "value")
        .agg(*[F.sum(name).alias(name) for name in ("uses", "row_count")])
    )

    is_null = F.isnull("value")
    fact_count = F.col("uses")
    dim_count = F.col("row_count")
    rules = [
        (table, key, "primary_key", F.when(is_null | (dim_count > 1), dim_count))
        for key, (table, _) in dimensions.items()
    ]
    rules += [
        (
            "fact_sales",
            "fact_id",
            "primary_key",
            F.when(is_null | (fact_count > 1), fact_count),
        )
    ]
    rules += [
        (
            "fact_sales",
            key,
            "foreign_key",
            F.when(~is_null & dim_count.isNull(), fact_count),
        )
        for key in dimensions
    ]
    rules += [
        ("fact_sales", name, "not_null", F.when(is_null, fact_count))
        for name in ("user_id", "item_id", "price_in_usd")
    ]
    rule_results = [
        F.struct(
            F.lit(table),
            F.lit(name),
            F.lit(rule),
            coalesce_zero(F.sum(F.when(F.col("name") == name, violation_count))),
        )
        for table, name, rule, violation_count in rules
    ]
    report = value_counts.select(F.array(*rule_results).alias("lines")).select(
        F.inline("lines")
    )
    return report.toDF("table_name", "column_name", "rule_name", "violations")


def validate_purchases(
    warehouse: Warehouse,
    feed: DataFrame,
    dim_users: DataFrame,
    dim_item: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Validate incoming purchases against the fact table's constraints before insertion.

    Saves one row per purchase and violated rule, and returns one row of counts per rule.
    """
    purchases = materialize(
        filter_by_type(feed, PURCHASE).distinct().withColumnRenamed("date", "date_id")
    )
    item_lookup = dim_item.select("item_id", F.isnull("price_in_usd").alias("unpriced"))
    flagged = lookup_join(
        purchases, item_lookup, ["item_id"], "left", spread_by=["load_seq"]
    )
    flagged = flag_orphan_keys(
        flagged, dim_users, "user_id", "unknown_user", row_id="load_seq"
    )
    flagged = flag_orphan_keys(
        flagged, dim_date, "date_id", "unknown_date", row_id="load_seq"
    )
    rules = {
        "user_id_null": F.isnull("user_id"),
        "item_id_null": F.isnull("item_id"),
        "price_null": F.col("unpriced"),
        "user_key": F.col("unknown_user"),
        "item_key": F.isnotnull("item_id") & F.isnull("unpriced"),
        "date_key": F.col("unknown_date"),
    }
    rejected = label_rule_violations(flagged, rules, "rule_name").select(
        "rule_name", *purchases.columns
    )
    rejected = warehouse.save_report(REJECTED_PURCHASES, rejected)

    all_rules = warehouse.spark.range(1).select(
        F.explode(F.lit(list(rules))).alias("rule_name")
    )
    violation_counts = (
        union_by_name([rejected, all_rules])
        .groupBy("rule_name")
        .agg(
            F.count("load_seq").alias("violations"),
            F.min("load_seq").alias("first_load_seq"),
        )
    )
    purchase_count = purchases.select(F.count("*")).scalar()
    return violation_counts.select(
        "rule_name", "violations", purchase_count.alias("checked"), "first_load_seq"
    )
