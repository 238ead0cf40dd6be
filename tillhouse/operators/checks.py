"""Generic data quality checks. Spark does not enforce constraints, so each check reports its violations."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.schemas import STRING
from tillhouse.storage import materialize


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return true where the column is null or a blank string."""
    return (
        is_blank(col_name)
        if df.schema[col_name].dataType == STRING
        else F.isnull(col_name)
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``missing_count`` and ``row_count`` for each column in a single scan."""
    columns = list(columns or [name for name in df.columns if name not in by])
    missing = {name: is_missing(df, name) for name in columns}
    counts = df.groupBy(*by).agg(
        F.count("*").alias("_rows"), *[F.count_if(missing[c]).alias(c) for c in columns]
    )
    return counts.unpivot(
        [*by, "_rows"], columns, "column_name", "missing_count"
    ).withColumnRenamed("_rows", "row_count")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that violate a primary key constraint, labelled 'repeated' or 'missing'.

    ``versions`` counts distinct rows per value: one means exact duplicates, more means conflicting records.
    """
    versions = df.groupBy(df.columns).agg(F.count("*").alias("_rows"))
    key_counts = versions.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_rows").alias("row_count"), F.count("*").alias("versions")
    )
    violation = F.when(F.isnull("key_value"), "missing").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.filter(violation.isNotNull()).select(
        "key_value", violation.alias("problem"), "row_count", "versions"
    )


def find_orphan_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from ``parent``, with their ``row_count``. Nulls are ignored."""
    key_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent.select(key), key, "left_anti")


def count_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Return ``row_count`` per expression ``name`` and ``value`` in a single scan. Expressions must share a type."""
    structs = [
        F.struct(F.lit(name).alias("name"), expr.alias("value"))
        for name, expr in exprs.items()
    ]
    return (
        df.select(F.inline(F.array(*structs)))
        .groupBy("name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def content_checksum(df: DataFrame) -> str:
    """Return a short checksum of all values in ``df``, independent of row order and file layout."""
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    totals = df.select(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    ).first()
    return hashlib.sha256(" ".join(map(str, totals)).encode()).hexdigest()[:16]


def flag_orphan_keys(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str, row_id: str
) -> DataFrame:
    """Add ``flag_col``: true where the foreign key is non-null and missing from ``parent``.

    A parent too large to broadcast is compared with the distinct keys only. ``df`` is then joined to
    just the orphan keys, which are usually few enough to avoid shuffling it.
    """
    if fits_broadcast(parent.select(key)):
        key_flags = parent.select(key, F.lit(False).alias(flag_col))
        default = F.isnotnull(key)
    else:
        key_flags = materialize(find_orphan_keys(df, parent, key)).select(
            key, F.lit(True).alias(flag_col)
        )
        default = F.lit(False)
    return lookup_join(df, key_flags, [key], "left", spread_by=[row_id]).withColumn(
        flag_col, F.coalesce(flag_col, default)
    )


def label_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Return each row once per rule whose condition it matches, with the rule name in ``output_col``."""
    violations = F.array(
        *[F.when(condition, rule) for rule, condition in rules.items()]
    )
    return df.withColumn(output_col, F.explode(violations)).filter(
        F.col(output_col).isNotNull()
    )


def find_overlong_values(
    df: DataFrame, row_id: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Report values that exceed their column's maximum length in characters."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(name).alias("chars"),
            F.lit(limit).alias("max_chars"),
        )
        for name, limit in max_lengths.items()
    ]
    return df.select(
        F.col(row_id).alias("row_id"), F.inline(F.array(*length_structs))
    ).filter("chars > max_chars")
