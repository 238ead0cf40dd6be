"""Skew-resistant and null-safe joins."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.sizes import fits_broadcast

# A key outside the top HOT_KEYS accounts for less than 1/HOT_KEYS of the rows and needs no salting.
HOT_KEYS = 2_000
ROWS_PER_SALT = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with too many rows for one task, with the number of salt buckets for each in ``_salts``.

    The result has at most ``HOT_KEYS`` rows, so it is safe to broadcast.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.filter(all_not_null(*keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    hot_keys = (
        key_counts.filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *keys)
        .limit(HOT_KEYS)
    )
    num_salts = F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(max_salts))
    return F.broadcast(hot_keys.select(*keys, num_salts.alias("_salts")))


def with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add ``_salt``, which distributes the rows of ``hot_keys`` and null keys, and is 0 for all others.

    The salt is a hash of ``spread_by``, which should distinguish rows with the same key. It is
    deterministic, so task retries produce the same values.
    """
    row_hash = F.xxhash64(*spread_by)
    salt = F.when(
        all_not_null(*keys), F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
    ).otherwise(row_hash)
    return (
        rows.join(hot_keys, list(keys), "left").withColumn("_salt", salt).drop("_salts")
    )


def _salt_join_inputs(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with ``_salt`` added, and ``dimension`` replicated for every salt of each key."""
    hot_keys = find_hot_keys(rows, keys)
    salt_values = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    replicated = (
        dimension.join(hot_keys, list(keys), "left")
        .withColumn("_salt", F.explode(salt_values))
        .drop("_salts")
    )
    return with_salt(rows, hot_keys, keys, spread_by), replicated


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` with one row per join key; ``how`` determines which left rows are kept.

    A small dimension is broadcast. A large one uses a shuffle join, with hot keys salted
    by ``spread_by``. Only the dimension rows for those keys are replicated.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), keys, how)
    salted, replicated = _salt_join_inputs(rows, dimension, keys, spread_by)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def shuffle_lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join like :func:`lookup_join` without broadcasting either side, for a ``dimension`` that grows with ``rows``.

    Narrow rows that fit the broadcast threshold as Parquet can be ten times larger in memory.
    """
    salted, replicated = _salt_join_inputs(rows, dimension, keys, spread_by)
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no matching key in ``other``, treating nulls as equal."""
    return join_null_safe(rows, other.select(*keys), keys, "left_anti")


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with a matching key in ``other``, treating nulls as equal."""
    return join_null_safe(rows, other.select(*keys), keys, "left_semi")


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate covering every ``key`` in ``rows``. For integer keys, it enables Parquet file skipping."""
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return F.lit(True)
    min_key, max_key, has_null = rows.select(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ).first()
    in_range = F.col(key).between(F.lit(min_key), F.lit(max_key))
    return in_range | F.isnull(key) if has_null else in_range


def with_merge_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` to each row of ``after``: 'inserted', 'updated' or 'unchanged' relative to ``before``."""
    row_struct = F.struct(*after.columns)
    previous_rows = before.select(*keys, row_struct.alias("_before"))
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return (
        join_null_safe(after, previous_rows, keys, "left")
        .withColumn("action", action)
        .drop("_before")
    )
