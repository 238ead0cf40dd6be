"""Test the generic operators against plain Python references on data with nulls, ties and a skewed key."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.running import STRESS_CONF, create_isolated_session
from tests.shops import create_df
from tillhouse.operators import checks, joins
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.dedup import (
    drop_outdated,
    find_duplicates,
    keep_first,
    keep_last,
)
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.ordered import (
    exact_quantiles,
    with_row_numbers,
    with_running_sums,
)
from tillhouse.operators.spans import merge_spans
from tillhouse.storage import materialize

MIDNIGHT = datetime(2021, 3, 14)


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session with eight shuffle partitions, no partition coalescing and no automatic broadcast joins."""
    return create_isolated_session(
        spark, STRESS_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture
def chance():
    return random.Random(7)


def test_deduplication_preserves_whole_row_including_nulls(spark):
    df = create_df(
        spark,
        "key int, at int, text string",
        [(None, 2, "b"), (None, 1, None), (1, None, "c"), (1, 5, None)],
    )
    assert collect_sorted_rows(keep_first(df.filter("at > 0"), ["key"], "at")) == [
        (1, 5, None),
        (None, 1, None),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], "at", "text")) == [
        (1, 5, None),
        (None, 2, "b"),
    ]
    assert collect_sorted_rows(find_duplicates(df, ["key"])) == [(1, 2), (None, 2)]


def test_drop_outdated_keeps_all_rows_tied_for_latest(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 100 = 0, 1, 2) AS key", "id div 200 AS time"
    )
    latest_df = drop_outdated(df, ["key"], "time", spread_by=["id"])
    assert collect_sorted_rows(latest_df, "id") == [
        (row_id,) for row_id in range(59_800, 60_000)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(sliced, monkeypatch, chance, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = [
        chance.choice([None, 1, 1, 2, 99, chance.randrange(60)]) for _ in range(900)
    ]
    df = create_df(sliced, "id int, key int", list(enumerate(keys)))
    dim_df = create_df(
        sliced, "key int, text string", [(key, str(key)) for key in [None, *range(40)]]
    )
    joined_df = joins.lookup_join(df, dim_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(dim_df, "key", how)
    )


def test_lookup_join_distributes_skewed_and_null_keys_across_partitions(sliced):
    df = sliced.range(900_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    dim_df = sliced.range(1000).selectExpr("id AS key", "-id AS x")
    joined_df = joins.lookup_join(df, dim_df, ["key"], "left", spread_by=["id"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("x"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 900_000 / 5


def test_null_safe_joins_match_nulls(spark):
    before_df = create_df(spark, "key int, value int", [(None, 1), (1, None), (2, 2)])
    after_df = create_df(spark, "key int, value int", [(None, 2), (1, None), (3, None)])
    assert collect_sorted_rows(
        joins.anti_join_null_safe(after_df, before_df, ["key"])
    ) == [(3, None)]
    assert collect_sorted_rows(
        joins.semi_join_null_safe(after_df, before_df, ["key"])
    ) == [(1, None), (None, 2)]
    assert collect_sorted_rows(
        joins.with_merge_action(after_df, before_df, ["key"]), "key", "action"
    ) == [
        (1, "unchanged"),
        (3, "inserted"),
        (None, "updated"),
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(sliced, chance, forward):
    def generate_rows():
        times = [None, *[MIDNIGHT + timedelta(hours=8 * step) for step in range(20)]]
        return [
            (n, chance.choice([None, 1, 1, chance.randrange(30)]), chance.choice(times))
            for n in range(200)
        ]

    def find_match(key, time):
        candidates = [
            (right_time, right_id)
            for right_id, right_key, right_time in right_rows
            if None not in (key, time, right_time) and right_key == key
        ]
        candidates = [
            candidate
            for candidate in candidates
            if (candidate[0] >= time if forward else candidate[0] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    left_rows = generate_rows()
    right_rows = generate_rows()
    left_df, right_df = (
        create_df(sliced, "id int, key int, time timestamp_ntz", rows)
        for rows in (left_rows, right_rows)
    )
    joined_df = asof_join(left_df, right_df, ["key"], "time", ["id"], forward)
    assert collect_sorted_rows(joined_df, "id", "match.time", "match.id") == [
        (n, *find_match(key, time)) for n, key, time in left_rows
    ]


def test_row_numbers_have_no_gaps(sliced, chance):
    values = chance.sample(range(-(10**9), 10**9), 500)
    numbered_df = with_row_numbers(
        create_df(sliced, "value int", [(value,) for value in values]),
        ["value"],
        "number",
    )
    assert collect_sorted_rows(numbered_df, "number", "value") == list(
        enumerate(sorted(values), 1)
    )


def test_running_sums_accumulate_across_partitions(sliced, chance):
    rows = [
        (row_id, chance.choice([5, 5, chance.randrange(-9, 9)]))
        for row_id in range(600)
    ]
    sorted_rows = sorted(rows, key=lambda row: -row[1])
    expected = [
        (*row, running_sum)
        for row, running_sum in zip(sorted_rows, accumulate(x for _, x in sorted_rows))
    ]
    result_df = with_running_sums(
        create_df(sliced, "id int, x int", rows),
        [F.desc("x"), "id"],
        {"so_far": F.col("x")},
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("interpolate", [False, True])
def test_exact_quantiles(sliced, chance, interpolate):
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.7, "most": 1.0}
    groups = {
        key: sorted(
            chance.choice([0, Decimal(chance.randrange(-30_000, 90_000)) / 100])
            for _ in range(size)
        )
        for key, size in {None: 10, 1: 1, 2: 2, 3: 501}.items()
    }

    def compute_quantile(values, probability):
        if interpolate:
            return float(np.quantile(np.array(values, float), probability))
        return values[max(math.ceil(len(values) * Decimal(str(probability))) - 1, 0)]

    rows = [
        (key, Decimal(value)) for key, values in groups.items() for value in values
    ] + [(3, None), (4, None)]
    counts_df = (
        create_df(sliced, "key int, x decimal(10,2)", rows).groupBy("key", "x").count()
    )
    expected = [
        (
            key,
            *[
                compute_quantile(values, probability)
                for probability in probabilities.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(counts_df, ["key"], "x", probabilities, interpolate).collect(),
        expected,
    )


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(hours=30)])
def test_spans_merge_across_days(sliced, chance, gap):
    spans = set()
    for _ in range(400):
        start = MIDNIGHT + timedelta(
            minutes=30 * chance.randrange(900), seconds=chance.choice([0, 0, 1])
        )
        duration = timedelta(minutes=chance.choice([0, 0, 0, 0, 0, 30, 90, 90, 3000]))
        spans.add(
            (chance.choice([None, 1, chance.randrange(30)]), start, start + duration, 1)
        )
    expected = []
    for key, start, end, _ in sorted(spans, key=lambda span: (str(span[0]), span[1])):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = create_df(
        sliced,
        "key int, started_at timestamp_ntz, ended_at timestamp_ntz, spans bigint",
        spans,
    )
    assert_same_rows(merge_spans(df, ["key"], gap, ["spans"]).collect(), expected)


def test_connected_components_of_chain_star_and_ring_graphs(spark, chance):
    nodes = chance.sample(range(-1000, 1000), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    ring = nodes[190:199]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(ring * 2),
        (nodes[-1], nodes[-1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_component_roots(create_df(spark, "a int, b int", edges), "a", "b")
    ) == sorted(expected)


@pytest.mark.parametrize("min_baskets, max_size", [(1, 2), (2, 2), (3, 4), (70, 3)])
def test_frequent_itemsets(spark, chance, min_baskets, max_size):
    baskets = [
        sorted({int(chance.expovariate(0.4)) for _ in range(chance.randint(1, 8))})
        for _ in range(400)
    ]
    baskets += [list(range(5, 22))] * 3 + [list(range(25))]
    sizes = range(1, max_size + 1)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    baskets_df = materialize(
        create_df(spark, "basket bigint, items array<bigint>", list(enumerate(baskets)))
    )
    actual = [
        (tuple(row["items"]), row.baskets)
        for row in frequent_sets(baskets_df, min_baskets, max_size).collect()
    ]
    assert sorted(actual) == sorted(
        entry for entry in support_counts.items() if entry[1] >= min_baskets
    )


def test_quality_checks_work_on_any_table(spark):
    df = create_df(
        spark,
        "id int, note string",
        [(1, " "), (1, " "), (1, "\t"), (None, None), (0, "\U0001f9e2" * 3)],
    )
    assert collect_sorted_rows(
        checks.count_missing_values(df), "column_name", "missing_count"
    ) == [("id", 1), ("note", 3)]
    assert collect_sorted_rows(checks.find_key_violations(df, "id")) == [
        (1, "repeated", 3, 2),
        (None, "missing", 1, 1),
    ]
    assert collect_sorted_rows(
        checks.find_orphan_keys(df, df.filter("id = 0"), "id")
    ) == [(1, 3)]
    assert collect_sorted_rows(checks.find_overlong_values(df, "id", {"note": 2})) == [
        (0, "note", 3, 2)
    ]
