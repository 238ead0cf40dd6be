"""Test the approximate analytics and linked user groups against exact, brute-force results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.running import create_isolated_session, side_by_side
from tillhouse.analytics import jobs, sketches
from tillhouse.sources.shop import ShopReader

parametrize_shops = pytest.mark.parametrize("shop", ["medium", "odd", "empty"])


@parametrize_shops
@side_by_side
def test_distinct_users_are_within_five_percent(spark, shops, shop):
    query = """
        SELECT grain, CASE grain WHEN 'day' THEN date::DATE WHEN 'month' THEN date_trunc('month', date)::DATE END,
               country, count(DISTINCT user_id),
               count(DISTINCT (user_id, ga_session_id)) FILTER (ga_session_id IS NOT NULL)
        FROM located, unnest(['day', 'month', 'all']) grains(grain)
        WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(shops[shop], query)}
    estimates = collect_sorted_rows(jobs.approx_distinct_users(spark, shops[shop]))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_deduplicate_users_across_days(spark):
    events_df = spark.range(900_000).selectExpr(
        "id % 400000 AS user_id",
        "id AS ga_session_id",
        "'US' AS country",
        "make_timestamp_ntz(2021, 1, 1 + id div 300000, 0, 0, 0) AS date",
    )
    daily_df = sketches.build_daily_audience_sketches(events_df)
    assert (
        daily_df.select(F.max(F.length("sessions"))).first()[0]
        <= 2 * 8 * 2**sketches.SKETCH_BITS
    )
    overall = sketches.audience_estimates(daily_df).filter("grain = 'all'").first()
    assert (overall.users, overall.sessions) == pytest.approx(
        (400_000, 900_000), rel=0.03
    )


def test_merged_sketches_of_overlapping_subsets_match_full_dataset(spark, shops):
    events_df = ShopReader(spark, shops["odd"]).events
    first_df, second_df = (
        sketches.build_daily_audience_sketches(events_df.filter(predicate))
        for predicate in ("load_seq < 3000", "load_seq > 1000")
    )
    merged_df, full_df = map(
        sketches.audience_estimates,
        (
            first_df.unionByName(second_df),
            sketches.build_daily_audience_sketches(events_df),
        ),
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(full_df)


@pytest.mark.parametrize("shop", ["large", "odd", "empty"])
@side_by_side
def test_ltv_quantiles_have_small_rank_error(spark, shops, shop):
    query = "SELECT date_trunc('month', date)::DATE, list(ltv) FROM shop_users WHERE ltv > 0 GROUP BY ALL"
    ltv_by_month = dict(fetch_sql_rows(shops[shop], query))
    actual = jobs.approx_ltv_quantiles(spark, shops[shop]).collect()
    assert len(actual) == len(ltv_by_month)
    for month, count, *quantiles in actual:
        values = ltv_by_month[month]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value <= quantile for value in values) / count
                >= probability - 0.005
            )
            assert (
                sum(value < quantile for value in values) / count <= probability + 0.005
            )


@parametrize_shops
@side_by_side
def test_heavy_hitters_are_keys_in_at_least_one_percent_of_rows(spark, shops, shop):
    query = """
        SELECT name, value, count(*) AS uses, sum(count(*)) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT shop_events ON user_id, item_id, ga_session_id) GROUP BY name, value QUALIFY 100 * uses >= total
    """
    assert collect_sorted_rows(jobs.approx_heavy_keys(spark, shops[shop])) == sorted(
        fetch_sql_rows(shops[shop], query)
    )


def test_heavy_hitters_are_found_regardless_of_partition_distribution(spark):
    df = spark.range(0, 100_000, numPartitions=20).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id % 50 = 7 THEN -2 WHEN id % 3 = 0 THEN NULL ELSE id END AS clustered",
        "CASE WHEN id % 1000 = 0 THEN id % 2000 END AS mostly_null",
    )
    actual = collect_sorted_rows(
        sketches.find_heavy_hitters(df, df.columns), "column_name", "key_value"
    )
    assert actual == [
        ("clustered", -2),
        ("clustered", -1),
        ("mostly_null", 0),
        ("mostly_null", 1000),
    ]


@parametrize_shops
@side_by_side
def test_user_groups_match_depth_first_search(spark, shops, shop):
    neighbours = defaultdict(set)
    for user, session in fetch_sql_rows(
        shops[shop],
        "SELECT user_id, ga_session_id FROM shop_events WHERE user_id NOTNULL",
    ):
        neighbour = ("user", user) if session is None else ("session", session)
        neighbours["user", user].add(neighbour)
        neighbours[neighbour].add(("user", user))
    group_by_node = {}
    for root in sorted(node for node in neighbours if node[0] == "user"):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in group_by_node:
                group_by_node[node] = root[1]
                stack += neighbours[node]
    group_by_user = {
        node_id: group
        for (node_type, node_id), group in group_by_node.items()
        if node_type == "user"
    }
    group_sizes = Counter(group_by_user.values())
    expected = sorted(
        (user, group, group_sizes[group]) for user, group in group_by_user.items()
    )
    assert (
        collect_sorted_rows(
            jobs.linked_user_groups(create_isolated_session(spark), shops[shop])
        )
        == expected
    )
