"""Test the models on holdout data (metrics computed without Spark) and on synthetic shops with known ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import shops as made_up
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.running import STRESS_CONF, create_isolated_session, side_by_side
from tests.shops import NOON, make_event, item, generate_edge_case_tables, write_shop
from tillhouse.models import jobs, recommendations
from tillhouse.models.elasticity import estimate_elasticity
from tillhouse.schemas import ADD_TO_CART, VIEW_ITEM

CUTOFF = datetime.fromisoformat(jobs.CUTOFF)

parametrize_shops = pytest.mark.parametrize("shop", ["large", "medium", "odd", "empty"])


def run(spark, job, data_dir):
    """Run a job and return its rows and a function that collects its quality report."""
    session = create_isolated_session(spark, STRESS_CONF)
    return (
        job(session, data_dir).collect(),
        lambda: session.table(f"{job.__name__}_quality").collect(),
    )


@parametrize_shops
@side_by_side
def test_ltv_prediction_beats_constant_baseline(spark, shops, shop):
    predictions, read_metrics = run(spark, jobs.ltv_prediction, shops[shop])
    holdout_query = f"SELECT user_id, ltv FROM shop_users SEMI JOIN shop_events USING (user_id) WHERE date >= '{CUTOFF}'"
    actual_ltv = dict(fetch_sql_rows(shops[shop], holdout_query))
    assert sorted(user for user, _ in predictions) == sorted(actual_ltv)
    assert all(0 <= value < math.inf for _, value in predictions)

    pairs = [
        (float(actual_ltv[user]), value)
        for user, value in predictions
        if actual_ltv[user] is not None
    ]
    log_pairs = np.log1p([pair for pair in pairs if pair[0] >= 0])
    if len(log_pairs) >= 50:
        rmsle = np.sqrt(np.mean((log_pairs[:, 0] - log_pairs[:, 1]) ** 2))
        assert rmsle <= 0.85 * log_pairs[:, 0].std()
        assert read_metrics()[0].log_error == pytest.approx(rmsle)


@parametrize_shops
@side_by_side
def test_propensity_ranks_converting_sessions_higher(spark, shops, shop):
    predictions, read_metrics = run(spark, jobs.purchase_propensity, shops[shop])
    holdout_query = f"""
        SELECT user_id, ga_session_id, bool_or(type = 'purchase') FROM shop_events
        WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL AND date IS NOT NULL
        GROUP BY ALL HAVING min(date) FILTER (type IN ('view_item', 'add_to_cart')) >= '{CUTOFF}'
    """
    assert sorted(row[:3] for row in predictions) == sorted(
        fetch_sql_rows(shops[shop], holdout_query)
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if len(predictions) >= 1000:
        ranks = pd.Series(row.probability for row in predictions).rank()
        purchased = np.array([row.purchased for row in predictions])
        auc = (ranks[purchased].mean() - (purchased.sum() + 1) / 2) / (~purchased).sum()
        assert auc >= 0.73
        assert read_metrics()[0].area_under_roc == pytest.approx(auc)


@parametrize_shops
@side_by_side
def test_recommendations_exclude_purchased_items_and_beat_best_sellers(
    spark, shops, shop
):
    recommended, read_metrics = run(spark, jobs.item_recommendations, shops[shop])
    interactions_query = f"""
        SELECT DISTINCT user_id, item_id, type = 'purchase', date < '{CUTOFF}'
        FROM shop_events JOIN shop_items USING (item_id) WHERE user_id IS NOT NULL AND date IS NOT NULL
    """
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for user, item_id, is_purchase, before_cutoff in fetch_sql_rows(
        shops[shop], interactions_query
    ):
        if before_cutoff:
            train_purchases[user] |= {item_id} if is_purchase else set()
        elif is_purchase:
            holdout_purchases.add((user, item_id))
    buyer_counts = Counter(
        item_id for items in train_purchases.values() for item_id in items
    )
    catalogue = [
        item_id
        for (item_id,) in fetch_sql_rows(shops[shop], "SELECT item_id FROM shop_items")
    ]
    catalogue.sort(key=lambda item_id: (-buyer_counts[item_id], item_id))
    baseline = [
        (user, rank, item_id)
        for user, items in train_purchases.items()
        for rank, item_id in enumerate(
            [
                candidate
                for candidate in catalogue[: len(items) + 10]
                if candidate not in items
            ][:10],
            1,
        )
    ]

    assert sorted(row[:2] for row in recommended) == sorted(row[:2] for row in baseline)
    assert len(
        {
            (user, item_id)
            for user, _, item_id in recommended
            if item_id not in train_purchases[user]
        }
    ) == len(recommended)
    hits, baseline_hits = (
        sum((row[0], row[2]) in holdout_purchases for row in rows)
        for rows in (recommended, baseline)
    )
    assert baseline_hits < 100 or hits >= 0.8 * baseline_hits
    assert baseline_hits < 1000 or hits > baseline_hits
    if recommended:
        assert {row.method: row.hits for row in read_metrics()} == {
            "personal": hits,
            "best_sellers": baseline_hits,
        }


@pytest.mark.parametrize(
    "method", [recommendations.recommend, recommendations.best_sellers]
)
def test_users_per_ranking_task_are_bounded_regardless_of_shuffle_partitions(
    spark, monkeypatch, method
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 600)
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"})
    items_df = made_up.items(session, *map(item, range(12)))
    events_df = made_up.events(
        session,
        *[make_event(user, user_id=user, item_id=user % 12) for user in range(1200)],
    )
    recommended_df = method(
        recommendations.build_interactions(events_df, items_df), items_df
    )
    rows = recommended_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in rows) == [
        (user, rank, item_id)
        for user in range(1200)
        for rank, item_id in enumerate(
            [candidate for candidate in range(12) if candidate != user % 12][:10], 1
        )
    ]
    assert max(Counter(row.task for row in rows if row.place == 1).values()) <= 100


@parametrize_shops
@side_by_side
def test_forecast_beats_seasonal_naive_baseline(spark, shops, shop):
    forecasts, read_metrics = run(spark, jobs.category_sales_forecast, shops[shop])
    units_sold = Counter(
        fetch_sql_rows(
            shops[shop], "SELECT category, date::DATE FROM sales WHERE date IS NOT NULL"
        )
    )
    start = max((day for _, day in units_sold), default=CUTOFF.date()) - timedelta(
        days=13
    )
    categories = {category for category, day in units_sold if day < start}
    horizon = [
        (category, start + timedelta(days=offset))
        for category in categories
        for offset in range(14)
    ]
    assert Counter(row[:3] for row in forecasts) == Counter(
        (*key, units_sold[key]) for key in horizon
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts)
    if sum(row.actual for row in forecasts) >= 300:
        baseline = [
            units_sold[
                row.category, start + timedelta((row.sale_day - start).days % 7 - 7)
            ]
            for row in forecasts
        ]
        error = sum(abs(row.forecast - row.actual) for row in forecasts)
        baseline_error = sum(
            abs(units - row.actual) for units, row in zip(baseline, forecasts)
        )
        assert error <= 0.95 * baseline_error
        assert read_metrics()[0][1:] == pytest.approx((error, baseline_error))


@parametrize_shops
@side_by_side
def test_segments_have_low_within_cluster_variance(spark, shops, shop):
    buyers, _ = run(spark, jobs.customer_segments, shops[shop])
    rfm_query = """
        SELECT user_id, count(*), sum(price_in_usd), (SELECT max(date)::DATE FROM sales) - max(date)::DATE
        FROM sales WHERE date IS NOT NULL GROUP BY user_id
    """
    assert sorted(row[:4] for row in buyers) == sorted(
        fetch_sql_rows(shops[shop], rfm_query)
    )
    labels = np.array([row.segment for row in buyers])
    assert set(labels) <= set(range(5))
    if len(buyers) >= 50:
        features = np.array(
            [
                (math.log1p(b.purchases), math.log1p(max(b.revenue, 0)), b.recency_days)
                for b in buyers
            ]
        )
        features = (features - features.mean(0)) / features.std(0)
        distances = np.stack(
            [
                ((features - features[labels == label].mean(0)) ** 2).sum(1)
                for label in range(5)
            ],
            1,
        )
        assert (
            distances[np.arange(len(features)), labels].sum()
            <= 0.35 * (features**2).sum()
        )
        assert np.mean(distances.argmin(1) == labels) >= 0.95


def forget_newer_values(tables):
    for user in tables["shop_users"]:
        if user["date"] and user["date"] >= CUTOFF:
            user["ltv"] = Decimal(777)


def keep_later_events(*event_types):
    def filter_events(tables):
        event_rows = tables["shop_events"]
        tables["shop_events"] = [
            row
            for row in event_rows
            if not row["date"] or row["date"] < CUTOFF or row["type"] in event_types
        ]

    return filter_events


def sell_more_at_the_end(tables):
    latest_time = max(row["date"] for row in tables["shop_events"] if row["date"])
    tables["shop_events"] += [
        make_event(10**6 + user, user_id=user, date=latest_time) for user in range(50)
    ]


@pytest.mark.parametrize(
    "job, outputs, change",
    [
        (jobs.ltv_prediction, ["user_id", "predicted_ltv"], forget_newer_values),
        (
            jobs.purchase_propensity,
            ["user_id", "ga_session_id", "probability"],
            keep_later_events(VIEW_ITEM, ADD_TO_CART),
        ),
        (
            jobs.item_recommendations,
            ["user_id", "place", "item_id"],
            keep_later_events(),
        ),
        (
            jobs.category_sales_forecast,
            ["category", "sale_day", "forecast"],
            sell_more_at_the_end,
        ),
    ],
)
@side_by_side
def test_holdout_data_does_not_leak_into_model(
    spark, shops, tmp_path_factory, job, outputs, change
):
    tables = generate_edge_case_tables()
    change(tables)
    modified_dir = write_shop(tmp_path_factory.mktemp(job.__name__), tables)
    before, after = (
        collect_sorted_rows(job(create_isolated_session(spark), data_dir), *outputs)
        for data_dir in (shops["odd"], modified_dir)
    )
    assert before and [row[:-1] for row in before] == [row[:-1] for row in after]
    assert [row[-1] for row in before] == pytest.approx([row[-1] for row in after])


def test_known_price_elasticity_is_recovered(spark, tmp_path):
    true_elasticity = {"Hats": -2.5, "Mugs": 0.0}
    catalogue = [
        item(item_id, "10", category=category)
        for item_id, category in enumerate([*true_elasticity] * 10)
    ]
    new_prices = {item_id: "12.5" if item_id % 4 < 2 else "8" for item_id in range(12)}
    price_updates = [
        catalogue[item_id]
        | {"price_in_usd": Decimal(price), "load_seq": item_id, "changed_at": NOON}
        for item_id, price in new_prices.items()
    ]
    rng, event_rows = random.Random(5), []
    for item_id, item_row in enumerate(catalogue):
        demand_factor = (float(new_prices.get(item_id, 10)) / 10) ** true_elasticity[
            item_row["category"]
        ]
        # Shop-wide sales double after the change, independently of price.
        for direction, units in (
            (-1, 100 + 5 * item_id),
            (1, round(2 * (100 + 5 * item_id) * demand_factor)),
        ):
            times = [
                NOON + direction * timedelta(seconds=rng.randrange(1, 10**6))
                for _ in range(units)
            ]
            event_rows += [
                make_event(seq, user_id=seq, item_id=item_id, date=time)
                for seq, time in enumerate(times, len(event_rows))
            ]
    data_dir = write_shop(
        tmp_path,
        {
            "shop_events": event_rows,
            "shop_items": catalogue,
            "item_updates": price_updates,
        },
    )
    estimates = collect_sorted_rows(
        jobs.price_response(spark, data_dir), "category", "demand", "elasticity"
    )
    assert [row[:2] for row in estimates] == [
        ("Hats", "elastic"),
        ("Mugs", "inelastic"),
    ]
    assert [row[2] for row in estimates] == pytest.approx(
        list(true_elasticity.values()), abs=0.2
    )


def test_elasticity_has_low_false_positive_rate_on_noisy_data(spark):
    rng, observations = np.random.default_rng(1), []
    for item_id in range(1200):
        # Each item's demand fluctuates between periods, independently of its price.
        for price in 10.0, 10 * rng.uniform(0.8, 1.2):
            observations.append(
                (
                    item_id,
                    price,
                    str(item_id % 200),
                    int(rng.poisson(200 * rng.lognormal(0, 0.5))),
                    1000,
                )
            )
    schema = "item_id long, price double, category string, units long, shop_units long"
    estimates = estimate_elasticity(
        spark.createDataFrame(observations, schema)
    ).collect()
    assert (
        len(estimates) == 200 and sum(row.demand == "elastic" for row in estimates) <= 5
    )
    assert sum(abs(row.elasticity) > 2.57 * row.std_error for row in estimates) <= 16


@pytest.mark.parametrize("shop", ["odd", "empty"])
@side_by_side
def test_price_response_omits_estimate_when_data_is_insufficient(spark, shops, shop):
    for row in run(spark, jobs.price_response, shops[shop])[0]:
        assert (
            row.demand == "unclear"
            if row.elasticity is None
            else 0 < row.std_error < math.inf
        )


def test_crawlers_and_shared_accounts_are_flagged_but_bulk_buyers_are_not(
    spark, tmp_path
):
    def make_user_events(user, count, interval_seconds, **overrides):
        times = [NOON + timedelta(seconds=interval_seconds * n) for n in range(count)]
        return [
            make_event(1000 * user + n, user_id=user, item_id=n, date=time, **overrides)
            for n, time in enumerate(times)
        ]

    crawler = make_user_events(1, 30, 1, type=VIEW_ITEM)
    browser = make_user_events(2, 30, 40, type=VIEW_ITEM)
    bulk_buyer = make_user_events(3, 80, 0)
    shared_account = [
        row | {"ga_session_id": row["item_id"]} for row in make_user_events(4, 40, 600)
    ]
    data_dir = write_shop(
        tmp_path,
        {
            "shop_events": [
                *crawler,
                *browser,
                *bulk_buyer,
                *shared_account,
                {"load_seq": 1},
            ]
        },
    )
    assert collect_sorted_rows(
        jobs.automated_traffic_detection(spark, data_dir),
        "user_id",
        "level",
        "suspicion",
        "reasons",
    ) == [
        (1, "session", "crawler", "rapid_views"),
        (1, "user", "crawler", "mostly_crawling"),
        (4, "user", "shared_account", "many_sessions"),
    ]


def test_sessionless_views_and_concurrent_sessions_are_flagged_but_retries_are_not(
    spark, tmp_path
):
    retries = [make_event(seq, type=VIEW_ITEM) for seq in range(60)]
    views = [
        {"type": VIEW_ITEM, "item_id": n, "date": NOON + timedelta(seconds=n)}
        for n in range(700)
    ]
    sessionless = [
        make_event(1000 + n, user_id=2, ga_session_id=None, **view)
        for n, view in enumerate(views[:500])
    ]
    concurrent = [
        make_event(2000 + n, user_id=3, ga_session_id=n % 2, **view)
        for n, view in enumerate(views[::30])
    ]
    data_dir = write_shop(tmp_path, {"shop_events": retries + sessionless + concurrent})
    flagged_df = jobs.automated_traffic_detection(spark, data_dir)
    assert collect_sorted_rows(
        flagged_df, "user_id", "level", "hour", "reasons", "events"
    ) == [
        (2, "session", NOON, "rapid_views,views_only", 500),
        (2, "user", None, "mostly_crawling", 500),
        (3, "user", None, "concurrent_sessions", 24),
    ]


def test_most_active_account_is_flagged_and_flag_rate_is_low(spark, shops):
    activity_query = "SELECT user_id FROM shop_events WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC"
    users = [user for (user,) in fetch_sql_rows(shops["large"], activity_query)]
    flagged = set(
        collect_sorted_rows(
            jobs.automated_traffic_detection(spark, shops["large"]),
            "user_id",
            "suspicion",
        )
    )
    assert (users[0], "shared_account") in flagged and len(flagged) < 0.01 * len(users)
