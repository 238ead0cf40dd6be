"""Test the main analytics jobs against hand-calculated results for a small synthetic dataset."""

from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from tests.comparing import assert_same_rows
from tests.running import side_by_side
from tests.shops import NOON, make_event, item, write_shop
from tillhouse.analytics import jobs

WEDNESDAY = NOON + timedelta(days=2)

# Five sales totalling 100. Event 2 duplicates event 1, event 7 has a blank country, and the beret has no sales.
SHOP = {
    "shop_items": [
        item(1, "10", name="Cap", category="Hats"),
        item(2, "30", name="Hat", category="Hats"),
        item(3, "20", name="Mug", category="Mugs"),
        item(4, "50", name="Beret", category="Hats"),
    ],
    "shop_users": [
        {"user_id": user_id, "ltv": Decimal(ltv)}
        for user_id, ltv in enumerate([100, 50, 30, 20], 1)
    ],
    "shop_events": [
        make_event(1),
        make_event(2, country="DE"),
        make_event(3, ga_session_id=2, item_id=2, date=WEDNESDAY),
        make_event(4, user_id=2, ga_session_id=3),
        make_event(5, user_id=2, ga_session_id=3, item_id=3, device="desktop"),
        make_event(
            6,
            user_id=3,
            ga_session_id=4,
            item_id=2,
            device="desktop",
            country="DE",
            date=WEDNESDAY,
        ),
        make_event(7, user_id=4, country=" "),
    ],
}

EXPECTED = {
    "revenue_by_country_device": [
        ("DE", "desktop", 1, 30, 0.3, 1.0),
        ("US", "desktop", 1, 20, 0.2, 2 / 7),
        ("US", "mobile", 3, 50, 0.5, 5 / 7),
    ],
    "purchase_value_variance": [
        ("DE", "desktop", 1, 1, 30.0, None, None),
        ("US", "desktop", 1, 1, 20.0, None, None),
        ("US", "mobile", 3, 2, 50 / 3, 400 / 3, 50.0),
    ],
    "top_device_by_country": [
        ("DE", "desktop", 30, 1, 30),
        ("US", "mobile", 50, 3, 70),
    ],
    "sessions_per_user": [
        ("country", "DE", None, 1, 1, 1.0, 1),
        ("country", "US", None, 2, 3, 1.5, 2),
        ("device", None, "desktop", 2, 2, 1.0, 1),
        ("device", None, "mobile", 2, 3, 1.5, 2),
        ("both", "DE", "desktop", 1, 1, 1.0, 1),
        ("both", "US", "desktop", 1, 1, 1.0, 1),
        ("both", "US", "mobile", 2, 3, 1.5, 2),
    ],
    "ltv_revenue_correlation": [
        ("all", 4, 1400 / sqrt(3800 * 900), 4.5 / sqrt(5 * 4.5)),
        ("buyers", 3, 400 / sqrt(2600 * 200 / 3), 1.5 / sqrt(2 * 1.5)),
    ],
    "high_ltv_activity": [(1, 100, 2, 2, 40, 2, 2.0)],
    "ltv_by_country": [
        ("DE", 1, 1, 30, 30.0, 30.0, 30.0, 30.0),
        ("US", 2, 2, 150, 75.0, 62.5, 75.0, 87.5),
        (None, 1, 1, 20, 20.0, 20.0, 20.0, 20.0),
    ],
    "category_revenue": [("Hats", 4, 80, 0.8, 1), ("Mugs", 1, 20, 0.2, 2)],
    "best_sellers_in_category": [
        ("Hats", 1, "Hat", "brand", 2, 60),
        ("Hats", 2, "Cap", "brand", 2, 20),
        ("Mugs", 1, "Mug", "brand", 1, 20),
    ],
    "best_category_avg_price": [
        (1, "Hats", 4, 20.0, 30.0, 3),
        (2, "Mugs", 1, 20.0, 20.0, 1),
    ],
    "daily_category_trend": [
        ("Hats", date(2021, 1, 4), 2, 20, 20, 20),
        ("Hats", date(2021, 1, 5), 0, 0, 20, 20),
        ("Hats", date(2021, 1, 6), 2, 60, 80, 80),
        ("Mugs", date(2021, 1, 4), 1, 20, 20, 20),
        ("Mugs", date(2021, 1, 5), 0, 0, 20, 20),
        ("Mugs", date(2021, 1, 6), 0, 0, 20, 20),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("by_hand"), SHOP)


@pytest.mark.parametrize("job", EXPECTED)
@side_by_side
def test_job_matches_hand_calculated_results(spark, data_dir, job):
    assert_same_rows(getattr(jobs, job)(spark, data_dir).collect(), EXPECTED[job])
