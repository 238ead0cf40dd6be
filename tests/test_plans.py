"""Test the physical plan properties that determine how the jobs scale."""

import pytest

from tests.running import STRESS_CONF, create_isolated_session
from tillhouse.analytics import jobs as analytics
from tillhouse.plans import star
from tillhouse.quality import jobs as quality
from tillhouse.quality import audit, missing
from tillhouse.sources.shop import ShopReader


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def shop(spark, shops):
    return ShopReader(spark, shops["small"])


def test_sales_reports_use_predicate_pushdown_and_column_pruning(spark, shops, plan_of):
    plan = plan_of(analytics.category_revenue(spark, shops["small"]))
    assert "EqualTo(type,purchase)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,category:string,price_in_usd:decimal(10,2)>"
        in plan
    )


def test_sales_deduplication_uses_partial_aggregation_and_single_shuffle(shop, plan_of):
    plan = plan_of(star.extract_shop_sales(shop))
    assert "partial_min" in plan and plan.count("hashpartitioning") == 1


def test_tables_above_threshold_are_not_broadcast(spark, shops, plan_of):
    shop = ShopReader(create_isolated_session(spark, STRESS_CONF), shops["small"])
    plan = plan_of(star.get_priced_purchases(shop.events, shop.items))
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_user_dimension_drops_outdated_events_before_shuffle(shop, plan_of):
    plan = plan_of(star.build_shop_user_dimension(shop))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "_salt" in plan
    assert plan.count("ReadSchema: struct<load_seq") == 1


def test_missing_value_summary_scans_each_table_once(shop, plan_of):
    assert (
        plan_of(missing.staging_summary(shop.events, shop.items, shop.users)).count(
            "ReadSchema"
        )
        == 3
    )


def test_audit_scans_events_twice(shop, plan_of):
    assert (
        plan_of(audit.run_checks(shop.events, shop.items, shop.users)).count(
            "shop_events.parquet"
        )
        == 2
    )


def test_orphan_detection_does_not_shuffle_events(spark, shops, plan_of):
    plan = plan_of(quality.orphan_events(spark, shops["small"]))
    assert "hashpartitioning" not in plan and plan.count("shop_events.parquet") == 1


def test_top_products_avoid_global_sort(spark, shops, plan_of):
    plan = plan_of(analytics.top_selling_products(spark, shops["small"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
