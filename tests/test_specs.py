"""Every job with a SQL spec returns the same result as its reference query."""

import inspect

import pytest

from tests.comparing import PACKAGE_BY_JOB, assert_matches_spec
from tests.running import STRESS_CONF, create_isolated_session, side_by_side
from tillhouse.cli import all_jobs
from tillhouse.plans.jobs import warehouse_full_refresh

SALES_REPORTS = [
    name
    for name, job in all_jobs().items()
    if "star_dir" in inspect.signature(job).parameters
]


@pytest.mark.parametrize("shop", ["small", "odd", "empty"])
@pytest.mark.parametrize("job", PACKAGE_BY_JOB)
@side_by_side
def test_job_matches_sql_spec(spark, shops, job, shop):
    session = create_isolated_session(spark, STRESS_CONF if shop == "odd" else None)
    assert_matches_spec(all_jobs()[job](session, shops[shop]), job, shops[shop])


@pytest.fixture(scope="module")
def star_dir(spark, shops, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("star"))
    warehouse_full_refresh(spark, shops["odd"], warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize("job", SALES_REPORTS)
@side_by_side
def test_report_from_fact_table_matches_sql_spec(spark, shops, star_dir, job):
    result = all_jobs()[job](spark, shops["odd"], star_dir)
    assert not any("shop_events" in file for file in result.inputFiles())
    assert_matches_spec(result, job, shops["odd"])
