"""Compare plans that have exact results to reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.plan_definitions import SQL_DEFINITIONS


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans concurrently to save time and verify that they don't interfere."""
    tests = [test for test in request.session.items if test.module is request.module]
    plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)

    def run_plan(plan):
        return plan(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_DEFINITIONS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(results, data_dir, plan):
    assert_matches_sql(results[plan].result(), data_dir, SQL_DEFINITIONS[plan])
