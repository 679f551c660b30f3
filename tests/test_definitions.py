"""Test that every job with a SQL definition matches it on realistic, edge-case and empty-week inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from driftgauge.catalog import JOBS
from driftgauge.definitions import list_sql_jobs
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import write_weeks


@pytest.fixture(
    scope="module",
    params=[
        "sample_tables",
        "odd_tables",
        "empty_latest_tables",
        "empty_previous_tables",
    ],
)
def answers(request, spark):
    """Yield a future of (Spark, SQL) results per selected job. Planning dominates on small tables, so jobs run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]

    def run_job_and_definition(name: str):
        return JOBS[name](spark, data_dir).toArrow(), run_sql_definition(data_dir, name)

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case["name"]: pool.submit(run_job_and_definition, case["name"])
        for case in cases
        if case["answers"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_definition(answers, name):
    assert_same_rows(*answers[name].result())


@pytest.mark.parametrize(
    "name", ["drift_backfill", "crosstab_backfill", "feature_stability"]
)
def test_single_week_returns_no_comparisons(spark, tmp_path, name):
    assert JOBS[name](
        spark, write_weeks(tmp_path, "customer_id bigint, ind_tier string", [(1, "a")])
    ).isEmpty()
