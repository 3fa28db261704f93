"""Compare each job's output with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    get_all_jobs,
    assert_matches_sql,
    get_executed_plan,
)

JOBS = {name: job for name, job in get_all_jobs().items() if job.sql}

# These jobs only select different columns from a run that the other jobs already cover.
RUN_VIEW_JOBS = {
    "audit_append",
    "audit_records",
    "dispatch_outcomes",
    "failed_deliveries",
    "payload_sizes",
}
DISTINCT_JOBS = [name for name in JOBS if name not in RUN_VIEW_JOBS]

# Query planning dominates the runtime on small tables, so several jobs can run concurrently.
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Yield a (rows, plan) future per selected job, using the test class's tables and settings."""
    source = request.getfixturevalue(request.cls.tables)
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)

    def run_job(name):
        result_df = JOBS[name].run(session, source)
        return result_df.toArrow(), get_executed_plan(result_df)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        name: pool.submit(run_job, name)
        for name in (i.callspec.params["name"] for i in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


class TestOnGeneratedTables:
    tables, settings = "small_tables", {}

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, outcomes, small_tables, name):
        rows, _ = outcomes[name].result()
        assert_matches_sql(rows, small_tables, JOBS[name])


class TestOnOddRowsAsLargeDataInAnotherTimeZone:
    tables = "odd_tables"
    settings = LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"}

    @pytest.mark.parametrize("name", DISTINCT_JOBS)
    def test_job(self, outcomes, odd_tables, name):
        rows, plan = outcomes[name].result()
        assert rows.num_rows > 0
        assert_matches_sql(rows, odd_tables, JOBS[name])
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in plan


class TestOnEmptyTables:
    tables, settings = "empty_tables", {}

    @pytest.mark.parametrize("name", DISTINCT_JOBS)
    def test_job(self, outcomes, empty_tables, name):
        rows, _ = outcomes[name].result()
        assert_matches_sql(rows, empty_tables, JOBS[name])
