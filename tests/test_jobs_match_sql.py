"""Tests that every job with a SQL equivalent returns the same columns and rows as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from carelens.catalog import jobs
from carelens.runtime import scratch_scope
from carelens.sqltext import load_statements
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.conftest import LARGE_PLAN_SETTINGS

JOBS = jobs()
STATEMENTS = load_statements()

CASES = [
    *((name, "usual_data") for name in STATEMENTS),
    *((name, "awkward_data") for name in STATEMENTS),
    *((name, "empty_data") for name in JOBS),
]


def check(spark, name, data_dir):
    with scratch_scope():
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        else:
            assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle.

    Cases on `awkward_data` use the query plan settings for large tables.
    """
    large_plan_session = spark.newSession()
    for setting, value in LARGE_PLAN_SETTINGS.items():
        large_plan_session.conf.set(setting, value)
    # Initialise PySpark's streaming callbacks up front because their lazy setup is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.path == request.path:
                name, data = item.callspec.params["name"], item.callspec.params["data"]
                session = large_plan_session if data == "awkward_data" else spark
                data_dir = request.getfixturevalue(data)
                futures[name, data] = pool.submit(check, session, name, data_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job(checks, name, data):
    checks[name, data].result()
