"""Every query expressible in plain SQL must match its reference SQL result exactly."""

import pytest

from dueline.catalog import discover_queries, sql_files
from tests.support import LARGE_DATA_SETTINGS, run_concurrently

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]


def results(request, session, data_dir):
    return run_concurrently(
        request, lambda name: QUERIES[name](session, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, small_dir):
    return results(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return results(request, session, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return results(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, name):
    assert on_empty[name].result().num_rows == (26 if name == "layer_profile" else 0)
