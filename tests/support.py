"""Query execution helpers shared across test modules."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dueline.operators.ordered import MAX_GROUP_ROWS_SETTING
from dueline.operators.rows import MAX_BROADCAST_BYTES_SETTING

# Force small tables through the large-data code paths: split groups and no broadcast joins.
LARGE_DATA_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "1",
    MAX_BROADCAST_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable
) -> dict[str, Future]:
    """Call ``func`` with the ``name`` parameter of each selected test using the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    An exception is raised only when the corresponding test retrieves its result.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=7) as pool:
        return {name: pool.submit(func, name) for name in reversed(names)}
