"""Compare each catalog query with its SQL or brute-force reference implementation on four datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from courtside.catalog import all_queries
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF

QUERIES = all_queries()


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if hasattr(brute_force, name):
        getattr(brute_force, name)(result_df, data_dir)
    else:
        sql_module = importlib.import_module(
            QUERIES[name].__module__.replace(".queries", ".sql")
        )
        assert_matches_sql(result_df, getattr(sql_module, name.upper()), data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    """Run the selected checks concurrently, since each uses only a few cores, and yield their futures.

    The "odd" dataset runs in a session with broadcasting disabled to exercise the large-data code paths.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    run_check = inheritable_thread_target(spark)(check)
    sessions = {"odd": spark.newSession()}
    for key, value in LARGE_DATA_CONF.items():
        sessions["odd"].conf.set(key, value)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, dataset): pool.submit(
                run_check, sessions.get(dataset, spark), name, data_dirs[dataset]
            )
            for name, dataset in (
                (case["name"], case["tables"]) for case in selected_cases
            )
            if dataset != "odd" or Path(data_dirs[dataset]).exists()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    if (name, tables) not in checks:
        pytest.skip("The sample folder has no odd tables.")
    checks[name, tables].result()
