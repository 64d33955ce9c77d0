"""Check that every named query with reference SQL returns the same rows as that SQL."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, query_duckdb, collect_rows
from tests.conftest import SMALL_PARTITION_CONF, create_isolated_session
from tripfold.plans import jobs, models
from tripfold.plans.catalogue import Query, discover_queries

WITHOUT_IDS_IN_SQL = (
    jobs.archive_backfill_job,
    jobs.rebuild_session_day,
    jobs.upsert_rebuilt_sessions,
)
MAX_CONCURRENT_QUERIES = 5


def get_reference_sql(query: Query) -> str | None:
    if query.__module__ == models.__name__:
        return None
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


@pytest.fixture(scope="module")
def folders(sample_data, odd_dataset, empty_dataset) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_dataset,
        "odd_with_hot_keys": odd_dataset,
        "empty": empty_dataset,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one query on a small dataset leaves cores idle."""

    def run_query(query: Query, dataset: str) -> list[dict]:
        session = create_isolated_session(
            spark, SMALL_PARTITION_CONF if dataset == "odd_with_hot_keys" else {}
        )
        result_df = query(session, folders[dataset])
        return collect_rows(
            result_df.drop("session_id") if query in WITHOUT_IDS_IN_SQL else result_df
        )

    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.function is test_query_agrees_with_its_sql
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "odd_with_hot_keys", "empty"])
@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)
def test_query_agrees_with_its_sql(results, folders, query, dataset):
    expected = query_duckdb(folders[dataset], get_reference_sql(query))
    assert_same_rows(results.pop((query, dataset)).result(), expected)
