"""Check that every query with a reference SQL statement returns exactly the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.registry import discover_queries, get_query_sql
from tests.odd_tables import INPUT_TABLES, EdgeCaseTables
from tests.support import assert_matches_sql, write_parquet

QUERIES = discover_queries()
JOB_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.startswith("marquee.steps")
]
CASES = [
    *((name, "sample") for name, query in QUERIES.items() if get_query_sql(query)),
    *((name, folder) for folder in ("odd", "empty") for name in JOB_QUERY_NAMES),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir} | {
        name: str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")
    }
    EdgeCaseTables(seed=1).write(data_dirs["odd"], INPUT_TABLES)
    for spec in INPUT_TABLES:
        write_parquet(f"{data_dirs['empty']}/{spec.name}.parquet", spec, [])

    def run_case(name, folder):
        result_df = QUERIES[name](spark, data_dirs[folder])
        sql = get_query_sql(QUERIES[name])
        if sql:
            assert_matches_sql(result_df, sql, data_dirs[folder])
        elif folder == "empty":
            assert result_df.collect() == []
        else:
            result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_runs_and_matches_reference_sql(outcomes, name, folder):
    outcomes[name, folder].result()
