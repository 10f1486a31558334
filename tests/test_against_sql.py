"""Check every query that has an exact result against its reference SQL in DuckDB."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from cinetally.crosscheck import duckdb_sql
from cinetally.registry import Query, named_queries
from cinetally.session import temporary_settings
from tests.support import NO_BROADCAST, assert_matches_sql, explain_plan, written_plans

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if duckdb_sql(query)
}

# Spark settings per dataset. Disabling broadcasts makes small tables use the same join strategies as large ones.
SCENARIOS = {
    "small_dir": {"spark.sql.ansi.enabled": "false"},
    "awkward_dir": NO_BROADCAST,
    "empty_dir": {},
}


def compare(
    spark: SparkSession,
    query: Query,
    data_dir: str,
    settings: dict[str, str],
    written: dict,
) -> None:
    with temporary_settings(spark, settings):
        result = query(spark, data_dir)
        plan = "\n".join([explain_plan(result), *written.pop(spark, [])])
        assert not re.search("Cartesian|NestedLoop|Python", plan)
        assert settings != NO_BROADCAST or "Broadcast" not in plan
        assert_matches_sql(result, duckdb_sql(query), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently in separate sessions, since each uses only one core on small data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_case(folder: str, name: str):
        data_dir = request.getfixturevalue(folder)
        return pool.submit(
            compare,
            spark.newSession(),
            QUERIES_WITH_SQL[name],
            data_dir,
            SCENARIOS[folder],
            written,
        )

    with written_plans() as written:
        yield {(case["folder"], case["name"]): submit_case(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", SCENARIOS)
def test_query_matches_sql(comparisons, folder, name):
    comparisons[folder, name].result()
