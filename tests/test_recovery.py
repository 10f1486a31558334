"""Tests that results stay correct when executors lose shuffle and cached data mid-job."""

from __future__ import annotations

import pytest

from cinetally.crosscheck import duckdb_sql
from cinetally.registry import named_queries
from cinetally.session import temporary_settings
from tests.support import NO_BROADCAST, assert_matches_sql, losing_executor_data


@pytest.mark.parametrize(
    "name",
    [
        "run_genre_reports",
        "rank_all_movies",
        "rater_profiles",
        "dense_rating_core",
        "stream_dedup_ratings",
    ],
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, awkward_dir, name):
    query = named_queries()[name]
    with temporary_settings(spark, NO_BROADCAST), losing_executor_data(spark):
        assert_matches_sql(query(spark, awkward_dir), duckdb_sql(query), awkward_dir)
