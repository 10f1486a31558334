"""Test that corpus operators that shuffle recover from executor data loss in the middle of a job."""

from __future__ import annotations

from functools import partial

from cinetally.llm import queries
from cinetally.session import run_concurrently, temporary_settings
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    losing_executor_data,
    collect_tuples,
)

SHUFFLE_QUERIES = [
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.warc_round_trip,
    queries.nearest_vectors,
    queries.license_scan,
    queries.page_main_text,
    queries.benchmark_contamination,
    queries.source_mix,
]


def test_results_are_unchanged_by_shuffle_joins_and_executor_data_loss(
    spark, small_dir
):
    jobs = [
        partial(lambda query: query(spark, small_dir).toArrow(), query)
        for query in SHUFFLE_QUERIES
    ]
    baseline_results = run_concurrently(spark, *jobs)
    with temporary_settings(spark, NO_BROADCAST), losing_executor_data(spark):
        recovered_results = run_concurrently(spark, *jobs)
    for actual, expected in zip(recovered_results, baseline_results):
        assert_rows_equal(actual, collect_tuples(expected))
