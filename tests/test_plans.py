"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from cinetally.jobs.queries import upsert_current_ratings
from cinetally.operators import queries as steps
from cinetally.plans import queries, reports
from cinetally.session import temporary_settings
from cinetally.sources.lines import parse_valid_ratings
from cinetally.sources.tables import read_movies, read_rating_lines, read_ratings
from tests.support import (
    NO_BROADCAST,
    assert_full_copies_are_not_shuffled,
    explain_plan,
    written_plans,
)


def test_most_rated_uses_column_pruning_partial_aggregation_and_top_k(spark, small_dir):
    plan = explain_plan(
        reports.most_rated_movies(
            read_ratings(spark, small_dir), read_movies(spark, small_dir)
        )
    )
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject(limit=25" in plan


def test_genre_filter_is_pushed_down_to_movies_scan(spark, small_dir):
    plan = explain_plan(
        reports.count_rated_in_genre(
            read_ratings(spark, small_dir), read_movies(spark, small_dir)
        )
    )
    assert "StringContains(genres,Comedy)" in plan


def test_parser_splits_each_line_once(spark, small_dir):
    assert (
        explain_plan(
            parse_valid_ratings(read_rating_lines(spark, small_dir)).filter(
                "rating > 3"
            )
        ).count("split(")
        == 1
    )


def test_movie_join_switches_from_broadcast_to_salting_above_threshold(
    spark, medium_dir
):
    assert "BroadcastHashJoin" in explain_plan(
        steps.join_movie_ratings(spark, medium_dir)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = explain_plan(steps.join_movie_ratings(spark, medium_dir))
    assert "Broadcast" not in plan and "_salt" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in explain_plan(
        queries.top_rated_per_genre_month(spark, small_dir)
    )


def test_movie_pairs_are_counted_and_filtered_before_shuffle(spark, small_dir):
    stages = explain_plan(queries.also_liked_movies(spark, small_dir)).split(
        "Exchange hashpartitioning"
    )
    (explode_stage,) = (stage for stage in stages if "first_field" in stage)
    assert re.search(r"Filter .*common.*>= 3", explode_stage)


def test_upsert_does_not_shuffle_target_table(spark, small_dir):
    with temporary_settings(spark, NO_BROADCAST), written_plans() as captured_plans:
        upsert_plan = explain_plan(upsert_current_ratings(spark, small_dir))
    assert_full_copies_are_not_shuffled([upsert_plan, *captured_plans[spark]])
