"""Tests for the shuffle contents and partitioning of the ratings jobs."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations
from unittest.mock import patch

import pytest

from cinetally.graph import scores
from cinetally.graph.communities import taste_communities
from cinetally.graph.groups import movie_families
from cinetally.models.recommend import Recommender
from cinetally.models.segments import build_genre_profiles
from cinetally.operators import histories
from cinetally.operators.aggregates import rated_pairs
from cinetally.operators.overlap import Audiences
from cinetally.operators.skew import HotKeys
from cinetally.operators.unseen import top_k_unseen
from cinetally.plans import similarity
from cinetally.plans.raters import rater_profiles, rating_sessions
from cinetally.session import temporary_settings
from cinetally.sources import tables
from cinetally.storage.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    frame,
    explain_plan,
    shuffled_columns,
)

ROWS = [
    (user, movie, 3.0 + user * movie % 3, 1000 * movie + 1)
    for user in range(40)
    for movie in range(2 + user % 5)
]


def holds_sums_per_user(columns: set[str]) -> bool:
    return {"user_id", "sum"} <= columns and "movie_id" not in columns


@pytest.fixture
def ratings(spark):
    with temporary_settings(spark, NO_BROADCAST):
        yield materialize(frame(spark, tables.RATINGS_SCHEMA, ROWS))


def test_partial_minhashes_are_not_shuffled(spark):
    pairs_df = materialize(
        spark.range(3000).selectExpr("id % 100 AS user_id", "id AS movie_id")
    )
    with shuffled_columns() as shuffles:
        assert_rows_equal(histories.UserHistories(pairs_df).resemblance(), [])
    assert shuffles and not any("part" in columns for columns in shuffles)


def test_false_positive_account_pairs_are_pruned_before_exact_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_join = histories.balanced_join
    movie_lists = [
        [*range(12), *rng.sample(range(100, 10_000), 12)] for _ in range(200)
    ]
    rows = [
        (user, movie, None, None)
        for user, movies in enumerate([*movie_lists, [*movie_lists[0], 50]])
        for movie in movies
    ]

    def join_spy(rows, lookup, keys, *args):
        if keys == "a":
            candidate_counts.append(lookup.count())
        return original_join(rows, lookup, keys, *args)

    monkeypatch.setattr(histories, "balanced_join", join_spy)
    assert_rows_equal(
        similarity.approx_copied_accounts(frame(spark, tables.RATINGS_SCHEMA, rows)),
        [(0, 200, 24, 24 / 25)],
    )
    assert candidate_counts == [1]


def test_bucket_collisions_are_found_without_shuffling_bucket_counts(spark):
    rows = [
        (user, 100 * (user // 2) + movie + user % 2, None, None)
        for user in range(200)
        for movie in range(24)
    ]
    with temporary_settings(spark, NO_BROADCAST), shuffled_columns() as shuffles:
        result_df = similarity.approx_copied_accounts(
            frame(spark, tables.RATINGS_SCHEMA, rows)
        )
    assert_rows_equal(
        result_df, [(user, user + 1, 23, 23 / 25) for user in range(0, 200, 2)]
    )
    assert shuffles and not any({"bucket", "count"} <= columns for columns in shuffles)


def test_rated_pairs_deduplicates_and_splits_only_skewed_users_across_partitions(spark):
    pairs = (
        [row[:2] for row in ROWS] * 2
        + [(98, 1)] * 500
        + [(99, movie) for movie in range(500)]
    )
    ratings_df = frame(
        spark,
        tables.RATINGS_SCHEMA,
        [(*pair, None, None) for pair in [*pairs, (None, 1), (1, None)]],
    )
    with temporary_settings(spark, NO_BROADCAST):
        actual = (
            rated_pairs(ratings_df, by="user_id", at_least=4)
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    movie_counts = Counter(user for user, _ in set(pairs))
    assert sorted(row[:2] for row in actual) == sorted(
        pair for pair in set(pairs) if movie_counts[pair[0]] >= 4
    )
    partition_counts = Counter(
        user for user, _ in {(user, partition_id) for user, _, partition_id in actual}
    )
    assert [user for user, count in partition_counts.items() if count > 1] == [99]


def test_random_walk_does_not_shuffle_user_scores(ratings):
    with shuffled_columns() as shuffles:
        assert_rows_equal(
            scores.movie_walk_scores(ratings.filter("movie_id < 2")),
            [(0, 40, 0.5), (1, 40, 0.5)],
        )
    assert shuffles and not any(map(holds_sums_per_user, shuffles))


def test_trust_weights_are_not_shuffled(ratings):
    with shuffled_columns() as shuffles:
        assert_rows_equal(
            scores.trust_weighted_means(ratings, iterations=2).filter("movie_id = 0"),
            [(0, 40, 3.0)],
        )
    assert shuffles and not any(map(holds_sums_per_user, shuffles))


def test_co_ratings_are_shuffled_as_packed_shards_of_bounded_size(ratings, monkeypatch):
    monkeypatch.setattr("cinetally.operators.meetings.PAIRS_PER_SHARD", 7)
    with shuffled_columns() as shuffles:
        result_df = materialize(similarity.movie_pair_correlations(ratings))
    pair_counts = Counter(
        pair for user in range(40) for pair in combinations(range(2 + user % 5), 2)
    )
    assert_rows_equal(
        result_df.drop("correlation"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 10],
    )
    assert_rows_equal(
        result_df.filter("movie_a = 1 AND movie_b = 4").select("correlation"), [(1.0,)]
    )
    assert shuffles and not any("partners" in columns for columns in shuffles)


def test_boosts_are_summed_across_arrow_batches_without_explode(spark):
    seen_pairs = [(user, position) for user in range(100) for position in range(1, 4)]
    seen_pairs += [(100, position) for position in range(1, 61)]
    rows = [
        (
            *pair,
            [{"position": 70 + pair[1] % 2, "score": 5}, {"position": 2, "score": 9}],
        )
        for pair in seen_pairs
    ]
    seen_df = frame(
        spark,
        "user_id BIGINT, position BIGINT, boosts ARRAY<STRUCT<position: INT, score: INT>>",
        rows,
    )
    counts_df = seen_df.groupBy("user_id").count()
    users_df = counts_df.selectExpr(
        "user_id", "1L AS first_position", "99L AS last_position", "count AS num_seen"
    )
    top_k_df = top_k_unseen(
        spark.range(1, 100).toDF("position"),
        users_df,
        seen_df,
        3,
        HotKeys(seen_df, ["user_id"]),
    )
    rankings = {user: (71, 70, 4) for user in range(100)} | {100: (70, 71, 61)}
    expected = [
        (user, position, rank)
        for user, ranking in rankings.items()
        for rank, position in enumerate(ranking, 1)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert_rows_equal(top_k_df.select("user_id", "position", "place"), expected)
    assert "MapInArrow" in explain_plan(top_k_df)


def test_session_partition_count_scales_with_input_size(ratings, monkeypatch):
    monkeypatch.setattr("cinetally.operators.sizes._BYTES_PER_TASK", 100)
    plans = (
        explain_plan(rating_sessions(df)) for df in (ratings, ratings.union(ratings))
    )
    base_count, scaled_count = (
        int(re.search(r"\(user_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)[1])
        for plan in plans
    )
    assert scaled_count >= 2 * base_count > 8


def test_user_biases_are_not_shuffled(ratings):
    with shuffled_columns() as shuffles:
        assert_rows_equal(
            scores.debiased_movie_scores(ratings.filter("movie_id = 0")),
            [(0, 40, 3.0, 3.0)],
        )
    assert shuffles and not any(map(holds_sums_per_user, shuffles))


def test_recommender_trains_and_predicts_without_shuffling_struct_arrays(ratings):
    with shuffled_columns() as shuffles:
        recommendations_df = Recommender(
            ratings.select("user_id", "movie_id")
        ).recommend(1)
    assert_rows_equal(
        recommendations_df,
        [(user, 1, 2 + user % 5) for user in range(40) if user % 5 < 4],
    )
    assert shuffles and not any(
        "partners" in columns or {"user_id", "boosts"} <= columns
        for columns in shuffles
    )


def test_label_votes_of_non_skewed_users_are_shuffled_once(spark):
    rows = [
        (user, 2 * (user % 2) + movie, 4.0, 1)
        for user in range(60)
        for movie in range(2)
    ]
    with temporary_settings(spark, NO_BROADCAST), shuffled_columns() as shuffles:
        members_df = taste_communities(
            frame(spark, tables.RATINGS_SCHEMA, rows), min_gain=2
        )
    assert_rows_equal(
        members_df.select("community_users", "community_movies").distinct(), [(30, 2)]
    )
    vote_shuffles = [
        columns
        for columns in shuffles
        if "user_id" in columns and columns & {"min", "count"}
    ]
    assert vote_shuffles and all(
        columns == {"user_id", "count"} for columns in vote_shuffles
    )


def test_movie_families_does_not_shuffle_co_rated_movie_arrays(ratings):
    with shuffled_columns() as shuffles:
        families_df = movie_families(ratings, min_similarity=0.8)
    assert_rows_equal(
        families_df, [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1), (5, 5, 1)]
    )
    assert shuffles and not any("partners" in columns for columns in shuffles)


def test_movie_families_does_not_reshuffle_or_recount_pairs_for_a_long_history(spark):
    rows = [(user, movie, None, None) for user in range(3) for movie in range(4)]
    rows += [
        (user, 4 + (user + offset) % 20, None, None)
        for user in range(3, 103)
        for offset in (0, 10)
    ]
    rows += [(0, movie, None, None) for movie in range(4, 14)]
    with temporary_settings(spark, NO_BROADCAST), shuffled_columns() as shuffles:
        with patch(
            "cinetally.graph.groups.Audiences", partial(Audiences, block_size=8)
        ):
            families_df = movie_families(frame(spark, tables.RATINGS_SCHEMA, rows))
    expected = [(movie, 0, 4) for movie in range(4)] + [
        (4 + movie, 4 + movie % 10, 2) for movie in range(20)
    ]
    assert_rows_equal(families_df, expected)
    assert sum({"user_id", "count"} <= columns for columns in shuffles) == 1
    assert not any({"movie_id", "audience", "_salt"} <= columns for columns in shuffles)


def test_rater_profiles_aggregate_genres_within_user_partitions(spark, ratings):
    movies_df = frame(
        spark, tables.MOVIES_SCHEMA, [(0, "a", "Drama|War"), (1, "b", "War")]
    )
    with shuffled_columns() as shuffles:
        profiles_df = materialize(rater_profiles(ratings, movies_df))
    expected = [(user, 2 + user % 5, "War") for user in range(40)]
    assert_rows_equal(
        profiles_df.select("user_id", "num_movies", "favourite_genre"), expected
    )
    assert shuffles and not any({"user_id", "genre"} <= columns for columns in shuffles)


def test_genre_shares_are_aggregated_within_user_partitions(spark, ratings):
    movies_df = frame(
        spark, tables.MOVIES_SCHEMA, [(0, "a", "Drama|War"), (1, "b", "War")]
    )
    with shuffled_columns() as shuffles:
        profiles = build_genre_profiles(ratings, movies_df, min_movies=2).collect()
    assert [row.profile.toArray().tolist() for row in profiles] == [[0.5, 1.0]] * 40
    assert shuffles and not any({"user_id", "axis"} <= columns for columns in shuffles)


def test_neighbour_search_does_not_shuffle_co_rated_movie_arrays(ratings):
    with shuffled_columns() as shuffles:
        neighbours_df = materialize(similarity.also_liked_movies(ratings, k=1))
    expected = [(0, 1, 40), (1, 0, 40), (2, 0, 32), (3, 2, 24), (4, 3, 16), (5, 4, 8)]
    assert_rows_equal(
        neighbours_df.select("movie_id", "other_movie_id", "common_fans"), expected
    )
    assert shuffles and not any("partners" in columns for columns in shuffles)
