"""Tests for detecting near-duplicate accounts without enumerating all pairs."""

from __future__ import annotations

import random
from unittest.mock import patch

from pyspark.sql.functions import array, col, concat, explode, lit, sequence

from cinetally.operators.histories import MIN_SIMILARITY, UserHistories
from cinetally.storage.scratch import materialize
from tests.support import frame, collect_tuples


def test_resemblance_finds_same_histories_as_similar_pairs(spark):
    rng = random.Random(0)
    # Overlapping sliding windows make each account similar only to those with adjacent user IDs.
    sliding_rows = [
        (user, movie) for user in range(60) for movie in range(3 * user, 3 * user + 30)
    ]
    random_rows = [
        (user, movie)
        for user in range(100, 160)
        for movie in rng.sample(range(1000, 1046), 30)
    ]
    histories = UserHistories(
        frame(spark, "user_id BIGINT, movie_id BIGINT", sliding_rows + random_rows)
    )
    matches = {
        (history, similarity)
        for a, b, _, similarity in collect_tuples(histories.similar())
        for history in (a, b)
    }
    actual = collect_tuples(histories.resemblance())
    assert sorted(history for history, _ in actual) == sorted(
        {history for history, _ in matches}
    )
    assert set(actual) <= matches


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    num_users = 4000
    movie_ids = concat(array(col("id") + 1000), sequence(lit(1).cast("long"), lit(30)))
    near_duplicates = spark.range(num_users).select(
        col("id").alias("user_id"), explode(movie_ids).alias("movie_id")
    )
    original_check = UserHistories._checked
    pair_counts = []

    def count_and_check(histories, pairs, *args):
        pair_counts.append(pairs.count())
        return original_check(histories, pairs, *args)

    with patch.object(UserHistories, "_checked", count_and_check):
        actual = collect_tuples(
            UserHistories(materialize(near_duplicates)).resemblance()
        )
    assert (
        len(actual) == num_users
        and min(similarity for _, similarity in actual) >= MIN_SIMILARITY
    )
    assert sum(pair_counts) < 25 * num_users
