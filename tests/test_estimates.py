"""Check approximate queries against exact results."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cinetally.jobs.queries import approx_genre_reach
from cinetally.jobs.reach import GenreReachSketches
from cinetally.operators.histories import MAX_FALSE_NEGATIVE_RATE, choose_lsh_bands
from cinetally.plans import estimates, queries, similarity
from cinetally.session import temporary_settings
from cinetally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    run_duckdb_query,
    frame,
    collect_tuples,
)

COPIED_ACCOUNTS_SQL = """
    WITH long AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM user_movies QUALIFY n >= 20)
    SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
    FROM long a JOIN long b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.n, b.n
    HAVING similarity >= 0.7
"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(comparisons: list[tuple]) -> None:
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * scale, 2)
        for estimate, exact, scale in comparisons
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    assert all(
        abs(estimate - exact) <= max(0.2 * scale, 5)
        for estimate, exact, scale in comparisons
    )


def index_by_key(rows: list[tuple], num_key_columns: int) -> dict[tuple, tuple]:
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_movie_audience(spark, data_dir):
    actual = index_by_key(
        collect_tuples(queries.approx_movie_audience(spark, data_dir)), 1
    )
    sql = """SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings
                   WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(run_duckdb_query(data_dir, sql), 1)
    assert {key: row[0] for key, row in actual.items()} == {
        key: row[0] for key, row in expected.items()
    }
    assert_estimates_close(
        [(actual[key][1], raters, raters) for key, (_, raters) in expected.items()]
    )


def test_large_audience_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    ratings = spark.range(120_000).selectExpr("id AS user_id", "id % 3 AS movie_id")
    duplicated = ratings.union(ratings.filter("user_id < 50000")).repartition(5)
    baseline, actual = (
        estimates.approx_movie_audience(df).drop("num_ratings")
        for df in (ratings, duplicated)
    )
    assert_rows_equal(actual, collect_tuples(baseline))
    assert_estimates_close(
        [(raters, 40_000, 40_000) for _, raters in collect_tuples(baseline)]
    )


def test_genre_reach(spark, data_dir):
    actual = index_by_key(collect_tuples(approx_genre_reach(spark, data_dir)), 2)
    sql = """SELECT genre, coalesce(year, 0), count(DISTINCT movie_id), count(DISTINCT user_id)
                   FROM (SELECT *, year(rated_at) AS year FROM dated) JOIN movie_genres USING (movie_id)
                   WHERE user_id IS NOT NULL AND isfinite(rating) AND rating >= 3
                   GROUP BY genre, ROLLUP (year)"""
    expected = index_by_key(run_duckdb_query(data_dir, sql), 2)
    assert actual.keys() == expected.keys()
    assert_estimates_close(
        [
            (estimate, exact, exact)
            for key in expected
            for estimate, exact in zip(actual[key], expected[key])
        ]
    )


def test_reach_sketches_stay_small_and_count_repeat_users_once(spark, tmp_path):
    sketch_store = GenreReachSketches(spark, str(tmp_path))

    def add_users(start_id: int, end_id: int) -> list[tuple]:
        fans = spark.range(start_id, end_id)
        likes = fans.selectExpr(
            "id AS user_id", "1L AS movie_id", "4F AS rating", "1L AS ts"
        )
        sketch_store.add(likes, frame(spark, MOVIES_SCHEMA, [(1, "Alpha", "Drama")]))
        return sorted(collect_tuples(sketch_store.estimates()))

    add_users(0, 200_000)
    reach = add_users(100_000, 300_000)
    assert add_users(0, 200_000) == reach
    assert sketch_store.sketches.read().agg(F.sum(length("fans"))).first()[0] < 100_000
    assert [row[:3] for row in reach] == [("Drama", 0, 1), ("Drama", 1970, 1)]
    assert_estimates_close([(row[3], 300_000, 300_000) for row in reach])


def test_genre_audience_overlap(spark, data_dir):
    actual = index_by_key(
        collect_tuples(queries.approx_genre_audience_overlap(spark, data_dir)), 2
    )
    rows = run_duckdb_query(
        data_dir,
        "SELECT genre, list(user_id) FROM likes JOIN movie_genres USING (movie_id) GROUP BY ALL",
    )
    fans = {genre: set(users) for genre, users in rows}
    assert actual.keys() == {(a, b) for a in fans for b in fans if a < b}
    assert_estimates_close(
        [
            (overlap, len(fans[a] & fans[b]), len(fans[a] | fans[b]))
            for (a, b), (overlap,) in actual.items()
        ]
    )


def assert_heavy_hitters(heavy_hitters: list[tuple], exact_counts: list[tuple]) -> None:
    actual = index_by_key(heavy_hitters, 2)
    expected = index_by_key(exact_counts, 2)
    assert {
        key for key, (count, total) in expected.items() if count >= 0.005 * total
    } <= actual.keys()
    for key, (estimate, year_ratings) in actual.items():
        count, total = expected[key]
        assert (
            year_ratings == total
            and count >= 0.004 * total
            and abs(estimate - count) <= math.ceil(0.001 * total)
        )


def test_most_rated_movies(spark, data_dir):
    sql = """SELECT *, (sum(n) OVER (PARTITION BY year))::BIGINT
                   FROM (SELECT year(rated_at) AS year, movie_id, count(*) AS n FROM dated
                         WHERE movie_id IS NOT NULL GROUP BY ALL)"""
    assert_heavy_hitters(
        collect_tuples(queries.approx_most_rated_movies(spark, data_dir)),
        run_duckdb_query(data_dir, sql),
    )


def test_most_rated_movies_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id_expr = (
        "IF(id % 4 = 0, -bigint(sqrt(pmod(hash(id), 6400))), id) AS movie_id"
    )
    ratings = spark.range(400_000).selectExpr(movie_id_expr, "1L AS ts")
    exact_counts = ratings.groupBy("movie_id").count().selectExpr("1970", "*", "400000")
    heavy_hitters = collect_tuples(estimates.approx_most_rated_movies(ratings))
    assert heavy_hitters
    assert_heavy_hitters(heavy_hitters, collect_tuples(exact_counts))


def test_movie_life_quantiles(spark, data_dir):
    actual = index_by_key(
        collect_tuples(queries.approx_movie_life_quantiles(spark, data_dir)), 1
    )
    sql = "SELECT movie_id, list(ts ORDER BY ts) FROM dated WHERE movie_id IS NOT NULL GROUP BY ALL"
    expected = index_by_key(run_duckdb_query(data_dir, sql), 1)
    assert actual.keys() == expected.keys()
    for key, (timestamps,) in expected.items():
        count, *quantiles = actual[key]
        assert count == len(timestamps) and quantiles == sorted(quantiles)
        for q, value in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                value
                in timestamps[
                    max(math.floor((q - 0.01) * count) - 1, 0) : math.ceil(
                        (q + 0.01) * count
                    )
                ]
            )


def test_copied_accounts(spark, data_dir):
    actual = collect_tuples(queries.approx_copied_accounts(spark, data_dir))
    expected = set(run_duckdb_query(data_dir, COPIED_ACCOUNTS_SQL))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= math.ceil(len(expected) / 10) and all(
        pair[3] < 1 for pair in false_negatives
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.7, 1.0])
def test_lsh_band_width_grows_with_user_count_and_preserves_recall(min_similarity):
    band_configs = [
        choose_lsh_bands(num_users, min_similarity) for num_users in (0, 10**6, 10**10)
    ]
    assert [width for _, width in band_configs] == [4, 6, 9]
    assert all(
        bands >= 1 and (1 - min_similarity**width) ** bands <= MAX_FALSE_NEGATIVE_RATE
        for bands, width in band_configs
    )


def test_copied_accounts_in_large_duplicate_cluster_and_at_threshold(spark):
    rng = random.Random(5)
    histories = {user: set(range(25)) for user in range(300)} | {
        300: set(range(24)),
        301: set(range(19)),
    }
    for user in range(1000, 1400, 2):
        movies = rng.sample(range(100, 5000), 30)
        # Sharing 21 of 30 movies exactly meets the 0.7 Jaccard threshold; sharing 20 falls below it.
        histories |= {
            user: set(movies[:25]),
            user + 1: set(movies[4 if user < 1200 else 5 :]),
        }
    ratings = frame(
        spark,
        RATINGS_SCHEMA,
        [(user, movie, None, None) for user in histories for movie in histories[user]],
    )
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for a, x in histories.items()
        for b, y in histories.items()
        if a < b and min(len(x), len(y)) >= 20 and len(x & y) / len(x | y) >= 0.7
    }
    with temporary_settings(spark, NO_BROADCAST):
        actual = collect_tuples(similarity.approx_copied_accounts(ratings))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 3 and all(pair[3] == 0.7 for pair in false_negatives)
