"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from cinetally.functions.dates import DAY_SECONDS, epoch_seconds
from cinetally.models import (
    evaluation,
    forecast,
    genres,
    queries,
    ratings,
    recommend,
    segments,
    suspicion,
)
from cinetally.registry import named_queries
from cinetally.session import temporary_settings
from cinetally.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_movies,
    read_ratings,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    run_duckdb_query,
    frame,
    collect_tuples,
    write_data_folder,
)

MODEL_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == queries.__name__
}

SPLIT_SQL = """
    SELECT user_id, movie_id, rating,
           count(*) OVER (PARTITION BY user_id) >= 5
           AND row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) = 1 AS is_held_out
    FROM (SELECT * FROM dated WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {usable}
          QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
"""
VALID_RATING_SQL = "rating BETWEEN 0.5 AND 5"


@pytest.fixture(
    params=[("medium_dir", {}), ("awkward_dir", NO_BROADCAST)],
    ids=["sample", "awkward"],
)
def data_dir(request, spark):
    fixture_name, settings = request.param
    with temporary_settings(spark, settings):
        yield request.getfixturevalue(fixture_name)


@pytest.fixture
def has_patterns(data_dir, medium_dir) -> bool:
    """Return whether accuracy can be tested. The edge-case data is random, so it only supports structural checks."""
    return data_dir == medium_dir


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def rmse(predicted, actual) -> float:
    return math.sqrt(
        np.mean((np.array(predicted, float) - np.array(actual, float)) ** 2)
    )


@pytest.mark.parametrize("query", MODEL_QUERIES.values(), ids=MODEL_QUERIES)
def test_model_queries_handle_empty_input(spark, empty_dir, query):
    summaries = {
        queries.rating_prediction_errors: [(0, None, None)],
        queries.recommendation_hits: [(0, 0, 0)],
    }
    assert collect_tuples(query(spark, empty_dir)) == summaries.get(query, [])


def test_held_out_predictions_beat_movie_mean_baseline(
    spark, data_dir, has_patterns, caplog, tmp_path
):
    columns = ["user", "movie", "rating", "held"]
    split = pd.DataFrame(
        run_duckdb_query(data_dir, SPLIT_SQL.format(usable=VALID_RATING_SQL)),
        columns=columns,
    )
    with caplog.at_level(logging.INFO, evaluation.__name__):
        result = queries.predict_held_out_ratings(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result.drop("prediction"),
        [row[:3] for row in split[split.held].itertuples(index=False)],
    )
    _, movies, actual, predicted = zip(*collect_tuples(result))
    assert all(0.5 <= prediction <= 5 for prediction in predicted)

    training = split[~split.held]
    movie_means = training.groupby("movie").rating.mean()
    baseline_rmse = rmse(
        [movie_means.get(movie, training.rating.mean()) for movie in movies], actual
    )
    expected_metrics = {
        "held_out": len(actual),
        "model_rmse": rmse(predicted, actual),
        "baseline_rmse": baseline_rmse,
    }
    assert caplog.records[-1].args == pytest.approx(expected_metrics)
    assert spark.read.parquet(
        str(tmp_path / "figures")
    ).first().asDict() == pytest.approx(expected_metrics)
    assert not has_patterns or rmse(predicted, actual) <= 0.94 * baseline_rmse


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    rng = random.Random(2)
    train = [
        (user, movie, rng.choice([1.0, 3.0, 5.0]), 10)
        for user in range(30)
        for movie in rng.sample(range(9), 5)
    ]

    def predict(held_out_rating: float):
        rows = (
            train
            + [(user, 9 + user % 2, held_out_rating, 20) for user in range(30)]
            + [(99, 9, 2.0, 10)]
        )
        return ratings.predict_held_out_ratings(
            frame(spark, RATINGS_SCHEMA, rows)
        ).drop("rating")

    assert_rows_equal(predict(0.5), collect_tuples(predict(5.0)))


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, has_patterns, caplog
):
    seen, held_out = defaultdict(set), {}
    for user, movie, _, is_held_out in run_duckdb_query(
        data_dir, SPLIT_SQL.format(usable="true")
    ):
        if is_held_out:
            held_out[user] = movie
        else:
            seen[user].add(movie)
    rater_counts = Counter(movie for movies in seen.values() for movie in movies)
    popular = sorted(rater_counts, key=lambda movie: (-rater_counts[movie], movie))

    recs = defaultdict(list)
    with caplog.at_level(logging.INFO, evaluation.__name__):
        for user, rank, movie in sorted(
            collect_tuples(queries.recommend_movies(spark, data_dir))
        ):
            recs[user].append(movie)
            assert (
                rank == len(recs[user])
                and movie in rater_counts
                and movie not in seen[user]
            )
    assert all(
        len(set(recs[user]))
        == len(recs[user])
        == min(10, len(popular) - len(seen[user]))
        for user in seen
    )

    hits = sum(movie in recs[user] for user, movie in held_out.items())
    most_rated = {
        user: [movie for movie in popular if movie not in seen[user]][:10]
        for user in held_out
    }
    baseline_hits = sum(movie in most_rated[user] for user, movie in held_out.items())
    assert caplog.records[-1].args == {
        "held_out": len(held_out),
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert not has_patterns or hits > baseline_hits


def test_recommendations_use_rules_then_fall_back_to_popularity(spark):
    pairs = [(user, movie) for user in range(20) for movie in (1, 2)] + [
        (user, 3) for user in range(100, 140)
    ]
    pairs += [(200, 1), (201, 4)]
    recs = recommend.Recommender(
        frame(spark, "user_id BIGINT, movie_id BIGINT", pairs)
    ).recommend()
    expected = [
        (200, 1, 2),
        (200, 2, 3),
        (200, 3, 4),
        (201, 1, 3),
        (201, 2, 1),
        (201, 3, 2),
    ]
    assert_rows_equal(recs.where("user_id >= 200"), expected)


def test_recommender_applies_all_rules_when_chunked_across_rows(spark, monkeypatch):
    monkeypatch.setattr(recommend, "_RULES_PER_ROW", 7)
    pairs = [(user, movie) for user in range(10) for movie in range(41)] + [
        (user, 99) for user in range(100, 140)
    ]
    recs = recommend.Recommender(
        frame(spark, "user_id BIGINT, movie_id BIGINT", [*pairs, (200, 0)])
    ).recommend(41)
    assert_rows_equal(
        recs.where("user_id = 200"),
        [*((200, movie, movie) for movie in range(1, 41)), (200, 41, 99)],
    )


def test_evaluation_metrics_match_hand_computed_values(spark, tmp_path):
    """Ten users rate five movies identically. The last is held out, so only an eleventh user rates it in training."""
    rows = [
        (user, movie, 4.0 if movie == 5 else 3.0, movie)
        for user in range(10)
        for movie in range(1, 6)
    ]
    data_dir = write_data_folder(
        tmp_path, ratings=[*rows, (99, 5, 3.0, 1), (None, 5, 5.0, 1), (1, 6, 5.0, 0)]
    )
    assert_rows_equal(
        queries.rating_prediction_errors(spark, data_dir), [(10, 1.0, 1.0)]
    )
    assert_rows_equal(queries.recommendation_hits(spark, data_dir), [(10, 10, 10)])


def test_like_predictions_meet_auc_threshold_and_beat_base_rate(
    spark, data_dir, has_patterns
):
    from_sql = f"FROM dated WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {VALID_RATING_SQL}"
    result = queries.predict_liked_ratings(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        f"SELECT user_id, movie_id, ts, rating >= 3 {from_sql} AND year(rated_at) >= 2023",
    )
    assert_rows_equal(result.drop("probability"), expected)
    *_, labels, probabilities = zip(*collect_tuples(result))
    assert all(0 <= probability <= 1 for probability in probabilities)
    if has_patterns:
        ((base_rate,),) = run_duckdb_query(
            data_dir,
            f"SELECT avg((rating >= 3)::INT) {from_sql} AND year(rated_at) < 2023",
        )
        assert area_under_roc(labels, probabilities) >= 0.68
        assert rmse(probabilities, labels) < rmse(base_rate, labels)


def test_ratings_after_cutoff_do_not_leak_into_like_predictions(spark, small_dir):
    cutoff = date(2023, 1, 1)
    original = read_ratings(spark, small_dir)
    flipped = original.withColumn(
        "rating", expr(f"IF(ts >= {epoch_seconds(cutoff)}, 5.5F - rating, rating)")
    )
    expected, actual = (
        ratings.predict_liked_ratings(df, cutoff).drop("liked")
        for df in (original, flipped)
    )
    assert_rows_equal(actual, collect_tuples(expected), tolerance=1e-6)


@pytest.mark.parametrize(
    ("earlier", "probability"),
    [([], 1 / 2), ([(1, 1, 4.0, 5)], 2 / 3), ([(1, 1, 1.0, 5)], 1 / 3)],
)
def test_like_predictions_handle_empty_or_single_class_training_data(
    spark, earlier, probability
):
    df = frame(spark, RATINGS_SCHEMA, [*earlier, (2, 2, 3.0, 1_700_000_000)])
    assert_rows_equal(
        ratings.predict_liked_ratings(df, date(2023, 1, 1)),
        [(2, 2, 1_700_000_000, True, probability)],
    )


def test_comedy_inference_meets_auc_threshold_and_beats_base_rate(
    spark, data_dir, has_patterns
):
    result = queries.infer_comedy_genre(spark, data_dir)
    statement = """SELECT movie_id, count(DISTINCT user_id), bool_or(contains(nullif(genres, ''), 'Comedy'))
                   FROM user_movies LEFT JOIN movies USING (movie_id) GROUP BY ALL"""
    assert_rows_equal(result.drop("probability"), run_duckdb_query(data_dir, statement))
    assert all(0 <= row[3] <= 1 for row in collect_tuples(result))
    if has_patterns:
        *_, labels, probabilities = zip(
            *collect_tuples(result.where("is_comedy IS NOT NULL AND num_raters >= 10"))
        )
        assert area_under_roc(labels, probabilities) >= 0.7
        assert rmse(probabilities, labels) < rmse(np.mean(labels), labels)


def test_genre_label_does_not_leak_into_its_own_prediction(spark, small_dir):
    ((target_id,),) = run_duckdb_query(small_dir, "SELECT mode(movie_id) FROM ratings")
    other_movies = read_movies(spark, small_dir).where(col("movie_id") != target_id)

    def predict(target_genres: str | None) -> float:
        movies = other_movies.union(
            frame(spark, MOVIES_SCHEMA, [(target_id, "Alpha", target_genres)])
        )
        inferred = genres.infer_genre(read_ratings(spark, small_dir), movies, "Comedy")
        return inferred.where(col("movie_id") == target_id).first().probability

    assert [predict("Comedy"), predict("Drama")] == pytest.approx(
        [predict(None)] * 2, rel=1e-9
    )


def test_rater_clusters_are_compact_and_converged(spark, data_dir, has_patterns):
    statement = """WITH seen AS (FROM user_movies JOIN movie_genres USING (movie_id))
                   SELECT user_id, n, genre, count(*) / n
                   FROM seen JOIN (SELECT user_id, count(DISTINCT movie_id) AS n FROM seen GROUP BY ALL) USING (user_id)
                   WHERE n >= 10 GROUP BY user_id, n, genre"""
    shares = pd.DataFrame(
        run_duckdb_query(data_dir, statement),
        columns=["user", "movies", "genre", "share"],
    )
    profiles = (
        shares.pivot(index=["user", "movies"], columns="genre", values="share")
        .fillna(0)
        .sort_index()
    )
    rows = sorted(collect_tuples(queries.cluster_raters_by_genre(spark, data_dir)))
    assert [row[:2] for row in rows] == list(profiles.index) and {
        row[2] for row in rows
    } <= set(range(8))

    points, (_, labels) = profiles.to_numpy(), np.unique(
        [row[2] for row in rows], return_inverse=True
    )
    centroids = np.stack(
        [points[labels == cluster].mean(0) for cluster in range(labels.max() + 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(1)) >= 0.9
    assert (
        not has_patterns
        or assigned_sq_distances.sum() <= 0.7 * ((points - points.mean(0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("users", "tastes", "other_genres"), [(1, 1, 1), (30, 3, 1), (160, 8, 1100)]
)
def test_single_genre_raters_cluster_by_genre_regardless_of_genre_count(
    spark, users, tastes, other_genres
):
    movies = [
        (10 * genre_id + i, None, f"Taste {genre_id}")
        for genre_id in range(tastes)
        for i in range(10)
    ]
    movies += [(1000 + i, None, f"G{i}") for i in range(other_genres)]
    rows = [
        (user, 10 * (user % tastes) + i, None, None)
        for user in range(users)
        for i in range(10)
    ]
    rows += [(1000 + i, 1000 + i, None, None) for i in range(1, other_genres)]
    result = collect_tuples(
        segments.cluster_raters_by_genre(
            frame(spark, RATINGS_SCHEMA, rows), frame(spark, MOVIES_SCHEMA, movies)
        )
    )
    assert len(result) == users
    assert (
        len({(user % tastes, cluster) for user, _, cluster in result})
        == len({row[2] for row in result})
        == tastes
    )


def test_december_forecast_beats_november_baseline(spark, data_dir, has_patterns):
    result = queries.forecast_december_ratings(spark, data_dir)
    statement = """SELECT movie_id, count(*) FILTER (month(rated_at) = 11), count(*) FILTER (month(rated_at) = 12)
                   FROM dated WHERE movie_id IS NOT NULL AND year(rated_at) = 2023
                   GROUP BY movie_id HAVING min(month(rated_at)) < 12"""
    assert_rows_equal(result.drop("forecast"), run_duckdb_query(data_dir, statement))
    _, november, december, forecasts = zip(*collect_tuples(result))
    assert all(0 <= value < math.inf for value in forecasts)
    if has_patterns:
        assert sum(forecasts) == pytest.approx(sum(december), rel=0.35)
        assert rmse(forecasts, december) < rmse(november, december)


def test_december_ratings_do_not_leak_into_forecast(spark, small_dir):
    all_ratings = read_ratings(spark, small_dir)
    before_december = all_ratings.where(col("ts") < epoch_seconds(date(2022, 12, 1)))
    expected, actual = (
        forecast.forecast_december_ratings(df, 2022).drop("december_ratings")
        for df in (all_ratings, before_december)
    )
    assert_rows_equal(actual, collect_tuples(expected), tolerance=1e-6)


def test_forecast_falls_back_to_november_count_without_prior_years(spark):
    df = frame(
        spark,
        RATINGS_SCHEMA,
        [
            (None, 1, None, epoch_seconds(date(2023, month, 5)))
            for month in (3, 11, 11, 12)
        ],
    )
    assert_rows_equal(forecast.forecast_december_ratings(df, 2023), [(1, 2, 1, 2.0)])


def test_suspicion_scores_cover_all_users_and_are_rarely_high(
    spark, data_dir, has_patterns
):
    rows = queries.suspicious_raters(spark, data_dir).collect()
    assert sorted((row.user_id,) for row in rows) == sorted(
        run_duckdb_query(data_dir, "SELECT DISTINCT user_id FROM user_movies")
    )
    assert all(
        0 <= row[name] <= 1
        for row in rows
        for name in ("score", *suspicion.SIGNAL_WEIGHTS)
    )
    assert not has_patterns or 0 < np.mean([row.score > 0.4 for row in rows]) < 0.15


def test_injected_attackers_score_higher_than_all_normal_users(spark):
    rng = random.Random(4)

    def make_ratings(
        user: int, movies: list[int], gap_seconds: int = 5 * DAY_SECONDS
    ) -> list[tuple]:
        start_ts = rng.randrange(1, 900 * DAY_SECONDS)
        movie_ratings = [(movie, rng.choice([2.0, 3.0, 4.0, 5.0])) for movie in movies]
        return [
            (user, *movie_rating, start_ts + i * gap_seconds)
            for i, movie_rating in enumerate(movie_ratings)
        ]

    rows = [
        row
        for user in range(200)
        for row in make_ratings(user, rng.sample(range(150), rng.randrange(1, 30)))
    ]
    expected = {user: "campaign" for user in range(1000, 1030)} | {
        2000: "copied",
        2001: "copied",
        3000: "haste",
    }
    for user in range(1000, 1030):
        rows += [
            *make_ratings(user, rng.sample(range(1, 150), 2)),
            (user, 0, 0.5, 400 * DAY_SECONDS + user),
        ]
    rows += make_ratings(2000, list(range(30))) + make_ratings(2001, list(range(28)))
    rows += make_ratings(3000, rng.sample(range(150), 40), gap_seconds=0)
    movies = frame(spark, MOVIES_SCHEMA, [(movie, None, None) for movie in range(140)])
    scored = suspicion.suspicious_raters(
        frame(spark, RATINGS_SCHEMA, rows + rows[:500]), movies
    )
    assert {
        row.user_id: row.main_signal
        for row in scored.orderBy(desc("score")).take(len(expected))
    } == expected
