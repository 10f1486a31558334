"""Check iterative graph algorithms against direct solutions and synthetic graphs with known structure."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cinetally.graph import communities, groups, queries, scores
from cinetally.graph.components import connected_components
from cinetally.session import temporary_settings
from cinetally.sources.tables import RATINGS_SCHEMA
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    run_duckdb_query,
    frame,
    collect_tuples,
)


def as_matrix(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    """Return the movie IDs and a user-by-movie matrix with NaN for missing values."""
    users, movies = (
        {key: index for index, key in enumerate(sorted({row[axis] for row in rows}))}
        for axis in (0, 1)
    )
    matrix = np.full((len(users), len(movies)), np.nan)
    for user, movie, value in rows:
        matrix[users[user], movies[movie]] = value
    return list(movies), matrix


def reference_debiased_scores(rows: list[tuple]) -> list[tuple]:
    movies, matrix = as_matrix(rows)
    rated = np.isfinite(matrix) * 1.0
    centred = np.nan_to_num(matrix - np.nanmean(matrix))
    normal_matrix = np.block(
        [[np.diag(rated.sum(0) + 5), rated.T], [rated, np.diag(rated.sum(1) + 5)]]
    )
    biases = np.linalg.solve(
        normal_matrix, np.concatenate([centred.sum(0), centred.sum(1)])
    )
    return list(
        zip(
            movies,
            map(int, rated.sum(0)),
            np.nanmean(matrix, 0),
            np.nanmean(matrix) + biases,
        )
    )


def reference_random_walk_scores(rows: list[tuple]) -> list[tuple]:
    movies, matrix = as_matrix(rows)
    likes = np.nan_to_num(matrix)
    transitions = (likes / likes.sum(0)).T @ (likes / likes.sum(1, keepdims=True))
    stationary = np.linalg.solve(
        np.eye(len(movies)) - 0.85 * transitions.T,
        np.full(len(movies), 0.15 / len(movies)),
    )
    return list(zip(movies, map(int, likes.sum(0)), stationary))


@pytest.fixture(
    params=[("small_dir", {}), ("awkward_dir", NO_BROADCAST)], ids=["sample", "awkward"]
)
def data_dir(request, spark):
    fixture_name, settings = request.param
    with temporary_settings(spark, settings):
        yield request.getfixturevalue(fixture_name)


def test_debiased_scores_match_least_squares_solution(spark, data_dir):
    expected = reference_debiased_scores(run_duckdb_query(data_dir, "FROM scores"))
    assert_rows_equal(
        queries.debiased_movie_scores(spark, data_dir), expected, tolerance=1e-3
    )


def test_random_walk_scores_match_stationary_distribution(spark, data_dir):
    result = queries.movie_walk_scores(spark, data_dir)
    assert_rows_equal(
        result,
        reference_random_walk_scores(
            run_duckdb_query(data_dir, "SELECT *, 1 FROM likes")
        ),
        tolerance=1e-3,
    )
    assert sum(row[2] for row in collect_tuples(result)) == pytest.approx(1)


def test_scores_converge_on_chain_attached_to_dense_subgraph(spark):
    rows = [(user, movie, 5.0 - movie % 2) for user in range(40) for movie in range(40)]
    rows += [
        (100 + i, 39 + i + offset, 3.0 + 2 * offset)
        for i in range(60)
        for offset in (0, 1)
    ]
    ratings = frame(spark, RATINGS_SCHEMA, [(*row, None) for row in rows])
    assert_rows_equal(
        scores.debiased_movie_scores(ratings),
        reference_debiased_scores(rows),
        tolerance=1e-3,
    )
    assert_rows_equal(
        scores.movie_walk_scores(ratings),
        reference_random_walk_scores([(*row[:2], 1) for row in rows]),
        tolerance=1e-3,
    )


def test_scores_for_single_rating(spark):
    ratings = frame(spark, RATINGS_SCHEMA, [(1, 2, 4.0, None)])
    assert_rows_equal(scores.debiased_movie_scores(ratings), [(2, 1, 4.0, 4.0)])
    assert_rows_equal(scores.movie_walk_scores(ratings), [(2, 1, 1.0)])


@pytest.mark.parametrize(
    "query",
    [
        queries.debiased_movie_scores,
        queries.movie_walk_scores,
        queries.taste_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [(node, node + 1) for node in range(299)] + [
        (1000, 1001 + leaf) for leaf in range(200)
    ]
    edges += [(-1, -2), (-2, -1)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_tuples(
            connected_components(frame(spark, "a BIGINT, b BIGINT", edges))
        )
    members = [
        sorted(node for node, component in actual if component == label)
        for label in {row[1] for row in actual}
    ]
    assert sorted(members) == [[-2, -1], list(range(300)), list(range(1000, 1201))]


def test_k_core_handles_cascading_removals(spark):
    core_edges = [(user, movie) for user in (1, 2) for movie in (1, 2)]
    chain_edges = [(10 + i, 2 + i + offset) for i in range(5) for offset in (0, 1)]
    ratings = frame(
        spark,
        RATINGS_SCHEMA,
        [(*edge, None, None) for edge in core_edges + core_edges + chain_edges],
    )
    expected = [(kind, member, 2) for kind in ("user", "movie") for member in (1, 2)]
    assert_rows_equal(groups.dense_rating_core(ratings, min_degree=2), expected)
    assert_rows_equal(groups.dense_rating_core(ratings, min_degree=3), [])


def test_later_k_core_iterations_read_only_remaining_edges(spark, monkeypatch):
    core_edges = [(user, movie) for user in (1, 2) for movie in (1, 2)]
    chain_edges = [(10 + i, 2 + i + offset) for i in range(2) for offset in (0, 1)]
    leaf_edges = [(100 + user, 1) for user in range(500)]
    edge_counts = []
    original_join = groups.measured_join
    monkeypatch.setattr(
        groups,
        "measured_join",
        lambda edges, *args: edge_counts.append(edges.count())
        or original_join(edges, *args),
    )
    ratings = frame(
        spark,
        RATINGS_SCHEMA,
        [(*edge, None, None) for edge in core_edges + chain_edges + leaf_edges],
    )
    assert groups.dense_rating_core(ratings, min_degree=2).count() == 4
    assert edge_counts[0] == 508 and edge_counts[-1] <= 7


def test_recovers_planted_communities_despite_universally_liked_movie(spark):
    rng = random.Random(3)
    rows = [
        (user, 100 * (user % 4) + movie, 4.0, 1)
        for user in range(240)
        for movie in rng.sample(range(15), 6)
    ]
    rows += [(user, 999, 5.0, 1) for user in range(240)]
    rows += [(user, 100 * rng.randrange(4), 1.0, 1) for user in range(250)] + [
        (None, 1, 5.0, 1),
        (1, None, 5.0, 1),
    ]
    with temporary_settings(spark, NO_BROADCAST):
        members = communities.taste_communities(
            frame(spark, RATINGS_SCHEMA, rows)
        ).collect()
    assert len(members) == 240 + 61
    label_pairs = {
        (
            row.member_id % 4 if row.kind == "user" else row.member_id // 100,
            row.community_id,
        )
        for row in members
        if row.member_id != 999
    }
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 4
    assert {row.community_users for row in members} == {60}


def test_communities_have_high_modularity_on_sample_data(spark, medium_dir):
    labels = {
        row[:2]: row[2]
        for row in collect_tuples(queries.taste_communities(spark, medium_dir))
    }
    likes = [
        (labels["user", user], labels["movie", movie])
        for user, movie in run_duckdb_query(medium_dir, "FROM likes")
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*likes))
    expected_fraction = (
        sum(out_degree[community] * in_degree[community] for community in out_degree)
        / len(likes) ** 2
    )
    assert (
        sum(source == target for source, target in likes) / len(likes)
        - expected_fraction
        > 0.28
    )
    assert 4 <= len(out_degree) <= 60
