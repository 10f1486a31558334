"""Tests for audience overlap with very heavy raters, and for numerical stability."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations
from unittest.mock import patch

import pytest

from cinetally.graph.groups import movie_families
from cinetally.models.recommend import Recommender
from cinetally.operators.neighbours import (
    build_connectivity_edges,
    find_nearest_neighbours,
)
from cinetally.operators.overlap import Audiences, both_directions
from cinetally.plans.raters import rater_profiles
from cinetally.plans.similarity import (
    also_liked_movies,
    approx_copied_accounts,
    movie_pair_correlations,
)
from cinetally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from cinetally.storage.scratch import materialize
from tests.support import assert_rows_equal, frame, collect_tuples


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


def test_heavy_rater_classes_match_brute_force_neighbours_and_components(spark):
    rng = random.Random(0)
    histories = [
        range(120),
        range(100),
        *(rng.sample(range(120), size) for size in (90, 80, 70, 60)),
    ]
    histories += [{0, *rng.sample(range(70), rng.randrange(6))} for _ in range(60)]
    edges = [(user, movie) for user, movies in enumerate(histories) for movie in movies]
    raters = defaultdict(set)
    for user, movie in edges:
        raters[movie].add(user)
    pairs = sorted(
        (a, -len(common_raters) / len(raters[a] | raters[b]), b, len(common_raters))
        for a, b in permutations(raters, 2)
        if len(common_raters := raters[a] & raters[b]) >= 3
    )
    audiences = Audiences(
        materialize(frame(spark, "user_id BIGINT, movie_id BIGINT", edges)),
        3,
        block_size=8,
    )
    expected = [
        (a, b, overlap, -neg_similarity, rank)
        for movie in raters
        for rank, (a, neg_similarity, b, overlap) in enumerate(
            [pair for pair in pairs if pair[0] == movie][:4], 1
        )
    ]
    assert_rows_equal(find_nearest_neighbours(audiences, 4), expected)
    components = find_connected_components(
        (a, b) for a, neg_similarity, b, _ in pairs if -neg_similarity >= 0.81
    )
    assert (
        len(components) > 1
        and find_connected_components(
            collect_tuples(build_connectivity_edges(audiences, 0.81))
        )
        == components
    )


@pytest.mark.parametrize("by", ["similarity", "common"])
def test_pairs_outside_top_k_of_both_movies_are_pruned_during_counting(spark, by):
    rng = random.Random(0)
    raters = {
        movie: set(rng.sample(range(80), rng.randrange(15, 30) if movie > 2 else 60))
        for movie in range(600)
    }
    edges_df = frame(
        spark,
        "user_id BIGINT, movie_id BIGINT",
        [(user, a) for a in raters for user in raters[a]],
    )
    pairs_by_movie = defaultdict(list)
    for a, b in permutations(raters, 2):
        if (overlap := len(raters[a] & raters[b])) >= 3:
            pairs_by_movie[a].append(
                (a, b, overlap, overlap / len(raters[a] | raters[b]))
            )
    ranked = (
        sorted(pairs, key=lambda pair: (-pair[2 if by == "common" else 3], pair[1]))
        for pairs in pairs_by_movie.values()
    )
    with patch(
        "cinetally.operators.neighbours.both_directions", wraps=both_directions
    ) as both_directions_spy:
        neighbours_df = find_nearest_neighbours(
            Audiences(materialize(edges_df), 3, raters_per_lane=30), 2, by
        )
    assert_rows_equal(
        neighbours_df,
        [(*pair, rank) for pairs in ranked for rank, pair in enumerate(pairs[:2], 1)],
    )
    assert (
        both_directions_spy.call_args.args[0].count()
        < sum(map(len, pairs_by_movie.values())) / 2
    )


@pytest.fixture(scope="module")
def heavy_accounts(spark):
    """Return ratings where five users like the same 50,000 movies (over a billion pairs) and three others like two."""
    heavy_df = spark.range(250_000).selectExpr("id % 5", "id DIV 5", "4F", "1L")
    return frame(
        spark,
        RATINGS_SCHEMA,
        [(user, movie, 4.0, 1) for user in (7, 8, 9) for movie in (3, 40_000)],
    ).union(heavy_df)


def test_also_liked_movies_handles_heavy_accounts(heavy_accounts):
    result_df = materialize(also_liked_movies(heavy_accounts))
    heavy_only_movies = [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]
    expected = [
        (3, 1, 40_000, 8, 1.0),
        *(
            (3, rank, other, 5, 5 / 8)
            for rank, other in enumerate(heavy_only_movies[:9], 2)
        ),
    ]
    expected += [
        (49_999, rank, other, 5, 1.0) for rank, other in enumerate(heavy_only_movies, 1)
    ]
    assert_rows_equal(result_df.filter("movie_id IN (3, 49999)"), expected)
    assert result_df.count() == 500_000


def test_movie_families_handles_heavy_accounts(heavy_accounts):
    assert_rows_equal(
        movie_families(heavy_accounts).groupBy("family_id", "family_size").count(),
        [(0, 50_000, 50_000)],
    )


def test_max_rules_caps_rules_per_movie_for_heavy_accounts(heavy_accounts):
    model = Recommender(
        heavy_accounts.filter("movie_id < 10000")["user_id", "movie_id"],
        2,
        0.0,
        max_rules=3,
    )
    assert model.rules.groupBy("movie_id").count().agg({"count": "max"}).first()[0] == 3
    assert model.recommend().count() == 3 * 10


@pytest.mark.parametrize(("length", "max_rules"), [(500, None), (1500, 32)])
def test_rules_count_all_common_raters_regardless_of_history_length(
    spark, length, max_rules
):
    rng = random.Random(0)
    histories = [{0, 1, *rng.sample(range(2 * length), length)} for _ in range(8)]
    histories += [rng.sample(range(30), 5) for _ in range(40)]
    edges = [(user, movie) for user, movies in enumerate(histories) for movie in movies]
    raters = defaultdict(set)
    for user, movie in edges:
        raters[movie].add(user)
    expected = []
    for movie, users in raters.items():
        if len(users) >= 6:
            ranked = sorted(
                (-len(users & raters[other]), other)
                for other in raters
                if other != movie
            )[:max_rules]
            expected += [
                (movie, other, -neg_overlap / (len(users) + 50))
                for neg_overlap, other in ranked
                if -neg_overlap >= 6
            ]
    pairs_df = frame(spark, "user_id BIGINT, movie_id BIGINT", edges)
    model = (
        Recommender(pairs_df, max_rules=max_rules)
        if max_rules
        else Recommender(pairs_df)
    )
    assert_rows_equal(model.rules, [rule for rule in expected if rule[2] >= 0.1])


def test_correlations_are_numerically_stable_for_nearly_equal_ratings(spark):
    rating_levels = [
        (4.9999, 5.0),
        (5.0, 4.9995),
        (100_000.0, 100_000.01),
        (1e-20, 2e-20),
        (1.0, 5.0),
    ]
    rows = [
        (1000 * case + user, 2 * case + movie, scores[user in outlier_users], None)
        for case, scores in enumerate(rating_levels)
        for movie, outlier_users in enumerate([(0, 1, 2), (0, 1, 5)])
        for user in range(300)
    ]
    expected = [
        (2 * case, 2 * case + 1, 300, 0.663299663) for case in range(len(rating_levels))
    ]
    assert (
        sorted(
            collect_tuples(movie_pair_correlations(frame(spark, RATINGS_SCHEMA, rows)))
        )
        == expected
    )


def test_leave_one_out_mean_keeps_precision_with_a_huge_rating(spark):
    ratings_df = frame(
        spark,
        RATINGS_SCHEMA,
        [(user, 1, rating, None) for user, rating in enumerate((2.0**66, 4.0, 3.0))],
    )
    profiles_df = rater_profiles(ratings_df, frame(spark, MOVIES_SCHEMA, []))
    assert_rows_equal(
        profiles_df.select("user_id", "others_mean"),
        [(0, 3.5), (1, 2.0**65), (2, 2.0**65)],
    )


def test_copied_accounts_are_detected_with_wide_lsh_bands(spark):
    rows = [
        (user, 100 * (user // 2) + movie + user % 2, None, None)
        for user in range(40)
        for movie in range(24)
    ]
    expected = [(user, user + 1, 23, 23 / 25) for user in range(0, 40, 2)]
    assert_rows_equal(
        approx_copied_accounts(frame(spark, RATINGS_SCHEMA, rows), band_width=9),
        expected,
    )
