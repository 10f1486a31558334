"""Similarity between movies by shared raters, and between accounts by rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cinetally.functions.ratings import MIN_LIKED_RATING
from cinetally.operators.aggregates import liked_pairs, rated_pairs, user_scores
from cinetally.operators.histories import MIN_MOVIES, MIN_SIMILARITY, UserHistories
from cinetally.operators.neighbours import find_nearest_neighbours
from cinetally.operators.overlap import Audiences
from cinetally.operators.pairs import tiled_pairs
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import materialize, materialize_with_metrics

# Ratio of variance to mean square at which cancellation costs three of sixteen significant digits.
_MIN_SPREAD = 1e-3


def also_liked_movies(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by Jaccard similarity of the users who liked them."""
    neighbours = find_nearest_neighbours(
        Audiences(materialize(liked_pairs(ratings, by="movie_id")), min_common), k
    )
    return neighbours.selectExpr(
        "movie_id", "place", "other_movie_id", "common AS common_fans", "similarity"
    )


def movie_pair_correlations(ratings: DataFrame, min_common: int = 10) -> DataFrame:
    """Compute the Pearson correlation of scores for each movie pair over its common raters.

    The correlation is null if either movie's scores are constant. This is detected by comparing min
    and max, since a variance computed from sums is rarely exactly zero. Pairs whose variance is small
    enough to cause catastrophic cancellation are recomputed in a second pass, with each movie's
    scores shifted by its minimum within the pair.
    """
    # Correlation is shift-invariant, and summing smaller values loses less precision.
    shifted = {side: f"({side}.score - {MIN_LIKED_RATING}D)" for side in "ab"}
    aggregations = {"product": ("sum", " * ".join(shifted.values()))}
    for side, score in shifted.items():
        aggregations[f"sum_{side}"] = ("sum", score)
        aggregations[f"squares_{side}"] = ("sum", f"{score} * {score}")
        aggregations[f"low_{side}"] = ("min", f"{side}.score")
        aggregations[f"high_{side}"] = ("max", f"{side}.score")
    scores = materialize(user_scores(ratings))
    audiences = Audiences(scores, min_common)
    scaled_variances = {
        f"spread_{side}": expr(f"common * squares_{side} - sum_{side} * sum_{side}")
        for side in "ab"
    }
    is_stable = " AND ".join(
        f"spread_{side} > {_MIN_SPREAD}D * common * squares_{side}" for side in "ab"
    )
    pair_stats = (
        audiences.overlaps(figures=aggregations)
        .withColumns(scaled_variances)
        .selectExpr(
            *(
                "movie_a",
                "movie_b",
                "common",
                "low_a",
                "low_b",
                "low_a < high_a AND low_b < high_b AS varies",
            ),
            f"IF({is_stable}, (common * product - sum_a * sum_b) / sqrt(spread_a) / sqrt(spread_b), NULL) AS correlation",
        )
    )
    pairs, (unstable_count,) = materialize_with_metrics(
        pair_stats, "count_if(varies AND correlation IS NULL)"
    )
    correlations = pairs.filter("NOT varies OR correlation IS NOT NULL")[
        "movie_a", "movie_b", "common", "correlation"
    ]
    if unstable_count:
        unstable = pairs.filter("varies AND correlation IS NULL").withColumn(
            "movie_id", col("movie_a")
        )
        scores_b = scores.selectExpr(
            "user_id", "movie_id AS movie_b", "score AS score_b"
        )
        joined = balanced_join(scores, unstable, "movie_id", skew=audiences.skew).join(
            scores_b, ["user_id", "movie_b"]
        )
        recomputed = joined.groupBy("movie_a", "movie_b", "common").agg(
            expr("corr(score - low_a, score_b - low_b)")
        )
        correlations = correlations.union(recomputed)
    return correlations.selectExpr(
        "least(movie_a, movie_b) AS movie_a",
        "greatest(movie_a, movie_b) AS movie_b",
        "common AS common_raters",
        "round(correlation, 9) AS correlation",
    )


def approx_copied_accounts(
    ratings: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_movies: int = MIN_MOVIES,
    band_width: int | None = None,
) -> DataFrame:
    """Find pairs of users with near-duplicate sets of rated movies, by Jaccard similarity.

    All reported values are exact. Identical histories are always found; the false negative rate for
    pairs right at the threshold is at most 1 in 500. Fixing ``band_width``, the number of hashes per
    MinHash band, keeps the false negatives the same as the table grows.
    """
    histories = UserHistories(
        materialize(rated_pairs(ratings, by="user_id", at_least=min_movies)), min_movies
    )
    users = histories.users
    similar = histories.similar(min_similarity, band_width)
    for side in "ab":
        similar = balanced_join(
            users.selectExpr(f"history AS {side}", f"user_id AS user_{side}"),
            similar,
            side,
        )
    near_duplicates = similar.selectExpr(
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
        "common_movies",
        "similarity",
    )
    duplicates = tiled_pairs(
        users.filter("holders > 1"),
        "history",
        ["user_id", "size"],
        largest=histories.most_holders,
    )
    return near_duplicates.union(
        duplicates.selectExpr("a.user_id", "b.user_id", "a.size", "1D")
    )
