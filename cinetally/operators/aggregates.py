"""Rating aggregations by movie and by user-movie pair.

All of them use map-side partial aggregation, so even a movie with a third of all ratings
shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    struct,
    try_divide,
)

from cinetally.functions.dates import is_valid_timestamp
from cinetally.functions.ratings import (
    MIN_LIKED_RATING,
    has_ids,
    has_movie,
    is_finite,
    is_liked,
    rating_literal,
)
from cinetally.operators.skew import distinct_by


def condense(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate by movie and ``group_cols`` into a row count (``copies``), ``rating_sum`` and max ``rating``.

    The ``*_by_movie`` functions return the same results for this output as for raw ratings, so they can
    share one scan. NaN and null ratings are grouped separately so that they do not mask other values.
    """
    agg_exprs = (
        count("*").alias("copies"),
        F.sum("rating").alias("rating_sum"),
        F.max("rating").alias("rating"),
    )
    nan_flag = expr("IF(rating IS NULL, NULL, isnan(rating)) AS _kind")
    return (
        ratings.groupBy("movie_id", *group_cols, nan_flag).agg(*agg_exprs).drop("_kind")
    )


def _count(ratings: DataFrame) -> Column:
    return F.sum("copies") if "copies" in ratings.columns else count("*")


def _avg_rating(ratings: DataFrame) -> Column:
    if "copies" in ratings.columns:
        return expr("sum(rating_sum) / sum(IF(rating IS NULL, NULL, copies))")
    return avg("rating")


def _aggregate_by_movie(ratings: DataFrame, *agg_exprs: Column) -> DataFrame:
    return ratings.filter(has_movie()).groupBy("movie_id").agg(*agg_exprs)


def count_by_movie(ratings: DataFrame) -> DataFrame:
    """Return ``num_ratings`` per movie, counting every row regardless of its rating value."""
    return _aggregate_by_movie(ratings, _count(ratings).alias("num_ratings"))


def max_rating_by_movie(ratings: DataFrame) -> DataFrame:
    """Return ``max_rating`` per movie. NaN compares greater than any number."""
    return _aggregate_by_movie(ratings, F.max("rating").alias("max_rating"))


def having_max_rating(
    ratings: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return movies whose ``max_rating`` is at least ``min_rating``."""
    return max_rating_by_movie(ratings).filter(
        col("max_rating") >= rating_literal(min_rating)
    )


def avg_rating_by_movie(ratings: DataFrame) -> DataFrame:
    """Return ``avg_rating`` per movie. Any NaN rating makes the average NaN."""
    return _aggregate_by_movie(ratings, _avg_rating(ratings).alias("avg_rating"))


def avg_rating_by_movie_f32(ratings: DataFrame) -> DataFrame:
    """Return ``avg_rating`` per movie as a 32-bit float, summing as a double to limit rounding error."""
    return _aggregate_by_movie(
        ratings, _avg_rating(ratings).cast("float").alias("avg_rating")
    )


def stats_by_movie(ratings: DataFrame) -> DataFrame:
    """Compute ``num_ratings``, ``max_rating`` and ``avg_rating`` per movie in one pass."""
    return _aggregate_by_movie(
        ratings,
        _count(ratings).alias("num_ratings"),
        F.max("rating").alias("max_rating"),
        _avg_rating(ratings).alias("avg_rating"),
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``num_movies``. Duplicate IDs are counted separately."""
    return df.agg(count("*").alias("num_movies"))


def count_distinct_movies(df: DataFrame) -> DataFrame:
    """Return a single row with the exact count of distinct movie IDs as ``num_movies``."""
    return df.agg(count_distinct("movie_id").alias("num_movies"))


def finite_rating_totals(ratings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``num_ratings`` and ``rating_sum`` of finite ratings, grouped by movie and ``group_cols``.

    Unlike averages, these are additive, so they can be joined to the catalogue and re-aggregated.
    """
    grouped = ratings.filter(has_movie() & is_finite()).groupBy("movie_id", *group_cols)
    return grouped.agg(
        count("*").alias("num_ratings"), F.sum("rating").alias("rating_sum")
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def avg_rating_from_totals() -> Column:
    """Compute ``avg_rating`` from the output columns of ``finite_rating_totals``."""
    return try_divide("rating_sum", "num_ratings").alias("avg_rating")


def rated_pairs(
    ratings: DataFrame, by: str | None = None, at_least: int = 1
) -> DataFrame:
    """Return distinct (``user_id``, ``movie_id``) pairs.

    If ``by`` names either column, rows are co-located by that key and keys with fewer than ``at_least``
    pairs are dropped.
    """
    pairs = ratings.filter(has_ids()).select("user_id", "movie_id")
    if by is None:
        return pairs.distinct()
    if at_least <= 1:
        return distinct_by(pairs, by)
    return distinct_by(pairs, by, "size").filter(col("size") >= at_least).drop("size")


def liked_pairs(ratings: DataFrame, by: str | None = None) -> DataFrame:
    """Return distinct user-movie pairs where the user liked the movie, partitioned as in ``rated_pairs``."""
    return rated_pairs(ratings.filter(is_liked()), by)


def user_scores(ratings: DataFrame) -> DataFrame:
    """Return the mean of the finite ratings per user and movie as ``score``."""
    return (
        ratings.filter(has_ids() & is_finite())
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("score"))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating with a valid timestamp per user and movie. Ties go to the higher rating."""
    valid_ratings = ratings.filter(has_ids() & is_finite() & is_valid_timestamp())
    latest = valid_ratings.groupBy("user_id", "movie_id").agg(
        F.max(struct("ts", "rating")).alias("vote")
    )
    return latest.select("user_id", "movie_id", "vote.rating", "vote.ts")
