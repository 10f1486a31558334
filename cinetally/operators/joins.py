"""Join the movie catalogue to ratings or rating statistics.

Both are inner joins on ``movie_id``: unlisted and unrated movies are dropped, and duplicate
catalogue IDs produce one set of output rows per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinetally.functions.ratings import has_movie
from cinetally.operators.skew import balanced_join


def join_movie_stats(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Join catalogue entries to ``stats``, which must have one row per movie."""
    return balanced_join(movies, stats, "movie_id")


def join_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join catalogue entries to individual ratings, returning ``movie_id``, ``title`` and ``rating``."""
    movie_ratings = ratings.filter(has_movie()).select("movie_id", "rating")
    return balanced_join(
        movie_ratings, movies.select("movie_id", "title"), "movie_id"
    ).select("movie_id", "title", "rating")
