"""Filters for catalogue entries and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from cinetally.functions.dates import DECEMBER
from cinetally.functions.fields import SEPARATOR
from cinetally.functions.ratings import MIN_LIKED_RATING, meets_min_rating


def filter_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Filter movies by case-sensitive substring match on ``genres``: ``Comedy`` also matches ``Dark Comedy``."""
    return movies.filter(col("genres").contains(genre))


def filter_line_contains(movies: DataFrame, term: str) -> DataFrame:
    """Return movies whose raw line contains ``term``, including in the title or extra fields.

    Typed tables have no ``line`` column, so the line is reconstructed from the three catalogue fields.
    """
    line = (
        col("line")
        if "line" in movies.columns
        else concat_ws(SEPARATOR, "movie_id", "title", "genres")
    )
    return movies.filter(line.contains(term))


def filter_min_rating(
    ratings: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return ratings of at least ``min_rating``. NaN ratings are always excluded."""
    return ratings.filter(meets_min_rating(min_rating))


def filter_month(ratings: DataFrame, month: int = DECEMBER) -> DataFrame:
    """Return ratings from the given month of any year. Requires the column added by ``with_month``."""
    return ratings.filter(col("month") == month)
