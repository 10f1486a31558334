"""The seven standard reports.

Four read genres from the genres field. The three *line-match* variants search the whole catalogue
line and require fewer fields, so their results can differ. Reports that filter by month expect the
``month`` column added by ``with_month``. Rankings are sorted by rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinetally.functions.dates import DECEMBER
from cinetally.functions.ratings import MIN_LIKED_RATING
from cinetally.operators import aggregates
from cinetally.operators.filters import (
    filter_genre,
    filter_line_contains,
    filter_min_rating,
    filter_month,
)
from cinetally.operators.joins import join_movie_stats
from cinetally.operators.ranking import sort_by_metric, top_k
from cinetally.sources.lines import MOVIE_COLUMNS

COMEDY = "Comedy"
ROMANCE = "Romance"


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """Return the catalogue entries for the ``k`` most rated movie IDs.

    The limit is applied before the catalogue join. Unmatched IDs are dropped and duplicate entries
    produce multiple rows, so the result can have fewer or more than ``k`` rows.
    """
    top_counts = top_k(aggregates.count_by_movie(ratings), "num_ratings", k)
    return sort_by_metric(
        join_movie_stats(top_counts, movies.select(*MOVIE_COLUMNS)), "num_ratings"
    )


def count_rated_in_genre(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = COMEDY,
    min_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Count catalogue entries in ``genre`` whose movie has a maximum rating of at least ``min_rating``."""
    entries = filter_genre(movies, genre).select("movie_id")
    return aggregates.count_rows(
        join_movie_stats(aggregates.having_max_rating(ratings, min_rating), entries)
    )


def top_rated_in_genre_month(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = ROMANCE,
    month: int = DECEMBER,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` entries in ``genre`` by mean rating in ``month`` of any year, with no minimum count."""
    avg_ratings = aggregates.avg_rating_by_movie(filter_month(ratings, month))
    return top_k(
        join_movie_stats(
            avg_ratings, filter_genre(movies, genre).select(*MOVIE_COLUMNS)
        ),
        "avg_rating",
        k,
    )


def most_rated_in_month(
    ratings: DataFrame, movies: DataFrame, month: int = DECEMBER, k: int = 10
) -> DataFrame:
    """Return ``most_rated_movies`` for ``month`` of any year, limited to ``k`` rows."""
    return top_k(
        most_rated_movies(filter_month(ratings, month), movies, k), "num_ratings", k
    )


def most_rated_titles(ratings: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """Return ID, count and title for the ``k`` most rated IDs, up to ``k`` rows. Needs no timestamps or genres."""
    top_counts = top_k(aggregates.count_by_movie(ratings), "num_ratings", k)
    with_titles = join_movie_stats(top_counts, movies.select("movie_id", "title"))
    return top_k(
        with_titles.select("movie_id", "num_ratings", "title"), "num_ratings", k
    )


def count_rated_matching(
    ratings: DataFrame,
    movies: DataFrame,
    term: str = COMEDY,
    min_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Count distinct movies with ``term`` in a catalogue line and a rating of at least ``min_rating``."""
    qualifying_ids = (
        filter_min_rating(ratings, min_rating).select("movie_id").distinct()
    )
    matching_ids = filter_line_contains(movies, term).select("movie_id").distinct()
    return aggregates.count_rows(matching_ids.join(qualifying_ids, "movie_id"))


def top_rated_matching_month(
    ratings: DataFrame,
    movies: DataFrame,
    term: str = ROMANCE,
    month: int = DECEMBER,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` entries whose line contains ``term``, by mean rating (32-bit float) in ``month``."""
    avg_ratings = aggregates.avg_rating_by_movie_f32(filter_month(ratings, month))
    matching_movies = filter_line_contains(movies, term).select("movie_id", "title")
    return top_k(join_movie_stats(avg_ratings, matching_movies), "avg_rating", k)
