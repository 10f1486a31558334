"""Rating aggregates by catalogue attribute: genre, genre pair and movie age.

Ratings are pre-aggregated by movie before the join, and the catalogue is deduplicated to one row
per movie, so hot keys do not cause skew and duplicate entries do not cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, month, year

from cinetally.functions.catalogue import release_year
from cinetally.functions.dates import is_valid_timestamp, utc_date
from cinetally.operators.aggregates import (
    finite_rating_totals,
    avg_rating_from_totals,
    sum_columns,
)
from cinetally.operators.genres import genre_sets
from cinetally.operators.ranking import top_movies_per_group


def _join_and_explode_genres(movie_stats: DataFrame, movies: DataFrame) -> DataFrame:
    return (
        movie_stats.join(genre_sets(movies), "movie_id")
        .withColumn("genre", explode("genre_set"))
        .drop("genre_set")
    )


def _sum_movie_totals(movie_totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate per-movie totals by ``keys``. Each movie must appear at most once per group."""
    totals = movie_totals.groupBy(*keys).agg(
        *sum_columns("num_ratings", "rating_sum"), count("*").alias("num_movies")
    )
    return totals.select(*keys, "num_ratings", "num_movies", avg_rating_from_totals())


def top_rated_per_genre_month(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies by mean rating per genre and UTC month of year, with no minimum rating count."""
    totals = finite_rating_totals(
        ratings.filter(is_valid_timestamp()), month(utc_date()).alias("month")
    )
    candidates = _join_and_explode_genres(
        totals.select("movie_id", "month", "num_ratings", avg_rating_from_totals()),
        movies,
    )
    return top_movies_per_group(candidates, ["genre", "month"], "avg_rating", k).select(
        "genre", "month", "place", "movie_id", "num_ratings", "avg_rating"
    )


def weighted_top_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 25, prior_votes: int = 25
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average, weighting the global mean by ``prior_votes``."""
    totals = finite_rating_totals(ratings)
    global_mean = totals.selectExpr("sum(rating_sum) / sum(num_ratings)").scalar()
    score = (col("rating_sum") + prior_votes * global_mean) / (
        col("num_ratings") + prior_votes
    )
    candidates = _join_and_explode_genres(
        totals.select(
            "movie_id", "num_ratings", avg_rating_from_totals(), score.alias("score")
        ),
        movies,
    )
    return top_movies_per_group(candidates, ["genre"], "score", k).select(
        "genre", "place", "movie_id", "num_ratings", "avg_rating", "score"
    )


def genre_calendar_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a cube of rating count, distinct movie count and mean rating by genre, UTC year and month.

    Nulls mark subtotals. Calendar subtotals are computed per movie first to avoid a distinct count.
    A null genre is appended to every movie, so the all-genres subtotal counts each rating once.
    """
    rating_date = utc_date()
    monthly_totals = finite_rating_totals(
        ratings.filter(is_valid_timestamp()),
        year(rating_date).alias("year"),
        month(rating_date).alias("month"),
    )
    grouping_sets = [
        ["movie_id", *period_cols]
        for period_cols in (["year", "month"], ["year"], ["month"], [])
    ]
    period_totals = monthly_totals.groupingSets(
        grouping_sets, "movie_id", "year", "month"
    ).agg(*sum_columns("num_ratings", "rating_sum"))
    genres_with_subtotal = expr(
        "array_append(coalesce(genre_set, array()), CAST(NULL AS STRING))"
    )
    exploded = period_totals.join(genre_sets(movies), "movie_id", "left").withColumn(
        "genre", explode(genres_with_subtotal)
    )
    return _sum_movie_totals(exploded, "genre", "year", "month")


def genre_pair_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, finite rating count and mean rating for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so pairs are generated once per set rather than per movie.
    """
    genre_set_totals = (
        genre_sets(movies)
        .filter("size(genre_set) > 1")
        .join(finite_rating_totals(ratings), "movie_id", "left")
        .fillna({"num_ratings": 0})
        .groupBy("genre_set")
        .agg(count("*").alias("num_movies"), *sum_columns("num_ratings", "rating_sum"))
    )
    pairs = genre_set_totals.selectExpr(
        "*", "posexplode(genre_set) AS (index, genre_b)"
    ).selectExpr("*", "explode(slice(genre_set, 1, index)) AS genre_a")
    totals = pairs.groupBy("genre_a", "genre_b").agg(
        *sum_columns("num_movies", "num_ratings", "rating_sum")
    )
    return totals.select(
        "genre_a", "genre_b", "num_movies", "num_ratings", avg_rating_from_totals()
    )


def ratings_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating by release decade and movie age when rated.

    The release year is parsed from the end of the title. If a movie has several, the earliest is used.
    """
    release_years = (
        movies.groupBy("movie_id")
        .agg(F.min(release_year()).alias("released"))
        .filter("released IS NOT NULL")
    )
    yearly_totals = finite_rating_totals(
        ratings.filter(is_valid_timestamp()), year(utc_date()).alias("year")
    )
    with_age = yearly_totals.join(release_years, "movie_id").selectExpr(
        "*",
        "released - released % 10 AS release_decade",
        "year - released AS age_years",
    )
    return _sum_movie_totals(with_age, "release_decade", "age_years")
