"""Per-movie statistics over the full rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, month, when

from cinetally.functions.dates import DECEMBER, is_valid_timestamp, utc_date
from cinetally.functions.ratings import HALF_STARS, has_movie, is_finite
from cinetally.operators.aggregates import (
    finite_rating_totals,
    avg_rating_from_totals,
    stats_by_movie,
)
from cinetally.operators.joins import join_movie_stats
from cinetally.operators.ranking import rank_order, with_running_totals
from cinetally.storage.scratch import materialize


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated catalogue entry with its movie's rating count, maximum and mean."""
    return join_movie_stats(stats_by_movie(ratings), movies)


def rank_all_movies(ratings: DataFrame) -> DataFrame:
    """Rank all movies by the count and by the mean of their finite ratings.

    ``cumulative_share`` is the running fraction of all finite ratings, in ``count_place`` order.
    """
    stats = materialize(
        finite_rating_totals(ratings).select(
            "movie_id", "num_ratings", avg_rating_from_totals()
        )
    )
    with_count_rank = with_running_totals(
        stats,
        rank_order(stats, "num_ratings"),
        {"count_place": lit(1), "held": col("num_ratings")},
    )
    with_both_ranks = with_running_totals(
        with_count_rank, rank_order(stats, "avg_rating"), {"mean_place": lit(1)}
    )
    share = col("held") / stats.agg(F.sum("num_ratings")).scalar()
    return with_both_ranks.withColumn("cumulative_share", share).drop("held")


def december_lift(ratings: DataFrame) -> DataFrame:
    """Compare each movie's December rating count and mean with the rest of the year.

    ``lift`` is December's share of the movie's ratings divided by December's share of all ratings.
    A value well above 1 indicates a seasonal movie.
    """
    in_december = month(utc_date()) == DECEMBER
    seasonal_ratings = ratings.filter(
        has_movie() & is_finite() & is_valid_timestamp()
    ).select(
        "movie_id",
        when(in_december, col("rating")).alias("december"),
        when(~in_december, col("rating")).alias("other"),
    )
    stats = materialize(
        seasonal_ratings.groupBy("movie_id").agg(
            count("december").alias("december_ratings"),
            avg("december").alias("december_mean"),
            count("other").alias("other_ratings"),
            avg("other").alias("other_mean"),
        )
    )
    global_share = stats.selectExpr(
        "sum(december_ratings) / sum(december_ratings + other_ratings)"
    ).scalar()
    movie_share = expr("december_ratings / (december_ratings + other_ratings)")
    return stats.filter("december_ratings > 0").withColumn(
        "lift", movie_share / global_share
    )


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the half-star histogram, exact quartiles and population standard deviation of finite ratings per movie.

    All statistics are derived from counts per rating value, which take only a few rows per movie.
    """
    value_counts = (
        ratings.filter(has_movie() & is_finite())
        .groupBy("movie_id", "rating")
        .agg(count("*").alias("votes"))
    )
    movie_window = Window.partitionBy("movie_id")
    cumulative_counts = value_counts.withColumns(
        {
            "up_to_here": F.sum("votes").over(movie_window.orderBy("rating")),
            "total": F.sum("votes").over(movie_window),
            "rating_sum": expr("sum(votes * double(rating))").over(movie_window),
        }
    )

    def quantile(probability: float) -> Column:
        return expr(f"min(IF(up_to_here >= total * {probability}D, rating, NULL))")

    stddev_sql = "sqrt(sum(votes * pow(rating - rating_sum / total, 2)) / sum(votes))"
    return cumulative_counts.groupBy("movie_id").agg(
        F.sum("votes").alias("num_ratings"),
        array(
            *(expr(f"sum(IF(rating = {value}, votes, 0))") for value in HALF_STARS)
        ).alias("histogram"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_rating"),
        quantile(0.75).alias("q3"),
        expr(f"IF(count(*) = 1, 0D, {stddev_sql})").alias("spread"),
    )
