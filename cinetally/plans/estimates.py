"""Approximate aggregations using Spark's mergeable sketches, in one pass with bounded memory per group.

Distinct counts use Theta sketches. They are exact up to ``2 ** PRECISION`` values, have a relative
error of about 1.1% above that, and are unaffected by row order or duplicates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from cinetally.functions.dates import is_valid_timestamp, utc_date
from cinetally.functions.ratings import has_ids, has_movie, is_liked
from cinetally.operators.aggregates import sum_columns
from cinetally.operators.genres import genre_sets
from cinetally.operators.pairs import tiled_pairs
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import materialize

PRECISION = 13
ALL_YEARS = 0

_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt for the first merge stage, so no single task merges all of a group's partial sketches."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def _likes_by_genre(
    ratings: DataFrame, movies: DataFrame, *extra_cols: str
) -> DataFrame:
    likes = ratings.filter(has_ids() & is_liked()).select(
        "user_id", "movie_id", *extra_cols
    )
    return balanced_join(likes, genre_sets(movies), "movie_id").withColumn(
        "genre", explode("genre_set")
    )


def approx_movie_audience(ratings: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct user count for each movie."""
    approx_raters = theta_sketch_estimate(theta_union_agg("raters", PRECISION))
    return (
        ratings.filter(has_ids())
        .select("movie_id", "user_id", _merge_salt())
        .groupBy("movie_id", "lane")
        .agg(
            count("*").alias("num_ratings"),
            theta_sketch_agg("user_id", PRECISION).alias("raters"),
        )
        .groupBy("movie_id")
        .agg(*sum_columns("num_ratings"), approx_raters.alias("approx_raters"))
    )


def genre_reach_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build partial sketches of liked ``movies`` and their ``fans``, to be merged per genre and UTC year."""
    return (
        _likes_by_genre(ratings.filter(is_valid_timestamp()), movies, "ts")
        .select("*", _merge_salt())
        .groupBy("genre", year(utc_date()).alias("year"), "lane")
        .agg(
            theta_sketch_agg("movie_id", PRECISION).alias("movies"),
            theta_sketch_agg("user_id", PRECISION).alias("fans"),
        )
        .drop("lane")
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches into one row per genre and year. A movie or fan in multiple sketches is counted once."""
    return sketches.groupBy("genre", "year").agg(
        theta_union_agg("movies", PRECISION).alias("movies"),
        theta_union_agg("fans", PRECISION).alias("fans"),
    )


def approx_genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct liked movies and fans per genre and year from sketches. Year 0 covers all years."""
    with_total = sketches.withColumn("year", explode(array("year", lit(ALL_YEARS))))
    return merge_reach_sketches(with_total).select(
        "genre",
        "year",
        theta_sketch_estimate("movies").alias("approx_movies"),
        theta_sketch_estimate("fans").alias("approx_fans"),
    )


def approx_genre_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the number of fans shared by each genre pair by intersecting per-genre sketches."""
    fan_sketches = (
        _likes_by_genre(ratings, movies)
        .select("*", _merge_salt())
        .groupBy("genre", "lane")
        .agg(theta_sketch_agg("user_id", PRECISION).alias("fans"))
        .groupBy("genre")
        .agg(theta_union_agg("fans", PRECISION).alias("fans"))
    )
    # The output needs every genre pair. Use a small block size because sketches are large.
    pairs = tiled_pairs(
        materialize(fan_sketches.withColumn("pool", lit(0))),
        "pool",
        ["genre", "fans"],
        block_size=8,
    )
    return pairs.select(
        col("a.genre").alias("genre_a"),
        col("b.genre").alias("genre_b"),
        theta_sketch_estimate(theta_intersection("a.fans", "b.fans")).alias(
            "approx_common_fans"
        ),
    )


def approx_most_rated_movies(
    ratings: DataFrame, min_share: float = 0.005, error_share: float = 0.0005
) -> DataFrame:
    """Find the most rated movies (heavy hitters) per UTC year using a frequent-items sketch.

    The count error is at most ``error_share`` of the year's ratings. Every movie with at least
    ``min_share`` is included, and any movie more than twice the error below it is excluded.
    """
    share_threshold = min_share - error_share
    # The sketch's error is less than 3.5 / max_items_tracked of its input row count.
    max_items_tracked = math.ceil(3.5 / error_share)
    yearly_top_k = (
        ratings.filter(has_movie() & is_valid_timestamp())
        .select("movie_id", year(utc_date()).alias("year"), _merge_salt())
        .groupBy("year", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(movie_id, {max_items_tracked}) AS sketch"),
            count("*").alias("year_ratings"),
        )
        .groupBy("year")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            *sum_columns("year_ratings"),
        )
        .withColumn(
            "leaders",
            expr(
                f"approx_top_k_estimate(sketch, {math.ceil(1 / (share_threshold - error_share))})"
            ),
        )
    )
    candidates = yearly_top_k.selectExpr(
        "year", "inline(leaders) AS (movie_id, approx_ratings)", "year_ratings"
    )
    return candidates.filter(
        col("approx_ratings") >= share_threshold * col("year_ratings")
    )


def approx_movie_life_quantiles(
    ratings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each movie's valid rating timestamps."""
    ts_percentiles = percentile_approx("ts", [0.1, 0.5, 0.9], math.ceil(1 / rank_error))
    return (
        ratings.filter(has_movie() & is_valid_timestamp())
        .groupBy("movie_id")
        .agg(count("*").alias("num_ratings"), ts_percentiles.alias("times"))
        .selectExpr(
            "movie_id",
            "num_ratings",
            "times[0] AS p10_ts",
            "times[1] AS p50_ts",
            "times[2] AS p90_ts",
        )
    )
