"""Segment users by genre profile using k-means clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from cinetally.operators.aggregates import rated_pairs
from cinetally.operators.genres import movie_genres
from cinetally.operators.ranking import with_running_totals
from cinetally.operators.skew import HotKeys, balanced_join
from cinetally.storage.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)


def build_genre_profiles(
    ratings: DataFrame, movies: DataFrame, min_movies: int = 10
) -> DataFrame:
    """Build a ``profile`` of genre shares for each user who rated at least ``min_movies`` movies with a genre.

    A profile is a sparse vector with one dimension per genre of any rated movie, with no cap on dimensionality.
    """
    with ScratchSpace() as scratch:
        pairs = scratch.store(rated_pairs(ratings))
        genres = scratch.store(
            movie_genres(movies).join(pairs.select("movie_id").distinct(), "movie_id")
        )
        genre_index = with_running_totals(
            genres.select("genre").distinct(), ["genre"], {"axis": lit(1)}
        )
        genre_index, (num_genres,) = scratch.store_measured(genre_index, "count(*)")
        # Every movie gets the sentinel axis 0, so its count is the user's movie count.
        axes = balanced_join(genres, genre_index, "genre").groupBy("movie_id")
        axes = scratch.store(
            axes.agg(expr("array_append(collect_list(int(axis)), 0) AS axes"))
        )
        # Partition by user before exploding genres, so each task aggregates a bounded number of users.
        by_user = HotKeys(pairs, ["user_id"]).partition(
            balanced_join(pairs, axes, "movie_id")
        )
        counts = (
            by_user.select("user_id", explode("axes").alias("axis"))
            .groupBy("user_id", "axis")
            .count()
            .groupBy("user_id")
            .agg(
                F.max("count").alias("num_movies"),
                expr(
                    "sort_array(collect_list((axis, count)) FILTER (WHERE axis > 0)) AS counts"
                ),
            )
        )
        profile = _sparse_vector(
            num_genres,
            "transform(counts.axis, axis -> axis - 1)",
            "transform(counts.count, n -> n / num_movies)",
        )
        active_users = counts.filter(col("num_movies") >= min_movies)
        profiles = active_users.select(
            "user_id", "num_movies", profile.alias("profile")
        )
        return materialize(
            profiles.hint("rebalance", "user_id").sortWithinPartitions("user_id")
        )


def cluster_raters_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    num_segments: int = 8,
    min_movies: int = 10,
    seed: int = 1,
    max_iter: int = 100,
) -> DataFrame:
    """Assign a ``segment`` to each user with a genre profile. Too few distinct profiles yield fewer segments.

    K-means stops once no centroid moves by more than 1e-3, or logs a warning after ``max_iter`` iterations.
    """
    profiles = build_genre_profiles(ratings, movies, min_movies)
    if profiles.isEmpty():
        return profiles.selectExpr("user_id", "num_movies", "0 AS segment")
    # The block solver fails when it finds fewer than k centroids.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=max_iter, tol=1e-3, solver="row")
    model = kmeans.setFeaturesCol("profile").setPredictionCol("segment").fit(profiles)
    if model.summary.numIter >= max_iter:
        log.warning("The segments had not settled after %d steps", max_iter)
    return model.transform(profiles).select("user_id", "num_movies", "segment")


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector by parsing its serialized form from JSON, as MLlib has no SQL constructor for one."""
    vector_struct = expr(
        f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values}) AS vector"
    )
    return from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]
