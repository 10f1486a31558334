"""Named queries that run graph scoring and clustering on the ratings in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.graph import communities, groups, scores
from cinetally.sources.tables import read_ratings


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores adjusted for user rating bias."""
    return scores.debiased_movie_scores(read_ratings(spark, data_dir))


def trust_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean movie ratings, giving more weight to active users who are close to the consensus."""
    return scores.trust_weighted_means(read_ratings(spark, data_dir))


def movie_walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each liked movie using a movie-user-movie random walk."""
    return scores.movie_walk_scores(read_ratings(spark, data_dir))


def movie_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies connected by high audience overlap, such as those in a series."""
    return groups.movie_families(read_ratings(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the rating graph in which every user and movie has at least 10 neighbours."""
    return groups.dense_rating_core(read_ratings(spark, data_dir))


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and liked movies, inferring the number of communities from the data."""
    return communities.taste_communities(read_ratings(spark, data_dir))
