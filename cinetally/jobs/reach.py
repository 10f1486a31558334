"""Persisted sketches that estimate distinct liked movies and fans per genre and year without rescanning ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans.estimates import (
    approx_genre_reach,
    genre_reach_sketches,
    merge_reach_sketches,
)
from cinetally.storage.versioned import VersionedTable


class GenreReachSketches:
    """A sketch table with one bounded-size row per genre and year. Adding ratings is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = VersionedTable(
            spark, path, "genre STRING, year INT, movies BINARY, fans BINARY"
        )

    def add(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Merge ratings into the stored sketches."""
        self.sketches.replace(
            merge_reach_sketches(
                genre_reach_sketches(ratings, movies).union(self.sketches.read())
            )
        )

    def estimates(self) -> DataFrame:
        """Return per-year and all-time estimates using only the stored sketches."""
        return approx_genre_reach(self.sketches.read())
