"""Incrementally maintained top-k rankings.

Counts increase monotonically, so a movie can enter a count-based ranking only in a batch that rates it.
The new ranking can therefore be computed from just the previous ranking and the movies in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, explode, trunc

from cinetally.functions.dates import DECEMBER, UTC, is_valid_timestamp, utc_date
from cinetally.operators.aggregates import (
    count_by_movie,
    finite_rating_totals,
    avg_rating_from_totals,
    sum_columns,
)
from cinetally.operators.filters import filter_month
from cinetally.operators.genres import movie_ids_in_genre
from cinetally.operators.joins import join_movie_stats
from cinetally.operators.ranking import top_k_with_rank, top_movies_per_group
from cinetally.operators.times import with_month
from cinetally.plans.reports import ROMANCE
from cinetally.sources.lines import parse_valid_ratings
from cinetally.streaming.job import StreamJob


def _upsert_counts(ranked: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    return (
        ranked.select(updates.columns)
        .union(updates)
        .groupBy(*keys)
        .agg(F.max("num_ratings").alias("num_ratings"))
    )


class MostRatedMovies(StreamJob):
    """Maintain the ``k`` most rated movie IDs in ``leaders``, and their catalogue matches with titles in ``chart``."""

    def __init__(
        self, spark: SparkSession, folder: str, movies: DataFrame, k: int = 25
    ):
        super().__init__(spark, folder)
        self.movies = movies
        self.k = k
        self.leaders = self.table(
            "leaders", "place INT, movie_id BIGINT, num_ratings BIGINT"
        )
        self.chart = self.table(
            "chart", "place INT, movie_id BIGINT, title STRING, num_ratings BIGINT"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return count_by_movie(parse_valid_ratings(lines, ["movie_id"]))

    def store(self, df: DataFrame, batch_id: int) -> None:
        counts = _upsert_counts(self.leaders.read(before=batch_id), df, "movie_id")
        self.leaders.replace(top_k_with_rank(counts, "num_ratings", self.k), batch_id)
        with_titles = join_movie_stats(self.leaders.read(), self.movies)
        self.chart.replace(
            with_titles.groupBy(self.leaders.columns).agg(
                F.min("title").alias("title")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.chart.read()


class TopRatedInGenreMonth(StreamJob):
    """Maintain a genre's top ``k`` movies by average finite rating in a calendar month, across all years.

    Each batch is aggregated by movie and filtered to the genre before being merged into ``totals``. Other
    movies are not stored, so a movie added to the genre later is counted only from then on. An average can
    drop and promote a movie that is not in the batch, so every batch re-ranks all stored movies.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        genre: str = ROMANCE,
        month: int = DECEMBER,
        k: int = 10,
        time_zone: str = UTC,
    ):
        super().__init__(spark, folder)
        self.entrants = movie_ids_in_genre(movies, genre)
        self.month = month
        self.k = k
        self.time_zone = time_zone
        self.totals = self.table(
            "totals",
            "movie_id BIGINT, num_ratings BIGINT, rating_sum DOUBLE",
            ["movie_id"],
        )
        self.leaders = self.table(
            "leaders",
            "place INT, movie_id BIGINT, num_ratings BIGINT, avg_rating DOUBLE",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        ratings = with_month(
            parse_valid_ratings(lines, ["movie_id", "rating", "ts"]), self.time_zone
        )
        return filter_month(ratings, self.month).select("movie_id", "rating")

    def condense(self, df: DataFrame) -> DataFrame:
        return finite_rating_totals(df).join(self.entrants, "movie_id")

    def store(self, df: DataFrame, batch_id: int) -> None:
        previous = self.totals.read(before=batch_id, matching=df.select("movie_id"))
        self.totals.upsert(
            previous.union(df)
            .groupBy("movie_id")
            .agg(*sum_columns("num_ratings", "rating_sum")),
            batch_id,
        )
        avg_ratings = self.totals.read().select(
            "movie_id", "num_ratings", avg_rating_from_totals()
        )
        self.leaders.replace(
            top_k_with_rank(avg_ratings, "avg_rating", self.k), batch_id
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class SlidingMovieChart(StreamJob):
    """Maintain the ``k`` most rated movies per sliding window of ``weeks`` weeks, starting Mondays at 00:00 UTC."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, weeks: int = 4):
        super().__init__(spark, folder)
        self.k = k
        self.weeks = weeks
        self.charts = self.table(
            "charts",
            "window_start DATE, place INT, movie_id BIGINT, num_ratings BIGINT",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        ratings = parse_valid_ratings(lines, ["movie_id", "ts"]).filter(
            is_valid_timestamp()
        )
        starts = array(
            *(date_sub("monday", 7 * weeks_ago) for weeks_ago in range(self.weeks))
        )
        windowed = ratings.withColumn("monday", trunc(utc_date(), "week")).withColumn(
            "window_start", explode(starts)
        )
        return windowed.groupBy("window_start", "movie_id").agg(
            count("*").alias("num_ratings")
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        counts = _upsert_counts(
            self.charts.read(before=batch_id), df, "window_start", "movie_id"
        )
        self.charts.replace(
            top_movies_per_group(counts, ["window_start"], "num_ratings", self.k),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.charts.read()
