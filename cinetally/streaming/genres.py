"""Genre-level streaming jobs: rating threshold events and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    struct,
    try_divide,
    when,
)

from cinetally.functions.dates import is_valid_timestamp
from cinetally.functions.ratings import MIN_LIKED_RATING, is_finite
from cinetally.operators.aggregates import count_rows, sum_columns
from cinetally.operators.filters import filter_min_rating
from cinetally.operators.genres import movie_ids_in_genre, movie_genres
from cinetally.operators.times import with_rating_date
from cinetally.plans.reports import COMEDY
from cinetally.session import run_concurrently
from cinetally.sources.lines import RATING_COLUMNS, parse_valid_ratings
from cinetally.sources.tables import RATINGS_SCHEMA
from cinetally.streaming.job import StreamJob


class GenreThreshold(StreamJob):
    """Emit one event per movie in a genre, for its first rating at or above ``min_rating``.

    Each micro-batch is reduced to the first qualifying line per movie and filtered by genre before the
    anti-join against the IDs already in ``announced``. ``total`` holds the running count of events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        genre: str = COMEDY,
        min_rating: float = MIN_LIKED_RATING,
    ):
        super().__init__(spark, folder)
        self.watched = movie_ids_in_genre(movies, genre)
        self.min_rating = min_rating
        self.announcements = self.table(
            "announcements",
            "movie_id BIGINT, file_date DATE, line_id BIGINT, rating FLOAT",
        )
        self.announced = self.table("announced", "movie_id BIGINT", ["movie_id"])
        self.total = self.table("total", "num_movies BIGINT")

    def transform(self, lines: DataFrame) -> DataFrame:
        return filter_min_rating(
            parse_valid_ratings(lines, self.announcements.columns), self.min_rating
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        earliest = batch_df.groupBy("movie_id").agg(
            F.min(struct("file_date", "line_id", "rating")).alias("earliest")
        )
        return earliest.join(self.watched, "movie_id").select("movie_id", "earliest.*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.join(
            self.announced.read(before=batch_id, matching=batch_df.select("movie_id")),
            "movie_id",
            "left_anti",
        )
        total = (
            self.total.read(before=batch_id)
            .union(count_rows(new_events))
            .agg(*sum_columns("num_movies"))
        )
        run_concurrently(
            self.spark,
            lambda: self.announcements.append(new_events, batch_id),
            lambda: self.announced.upsert(new_events, batch_id),
            lambda: self.total.replace(total, batch_id),
        )

    def result(self) -> DataFrame:
        return self.announcements.read()


class DailyGenreActivity(StreamJob):
    """Aggregate ratings by genre and UTC day. Ratings delivered over ``grace_days`` after that day are late.

    Late records are counted separately, excluded from the daily mean and appended to ``late_lines``.
    Lateness is derived from each record's own dates, so it is independent of micro-batch boundaries.
    """

    _FIGURES = ("on_time_ratings", "late_ratings", "num_finite", "rating_sum")

    def __init__(
        self, spark: SparkSession, folder: str, movies: DataFrame, grace_days: int = 7
    ):
        super().__init__(spark, folder)
        self.genres = movie_genres(movies)
        self.grace_days = grace_days
        self.days = self.table(
            "days",
            "genre STRING, rating_date DATE, on_time_ratings BIGINT, late_ratings BIGINT, "
            "num_finite BIGINT, rating_sum DOUBLE",
        )
        self.late_lines = self.table(
            "late_lines",
            f"line_id BIGINT, file_date DATE, {RATINGS_SCHEMA}, rating_date DATE",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        ratings = with_rating_date(
            parse_valid_ratings(
                lines, ["line_id", "file_date", *RATING_COLUMNS]
            ).filter(is_valid_timestamp())
        )
        return ratings.withColumn(
            "is_late", datediff("file_date", "rating_date") > self.grace_days
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        eligible_rating = when(~col("is_late") & is_finite(), col("rating"))
        movie_metrics = batch_df.groupBy("movie_id", "rating_date").agg(
            count_if(~col("is_late")).alias("on_time_ratings"),
            count_if("is_late").alias("late_ratings"),
            count(eligible_rating).alias("num_finite"),
            F.sum(eligible_rating).alias("rating_sum"),
        )
        deltas = movie_metrics.join(self.genres, "movie_id").select(self.days.columns)
        daily_totals = (
            self.days.read(before=batch_id)
            .union(deltas)
            .groupBy("genre", "rating_date")
            .agg(*sum_columns(*self._FIGURES))
        )
        run_concurrently(
            self.spark,
            lambda: self.days.replace(daily_totals, batch_id),
            lambda: self.late_lines.append(batch_df.filter("is_late"), batch_id),
        )

    def result(self) -> DataFrame:
        daily_metrics = self.days.read().withColumn(
            "avg_rating", try_divide("rating_sum", "num_finite")
        )
        return daily_metrics.drop("num_finite", "rating_sum")
