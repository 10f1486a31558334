"""Queries that replay a data directory's full rating log through each streaming job.

Each replay runs in a new scratch directory and returns the stored result after the last micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.tables import read_movies, read_rating_lines
from cinetally.storage import scratch
from cinetally.streaming import charts, genres, intake, raters
from cinetally.streaming.job import StreamJob


def _replay(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob], *tables: DataFrame
) -> DataFrame:
    return job_cls(spark, scratch.new_folder(spark, "stream").path, *tables).replay(
        read_rating_lines(spark, data_dir)
    )


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store each input line exactly once, quarantining malformed lines."""
    return _replay(spark, data_dir, intake.IngestRatings)


def stream_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the first occurrence of each."""
    return _replay(spark, data_dir, intake.DedupRatings)


def stream_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 25 movies by rating count."""
    return _replay(
        spark, data_dir, charts.MostRatedMovies, read_movies(spark, data_dir)
    )


def stream_top_rated_in_genre_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 romance movies by mean December rating."""
    return _replay(
        spark, data_dir, charts.TopRatedInGenreMonth, read_movies(spark, data_dir)
    )


def stream_sliding_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 movies in four-week sliding windows starting each Monday."""
    return _replay(spark, data_dir, charts.SlidingMovieChart)


def stream_genre_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per comedy, for its first rating of 3 or higher."""
    return _replay(spark, data_dir, genres.GenreThreshold, read_movies(spark, data_dir))


def stream_daily_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily metrics per genre, counting records over a week late separately."""
    return _replay(
        spark, data_dir, genres.DailyGenreActivity, read_movies(spark, data_dir)
    )


def stream_current_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's mean rating using only the latest rating per user."""
    return _replay(spark, data_dir, raters.CurrentMovieMeans)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain user sessions, which late records can extend or merge."""
    return _replay(spark, data_dir, raters.RatingSessions)
