"""Schemas and readers for the five Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating FLOAT, ts BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
RATING_LINES_SCHEMA = "line_id BIGINT, file_date DATE, line STRING"
MOVIE_LINES_SCHEMA = "line_id BIGINT, line STRING"
REPORT_REQUESTS_SCHEMA = "request_id BIGINT, genre STRING, month_no INT, time_zone STRING, min_rating FLOAT, top_k INT"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed rating archive. All columns are nullable, and duplicate rows are possible."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{data_dir}/ratings.parquet")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed movie catalogue. All columns are nullable, and ``movie_id`` may not be unique."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(f"{data_dir}/movies.parquet")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``user::movie::rating::ts`` lines, which arrived by ``file_date``, then ``line_id``."""
    return spark.read.schema(RATING_LINES_SCHEMA).parquet(
        f"{data_dir}/rating_lines.parquet"
    )


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``movie::title::genres`` lines of the latest catalogue. Line order is given by ``line_id``."""
    return spark.read.schema(MOVIE_LINES_SCHEMA).parquet(
        f"{data_dir}/movie_lines.parquet"
    )


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved report parameters, one row per ``request_id``."""
    return spark.read.schema(REPORT_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/report_requests.parquet"
    )
