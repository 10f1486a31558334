"""Local date and time columns for ratings. They are null for ratings without a valid timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import month

from cinetally.functions.dates import UTC, local_date, local_time


def with_rated_at(ratings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add ``rated_at``, the wall-clock time in ``time_zone``."""
    return ratings.withColumn("rated_at", local_time(time_zone))


def with_rating_date(ratings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add ``rating_date``, the date in ``time_zone``."""
    return ratings.withColumn("rating_date", local_date(time_zone))


def with_month(ratings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add ``month``, the month of the year (1 to 12) in ``time_zone``."""
    return ratings.withColumn("month", month(local_date(time_zone)))


def with_local_times(ratings: DataFrame, time_zone: str) -> DataFrame:
    """Add ``rated_at``, ``rating_date`` and ``month``."""
    return with_month(
        with_rating_date(with_rated_at(ratings, time_zone), time_zone), time_zone
    )
