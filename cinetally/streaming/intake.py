"""Streaming jobs for rating ingestion and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cinetally.operators.times import with_month
from cinetally.session import run_concurrently
from cinetally.sources.lines import (
    RATING_COLUMNS,
    parse_valid_ratings,
    parse_rating_lines,
)
from cinetally.sources.tables import RATING_LINES_SCHEMA, RATINGS_SCHEMA
from cinetally.streaming.job import StreamJob, deduplicate_stream


class IngestRatings(StreamJob):
    """Append parsed records to ``ratings`` with their UTC month, and route malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table(
            "ratings", f"line_id BIGINT, file_date DATE, {RATINGS_SCHEMA}, month INT"
        )
        self.quarantine = self.table(
            "quarantine", f"{RATING_LINES_SCHEMA}, reason STRING"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return with_month(parse_rating_lines(lines)).withColumn(
            "line", expr("IF(reason IS NULL, NULL, line)")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.ratings.append(batch_df.filter("reason IS NULL"), batch_id),
            lambda: self.quarantine.append(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


class DedupRatings(StreamJob):
    """Append the first occurrence of each rating to ``ratings``. Parsed values are compared, so 4 equals 4.0."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table("ratings", RATINGS_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_valid_ratings(lines), RATING_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()
