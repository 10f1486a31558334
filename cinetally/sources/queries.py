"""Queries over the raw, unparsed rating log of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources import lines, text
from cinetally.sources.tables import read_rating_lines


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the rating log as the file-based jobs read it from text."""
    input_dir = text.restore_input_folder(spark, data_dir, text.RATINGS_FILE)
    return text.scan_text_lines(spark, f"{input_dir}/{text.RATINGS_FILE}")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rating line into its four raw string fields, for debugging rejected lines."""
    names = ["user_text", "movie_text", "rating_text", "ts_text"]
    return lines.split_fields(read_rating_lines(spark, data_dir), names).select(
        "line_id", *names
    )
