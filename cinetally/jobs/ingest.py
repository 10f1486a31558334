"""Ingest raw lines into typed tables, storing malformed lines separately.

Each load scans its input once without caching. A single write puts accepted and rejected lines in
separate partitions of the ``loaded`` table, so both replace the previous load atomically.
The accepted rows are then read back from the table and returned.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit
from pyspark.sql.types import StructType

from cinetally.functions.dates import UTC
from cinetally.operators.aggregates import sum_columns
from cinetally.operators.times import with_month
from cinetally.sources.lines import (
    parse_movie_lines,
    parse_rating_lines,
    rejected,
    with_validation_columns,
)
from cinetally.sources.tables import MOVIES_SCHEMA
from cinetally.sources.text import scan_text_lines
from cinetally.storage.versioned import VersionedTable


def rejected_lines_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of lines rejected by the latest report run in ``output_dir``, with occurrence counts."""
    schema = "input_name STRING, line STRING, reason STRING, copies BIGINT"
    return VersionedTable(spark, f"{output_dir}/rejected", schema)


def quarantine_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of lines rejected by ``quarantine_bad_lines``."""
    schema = "input_name STRING, line_id BIGINT, line STRING, reason STRING"
    return VersionedTable(spark, f"{output_dir}/quarantine", schema)


def line_counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of read, accepted and rejected line counts per input, written by ``quarantine_bad_lines``."""
    schema = "input_name STRING, lines_read BIGINT, lines_accepted BIGINT, lines_rejected BIGINT"
    return VersionedTable(spark, f"{output_dir}/line_counts", schema)


def write_rejected_lines(
    spark: SparkSession, output_dir: str, rejected_by_input: Mapping[str, DataFrame]
) -> None:
    """Overwrite the rejected lines table with each input's rejected rows, which may be raw or pre-aggregated."""

    def to_rejected_schema(name: str, df: DataFrame) -> DataFrame:
        copies_expr = "copies" if "copies" in df.columns else "1L AS copies"
        return _with_input_name(
            name, df.selectExpr("bad_line AS line", "reason", copies_expr)
        )

    lines = reduce(
        lambda left, right: left.union(right),
        starmap(to_rejected_schema, rejected_by_input.items()),
    )
    rejected_lines_table(spark, output_dir).replace(
        lines.groupBy("input_name", "line", "reason").agg(*sum_columns("copies"))
    )


def _with_input_name(input_name: str, lines: DataFrame) -> DataFrame:
    return lines.select(lit(input_name).alias("input_name"), "*")


def ingest_ratings(
    spark: SparkSession, path: str, output_dir: str, time_zone: str = UTC
) -> DataFrame:
    """Load the complete lines of a rating log, adding each rating's month in ``time_zone``."""
    parsed = with_month(parse_rating_lines(scan_text_lines(spark, path)), time_zone)
    return _load_parsed_lines(
        parsed, output_dir, "movie_id BIGINT, rating FLOAT, ts BIGINT, month INT"
    )


def ingest_rating_pairs(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load movie ids and ratings from a rating log, without requiring a parseable timestamp."""
    parsed = parse_rating_lines(scan_text_lines(spark, path), complete=False)
    return _load_parsed_lines(parsed, output_dir, "movie_id BIGINT, rating FLOAT")


def ingest_movies(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load the complete lines of a catalogue, preserving text fields verbatim."""
    return _load_parsed_lines(
        parse_movie_lines(scan_text_lines(spark, path)), output_dir, MOVIES_SCHEMA
    )


def ingest_movie_titles(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load movie ids and titles from a catalogue, without requiring genres."""
    parsed = parse_movie_lines(scan_text_lines(spark, path), complete=False)
    return _load_parsed_lines(parsed, output_dir, "movie_id BIGINT, title STRING")


def _load_parsed_lines(parsed: DataFrame, output_dir: str, schema: str) -> DataFrame:
    table = _loaded_table(parsed.sparkSession, output_dir, schema)
    data_cols = StructType.fromDDL(schema).names
    table.replace(
        with_validation_columns(parsed, data_cols).withColumn(
            "is_accepted", isnull("reason")
        )
    )
    return table.read().filter("is_accepted").select(data_cols)


def _loaded_table(
    spark: SparkSession, output_dir: str, *column_defs: str
) -> VersionedTable:
    schema = ", ".join(
        (*column_defs, "bad_line STRING, reason STRING, is_accepted BOOLEAN")
    )
    return VersionedTable(
        spark, f"{output_dir}/loaded", schema, partition_by=["is_accepted"]
    )


def read_rejected_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each ``line`` rejected by the latest load into ``output_dir``, with its ``reason``."""
    return (
        _loaded_table(spark, output_dir)
        .read()
        .filter("NOT is_accepted")
        .selectExpr("bad_line AS line", "reason")
    )


def quarantine_bad_lines(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine malformed archived lines with their rejection reasons, and write line counts per input."""
    spark = rating_lines.sparkSession
    inputs = {
        "rating_lines": parse_rating_lines(rating_lines),
        "movie_lines": parse_movie_lines(movie_lines),
    }
    rejected_ratings, rejected_movies = (
        _with_input_name(name, rejected(inputs[name], ["line_id", "line"]))
        for name in inputs
    )
    table = quarantine_table(spark, output_dir)
    table.replace(rejected_ratings.union(rejected_movies))
    quarantined = table.read()

    def count_lines(name: str) -> DataFrame:
        # The count references no columns, so column pruning avoids parsing the lines again.
        rejected_count = (
            quarantined.filter(col("input_name") == name).agg(count("*")).scalar()
        )
        totals = (
            inputs[name]
            .agg(count("*").alias("lines_read"))
            .withColumn("lines_rejected", rejected_count)
        )
        return _with_input_name(
            name,
            totals.withColumn("lines_accepted", expr("lines_read - lines_rejected")),
        )

    line_counts_table(spark, output_dir).replace(
        count_lines("rating_lines").union(count_lines("movie_lines"))
    )
    return quarantined
