"""Plain Parquet rating archive, partitioned by UTC month as ``ratings/period=YYYY-MM`` or ``period=undated``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring,
)

from cinetally.functions.dates import utc_date
from cinetally.sources.lines import RATING_COLUMNS, parse_valid_ratings
from cinetally.sources.tables import RATINGS_SCHEMA
from cinetally.storage import files
from cinetally.storage.scratch import ScratchSpace


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived ratings. ``from_log`` flags rows appended after the initial load."""
    return spark.read.schema(
        f"{RATINGS_SCHEMA}, from_log BOOLEAN, period STRING"
    ).parquet(_table(path))


def create_archive(ratings: DataFrame, path: str) -> None:
    """Create an archive from the ratings, including duplicates. Do nothing if it already exists.

    The table is staged and moved into place only when complete, so an interrupted run is safe to retry.
    """
    spark = ratings.sparkSession
    if files.exists(spark, _table(path)):
        return
    with files.ManagedFolder(spark, path, ".draft") as staging_dir:
        _append_to_archive(
            _with_period(ratings).withColumn("from_log", lit(False)), staging_dir
        )
        files.move(spark, _table(staging_dir), _table(path))


def append_new_ratings(rating_lines: DataFrame, path: str) -> None:
    """Deduplicate the ratings in the log and append those not already in the archive.

    Only partitions for periods in the log are read, and existing files are never modified. Rows
    written by an earlier run, even a partial one, are skipped, so the append is idempotent.
    """
    with ScratchSpace() as scratch:
        incoming = scratch.store(_with_period(parse_valid_ratings(rating_lines)))
        # Safe to collect: the number of periods is bounded by the number of calendar months.
        periods = [row.period for row in incoming.select("period").distinct().collect()]
        existing = read_archive(incoming.sparkSession, path).filter(
            col("period").isin(periods)
        )
        # Unlike a join, groupBy treats nulls as equal and combines heavily duplicated rows before the shuffle.
        combined = incoming.withColumn("from_log", lit(True)).unionByName(
            existing.withColumn("from_log", lit(False))
        )
        deduplicated = combined.groupBy("period", *RATING_COLUMNS).agg(
            bool_and("from_log").alias("from_log")
        )
        _append_to_archive(deduplicated.filter("from_log"), path)


def period_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the initial, appended and total row counts for each period."""
    return (
        read_archive(spark, path)
        .groupBy("period")
        .agg(
            count_if(~col("from_log")).alias("rows_before"),
            count_if("from_log").alias("rows_added"),
            count("*").alias("rows_after"),
        )
    )


def _table(path: str) -> str:
    return f"{path}/ratings"


def _with_period(ratings: DataFrame) -> DataFrame:
    period = coalesce(substring(utc_date().cast("string"), 1, 7), lit("undated"))
    return ratings.select(*RATING_COLUMNS, period.alias("period"))


def _append_to_archive(ratings: DataFrame, path: str) -> None:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    ratings.hint("rebalance", "period").write.mode("append").partitionBy(
        "period"
    ).parquet(_table(path))
