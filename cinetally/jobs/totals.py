"""Totals per movie and month of year, updated incrementally per delivery without rescanning old ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, month, when

from cinetally.functions.dates import utc_date
from cinetally.functions.ratings import has_movie, is_finite
from cinetally.operators.aggregates import sum_columns
from cinetally.operators.skew import balanced_join
from cinetally.sources.lines import parse_valid_ratings
from cinetally.storage.scratch import materialize_with_metrics
from cinetally.storage.versioned import VersionedTable

UNDATED_MONTH = 0

_TOTALS_SCHEMA = "movie_id BIGINT, month INT, num_ratings BIGINT, num_finite BIGINT, rating_sum DOUBLE, max_rating FLOAT"


class MovieTotals:
    """Persisted totals and the file dates already processed. Each file date must be delivered once, in full.

    Both are stored in one table and committed atomically, so a failure cannot leave a delivery
    counted but not marked as processed, or vice versa.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, f"{_TOTALS_SCHEMA}, file_date DATE")

    def totals(self) -> DataFrame:
        """Return the total rating count and the count, sum and max of finite ratings per movie and UTC month."""
        return self._table.read().filter("file_date IS NULL").drop("file_date")

    def covered_dates(self) -> DataFrame:
        """Return each ``file_date`` already included in the totals."""
        return self._table.read().filter("file_date IS NOT NULL").select("file_date")

    def create(self, ratings: DataFrame) -> None:
        """Initialise the totals from archived ratings; do nothing if they already exist."""
        initial_totals = _aggregate_totals(_ratings_to_totals(ratings)).withColumn(
            "file_date", lit(None).cast("date")
        )
        self._table.replace(initial_totals, version=0)

    def refresh(self, rating_lines: DataFrame, through: date = date.max) -> None:
        """Add unprocessed deliveries dated on or before ``through``, including late-arriving ones."""
        delivered_dates = (
            rating_lines.select("file_date")
            .filter(col("file_date") <= through)
            .distinct()
        )
        pending_dates, (min_date, max_date) = materialize_with_metrics(
            delivered_dates.subtract(self.covered_dates()),
            "string(min(file_date))",
            "string(max(file_date))",
        )
        if min_date is None:
            return
        # The range predicate is pushed down to the scan, which can then skip files from old deliveries.
        lines_in_range = rating_lines.filter(
            col("file_date").between(min_date, max_date)
        )
        ratings = parse_valid_ratings(
            balanced_join(lines_in_range, pending_dates, "file_date", "left_semi"),
            ["movie_id", "rating", "ts"],
        )
        totals = _aggregate_totals(self.totals().union(_ratings_to_totals(ratings)))
        processed_dates = self.covered_dates().union(pending_dates).hint("rebalance")
        self._table.replace(
            totals.unionByName(processed_dates, allowMissingColumns=True)
        )


def _ratings_to_totals(ratings: DataFrame) -> DataFrame:
    """Map each rating to a row with the totals columns."""
    finite_rating = when(is_finite(), col("rating"))
    return ratings.filter(has_movie()).select(
        "movie_id",
        coalesce(month(utc_date()), lit(UNDATED_MONTH)).alias("month"),
        lit(1).alias("num_ratings"),
        isnotnull(finite_rating).cast("int").alias("num_finite"),
        finite_rating.cast("double").alias("rating_sum"),
        finite_rating.alias("max_rating"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id", "month").agg(
        *sum_columns("num_ratings", "num_finite", "rating_sum"),
        F.max("max_rating").alias("max_rating"),
    )
