"""Streaming jobs in which new records can retract earlier results: latest ratings and user sessions.

State is stored in keyed tables. Each micro-batch shuffles only the affected stored rows and
writes only the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from cinetally.functions.dates import is_valid_timestamp
from cinetally.functions.ratings import has_user
from cinetally.operators.aggregates import get_latest_ratings, sum_columns
from cinetally.operators.timelines import (
    SESSION_GAP_SECONDS,
    activity_spans,
    with_session_start,
)
from cinetally.session import run_concurrently
from cinetally.sources.lines import parse_valid_ratings
from cinetally.sources.tables import RATINGS_SCHEMA
from cinetally.streaming.job import StreamJob


class CurrentMovieMeans(StreamJob):
    """Maintain each movie's rating count, mean and maximum using the latest rating per user.

    ``tallies`` holds a rating histogram per movie. A superseded rating decrements its count, so
    even the maximum can be updated without rescanning the movie's other ratings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.votes = self.table(
            "votes", f"{RATINGS_SCHEMA}, replaced_rating FLOAT", ["user_id", "movie_id"]
        )
        self.tallies = self.table(
            "tallies",
            "movie_id BIGINT, rating FLOAT, votes BIGINT",
            ["movie_id", "rating"],
            looked_up_by=["movie_id"],
        )
        self.means = self.table(
            "means",
            "movie_id BIGINT, num_raters BIGINT, avg_rating DOUBLE, max_rating FLOAT",
            ["movie_id"],
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_valid_ratings(lines)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_ratings = self.votes.read(
            before=batch_id, matching=batch_df.select(self.votes.key)
        ).selectExpr(*self.votes.key, "rating AS replaced_rating", "ts AS old_ts")
        updates = (
            get_latest_ratings(batch_df)
            .join(existing_ratings, self.votes.key, "left")
            .filter(
                "old_ts IS NULL OR ts > old_ts OR (ts = old_ts AND rating > replaced_rating)"
            )
            .persist()
        )
        deltas = updates.selectExpr(
            "movie_id", "stack(2, rating, 1L, replaced_rating, -1L) AS (rating, votes)"
        )
        existing_counts = self.tallies.read(
            before=batch_id, matching=updates.select("movie_id")
        )
        counts = (
            existing_counts.union(deltas.filter("rating IS NOT NULL"))
            .groupBy("movie_id", "rating")
            .agg(*sum_columns("votes"))
        )
        movie_metrics = (
            counts.filter("votes > 0")
            .groupBy("movie_id")
            .agg(
                F.sum("votes").alias("num_raters"),
                expr("sum(votes * double(rating)) / sum(votes)").alias("avg_rating"),
                F.max("rating").alias("max_rating"),
            )
        )
        try:
            self.votes.upsert(updates, batch_id)
            run_concurrently(
                self.spark,
                lambda: self.tallies.upsert(counts, batch_id, remove_if="votes = 0"),
                lambda: self.means.upsert(movie_metrics, batch_id),
            )
        finally:
            updates.unpersist()

    def result(self) -> DataFrame:
        return self.means.read()


class RatingSessions(StreamJob):
    """Sessionize ratings by user. A late record can extend an existing session or merge two sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        schema = "user_id BIGINT, start_ts BIGINT, end_ts BIGINT, num_ratings BIGINT"
        self.sessions = self.table(
            "sessions", schema, ["user_id", "start_ts"], looked_up_by=["user_id"]
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_valid_ratings(lines, ["user_id", "ts"]).filter(
            has_user() & is_valid_timestamp()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_spans = activity_spans(batch_df, self.gap_seconds)
        stored_spans = self._within_reach(
            self.sessions.read(before=batch_id, matching=batch_df.select("user_id")),
            bucketed_spans,
        )
        new_spans = bucketed_spans.select(self.sessions.columns)
        spans = stored_spans.withColumn("is_stored", lit(True)).union(
            new_spans.withColumn("is_stored", lit(False))
        )
        # Each span contributes to its session's row. A stored span that no longer starts a session also deletes its old row.
        keys = expr(
            "array_distinct(array(session_start, IF(is_stored, start_ts, session_start)))"
        )
        keyed_spans = with_session_start(spans, self.gap_seconds).withColumn(
            "key", explode(keys)
        )
        changes = keyed_spans.groupBy("user_id", col("key").alias("start_ts")).agg(
            F.max("end_ts").alias("end_ts"),
            *sum_columns("num_ratings"),
            expr("bool_or(key > session_start)").alias("is_retired"),
            expr("bool_or(NOT is_stored)").alias("has_grown"),
        )
        self.sessions.upsert(
            changes.filter("is_retired OR has_grown"), batch_id, remove_if="is_retired"
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(
        self, sessions: DataFrame, bucketed_spans: DataFrame
    ) -> DataFrame:
        """Return sessions in or adjacent to a time bucket (``slot``) with new ratings. Only these can change."""
        first_bucket, last_bucket = (
            floor(col(ts_col) / self.gap_seconds) for ts_col in ("start_ts", "end_ts")
        )
        session_buckets = sessions.withColumn(
            "slot", explode(sequence(first_bucket - 1, last_bucket + 1))
        )
        return (
            session_buckets.join(bucketed_spans, ["user_id", "slot"], "left_semi")
            .select(sessions.columns)
            .distinct()
        )
