"""Time-ordered window operations and sessionization per user or movie.

A window over all rows of a key takes one shuffle, but would put a hot key in a single task. Hot keys
are therefore split into time buckets, which bounds each window by time range instead of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, lag, lead, lit, struct

from cinetally.functions.dates import time_bucket
from cinetally.operators.aggregates import sum_columns
from cinetally.operators.skew import HotKeys, balanced_join
from cinetally.storage.scratch import materialize

SESSION_GAP_SECONDS = 1800
# About six days (half a million seconds), or 60 buckets a year.
TIME_BUCKET_SECONDS = 1 << 19


def with_preceding_totals(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value column with its sum over the key's rows with an earlier ``ts``, or 0 if there are none."""

    def sum_preceding(
        input_df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: coalesce(F.sum(name).over(window), lit(0)) for name in value_cols}
        )

    regular_df, hot_df = HotKeys(df, [key]).set_apart(df)
    result = sum_preceding(regular_df, [key], "ts")
    if hot_df is None:
        return result
    per_second = (
        hot_df.groupBy(key, "ts")
        .agg(*sum_columns(*value_cols))
        .withColumn("slot", time_bucket(TIME_BUCKET_SECONDS))
    )
    bucket_offsets = sum_preceding(
        per_second.groupBy(key, "slot").agg(*sum_columns(*value_cols)), [key], "slot"
    )
    preceding_totals = (
        sum_preceding(per_second, [key, "slot"], "ts")
        .join(
            bucket_offsets.select(key, "slot", struct(*value_cols).alias("carried")),
            [key, "slot"],
        )
        .selectExpr(
            key, "ts", *(f"carried.{name} + {name} AS {name}" for name in value_cols)
        )
    )
    return result.unionByName(
        balanced_join(hot_df.drop(*value_cols), preceding_totals, [key, "ts"])
    )


def neighbours(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's consecutive pairs of distinct ``(ts, value_col)``, as the structs ``earlier`` and ``later``.

    Keys with a single row are filtered out before sorting. Events are first paired within each time
    bucket. Only the first and last event of each bucket are then used to pair events across buckets.
    """
    repeated_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    events = balanced_join(
        df.select(*keys, "ts", value_col), repeated_keys, keys, "left_semi"
    ).distinct()
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("ts", value_col)
    event = struct("ts", value_col)
    within_buckets = events.withColumn(
        "_slot", time_bucket(TIME_BUCKET_SECONDS)
    ).select(
        *keys,
        lag(event).over(bucket_window).alias("earlier"),
        event.alias("later"),
        isnull(lead("ts").over(bucket_window)).alias("closes_slot"),
    )
    across_buckets = (
        within_buckets.filter("earlier IS NULL OR closes_slot")
        .withColumn(
            "last_end", lag("later").over(Window.partitionBy(*keys).orderBy("later"))
        )
        .filter("earlier IS NULL")
        .selectExpr(*keys, "last_end AS earlier", "later")
    )
    return (
        within_buckets.drop("closes_slot")
        .union(across_buckets)
        .filter("earlier IS NOT NULL")
    )


def activity_spans(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``start_ts``, ``end_ts`` and ``num_ratings`` per user and time bucket (``slot``) of ``gap_seconds``.

    No gap within such a bucket is long enough to end a session, so its ratings can be treated as one span.
    """
    return ratings.groupBy("user_id", time_bucket(gap_seconds).alias("slot")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("num_ratings"),
    )


def sessions(
    ratings: DataFrame, *agg_exprs: Column, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate the ratings of each session, keyed by ``user_id`` and ``session_start``."""
    regular_df, hot_df = HotKeys(ratings, ["user_id"]).gather(ratings)
    point_spans = regular_df.selectExpr("*", "ts AS start_ts", "ts AS end_ts")
    result = (
        with_session_start(point_spans, gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(*agg_exprs)
    )
    if hot_df is None:
        return result
    bucket_sessions = with_session_start(
        activity_spans(hot_df, gap_seconds), gap_seconds
    ).select("user_id", "slot", "session_start")
    sessionized = balanced_join(
        hot_df.withColumn("slot", time_bucket(gap_seconds)),
        bucket_sessions,
        ["user_id", "slot"],
    )
    return result.union(sessionized.groupBy("user_id", "session_start").agg(*agg_exprs))


def with_session_start(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_start`` to each user's spans. Spans that overlap or lie within the gap share a session."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    max_prior_end = F.max("end_ts").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_session_ts = expr(
        f"CASE WHEN _reached IS NULL OR start_ts - _reached > {gap_seconds} THEN start_ts END"
    )
    with_prior_end = spans.withColumn("_reached", max_prior_end)
    return with_prior_end.withColumn(
        "session_start", F.max(new_session_ts).over(user_window)
    ).drop("_reached")
