"""Broadcast and partition count decisions based on Spark's plan size estimates. No data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.session import shuffle_partitions

# Kept low, because callers expand compressed input to many times its size.
_BYTES_PER_TASK = 2 * 1024 * 1024
# Cap on a step's task count, exceeded only if the session is configured with more shuffle partitions.
MAX_TASKS = 4096
_UNKNOWN_BYTES = 2**63 - 1


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return _optimized_plan(df).stats().sizeInBytes() <= broadcast_threshold(
        df.sparkSession
    )


def task_count(df: DataFrame) -> int:
    """Return the partition count for a step Spark must not coalesce: the session's, or fewer for a small input."""
    max_partitions = shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    return min(max_partitions, max(cores, sum(_input_sizes(df)) // _BYTES_PER_TASK))


def bounded_task_count(df: DataFrame) -> int:
    """Return ``task_count``, scaled up to at most ``MAX_TASKS`` for large inputs to bound the bytes per task."""
    known_bytes = sum(size for size in _input_sizes(df) if size < _UNKNOWN_BYTES)
    return max(task_count(df), min(known_bytes // (2 * _BYTES_PER_TASK), MAX_TASKS))


def _input_sizes(df: DataFrame) -> list[int]:
    leaves = _optimized_plan(df).collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
