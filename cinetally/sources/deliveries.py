"""Streaming file source for rating line deliveries."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cinetally.sources.tables import RATING_LINES_SCHEMA
from cinetally.storage import files


def stream_deliveries(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream rating lines from Parquet files arriving in a directory or its subdirectories.

    Files and subdirectories must appear atomically, so write them elsewhere and move them in.

    With ``max_batch_bytes``, a backlog is split into micro-batches of whole files, oldest first.
    If a job depends on line order, the files must then be written in that order.
    """
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(RATING_LINES_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(landing_dir)


def delivery_cutoffs(rating_lines: DataFrame, num_periods: int) -> list[date]:
    """Split the ``file_date`` range into up to ``num_periods`` equal periods and return their end dates."""
    start, end = rating_lines.agg(F.min("file_date"), F.max("file_date")).first()
    if start is None:
        return []
    return sorted(
        {
            start + timedelta((end - start).days * i // num_periods)
            for i in range(1, num_periods + 1)
        }
    )


def replay_deliveries(
    rating_lines: DataFrame, landing_dir: str, num_periods: int
) -> Iterator[str]:
    """Replay archived lines, unchanged, into a landing directory, one ``file_date`` period per iteration.

    This backfills a new streaming job in the original arrival order.
    """
    spark = rating_lines.sparkSession
    period_end = lit(date.max)
    for cutoff in reversed(delivery_cutoffs(rating_lines, num_periods)):
        period_end = when(col("file_date") <= cutoff, cutoff).otherwise(period_end)
    with files.ManagedFolder(
        spark, files.parent(spark, landing_dir), "outbox"
    ) as staging_dir:
        rating_lines.withColumn("through", period_end).write.mode("append").partitionBy(
            "through"
        ).parquet(staging_dir)
        for name in files.list_names(spark, staging_dir):
            if name.startswith("through="):
                files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
                yield name
