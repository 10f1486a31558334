"""Shared streaming infrastructure: job directory, checkpointing and exactly-once writes.

Spark reprocesses the last micro-batch after a restart. To keep writes idempotent, each job versions
its output by batch ID and computes it from the table versions preceding that ID.

No job uses a watermark. Records can arrive years late and must still count, so state is never evicted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from cinetally.operators.sizes import task_count
from cinetally.session import temporary_settings
from cinetally.sources.deliveries import replay_deliveries, stream_deliveries
from cinetally.storage import scratch
from cinetally.storage.versioned import VersionedTable

# Unbounded state outgrows executor memory, so default to the RocksDB state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that keep their checkpoint and tables in one directory and resume from it on restart."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the raw input lines."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data ``store`` needs before it is cached."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored micro-batch."""

    def start(
        self,
        lines: DataFrame,
        *,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at trigger interval ``every`` (e.g. ``"5 minutes"``).

        The number of state ``partitions`` defaults to the session setting and cannot change after the first run.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(lines)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with temporary_settings(self.spark, settings):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def replay(self, archived_lines: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay an archived log through a new job in delivery order and return the result.

        To simulate scheduled runs, the job stops after each delivery and resumes from its checkpoint for the next.
        """
        partitions = task_count(archived_lines)
        with scratch.new_folder(self.spark, "inbox") as landing_dir:
            lines = stream_deliveries(self.spark, landing_dir)
            for _ in replay_deliveries(archived_lines, landing_dir, num_batches):
                self.start(lines, partitions=partitions).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str] = (),
        looked_up_by: Sequence[str] = (),
    ) -> VersionedTable:
        """A table in the job's folder."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key_columns,
            looked_up_by=looked_up_by,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a micro-batch's state as its rows are consumed. Materializing the cache reads each
        # partition once, whether ``store`` then reads the data several times or, on a retry, not at all.
        batch_df = self.condense(batch_df).persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas partial aggregation combines
    them before the shuffle. The timestamp is the micro-batch's own, which Spark logs and reuses on a retry.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(expr("min(_batch) = max(_batch)").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
