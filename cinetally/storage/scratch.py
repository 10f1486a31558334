"""Intermediate tables materialized in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of a long job, and gives the
optimiser accurate size statistics, so Spark broadcasts it only when it is small.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cinetally.storage.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinetally-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty shared directory that is deleted when the application ends."""
    return ManagedFolder(spark, shared_root(spark), f"cinetally-{label}")


class ScratchSpace:
    """A group of intermediate tables that are deleted together, at the latest when the application ends.

    As a context manager, it deletes them on exit; data needed afterwards must be stored elsewhere.
    """

    def __init__(self, label: str = "table"):
        self._label = label
        self._folders: list[ManagedFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame to shared storage and return a DataFrame that reads it back."""
        folder = new_folder(df.sparkSession, self._label)
        self._folders.append(folder)
        df.write.mode("append").parquet(folder.path)
        return df.sparkSession.read.schema(df.schema).parquet(folder.path)

    def store_measured(self, df: DataFrame, *metrics: str) -> tuple[DataFrame, list]:
        """Like ``store``, but also return SQL aggregate metrics observed over all rows during the write."""
        observation = Observation()
        metric_columns = (
            expr(metric).alias(f"measure_{index}")
            for index, metric in enumerate(metrics)
        )
        stored = self.store(df.observe(observation, *metric_columns))
        return stored, list(observation.get.values())

    def release(self) -> None:
        while self._folders:
            self._folders.pop().remove()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a shared table that is deleted when the application ends."""
    return ScratchSpace().store(df)


def materialize_with_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return SQL aggregate metrics over all rows without an extra Spark job."""
    return ScratchSpace().store_measured(df, *metrics)


class IterationCheckpoint:
    """Checkpoint for the state of an iterative algorithm. Only the latest state is retained."""

    def __init__(self):
        self._current = ScratchSpace()

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may derive from the previous one, then delete the previous one."""
        with self._replace():
            return self._current.store(df)

    def advance_measured(self, df: DataFrame, *metrics: str) -> tuple[DataFrame, list]:
        """Like ``advance``, but also return SQL aggregate metrics over the new state without an extra Spark job."""
        with self._replace():
            return self._current.store_measured(df, *metrics)

    def release(self) -> None:
        """Delete the latest checkpoint."""
        self._current.release()

    def _replace(self) -> ScratchSpace:
        previous, self._current = self._current, ScratchSpace("state")
        return previous
