"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and is committed once Spark writes its ``_SUCCESS`` marker. A job
that fails midway therefore leaves the table unchanged, and retrying a write with the same version
number is idempotent. Nothing is renamed or overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from cinetally.operators.sizes import task_count
from cinetally.session import temporary_settings
from cinetally.storage import files
from cinetally.storage.buckets import read_bucketed, write_bucketed

_VERSION_FOLDER_PATTERN = re.compile(
    r"v(\d+)-(full|change)-[0-9a-f]+(?:-(\d+)buckets)?"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Version(NamedTuple):
    number: int
    is_full: bool
    path: str
    buckets: int


class VersionedTable:
    """A merge-on-read table made up of the latest full snapshot and the deltas written since.

    A delta writes only the changed rows. A table with a ``key`` has one row per key, requires non-null
    keys, and is compacted into a new snapshot after ``max_changes`` deltas to keep reads cheap.
    Its snapshots are bucketed by the key, or by the subset of it given in ``looked_up_by``, so
    joins on those columns do not shuffle the snapshot. ``partition_by`` lists low-cardinality
    partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
        *,
        looked_up_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._stored = StructType.fromDDL(
            f"{schema}, _version BIGINT, _removed BOOLEAN"
        )
        self.columns = self._stored.names[:-2]
        self.key = list(key)
        self.max_changes = max_changes
        self._bucket_by = list(looked_up_by or key)
        self._partition_by = list(partition_by)

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has no commits."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to version ``before``.

        ``matching`` filters the result with a semi join on some of the key columns. If these are the
        bucket columns, the snapshot is scanned but not shuffled, regardless of the number of keys.
        """

        def scan_matching(versions: Sequence[Version]) -> DataFrame:
            df = self._scan(versions)
            return (
                df
                if matching is None
                else df.join(matching.distinct(), matching.columns, "left_semi")
            )

        snapshot, deltas = self._layers(before)
        if not (self.key and deltas):
            return scan_matching(deltas + snapshot).select(self.columns)
        delta_df = scan_matching(deltas)
        unchanged = scan_matching(snapshot).join(
            delta_df.select(self.key), self.key, "left_anti"
        )
        upserted = self._last_changes(delta_df, len(deltas)).filter("NOT _removed")
        return unchanged.select(self.columns).union(upserted.select(self.columns))

    def with_stored(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the stored row with the same key as a struct column, or null if there is none.

        ``df`` is read once and is expected to have few rows per key.
        """

        def join_as_struct(left: DataFrame, right: DataFrame, alias: str) -> DataFrame:
            return left.join(
                right.select(*self.key, struct("*").alias(alias)), self.key, "left"
            )

        snapshot, deltas = self._layers()
        with_snapshot = join_as_struct(df, self._scan(snapshot), output_col)
        if not deltas:
            return with_snapshot
        with_deltas = join_as_struct(
            with_snapshot,
            self._last_changes(self._scan(deltas), len(deltas)),
            "_change",
        )
        latest = expr(
            f"CASE WHEN _change IS NULL THEN {output_col} WHEN NOT _change._removed THEN _change END"
        )
        return with_deltas.withColumn(output_col, latest).drop("_change")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with a new snapshot."""
        if (version_number := self._pending(version)) is not None:
            self._write(self._marked(df), version_number, "full")

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to a table without a key."""
        if (version_number := self._pending(version)) is not None:
            self._write(self._marked(df), version_number, "change")

    def upsert(
        self, df: DataFrame, version: int | None = None, *, remove_if: str = "false"
    ) -> None:
        """Upsert rows by key. Rows matching ``remove_if`` delete their key instead."""
        if (version_number := self._pending(version)) is None:
            return
        delta_df = self._marked(df, remove_if)
        if 0 < len(list(self._newest_first())) <= self.max_changes:
            self._write(delta_df, version_number, "change")
        else:
            unchanged = self.read().join(
                delta_df.select(self.key), self.key, "left_anti"
            )
            self._write(
                self._marked(unchanged).union(delta_df.filter("NOT _removed")),
                version_number,
                "full",
            )

    def unused_folders(self) -> list[str]:
        """List directories not needed by readers or a retry of the last write, for a retention job to delete."""
        latest = self.next_version() - 1
        in_use = {
            version.path
            for before in (None, latest)
            for version in self._newest_first(before)
        }
        return [
            version.path
            for version in self._attempts()
            if version.number <= latest and version.path not in in_use
        ]

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        return sorted(
            Version(int(m[1]), m[2] == "full", f"{self.path}/{m[0]}", int(m[3] or 0))
            for m in matches
        )

    def _newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, one per number, from the newest back to the latest snapshot."""
        for version in reversed(self._attempts()):
            if (before is None or version.number < before) and files.exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                yield version
                if version.is_full:
                    return
                before = version.number

    def _layers(self, before: int | None = None) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the deltas written since."""
        versions = list(self._newest_first(before))
        deltas = [version for version in versions if not version.is_full]
        return versions[len(deltas) :], deltas

    def _last_changes(self, delta_df: DataFrame, num_versions: int) -> DataFrame:
        if num_versions == 1:
            return delta_df
        latest_version = F.max("_version").over(Window.partitionBy(self.key))
        return (
            delta_df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _pending(self, version: int | None) -> int | None:
        """Return the version number to write, or None if that version is already committed."""
        next_version = self.next_version()
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _marked(self, df: DataFrame, remove_if: str = "false") -> DataFrame:
        return df.selectExpr(*self.columns, f"{remove_if} AS _removed")

    def _write(self, df: DataFrame, version_number: int, kind: str) -> None:
        versioned = df.withColumn("_version", lit(version_number).cast("bigint"))
        path = f"{self.path}/v{version_number:010d}-{kind}-{uuid.uuid4().hex}"
        if kind == "full" and self._bucket_by:
            num_buckets = task_count(df)
            write_bucketed(
                versioned,
                f"{path}-{num_buckets}buckets",
                self._bucket_by,
                num_buckets,
                _SUCCESS_MARKER_OPTIONS,
            )
        elif self._partition_by:
            # Concurrent writers keep a file open per partition value, avoiding a sort before the write.
            with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                versioned.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                    path, partitionBy=self._partition_by
                )
        else:
            versioned.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if len(versions) == 1 and versions[0].buckets:
            return read_bucketed(
                self.spark,
                versions[0].path,
                self._stored,
                self._bucket_by,
                versions[0].buckets,
            )
        if versions:
            return self.spark.read.schema(self._stored).parquet(
                *(version.path for version in versions)
            )
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._stored
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
