"""Skew-tolerant joins for when one movie, user or genre accounts for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Joining
rows to their own aggregate, the usual case here, does not qualify, so hot keys are salted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from cinetally.operators.sizes import bounded_task_count, fits_broadcast
from cinetally.storage.scratch import materialize

SALT = "_salt"
SLICES_PER_TASK = 4
_POOLS_PER_SLICE = 32


class HotKeys:
    """The keys whose rows exceed one slice (a fraction of a task's share), and the number of salts each needs.

    Detection takes one counting job. There are always fewer hot keys than slices, so the data collected
    to the driver is bounded by the task count, not by the row count.

    Counting high-cardinality keys shuffles nearly as much data as the rows themselves. With ``pooled``, keys
    are hashed into a few buckets per slice and counted by bucket; every key in a hot key's bucket is salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], *, pooled: bool = False):
        self.keys = list(keys)
        dtypes = dict(rows.dtypes)
        hash_sql = "xxhash64({})".format(
            ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys)
        )
        self._tasks = bounded_task_count(rows)
        num_slices = SLICES_PER_TASK * self._tasks
        if pooled:
            hash_sql = f"pmod({hash_sql}, {_POOLS_PER_SLICE * num_slices})"
        counts = rows.groupBy(expr(hash_sql).alias("digest")).count()
        slices_per_key = ceil(
            col("count") / counts.agg(F.sum("count")).scalar() * num_slices
        ).alias("slices")
        hashes_by_num_salts = defaultdict(list)
        for key_hash, key_slices in (
            counts.select("digest", slices_per_key).filter("slices > 1").collect()
        ):
            # Round up to a power of two so the CASE below needs only a few IN checks per row.
            hashes_by_num_salts[1 << (key_slices - 1).bit_length()].append(
                f"{key_hash}L"
            )
        cases = [
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_salts}"
            for num_salts, hashes in hashes_by_num_salts.items()
        ]
        self._ways: Column | None = (
            expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return self.keys if self._ways is None else [*self.keys, SALT]

    def set_apart(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the regular-key rows and the hot-key rows; the latter is ``None`` if there are no hot keys."""
        if self._ways is None:
            return rows, None
        return rows.filter(self._ways == 1), rows.filter(self._ways > 1)

    def gather(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Apply ``set_apart`` and repartition the regular rows by key into partitions that Spark does not coalesce."""
        regular_df, hot_df = self.set_apart(rows)
        return regular_df.repartition(self._tasks, *self.keys), hot_df

    def split(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its salts.

        The salt is derived from a row's ids and its partition id, which spreads even exact duplicates. Both
        are stable when a lost partition is recomputed, unlike random numbers or sums.
        """
        if self._ways is None:
            return rows
        id_hash = F.hash(
            *self.keys, *(name for name, dtype in rows.dtypes if dtype == "bigint")
        )
        return rows.withColumn(
            SALT, pmod(id_hash.bitwiseXOR(spark_partition_id()), self._ways)
        )

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by key, salting hot keys.

        Without hot keys, later aggregations and windows on the key need no further shuffle. With them,
        Spark adds the shuffles that merge the partial results.
        """
        return self.split(rows).repartition(self._tasks, *self.join_keys)

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt."""
        if self._ways is None:
            return lookup
        return lookup.withColumn(SALT, explode(sequence(lit(0), self._ways - 1)))

    def join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join to a ``lookup`` with few rows per key, using a partition count that scales with the input."""
        return self.partition(rows).join(self.repeat(lookup), self.join_keys).drop(SALT)


class SkewProfile:
    """The hot keys of one table, computed lazily and cached per set of key columns."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._counted: dict[tuple[str, ...], HotKeys] = {}

    def of(self, *keys: str) -> HotKeys:
        if keys not in self._counted:
            self._counted[keys] = HotKeys(self._rows, keys)
        return self._counted[keys]


def distinct_by(rows: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """Deduplicate the rows and cluster them by a non-null ``key``, adding the per-key count as ``count_col`` if given.

    Regular keys need only one shuffle. Clustered rows compress well when stored, and a later
    aggregation by the key shuffles about one row per key instead of one per key and file.
    """
    hot_keys = HotKeys(rows, [key], pooled=True)
    regular_df, hot_df = hot_keys.gather(rows)
    regular_df = regular_df.distinct().sortWithinPartitions(
        key, *rows.drop(key).columns
    )
    if count_col:
        regular_df = regular_df.withColumn(
            count_col, count("*").over(Window.partitionBy(key))
        )
    if hot_df is None:
        return regular_df
    hot_df = hot_df.distinct()
    if count_col:
        hot_df = hot_keys.join(
            hot_df, hot_df.groupBy(key).agg(count("*").alias(count_col))
        )
    return regular_df.unionByName(hot_df)


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    A side within the broadcast threshold is left for Spark to broadcast, which makes skew harmless.
    Otherwise the hot keys are salted. They come from ``skew``, the profile of the rows' source table,
    or else are counted eagerly. Counting scans the rows a second time, so they are materialized first
    if they are ``costly`` to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} asks"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup) or (how == "inner" and fits_broadcast(rows)):
        return rows.join(lookup, keys, how)
    rows = materialize(rows) if costly and not skew else rows
    hot_keys = (skew or SkewProfile(rows)).of(*keys)
    return (
        hot_keys.split(rows)
        .join(hot_keys.repeat(lookup), hot_keys.join_keys, how)
        .drop(SALT)
    )
