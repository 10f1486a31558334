"""Join large or wide DataFrames to materialized lookup tables, choosing the strategy by measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cinetally.operators.sizes import broadcast_threshold
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import ScratchSpace

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 40


def measured_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str,
    count: int,
    extra_bytes: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup table of known size that has few rows per join key.

    ``count`` is the lookup's row count and ``extra_bytes`` is the total size of its strings and arrays.
    The lookup is broadcast if its estimated in-memory size is within ``MAX_BROADCAST_BYTES`` and the
    session has broadcasting enabled. Otherwise this falls back to a salted shuffle join.
    """
    if _should_broadcast(lookup, count, extra_bytes):
        return rows.join(
            broadcast(lookup), keys if isinstance(keys, str) else list(keys), how
        )
    return balanced_join(rows, lookup, keys, how)


def _should_broadcast(lookup: DataFrame, count: int, extra_bytes: int) -> bool:
    estimated_bytes = (
        count * (_HASH_ENTRY_BYTES + _FIELD_BYTES * len(lookup.columns)) + extra_bytes
    )
    return (
        estimated_bytes <= MAX_BROADCAST_BYTES
        and broadcast_threshold(lookup.sparkSession) >= 0
    )


class LookupTable:
    """An eagerly materialized lookup table whose size is measured on write for use in ``measured_join``.

    ``extra_bytes`` is a SQL expression for the size of a row's strings and arrays. ``metric_exprs`` are
    additional SQL aggregates whose results are stored in ``measured``.
    """

    def __init__(
        self,
        rows: DataFrame,
        *metric_exprs: str,
        scratch: ScratchSpace | None = None,
        extra_bytes: str = "0",
    ):
        self.rows, (self.count, self._extra_bytes, *self.measured) = (
            scratch or ScratchSpace()
        ).store_measured(
            rows, "count(*)", f"coalesce(sum({extra_bytes}), 0)", *metric_exprs
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether ``join_to`` broadcasts this table, avoiding a shuffle of the other side."""
        return _should_broadcast(self.rows, self.count, self._extra_bytes)

    def join_to(
        self, rows: DataFrame, keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return the equivalent of ``rows.join(lookup, keys, how)``, handling skewed join keys in ``rows``."""
        return measured_join(rows, self.rows, keys, how, self.count, self._extra_bytes)
