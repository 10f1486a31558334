"""A Bloom filter of bounded size, built by Spark and probed inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# 32 MiB. The false positive rate rises beyond about four million items; false negatives never occur.
MAX_CELLS = 2**22
_CELLS_PER_MEMBER = 4
# A hash's low bits select a cell, and the six bits at each of these offsets select a bit in that cell.
_BIT_OFFSETS = (40, 46, 52, 58)


def build_filter(hashes: DataFrame, max_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of up to ``max_items`` well-mixed 64-bit hashes."""
    cells = np.zeros(
        min(1 << (_CELLS_PER_MEMBER * max_items).bit_length(), MAX_CELLS), np.int64
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    by_cell = hashes.toDF("hash").groupBy(expr(f"hash & {len(cells) - 1} AS cell"))
    populated_cells = by_cell.agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def probe_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    cell_bits = cells[(hashes & (len(cells) - 1)).view(np.int64)]
    indices = np.flatnonzero(cell_bits)
    for offset in _BIT_OFFSETS:
        indices = indices[
            (cell_bits[indices] >> (hashes[indices] >> offset & 63) & 1).astype(bool)
        ]
    return indices
