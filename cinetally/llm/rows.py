"""Join per-document results back to the input rows, regardless of their other columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from cinetally.llm.bloom import build_filter, probe_filter
from cinetally.operators.lookup import LookupTable

ROW_KEY = ["id_key", "text_key"]


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns, which distinguish texts even when ids are duplicated or null."""
    row_id = col(id_column).cast("long")
    text = col(text_column)
    return [
        coalesce(row_id, lit(0)).alias("id_key"),
        xxhash64(row_id.isNull(), text).alias("text_key"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY``, ``doc_id`` and ``text``."""
    return documents.select(*row_key(), col("doc_id").cast("long"), "text")


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return documents.select(*row_key(), struct("*").alias("row"))


def _prefilter_by_key(
    rows: DataFrame, lookup: LookupTable
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into possible matches and definite non-matches on ``ROW_KEY``.

    Joining to a lookup table too large to broadcast would shuffle every text, so a Bloom filter keeps
    definite non-matches out of the shuffle. Returns ``(rows, None)`` if the table is broadcast.
    """
    if lookup.is_broadcast:
        return rows, None
    key_hash = xxhash64(*ROW_KEY)
    bloom_filter = build_filter(lookup.rows.select(key_hash), lookup.count)

    @arrow_udf("BOOLEAN")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_filter(bloom_filter.value, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return rows.filter(might_contain(key_hash)), rows.filter(~might_contain(key_hash))


def anti_join_by_row_key(documents: DataFrame, lookup: LookupTable) -> DataFrame:
    """Return the rows whose ``ROW_KEY`` is not in the lookup table."""
    candidates, non_candidates = _prefilter_by_key(pack_keyed_rows(documents), lookup)
    unmatched = lookup.join_to(candidates, ROW_KEY, "left_anti").select("row.*")
    return (
        unmatched
        if non_candidates is None
        else unmatched.union(non_candidates.select("row.*"))
    )


def join_by_row_key(rows: DataFrame, lookup: LookupTable) -> DataFrame:
    """Inner join the rows to the lookup table on ``ROW_KEY``."""
    return lookup.join_to(_prefilter_by_key(rows, lookup)[0], ROW_KEY)
