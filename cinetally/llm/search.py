"""Exact top-k vector search, pruned by segment statistics at several resolutions (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length L, with means m and standard deviations s. Then

    |q - x|^2  >=  sum of L * ((m_q - m_x)^2 + (s_q - s_x)^2),

and shorter segments make the bound tighter. The statistics preserve a vector's norm, so by the same
inequality their inner product is an upper bound on that of the vectors. A pair is pruned at the first
resolution where it cannot reach the query's current k-th best score; only the remaining pairs are scored.

Queries and rows are hash-partitioned into blocks of bounded size. A task searches one tile (a query
block paired with a row block) and emits k rows per query, so neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cinetally.llm.arrays import expand_runs

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
BLOCK_VALUES = 2**21

_QUERIES_PER_CHUNK = 256
_ROWS_PER_CHUNK = 1024
_VALUES_PER_CHUNK = 2**20
_REFINEMENT_FACTOR = 4
# Fraction of remaining candidate pairs below which indexing them is cheaper than a full matrix product.
_SPARSE_PAIR_FRACTION = 1 / 64
# Bounds are relaxed by this fraction of the two squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
_MAX_SCORE = np.iinfo(np.int64).max


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product, or the negated
    squared Euclidean distance; ties go to the smaller id. ``skip_own`` excludes matches with the query's
    own id. Integer vectors give exact integer scores, which saturate at the 64-bit limits.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score.
    Other columns are ignored, and the result is empty if either input is. A block holds about
    ``block_values`` components.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"The metric must be {INNER_PRODUCT} or {EUCLIDEAN}, and k at least 1"
        )
    inputs = (queries, vectors)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    dtype = "BIGINT" if is_integral else "DOUBLE"
    queries, vectors = (filter_valid_vectors(df, dtype) for df in inputs)
    num_query_blocks = _compute_num_blocks(queries, block_values)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_row_blocks = max(
        _compute_num_blocks(vectors, block_values),
        math.ceil(parallelism / num_query_blocks),
    )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, row_block.sort_by("vec_id"), k, metric, skip_own
        )

    query_tiles = _group_by_tile(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    row_tiles = _group_by_tile(
        vectors, "row_block", num_row_blocks, "query_block", num_query_blocks
    )
    matches = query_tiles.cogroup(row_tiles).applyInArrow(
        search_tile, f"query_id BIGINT, vec_id BIGINT, score {dtype}"
    )
    best_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def filter_valid_vectors(vectors: DataFrame, dtype: str = "DOUBLE") -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a ``dtype`` array, dropping rows with null or non-finite values."""
    all_finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite_sql}"
    )
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"ARRAY<{dtype}>")
    )


def _compute_num_blocks(vectors: DataFrame, block_values: int) -> int:
    num_values = vectors.selectExpr(
        "count(*) * coalesce(max(size(embedding)) + 1, 0)"
    ).first()[0]
    return max(1, math.ceil(num_values / block_values))


def _group_by_tile(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
):
    """Group rows by tile, hashing each into one block and replicating it for every block of the other input."""
    block = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")
    tiled = df.withColumn(block_col, block).withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return tiled.groupBy("query_block", "row_block")


class VectorSummaries:
    """Vectors with their segment statistics, ordered from coarse to fine.

    At each level, the product of the query and row matrices is an upper bound on their scores.
    """

    def __init__(self, table: pa.Table, dim: int, metric: str, is_query: bool):
        embeddings = table["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(embeddings), dim), components.dtype)
        self.vectors[expand_runs(embeddings.value_lengths().to_numpy())] = components

        floats = self.vectors.astype(np.float64)
        is_euclidean = metric == EUCLIDEAN
        norm_terms = (
            (_BOUND_TOLERANCE - is_euclidean) * np.square(floats).sum(axis=1),
            np.ones(len(floats)),
        )
        self.levels = [
            np.column_stack(
                (
                    math.sqrt(1 + is_euclidean) * statistics,
                    *(norm_terms if is_query else norm_terms[::-1]),
                )
            )
            for statistics in _segment_statistics(floats)
        ]


def _segment_statistics(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield means and standard deviations for 4, 16, 64, ... segments, scaled by sqrt(segment length)."""
    dim = vectors.shape[1]
    num_segments = _REFINEMENT_FACTOR
    while 2 * num_segments < dim:
        starts = np.arange(num_segments) * dim // num_segments
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            np.square(vectors - np.repeat(means, lengths, axis=1)), starts, axis=1
        )
        yield np.hstack((means * np.sqrt(lengths), np.sqrt(sum_squares)))
        num_segments *= _REFINEMENT_FACTOR
    # The finest level is the vectors themselves: a length-1 segment is its own mean and has zero deviation.
    yield vectors


def prune_candidate_pairs(
    queries: VectorSummaries, rows: VectorSummaries, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs whose upper bound meets the query's threshold at every level.

    Uses a dense matrix product while many candidates remain, then evaluates only the remaining pairs.
    """
    levels = zip(queries.levels, rows.levels)
    for query_stats, row_stats in levels:
        is_candidate = ~(query_stats @ row_stats.T < thresholds[:, None])
        if np.count_nonzero(is_candidate) <= _SPARSE_PAIR_FRACTION * is_candidate.size:
            break
    query_idx, row_idx = np.nonzero(is_candidate)
    for query_stats, row_stats in levels:
        is_candidate = ~(
            np.einsum("ij,ij->i", query_stats[query_idx], row_stats[row_idx])
            < thresholds[query_idx]
        )
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
    return query_idx, row_idx


def _exact_scores(queries: np.ndarray, rows: np.ndarray, metric: str) -> np.ndarray:
    def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            left * right if metric == INNER_PRODUCT else -np.square(left - right)
        ).sum(axis=1)

    scores = score_pairs(queries, rows)
    if scores.dtype == np.int64:
        float_scores = score_pairs(queries.astype(np.float64), rows.astype(np.float64))
        scores[float_scores >= _MAX_SCORE], scores[float_scores <= -_MAX_SCORE] = (
            _MAX_SCORE,
            -_MAX_SCORE,
        )
    return scores


class _TopKAccumulator:
    """Tracks the running top-k rows for each query in a chunk."""

    def __init__(self, queries: VectorSummaries, k: int, metric: str, skip_own: bool):
        self._queries = queries
        self._k = k
        self._metric = metric
        self._skip_own = skip_own
        self._floors = np.full(len(queries.ids), -np.inf)
        self._query, self._vec_id = np.empty((2, 0), np.int64)
        self._score = np.empty(0, queries.vectors.dtype)

    def offer(self, rows: VectorSummaries) -> None:
        pairs = np.stack(prune_candidate_pairs(self._queries, rows, self._floors))
        if self._skip_own:
            pairs = pairs[:, self._queries.ids[pairs[0]] != rows.ids[pairs[1]]]
        chunk_size = max(1, _VALUES_PER_CHUNK // rows.vectors.shape[1])
        for start in range(0, pairs.shape[1], chunk_size):
            query_idx, row_idx = pairs[:, start : start + chunk_size]
            scores = _exact_scores(
                self._queries.vectors[query_idx], rows.vectors[row_idx], self._metric
            )
            self._merge(
                np.r_[self._query, query_idx],
                np.r_[self._vec_id, rows.ids[row_idx]],
                np.r_[self._score, scores],
            )

    def _merge(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        order = np.lexsort((-scores, vec_ids, query_idx))
        deduplicated = order[
            np.r_[
                True, (np.diff(query_idx[order]) != 0) | (np.diff(vec_ids[order]) != 0)
            ]
        ]
        ranked = deduplicated[
            np.lexsort((-scores[deduplicated], query_idx[deduplicated]))
        ]
        rank = expand_runs(np.bincount(query_idx[ranked]))[1]
        top_k = ranked[rank < self._k]
        kth_best = ranked[rank == self._k - 1]
        self._query, self._vec_id, self._score = (
            query_idx[top_k],
            vec_ids[top_k],
            scores[top_k],
        )
        self._floors[query_idx[kth_best]] = scores[kth_best]

    def table(self) -> pa.Table:
        return pa.table(
            {
                "query_id": self._queries.ids[self._query],
                "vec_id": self._vec_id,
                "score": self._score,
            }
        )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, metric: str, skip_own: bool
) -> pa.Table:
    length_arrays = (
        table["embedding"].combine_chunks().value_lengths().to_numpy()
        for table in (queries, vectors)
    )
    dim = int(max(lengths.max(initial=1) for lengths in length_arrays))
    accumulators = [
        _TopKAccumulator(
            VectorSummaries(
                queries.slice(start, _QUERIES_PER_CHUNK), dim, metric, True
            ),
            k,
            metric,
            skip_own,
        )
        for start in range(0, max(len(queries), 1), _QUERIES_PER_CHUNK)
    ]
    # Start with small chunks, because nothing can be pruned until every query has k rows.
    start, chunk_size = 0, 2 * k
    while start < len(vectors):
        rows = VectorSummaries(vectors.slice(start, chunk_size), dim, metric, False)
        for accumulator in accumulators:
            accumulator.offer(rows)
        start, chunk_size = start + chunk_size, min(
            _REFINEMENT_FACTOR * chunk_size, _ROWS_PER_CHUNK
        )
    return pa.concat_tables(accumulator.table() for accumulator in accumulators)
