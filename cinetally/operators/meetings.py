"""Count movie co-occurrences by shuffling and aggregating each movie's partner lists.

The lists contain every movie pair from every history, so their shuffle size dominates the job's cost.
They are hash-partitioned into shards of bounded size. A task's lists for a shard are batched into one
compressed packet, with partners delta-encoded by popularity rank. Other movie metadata is sent to the
shard once rather than with every list.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinetally.operators.sizes import MAX_TASKS

# Pickle this module by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_SHARD = 4_000_000

# The number of partners to keep per movie and the ranking metric: "common" (shared users) or "similarity".
TopKSpec = tuple[int, str]

_OWNER_COLUMNS = ["movie_a", "audience_a", "may_gain"]
_PACKET_SCHEMA = "shard BIGINT, num_lists BIGINT, heads BINARY, entries BINARY"
_CODEC = "zstd"


class PopularityIndex:
    """Map a movie's ``rank`` (most rated first) to its ``audience`` size and number of lanes (salt buckets).

    Only the first rank of each audience size is collected to the driver. Distinct sizes sum to at most the
    edge count, so there are at most sqrt(2 * edges) of them: about 45,000 for a billion edges.
    """

    def __init__(self, ranked_movies: DataFrame, raters_per_lane: int):
        breakpoints = sorted(
            ranked_movies.groupBy("audience").agg(F.min("rank")).collect(), reverse=True
        )
        self._audiences, self._first_ranks = (
            np.array(breakpoints, np.int64).reshape(-1, 2).T
        )
        self._per_lane = raters_per_lane

    def audience(self, ranks: np.ndarray) -> np.ndarray:
        return self._audiences[np.searchsorted(self._first_ranks, ranks, "right") - 1]

    def lanes(self, ranks: np.ndarray) -> np.ndarray:
        return (self.audience(ranks) - 1) // self._per_lane + 1

    def first_in_reach(self, ranks: np.ndarray, min_ratio: float) -> np.ndarray:
        """Return each movie's first eligible partner rank. Earlier ranks give an audience ratio below ``min_ratio``."""
        # Add one to allow for rounding error.
        max_audience = self.audience(ranks) / min_ratio + 1
        return self._first_ranks[np.searchsorted(-self._audiences, -max_audience)]


def count_cooccurrences(
    lists: DataFrame,
    lanes: DataFrame,
    popularity: PopularityIndex,
    values: Sequence[str],
    num_pairs: float,
    min_ratio: float,
    top_k: TopKSpec | None = None,
) -> DataFrame:
    """Return, for each movie lane (salt bucket), the ``partners`` that occur in at least ``needed`` of its lists.

    ``lanes`` has the movie's ``rank``, the ``lane`` index, ``needed``, and the pass-through columns ``movie_a``,
    ``audience_a`` and ``may_gain``. ``lists`` has the movie's ``rank``, a ``user`` hash, the partners' negated
    ranks (``standings``), and a scalar ``a_<value>`` and an array ``b_<value>`` for each name in ``values``.
    Partners may be pruned if ``audience_a`` is less than ``min_ratio`` times their audience, or if neither movie
    can be in the other's ``top_k``. ``num_pairs`` is the estimated total length of all lists.

    ``partners`` is a struct of arrays: the partner's ``rank``, the ``common`` user count, and the number of
    ``users`` that an entry represents. Without ``values``, an entry covers all common users. With ``values``, it
    covers one user and includes that user's values for both movies. Each pair is also assigned one ``lane`` of
    the partner to reduce skew from popular partners.
    """

    def count_shard(packets: pa.Table, shard_lanes: pa.Table) -> pa.Table:
        return _counted(popularity, values, min_ratio, top_k, packets, shard_lanes)

    num_shards = max(
        2 * lists.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_pairs / PAIRS_PER_SHARD),
    )
    packed = lists.mapInArrow(
        partial(
            _pack_batches,
            partial(_build_packets, popularity, num_shards, values, min_ratio),
        ),
        _PACKET_SCHEMA,
    )
    sharded_lanes = lanes.withColumn(
        "shard", _assign_shard(col("rank"), col("lane"), num_shards)
    )
    fields = [f"{name}: ARRAY<BIGINT>" for name in ("rank", "common", "users", "lane")]
    fields += [f"{side}_{name}: ARRAY<DOUBLE>" for name in values for side in "ab"]
    schema = (
        "".join(f"{name} BIGINT, " for name in _OWNER_COLUMNS)
        + f"partners STRUCT<{', '.join(fields)}>"
    )
    packets_by_shard, lanes_by_shard = (
        df.repartition(min(num_shards, MAX_TASKS), "shard")
        for df in (packed, sharded_lanes)
    )
    return (
        packets_by_shard.groupBy("shard")
        .cogroup(lanes_by_shard.groupBy("shard"))
        .applyInArrow(count_shard, schema)
    )


def _assign_shard(
    rank: Column | np.ndarray, lane: Column | np.ndarray, num_shards: int
) -> Column | np.ndarray:
    """Assign shards round-robin by popularity rank, with a pseudorandom offset per lane."""
    return (rank + lane * 1_103_515_245 % (2**31 - 1)) % num_shards


def _pack_batches(
    pack: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_pairs = [], 0
    for batch in batches:
        buffer.append(batch)
        num_pairs += len(batch) + len(batch["standings"].values)
        if num_pairs >= PAIRS_PER_SHARD:
            yield from pack(pa.concat_batches(buffer))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield from pack(pa.concat_batches(buffer))


def _build_packets(
    popularity: PopularityIndex,
    num_shards: int,
    values: Sequence[str],
    min_ratio: float,
    lists: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Encode one packet per shard, with list headers (length, rank, lane) in ``heads`` and concatenated ``entries``."""
    movie_ranks = lists["rank"].to_numpy()
    lanes = lists["user"].to_numpy() % popularity.lanes(movie_ranks)
    lists = lists.append_column("lane", pa.array(lanes))
    lists = lists.append_column(
        "shard", pa.array(_assign_shard(movie_ranks, lanes, num_shards))
    )
    lists = lists.sort_by([("shard", "ascending"), ("rank", "ascending")])
    parent_indices, keep_mask = lists[
        "standings"
    ].value_parent_indices().to_numpy(), slice(None)
    partner_ranks = -lists["standings"].flatten().to_numpy()
    if min_ratio > 0:
        keep_mask = (
            partner_ranks
            >= popularity.first_in_reach(lists["rank"].to_numpy(), min(min_ratio, 1))[
                parent_indices
            ]
        )
    lengths = np.bincount(parent_indices[keep_mask], minlength=len(lists))
    partner_ranks = partner_ranks[keep_mask]
    if not len(partner_ranks):
        return
    non_empty = lengths > 0
    deltas = np.diff(partner_ranks, prepend=0)
    offsets = np.concatenate(([0], np.cumsum(lengths[non_empty])))
    deltas[offsets[:-1]] = partner_ranks[offsets[:-1]]
    header_cols = (
        lists[name].to_numpy().view(np.int64)
        for name in ("rank", "lane", *(f"a_{name}" for name in values))
    )
    partner_cols = (
        lists[f"b_{name}"].flatten().to_numpy()[keep_mask].view(np.int64)
        for name in values
    )
    headers = np.column_stack((lengths, *header_cols))[non_empty]
    entries = np.column_stack((deltas, *partner_cols))
    shards, shard_starts, counts = np.unique(
        lists["shard"].to_numpy()[non_empty], return_index=True, return_counts=True
    )
    packets = {
        "heads": [
            _compress_int64(chunk) for chunk in np.split(headers, shard_starts[1:])
        ],
        "entries": [
            _compress_int64(chunk)
            for chunk in np.split(entries, offsets[shard_starts[1:]])
        ],
    }
    yield pa.record_batch({"shard": shards, "num_lists": counts, **packets})


def _counted(
    popularity: PopularityIndex,
    values: Sequence[str],
    min_ratio: float,
    top_k: TopKSpec | None,
    packets: pa.Table,
    lanes: pa.Table,
) -> pa.Table:
    headers = [np.empty((0, 3 + len(values)), np.int64)]
    entries = [np.empty((0, 1 + len(values)), np.int64)]
    for packet in packets.to_pylist():
        headers.append(
            _decompress_int64(packet["heads"], packet["num_lists"], 3 + len(values))
        )
        entries.append(
            _decompress_int64(
                packet["entries"], headers[-1][:, 0].sum(), 1 + len(values)
            )
        )
    (lengths, *headers), (deltas, *partner_cols) = (
        np.concatenate(headers).T,
        np.concatenate(entries).T,
    )
    header_cols = dict(zip(["rank", "lane", *values], headers))
    partner_ranks = np.cumsum(deltas)
    list_starts = np.cumsum(lengths) - lengths
    partner_ranks -= np.repeat(
        partner_ranks[list_starts] - deltas[list_starts], lengths
    )

    lanes = lanes.sort_by([("rank", "ascending"), ("lane", "ascending")])
    lane_cols = {name: lanes[name].to_numpy() for name in lanes.column_names}
    lane_stride = lane_cols["lane"].max() + 1
    lane_indices = np.searchsorted(
        lane_cols["rank"] * lane_stride + lane_cols["lane"],
        header_cols["rank"] * lane_stride + header_cols["lane"],
    )
    rank_stride = partner_ranks.max(initial=0) + 1
    cooccurrence_keys = np.repeat(lane_indices * rank_stride, lengths) + partner_ranks
    pair_keys, pair_counts = np.unique(cooccurrence_keys, return_counts=True)
    keep_mask = pair_counts >= lane_cols["needed"][pair_keys // rank_stride]
    if top_k:
        candidate_indices = np.flatnonzero(keep_mask)
        row_indices, partners = np.divmod(pair_keys[candidate_indices], rank_stride)
        keep_mask[candidate_indices] = _top_k_candidate_mask(
            popularity,
            min_ratio,
            *top_k,
            lanes.take(row_indices),
            partners,
            pair_counts[candidate_indices],
        )
    value_cols = {}
    if values:
        selected_indices = np.argsort(cooccurrence_keys)[
            np.repeat(keep_mask, pair_counts)
        ]
        pair_keys = cooccurrence_keys[selected_indices]
        pair_counts = np.repeat(pair_counts[keep_mask], pair_counts[keep_mask])
        for name, partner_col in zip(values, partner_cols):
            value_cols[f"a_{name}"] = np.repeat(header_cols[name], lengths)[
                selected_indices
            ].view(np.float64)
            value_cols[f"b_{name}"] = partner_col[selected_indices].view(np.float64)
    else:
        pair_keys = pair_keys[keep_mask]
        pair_counts = pair_counts[keep_mask]
    fields = {
        "rank": pair_keys % rank_stride,
        "common": pair_counts,
        "users": np.ones_like(pair_counts) if values else pair_counts,
    }
    fields |= {
        "lane": lane_cols["rank"][pair_keys // rank_stride]
        % popularity.lanes(fields["rank"]),
        **value_cols,
    }

    lane_starts = np.flatnonzero(np.diff(pair_keys // rank_stride, prepend=-1))
    offsets, row_indices = (
        pa.array(np.append(lane_starts, len(pair_keys)), pa.int32()),
        pair_keys[lane_starts] // rank_stride,
    )
    arrays = [
        pa.ListArray.from_arrays(offsets, field_values)
        for field_values in fields.values()
    ]
    partners = pa.StructArray.from_arrays(arrays, list(fields))
    return pa.table(
        {name: lane_cols[name][row_indices] for name in _OWNER_COLUMNS}
        | {"partners": partners}
    )


def _top_k_candidate_mask(
    popularity: PopularityIndex,
    min_ratio: float,
    k: int,
    by: str,
    lanes: pa.Table,
    partner_ranks: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that could be in either movie's top ``k``, based on this shard's pairs.

    A pair is pruned only if both movies have ``k`` qualifying pairs that score above its upper bound.
    Counts split across several lanes are partial, so those pairs are kept and never used to prune others.
    """
    ranks, audience, max_gain, min_count = (
        lanes[name].to_numpy() for name in ("rank", "audience_a", "may_gain", "needed")
    )
    audience_sum = audience + popularity.audience(partner_ranks)
    is_single_lane = popularity.lanes(ranks) == 1
    qualifies = (
        is_single_lane
        & (pair_counts >= min_count + max_gain)
        & (pair_counts / (audience_sum - pair_counts) >= min_ratio)
    )
    lower_bound, upper_bound = pair_counts, np.minimum(pair_counts + max_gain, audience)
    if by == "similarity":
        lower_bound, upper_bound = lower_bound / (
            audience_sum - lower_bound
        ), upper_bound / (audience_sum - upper_bound)
    thresholds = (
        _kth_highest(movie_ranks, np.where(qualifies, lower_bound, 0), k)
        for movie_ranks in (ranks, partner_ranks)
    )
    return ~is_single_lane | (upper_bound >= np.minimum(*thresholds))


def _kth_highest(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th highest score in each entry's group, or 0 if the group has fewer than ``k`` entries."""
    _, group_indices, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    sorted_scores = scores[np.lexsort((-scores, group_indices))]
    return np.where(
        sizes >= k,
        sorted_scores[np.cumsum(sizes) - sizes + np.clip(k, 1, sizes) - 1],
        0,
    )[group_indices]


def _compress_int64(matrix: np.ndarray) -> bytes:
    """Compress an int64 matrix, byte-shuffling it first so that unused high-order bytes take almost no space."""
    return pa.compress(matrix.view(np.uint8).T.tobytes(), _CODEC, asbytes=True)


def _decompress_int64(compressed: bytes, num_rows: int, num_cols: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * num_cols * num_rows, _CODEC), np.uint8
    ).reshape(-1, num_rows)
    return byte_planes.T.copy().view(np.int64)
