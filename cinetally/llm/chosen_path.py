"""Generate set similarity join candidates using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature of ``SIGNATURE_LENGTH`` tokens. A run starts with all
sets in one bucket. A bucket samples 1 / threshold signature positions on average, and assigns each
member to one child bucket per position based on its token there. Two sets at the threshold therefore
share one child in expectation at every depth, while less similar sets share progressively fewer. Small
buckets are searched by brute force, large ones are split recursively, and independent runs are added
until a pair at the threshold is found with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    expr,
    floor,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zip_with,
)

from cinetally.llm.arrays import mix64, counts_to_offsets, rebatch_by_key
from cinetally.llm.components import union_edges
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace

SIGNATURE_LENGTH = 128
# The initial run count assumes this tree depth. More runs are added if a tree grows deeper.
_PLANNED_DEPTH = 4
# Splitting is ineffective once a bucket's average similarity reaches this fraction of the threshold.
_DENSE_BUCKET_SIMILARITY = 0.9
_DENSE_BUCKET_PROBES = 6
# Fraction of the false negative budget reserved for pairs whose signature agreement is too low by chance.
_SIGNATURE_MISS_SHARE = 0.1


def minhash_signatures(sets: list[np.ndarray], seed: int) -> pa.ListArray:
    """Compute a MinHash signature of ``SIGNATURE_LENGTH`` 32-bit tokens for each non-empty set of hashes."""
    elements = np.concatenate(sets)
    offsets = counts_to_offsets([len(hashes) for hashes in sets])[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            2**64, size=SIGNATURE_LENGTH, dtype=np.uint64
        )
        | 1
    )
    permuted = np.empty_like(elements)
    min_hashes = [
        np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), offsets)
        for multiplier in multipliers
    ]
    tokens = mix64(np.column_stack(min_hashes)).astype(np.int32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE_LENGTH, tokens
    )


class RecallBound:
    """A bound on the false negative rate for pairs at the similarity threshold. More similar pairs have higher recall."""

    def __init__(self, threshold: float, recall: float):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        self._threshold = threshold
        self._allowed = 1 - recall
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, k)) for k in match_counts]
        )
        self._chance = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
        )
        self.min_agreement = int(
            np.searchsorted(
                self._chance.cumsum(), _SIGNATURE_MISS_SHARE * self._allowed
            )
        )
        self._shared = np.where(
            match_counts >= self.min_agreement, match_counts / SIGNATURE_LENGTH, 0
        )

    def runs_needed(self, max_depth: int) -> int:
        """Return the minimum number of runs that achieves the target recall for trees up to ``max_depth`` deep."""
        min_branches, extra_branch_prob = divmod(1 / self._threshold, 1)
        survival_prob = np.ones(SIGNATURE_LENGTH + 1)
        for _ in range(max_depth):
            extinction_prob = 1 - self._shared * survival_prob
            survival_prob = 1 - extinction_prob**min_branches * (
                1 - extra_branch_prob * (1 - extinction_prob)
            )
        return next(
            num_runs
            for num_runs in count(1)
            if self._chance @ (1 - survival_prob) ** num_runs <= self._allowed
        )


def generate_candidate_edges(
    sets: DataFrame,
    threshold: float,
    recall: float,
    max_bucket_size: int,
    seed: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidate edges as star graphs, each linking sets ``a`` to a hub ``b``.

    Two similar sets share a star with probability at least ``recall``. ``sets`` must have ``set_id`` and
    ``signature`` columns. A bucket emits one star per connected component of its candidate pairs, rather
    than every pair, so the edge count never exceeds the number of bucket assignments. A star is
    identified by its hub and its bucket's ``path``.

    Each set has dozens of paths, so buckets are computed from IDs alone. The signature is then joined
    once per set, and only one byte per token is shuffled to the buckets it shares with another set.
    """
    bound = RecallBound(threshold, recall)
    sets = sets.select("set_id", "signature")
    edge_dfs, num_runs, max_depth = [], 0, _PLANNED_DEPTH
    while num_runs < (required_runs := bound.runs_needed(max_depth)):
        root_paths = array(
            *(xxhash64(lit(seed), lit(run)) for run in range(num_runs, required_runs))
        )
        active_sets, members, num_runs = (
            sets,
            sets.withColumn("path", explode(root_paths)),
            required_runs,
        )
        for depth in count(1):
            max_depth = max(max_depth, depth)
            children = _extend_paths(members, threshold)
            sizes = children.groupBy("path").count().filter("count > 1")
            buckets = LookupTable(
                sizes.selectExpr("path", f"count > {max_bucket_size} AS large"),
                "any(large)",
                scratch=scratch,
            )
            bucketed_sets = _with_buckets(
                active_sets, buckets.join_to(children, "path"), scratch
            )
            small_bucket_members = bucketed_sets.withColumn("path", explode("small"))
            edge_dfs.append(
                scratch.store(
                    _brute_force_candidates(small_bucket_members, bound.min_agreement)
                )
            )
            if not buckets.measured[0]:
                break
            active_sets = bucketed_sets.filter("size(large) > 0")
            large_bucket_members = active_sets.selectExpr(
                "set_id", "signature", "explode(large) AS path"
            )
            star_edges, members = _split_dense_buckets(
                large_bucket_members, threshold, scratch
            )
            edge_dfs.append(star_edges)
            if members is None:
                break
    return reduce(DataFrame.union, edge_dfs)


def _extend_paths(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with the tokens at its sampled signature positions. All sampling is based on path hashes."""
    uniform_sample = pmod(xxhash64("path"), lit(2**30)) / 2**30
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), floor(uniform_sample + 1 / threshold)))
    )
    token = get(
        "signature", pmod(xxhash64("path", "branch"), lit(SIGNATURE_LENGTH)).cast("int")
    )
    return branches.select("set_id", xxhash64("path", "branch", token).alias("path"))


def _with_buckets(
    sets: DataFrame, assignments: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per set that shares a bucket, with the paths of its ``small`` and ``large`` buckets.

    Small buckets are searched using ``token_bytes``. The full ``signature`` is kept only for sets in a large bucket.
    """
    paths = assignments.groupBy("set_id").agg(
        expr("collect_list(IF(large, NULL, path)) AS small"),
        expr("collect_list(IF(large, path, NULL)) AS large"),
    )
    paths_by_set = LookupTable(
        paths, scratch=scratch, extra_bytes="32 + 8 * (size(small) + size(large))"
    )
    # One byte per token is enough: collisions can only overestimate signature agreement.
    token_bytes = (
        "transform(signature, token -> tinyint((token & 255) - 128)) AS token_bytes"
    )
    bucketed_sets = paths_by_set.join_to(sets.select("set_id", "signature"), "set_id")
    return scratch.store(
        bucketed_sets.selectExpr(
            "set_id",
            "small",
            "large",
            token_bytes,
            "IF(size(large) > 0, signature, NULL) AS signature",
        )
    )


def _split_dense_buckets(
    members: DataFrame, threshold: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Return star edges for dense (near-duplicate) buckets, and the members of the other large buckets, if any.

    All members of a dense bucket are candidates for each other, so terminating its path loses no pairs.
    """
    probes = [
        min_by("signature", xxhash64("path", "set_id", lit(salt)))
        for salt in range(_DENSE_BUCKET_PROBES)
    ]
    agreement = sum(
        size(
            array_remove(
                zip_with(signature_a, signature_b, lambda left, right: left == right),
                False,
            )
        )
        for signature_a, signature_b in pairwise(probes)
    )
    is_dense = agreement >= _DENSE_BUCKET_SIMILARITY * threshold * SIGNATURE_LENGTH * (
        _DENSE_BUCKET_PROBES - 1
    )
    centres = members.groupBy("path").agg(
        when(is_dense, F.min("set_id")).alias("centre")
    )
    buckets = LookupTable(centres, "any(centre IS NULL)", scratch=scratch)
    members_with_centre = buckets.join_to(members, "path")
    star_edges = members_with_centre.filter("centre IS NOT NULL").selectExpr(
        "set_id AS a", "centre AS b", "path"
    )
    return star_edges, (
        members_with_centre.filter("centre IS NULL").drop("centre")
        if buckets.measured[0]
        else None
    )


def _brute_force_candidates(members: DataFrame, min_agreement: int) -> DataFrame:
    partitioned = members.select("path", "set_id", "token_bytes").repartition("path")
    compare = partial(_compare_within_buckets, min_agreement)
    return partitioned.sortWithinPartitions("path", "set_id").mapInArrow(
        compare, "a BIGINT, b BIGINT, path BIGINT"
    )


def _compare_within_buckets(
    min_agreement: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "path"):
        paths = batch["path"].to_numpy()
        set_ids = batch["set_id"].to_numpy()
        tokens = (
            batch["token_bytes"]
            .flatten()
            .to_numpy()
            .astype(np.uint8)
            .reshape(-1, SIGNATURE_LENGTH)
        )
        rows = np.arange(len(set_ids))
        roots = np.arange(len(set_ids))
        remaining_in_bucket = np.searchsorted(paths, paths, side="right") - rows
        # Vectorised across all buckets in the batch: compare each row with the one ``offset`` rows ahead.
        for offset in range(1, remaining_in_bucket.max()):
            rows = rows[remaining_in_bucket[rows] > offset]
            unmerged_rows = rows[roots[rows] != roots[rows + offset]]
            agreement = (
                (tokens[unmerged_rows] == tokens[unmerged_rows + offset])
                .view(np.uint8)
                .sum(axis=1, dtype=np.uint8)
            )
            matched_rows = unmerged_rows[agreement >= min_agreement]
            roots = union_edges(roots, matched_rows, matched_rows + offset)
        is_non_root = set_ids != set_ids[roots]
        yield pa.record_batch(
            {
                "a": set_ids[is_non_root],
                "b": set_ids[roots][is_non_root],
                "path": paths[is_non_root],
            }
        )
