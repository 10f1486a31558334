"""Resolve most pairs in a large neighbourhood (near duplicates, templated pages) without pairwise comparison.

Relative to the neighbourhood's centroid C, a shingle set has d missing shingles and a added ones. For a
threshold t, its *excess* is d + t * a - (1 - t) * |C| / 2. Two sets that share x of these differences are
similar if and only if their excesses sum to at most (1 + t) * x. This gives two bounds:

* a pair whose excesses sum to at most 0 is a guaranteed match, and these links are counted with running sums;
* a pair cannot match if that sum exceeds the *reach* of either set, defined as 1 + t times the number of
  differences that the set shares with at least one other set.

Only sets in a pair between these bounds still need comparing. The choice of centroid affects performance,
never the result. Excess and reach are scaled to integers to avoid rounding errors.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
)

from cinetally.llm.arrays import text_slices
from cinetally.llm.words import shingle_sets
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace

# The number of excess levels in a neighbourhood is bounded by its longest text, not by its number of sets.
LEVEL_KEY = ["neighbourhood", "excess"]


def resolve_by_centroid(
    members: DataFrame, shingle_words: int, threshold: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the guaranteed link counts and the unresolved sets that may have further links.

    ``members`` has one row per set, with its ``text``, ``neighbourhood`` and the neighbourhood's number of ``blocks``.
    In the first result, ``links`` counts the rows of other sets that are guaranteed matches, and ``root`` is an id in
    their similarity class. The second holds the unresolved sets, with ``excess`` and ``reach`` instead of the text.
    """
    ratio = Fraction(threshold).limit_denominator()
    with ScratchSpace() as local_scratch:
        centroids = LookupTable(
            _compute_centroids(members, shingle_words),
            scratch=local_scratch,
            extra_bytes="octet_length(centre)",
        )
        diffs = centroids.join_to(members, "neighbourhood").withColumn(
            "gap", _diff_from_centroid(shingle_words, ratio)
        )
        with_ids = diffs.select(
            "*", "gap.*", monotonically_increasing_id().alias("member")
        )
        sets = scratch.store(
            _with_reach(
                local_scratch.store(with_ids.drop("text", "centre", "gap")), ratio
            )
        )
    with_stats = LookupTable(_aggregate_levels(sets), scratch=scratch).join_to(
        sets, LEVEL_KEY
    )
    guaranteed = with_stats.selectExpr(
        "fingerprint",
        "doc_id",
        "sure_rows - if(excess <= 0, copies, 0) AS links",
        "root",
    )
    return guaranteed.filter("links > 0"), with_stats.filter(
        "excess + next_excess <= reach"
    ).select(sets.columns)


def _compute_centroids(members: DataFrame, shingle_words: int) -> DataFrame:
    """Approximate each neighbourhood's common text by the shingles that occur in most sets of one sample block."""

    def compute_centroid(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), shingle_words)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centroid = shingles[2 * counts > len(sets)].tobytes()
        return pa.table(
            {"neighbourhood": block["neighbourhood"][:1], "centre": [centroid]}
        )

    # A neighbourhood's id is the id of one of its sets, so the sample block is never empty.
    sample_block = members.filter(
        "pmod(set_id, blocks) = pmod(neighbourhood, blocks)"
    ).select("neighbourhood", "text")
    return sample_block.groupBy("neighbourhood").applyInArrow(
        compute_centroid, "neighbourhood BIGINT, centre BINARY"
    )


def _diff_from_centroid(shingle_words: int, threshold: Fraction) -> Column:
    """Return a struct of each ``text``'s ``excess`` and ``differences``, its symmetric difference with ``centre``."""
    numerator, denominator = threshold.as_integer_ratio()

    @arrow_udf("excess BIGINT, differences ARRAY<BIGINT>")
    def compute_diffs(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        sets = (
            shingles
            for rows in text_slices(texts)
            for shingles in shingle_sets(texts[rows], shingle_words)
        )
        excesses, differences = [], []
        for shingles, centroid_bytes in zip(sets, centroids):
            centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
            diff = np.setxor1d(shingles, centroid, assume_unique=True)
            n_added = (len(diff) + len(shingles) - len(centroid)) // 2
            excesses.append(
                2 * denominator * (len(diff) - n_added)
                + 2 * numerator * n_added
                - (denominator - numerator) * len(centroid)
            )
            differences.append(diff.view(np.int64))
        fields = [
            pa.array(excesses, pa.int64()),
            pa.array(differences, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["excess", "differences"])

    return compute_diffs("text", "centre")


def _with_reach(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each ``member``'s ``differences`` with its ``reach``."""
    differences = sets.select(
        "neighbourhood", "member", explode("differences").alias("shingle")
    )
    shingle_counts = differences.groupBy("neighbourhood", "shingle").agg(
        F.min("member").alias("member"), expr("count(*) n")
    )
    unshared_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("member")
        .agg(count("*").alias("unshared"))
    )
    n_shared = col("differences") - coalesce("unshared", lit(0))
    with_counts = sets.withColumn("differences", size("differences")).join(
        unshared_counts, "member", "left"
    )
    reach = 2 * (threshold.numerator + threshold.denominator) * n_shared
    return with_counts.withColumn("reach", reach).drop(
        "member", "differences", "unshared"
    )


def _aggregate_levels(sets: DataFrame) -> DataFrame:
    """Compute the statistics shared by all sets with the same ``LEVEL_KEY``.

    ``sure_rows`` counts the rows whose excess plus the level's is at most 0. ``next_excess`` is the minimum
    excess among the remaining levels with a positive reach. ``root`` has the neighbourhood's minimum excess,
    so it is a guaranteed match for every set that has one.
    """
    levels = sets.groupBy(LEVEL_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.max("reach").alias("reach"),
    )
    # Emit two rows per level: a data row at its excess, and a query row at the negated excess to look up matches.
    stacked = levels.selectExpr(
        "*", "stack(2, false, excess, true, -excess) AS (asks, place)"
    )
    window = Window.partitionBy("neighbourhood")
    asc_window = window.orderBy("place", "asks")
    desc_window = window.orderBy(desc("place"), desc("asks"))
    stats = {
        "sure_rows": expr("sum(if(asks, 0, copies))").over(asc_window),
        "next_excess": expr("min(if(NOT asks AND reach > 0, excess, NULL))").over(
            desc_window
        ),
        "root": min_by("doc_id", "excess").over(window),
    }
    return stacked.withColumns(stats).filter("asks").select(*LEVEL_KEY, *stats)
