"""Join documents whose sets of word n-grams have a high Jaccard similarity.

1. Deduplicate documents with identical n-grams into one set, so exact duplicates add no further cost.
2. Group potentially similar sets into neighbourhoods with the chosen-path search.
3. Re-read only the texts that belong to a neighbourhood. Compare a small neighbourhood in a single task.
   In a large one, resolve most pairs as matches or non-matches from each set's differences from a centroid.
4. Partition the unresolved sets into blocks of bounded size and compare one tile (a pair of blocks) per
   task. A set is sent only to the tiles where the search found an unresolved candidate for it.

Tasks emit link counts and connected components, never individual pairs. Near duplicates, templates filled
with unique words, and long revision chains take linear time. A large neighbourhood still takes quadratic
time if its pairs are so close to the threshold that shared edits could change the outcome.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from cinetally.llm.arrays import text_slices
from cinetally.llm.chosen_path import generate_candidate_edges, minhash_signatures
from cinetally.llm.components import label_components, union_edges
from cinetally.llm.crowds import LEVEL_KEY, resolve_by_centroid
from cinetally.llm.rows import (
    ROW_KEY,
    pack_keyed_rows,
    select_keyed_texts,
    join_by_row_key,
    anti_join_by_row_key,
)
from cinetally.llm.words import shingle_sets
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace

_FINGERPRINT_BYTES = "16"
_COLUMNS_PER_CHUNK = 4096
_TILE_COLUMNS = [
    "neighbourhood",
    "low",
    "high",
    "block",
    "fingerprint",
    "doc_id",
    "copies",
    "excess",
    "text",
]


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and partitioning settings for the Jaccard join.

    ``recall`` is the minimum probability of finding a pair whose similarity is exactly ``threshold``; pairs
    below the threshold are never reported. Buckets of up to ``bucket_size`` sets are searched by brute force.
    A block holds about ``block_sets`` sets or ``block_shingles`` n-grams, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 2048
    block_sets: int = 512
    block_shingles: int = 500_000
    seed: int = 0


def similarity_classes(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document (``doc_id``, ``text``).

    ``n_links`` counts the other rows that are similar to this one, including identical texts and duplicate
    rows. A class is a connected component of the similarity graph, identified by its minimum id.

    A text shorter than an n-gram is treated as one n-gram. A text without words matches only identical
    text, and null is treated as empty text. Rows with a null id are excluded, other columns are
    ignored, and empty input gives empty output.
    """
    return _compute_similarity_classes(documents, join, ScratchSpace()).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the minimum id in each of the ``similarity_classes``, preserving all columns.

    If several rows share that id and text, only one is kept. All rows with a null id are kept.
    """
    with ScratchSpace() as scratch:
        linked = _compute_similarity_classes(documents, join, scratch).filter(
            "n_links > 0"
        )
        key_counts = linked.groupBy(
            *ROW_KEY, expr("doc_id = class_id AS stays")
        ).count()
        duplicate_keys = LookupTable(
            key_counts.filter("NOT stays OR count > 1").drop("count"), "any(stays)"
        )
    deduplicated = anti_join_by_row_key(documents, duplicate_keys)
    if not duplicate_keys.measured[0]:
        return deduplicated
    canonical_copies = join_by_row_key(
        pack_keyed_rows(documents), duplicate_keys
    ).filter("stays")
    return deduplicated.union(canonical_copies.dropDuplicates(ROW_KEY).select("row.*"))


def _compute_similarity_classes(
    documents: DataFrame, join: JaccardJoin, result_scratch: ScratchSpace
) -> DataFrame:
    texts = select_keyed_texts(documents.filter(col("doc_id").isNotNull()))
    with ScratchSpace() as scratch:
        sketches = scratch.store(_sketch_texts(texts, join))
        sets = scratch.store(_deduplicate_sets(sketches))
        candidates = generate_candidate_edges(
            sets, join.threshold, join.recall, join.bucket_size, join.seed, scratch
        )
        neighbourhoods = label_components(candidates, scratch).toDF(
            "set_id", "neighbourhood"
        )
        members = scratch.store(sets.drop("signature").join(neighbourhoods, "set_id"))
        verified = scratch.store(
            _verify_candidates(texts, members, candidates, join, scratch)
        )

        classes = label_components(
            verified.selectExpr("doc_id AS a", "root AS b"), scratch
        ).toDF("doc_id", "class_id")
        cross_set_links = verified.groupBy("fingerprint").agg(
            F.sum("links").alias("links")
        )
        by_set = sets.join(cross_set_links, "fingerprint", "left").filter(
            "copies > 1 OR links > 0"
        )
        by_set = by_set.join(classes, "doc_id", "left").selectExpr(
            "fingerprint",
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        class_lookup = LookupTable(
            by_set, scratch=scratch, extra_bytes=_FINGERPRINT_BYTES
        )
        by_row = class_lookup.join_to(
            sketches.drop("signature"), "fingerprint", "left"
        ).selectExpr(
            *ROW_KEY,
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return result_scratch.store(by_row)


def _sketch_texts(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Replace each text with the ``fingerprint``, ``size`` and MinHash ``signature`` of its shingle set."""

    def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], join.shingle_words)
                sketch = {
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "size": [len(shingles) for shingles in sets],
                    "signature": minhash_signatures(sets, join.seed),
                }
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in key_columns} | sketch
                )

    key_columns = [*ROW_KEY, "doc_id"]
    schema = (
        "".join(f"{name} BIGINT, " for name in key_columns)
        + "fingerprint BINARY, size BIGINT, signature ARRAY<INT>"
    )
    return texts.mapInArrow(sketch_texts, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one representative row per distinct set, with its number of ``copies``."""
    representative = F.min(struct("doc_id", *ROW_KEY, "size", "signature")).alias(
        "first"
    )
    sets = sketches.groupBy("fingerprint").agg(
        representative, count("*").alias("copies")
    )
    # A set_id collision is harmless: it only makes the colliding sets candidates for each other.
    return sets.select(
        xxhash64("fingerprint").alias("set_id"), "fingerprint", "copies", "first.*"
    )


def _block_load(join: JaccardJoin) -> Column:
    """Sum the block capacity that sets use, in n-grams. Each set counts as at least 1 / ``block_sets`` of a block."""
    return F.sum(greatest("size", lit(join.block_shingles // join.block_sets)))


def _verify_candidates(
    texts: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    join: JaccardJoin,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return partial link counts (``fingerprint``, ``doc_id``, ``links``, ``root``) that sum to each member's total."""
    block_counts = members.groupBy("neighbourhood").agg(
        ceil(_block_load(join) / join.block_shingles).alias("blocks")
    )
    block_count_lookup = LookupTable(block_counts, "any(blocks > 1)", scratch=scratch)
    with_block_counts = block_count_lookup.join_to(
        members.drop("doc_id"), "neighbourhood"
    )
    member_lookup = LookupTable(
        with_block_counts, scratch=scratch, extra_bytes=_FINGERPRINT_BYTES
    )
    with_text = (
        join_by_row_key(texts, member_lookup)
        .dropDuplicates(["fingerprint"])
        .drop(*ROW_KEY)
    )
    # Use a positive excess so that no pair is skipped as a guaranteed match.
    single_tile_columns = dict.fromkeys(("block", "low", "high"), lit(0)) | {
        "excess": lit(1)
    }
    if not block_count_lookup.measured[0]:
        return _compare(with_text.withColumns(single_tile_columns), join)

    with_text = scratch.store(with_text)
    large_neighbourhoods = with_text.filter("blocks > 1")
    guaranteed_links, unresolved = resolve_by_centroid(
        large_neighbourhoods, join.shingle_words, join.threshold, scratch
    )
    tiles = (
        with_text.filter("blocks = 1")
        .withColumns(single_tile_columns)
        .select(_TILE_COLUMNS)
    )
    if block_lookup := _assign_blocks(unresolved, join, scratch):
        tile_lookup = LookupTable(
            _assign_tiles(block_lookup, candidates, scratch),
            scratch=scratch,
            extra_bytes=_FINGERPRINT_BYTES,
        )
        tiles = tiles.union(
            tile_lookup.join_to(large_neighbourhoods, "fingerprint").select(
                _TILE_COLUMNS
            )
        )
    return _compare(tiles, join).union(guaranteed_links)


def _assign_blocks(
    sets: DataFrame, join: JaccardJoin, scratch: ScratchSpace
) -> LookupTable | None:
    """Assign each set a ``block`` within its neighbourhood, in order of excess. Return None if there are no sets."""
    cumulative_load = F.sum("load").over(
        Window.partitionBy("neighbourhood").orderBy("excess")
    )
    levels = LookupTable(
        sets.groupBy(LEVEL_KEY)
        .agg(_block_load(join).alias("load"))
        .withColumn("filled", cumulative_load),
        scratch=scratch,
    )
    if not levels.count:
        return None
    block_expr = f"(filled - 1 - pmod(set_id, load)) DIV {join.block_shingles} AS block"
    assignments = levels.join_to(sets, LEVEL_KEY).selectExpr(
        "set_id", "fingerprint", "excess", "reach", block_expr
    )
    return LookupTable(assignments, scratch=scratch, extra_bytes=_FINGERPRINT_BYTES)


def _assign_tiles(
    block_lookup: LookupTable, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign each set to the tiles (``low``, ``high``) that pair its ``block`` with one that may hold a candidate.

    A candidate shares a star of the candidate graph with the set, is not a guaranteed match, and is within ``reach``.
    """
    stars = candidates.selectExpr(
        "explode(array(a, b)) AS set_id", "xxhash64(path, b) AS star"
    )
    members = scratch.store(
        block_lookup.join_to(stars, "set_id").distinct()
    ).withColumn("is_inner", col("excess") <= 0)
    block_stats = members.groupBy("star", col("block").alias("other")).agg(
        F.min("excess").alias("least_excess"),
        F.max("excess").alias("most_excess"),
        F.max("reach").alias("most_reach"),
    )
    # Two inner sets (excess <= 0) are a guaranteed match, so skip joining an inner set to blocks of only inner sets.
    target_blocks = block_stats.withColumn(
        "is_inner",
        expr("explode(if(most_excess > 0, array(false, true), array(false)))"),
    )
    joined = LookupTable(target_blocks, scratch=scratch).join_to(
        members, ["star", "is_inner"]
    )
    unresolved = joined.filter(
        "excess + most_excess > 0 AND excess + least_excess <= least(reach, most_reach)"
    )
    return unresolved.selectExpr(
        "fingerprint",
        "excess",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    ).distinct()


def _compare(tiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return, per tile, each matched set's count of similar rows (``links``) and its component's minimum id (``root``).

    Guaranteed matches are excluded because they have already been counted.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, copies, block, low, high = (
            tile[name].to_numpy()
            for name in ("doc_id", "copies", "block", "low", "high")
        )
        sets = shingle_sets(tile["text"].combine_chunks(), join.shingle_words)
        left, right = _find_similar_pairs(
            sets,
            np.flatnonzero(block == low),
            np.flatnonzero(block == high),
            join.threshold,
        )
        excess = tile["excess"].to_numpy()
        is_new = (excess[left] + excess[right] > 0) & (
            (low[0] != high[0]) | (left < right)
        )
        left, right = left[is_new], right[is_new]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = ids[union_edges(np.arange(len(ids)), left, right)]
        result_columns = {
            "fingerprint": tile["fingerprint"],
            "doc_id": ids,
            "links": links,
            "root": roots,
        }
        return pa.table(result_columns).filter(links > 0)

    schema = "fingerprint BINARY, doc_id BIGINT, links BIGINT, root BIGINT"
    return (
        tiles.select(_TILE_COLUMNS)
        .groupBy("neighbourhood", "low", "high")
        .applyInArrow(compare_tile, schema)
    )


def _find_similar_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``left`` and ``right`` set indices whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    column_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    n_columns = int(column_idx[-1]) + 1 if len(column_idx) else 0

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(column_idx, (start, start + _COLUMNS_PER_CHUNK)))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_CHUNK, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    left_idx, right_idx = np.nonzero(
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    return left[left_idx], right[right_idx]
