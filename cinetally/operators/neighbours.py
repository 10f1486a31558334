"""Exact nearest neighbours by audience overlap, even when several heavy users rate the same large set of movies.

Those users alone make every pair of their movies qualify, but top-k and connectivity queries need only
a few of the pairs. Pairs that share a regular user are found through that user. The rest depend only on
the two movies' heavy users and audience sizes. Movies with the same heavy users are therefore grouped
into equivalence classes, and classes are paired instead of movies. Each class contributes only its
top-ranked members as candidates: for similarity, those with the smallest audiences, which always score highest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cinetally.operators.histories import UserHistories
from cinetally.operators.overlap import Audiences, audience_overlaps, both_directions
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import materialize

# Movies with the same class and audience size share the same candidates.
_CLASS_KEY_COLUMNS = ["class_id", "audience"]
# Sort columns that rank the candidates within a class, for each ranking metric.
_CLASS_ORDER = {"similarity": ["audience", "movie_id"], "common": ["movie_id"]}


def find_nearest_neighbours(
    audiences: Audiences, k: int, by: str = "similarity"
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``movie_id``, ranked by ``common`` or ``similarity``.

    Each row includes ``other_movie_id``, both metrics and the rank (``place``).
    """
    order_by = [desc(by), "other_movie_id"]
    pairs = both_directions(
        audiences.overlaps(hold_back_all=True, nearest=(k, by))
    ).drop("audience")
    neighbours = top_k_per_group(pairs, ["movie_id"], order_by, k)
    if audiences.heavy_edges is None:
        return neighbours
    # Take k + 1 because a movie may appear among its own candidates.
    members, candidates = _build_class_candidates(audiences, k + 1, by)
    top_candidates = materialize(
        top_k_per_group(candidates, _CLASS_KEY_COLUMNS, order_by, k + 1)
    )
    candidate_pairs = (
        balanced_join(members, top_candidates, _CLASS_KEY_COLUMNS)
        .filter("movie_id <> other_movie_id")
        .select(pairs.columns)
    )
    # Deduplicate pairs found by both paths with max: only the count that includes regular users is complete.
    agg_exprs = (F.max(name).alias(name) for name in ("common", "similarity"))
    merged = (
        neighbours.drop("place")
        .union(candidate_pairs)
        .groupBy("movie_id", "other_movie_id")
        .agg(*agg_exprs)
    )
    return top_k_per_group(merged, ["movie_id"], order_by, k)


def build_connectivity_edges(audiences: Audiences, min_similarity: float) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs at or above ``min_similarity``."""
    edges = audiences.overlaps(min_similarity, hold_back_all=True).selectExpr(
        "movie_a AS a", "movie_b AS b"
    )
    if audiences.heavy_edges is None:
        return edges
    members, candidates = _build_class_candidates(audiences, 1)
    candidates = materialize(candidates.filter(col("similarity") >= min_similarity))
    centres = materialize(
        candidates.groupBy(_CLASS_KEY_COLUMNS).agg(
            F.min("other_movie_id").alias("centre")
        )
    )
    endpoints = members.select(*_CLASS_KEY_COLUMNS, "movie_id").union(
        candidates.select(*_CLASS_KEY_COLUMNS, "other_movie_id")
    )
    return edges.union(
        balanced_join(endpoints, centres, _CLASS_KEY_COLUMNS).select(
            "movie_id", "centre"
        )
    )


def _build_class_candidates(
    audiences: Audiences, max_per_class: int, by: str = "similarity"
) -> tuple[DataFrame, DataFrame]:
    """Return the movies with their class keys, and the candidates for each key scored on heavy users only."""
    transposed_edges = audiences.heavy_edges.selectExpr(
        "movie_id AS user_id", "user_id AS movie_id"
    )
    movie_classes = UserHistories(transposed_edges, audiences.min_common).users.toDF(
        "movie_id", "class_id", "heavy_raters", "members"
    )
    members = materialize(movie_classes.join(audiences.movies, "movie_id"))
    classes = members.filter("movie_id = class_id")
    class_edges = balanced_join(
        audiences.heavy_edges, classes.select("movie_id"), "movie_id"
    )
    class_overlaps = both_directions(
        audience_overlaps(
            materialize(class_edges["user_id", "movie_id"]), audiences.min_common
        )
    )
    class_pairs = class_overlaps.selectExpr(
        "movie_id AS class_id", "other_movie_id AS other_class", "common"
    ).union(classes.select("class_id", "class_id", "heavy_raters"))
    top_members = top_k_per_group(
        members, ["class_id"], _CLASS_ORDER[by], max_per_class
    ).selectExpr(
        "class_id AS other_class",
        "movie_id AS other_movie_id",
        "audience AS other_audience",
    )
    candidates = balanced_join(
        materialize(class_pairs), materialize(top_members), "other_class"
    )
    candidates = balanced_join(
        candidates,
        materialize(members.select(_CLASS_KEY_COLUMNS).distinct()),
        "class_id",
    )
    similarity_expr = "common / (audience + other_audience - common) AS similarity"
    return members, candidates.selectExpr(
        *_CLASS_KEY_COLUMNS, "other_movie_id", "common", similarity_expr
    )
