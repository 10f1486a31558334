"""Single-task and distributed connected components for document graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.graph.components import connected_components
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace

LINKS_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges ``left[i]``-``right[i]`` to a union-find forest where each node points to its tree's minimum node."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def label_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, the minimum node ID in that component.

    Edges are counted first. Graphs with up to ``LINKS_PER_TASK`` edges use union-find in a single task;
    larger graphs use iterative distributed contraction, which gives the same result.
    """
    links, (num_edges,) = scratch.store_measured(
        links.filter("a <> b").select("a", "b").distinct(), "count(*)"
    )
    if num_edges <= LINKS_PER_TASK:
        return scratch.store(
            links.coalesce(1).mapInArrow(
                _union_find_partition, "node BIGINT, component BIGINT"
            )
        )
    members = connected_components(links)
    labels = LookupTable(
        members.groupBy("component").agg(F.min("node").alias("least")), scratch=scratch
    )
    return scratch.store(
        labels.join_to(members, "component").selectExpr("node", "least AS component")
    )


def _union_find_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack((batch["a"].to_numpy(), batch["b"].to_numpy())) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
