"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import IterationCheckpoint, ScratchSpace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the id of an arbitrary member.

    Each iteration labels every node with the id that has the smallest hash among itself and its
    neighbours, then contracts nodes that share a label. This removes at least a quarter of the nodes on
    average, so even a long chain needs only a logarithmic number of iterations on a shrinking graph.
    """
    state = IterationCheckpoint()
    scratch = ScratchSpace()
    edges, (num_edges,) = state.advance_measured(
        input_edges.select("a", "b"), "count(*)"
    )
    label_mappings = []
    while num_edges or not label_mappings:
        seed = len(label_mappings)
        min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
        candidate_labels = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS name"
        )
        labels = scratch.store(
            candidate_labels.groupBy("node").agg(
                expr(f"min_by(name, xxhash64({seed}, name)) AS name")
            )
        )
        label_mappings.append(labels)
        for endpoint in "ab":
            edges = balanced_join(
                edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted_edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, (num_edges,) = state.advance_measured(
            contracted_edges.filter("a <> b").distinct(), "count(*)"
        )

    # Compose the mappings in reverse, from the smallest graph, so the full node set is processed only once.
    components = state.advance(label_mappings.pop().toDF("node", "component"))
    while label_mappings:
        joined = balanced_join(
            label_mappings.pop(), components.toDF("name", "component"), "name", "left"
        )
        components = state.advance(
            joined.selectExpr("node", "coalesce(component, name) AS component")
        )
    scratch.release()
    return components
