"""Exact graph groupings: movie families (connected components) and the k-core of the rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cinetally.graph.components import connected_components
from cinetally.operators.aggregates import rated_pairs
from cinetally.operators.lookup import measured_join
from cinetally.operators.neighbours import build_connectivity_edges
from cinetally.operators.overlap import Audiences
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import IterationCheckpoint, materialize


def movie_families(
    ratings: DataFrame, min_common: int = 3, min_similarity: float = 0.1
) -> DataFrame:
    """Assign each rated movie to a family: its connected component in the audience similarity graph.

    The family id is its smallest movie id. A movie with no edges forms a family of size one.
    """
    pairs = materialize(rated_pairs(ratings, by="movie_id"))
    edges = build_connectivity_edges(Audiences(pairs, min_common), min_similarity)
    members = connected_components(edges).toDF("movie_id", "component")
    families = members.groupBy("component").agg(
        F.min("movie_id").alias("least_id"), count("*").alias("size")
    )
    connected_movies = balanced_join(members, families, "component")
    return (
        pairs.select("movie_id")
        .distinct()
        .join(connected_movies, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "coalesce(least_id, movie_id) AS family_id",
            "coalesce(size, 1) AS family_size",
        )
    )


def dense_rating_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return the k-core: the largest subgraph in which every user and movie has at least ``min_degree`` neighbours.

    Nodes below the threshold are pruned iteratively. Only their edges are used to decrement neighbour
    degrees; when few nodes are pruned, they are broadcast to avoid shuffling the edges. Whenever half of
    the checkpointed edges have been pruned, the rest are checkpointed again so later iterations scan less data.
    """
    edge_state = IterationCheckpoint()
    edges, (num_stored_edges,) = edge_state.advance_measured(
        rated_pairs(ratings), "count(*)"
    )
    users = _CoreSide("user_id", min_degree)
    movies = _CoreSide("movie_id", min_degree)
    users.store(users.degrees(edges))
    movies.store(movies.degrees(users.edges_of_leavers(edges, "left_anti")))
    current_side, other_side = movies, users
    while current_side.leaving:
        other_side.lose(current_side.edges_of_leavers(edges))
        if other_side.leaving and 2 * current_side.remaining_edges <= num_stored_edges:
            retained_edges = other_side.edges_of_members(
                current_side.edges_of_members(edges, staying=True)
            )
            edges, (num_stored_edges,) = edge_state.advance_measured(
                retained_edges, "count(*)"
            )
        current_side, other_side = other_side, current_side
    edge_state.release()
    return union_members(users.members, movies.members).filter(
        col("degree") >= min_degree
    )


class _CoreSide:
    """K-core state for one side of the graph (users or movies). ``leaving`` counts the nodes to prune next."""

    def __init__(self, node: str, min_degree: int):
        self._node = node
        self._stays = f"degree >= {min_degree}"
        self._state = IterationCheckpoint()

    def degrees(self, edges: DataFrame) -> DataFrame:
        return edges.groupBy(self._node).agg(count("*").alias("degree"))

    def store(self, degrees: DataFrame) -> None:
        self.members, (self._count, self.leaving, self.remaining_edges) = (
            self._state.advance_measured(
                degrees,
                "count(*)",
                f"count_if(NOT {self._stays})",
                f"sum(IF({self._stays}, degree, 0))",
            )
        )

    def lose(self, pruned_edges: DataFrame) -> None:
        degree_updates = self.members.filter(self._stays).union(
            pruned_edges.select(self._node, lit(-1))
        )
        # Previously pruned nodes have only decrements, so they sum to a negative degree and are filtered out.
        self.store(
            degree_updates.groupBy(self._node)
            .agg(F.sum("degree").alias("degree"))
            .filter("degree >= 0")
        )

    def edges_of_leavers(self, edges: DataFrame, how: str = "left_semi") -> DataFrame:
        pruned_nodes = self.members.filter(f"NOT {self._stays}").select(self._node)
        return measured_join(edges, pruned_nodes, self._node, how, self.leaving)

    def edges_of_members(self, edges: DataFrame, staying: bool = False) -> DataFrame:
        members = self.members.filter(self._stays) if staying else self.members
        return measured_join(
            edges, members.select(self._node), self._node, "left_semi", self._count
        )


def union_members(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union users and movies into one DataFrame keyed by ``kind`` and ``member_id``."""
    user_rows, movie_rows = (
        nodes.withColumnRenamed(f"{kind}_id", "member_id").select(
            lit(kind).alias("kind"), "*"
        )
        for kind, nodes in (("user", users), ("movie", movies))
    )
    return user_rows.unionByName(movie_rows)
