"""Community detection on the graph of users and liked movies, using bipartite modularity (Barber, 2007).

Modularity is the fraction of edges within communities minus the fraction expected at random.
Unlike majority-vote label propagation, it stops a very popular movie from pulling all nodes into one community.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cinetally.graph.groups import union_members
from cinetally.graph.network import RatingNetwork
from cinetally.operators.aggregates import liked_pairs, sum_columns
from cinetally.operators.skew import HotKeys, balanced_join
from cinetally.storage.scratch import IterationCheckpoint, ScratchSpace

log = logging.getLogger(__name__)


def taste_communities(
    ratings: DataFrame, resolution: float = 1.0, min_gain: float = 0.01
) -> DataFrame:
    """Return the community of each user and movie with a like, along with its user and movie counts.

    Each movie starts in its own community. Each iteration moves users, then movies, to the neighbouring
    community with the highest modularity gain, then merges communities where that improves modularity.
    Iteration stops once the gain is below ``min_gain``. A higher ``resolution`` produces more,
    smaller communities. Each community is labelled with the id of its seed movie.
    """
    with RatingNetwork(liked_pairs(ratings)) as network, ScratchSpace() as scratch:
        degree = count("*").alias("degree")
        user_degrees = scratch.store(network.edges.groupBy("user_id").agg(degree))
        movie_degrees, (num_likes,) = scratch.store_measured(
            network.edges.groupBy("movie_id").agg(degree), "coalesce(sum(degree), 1)"
        )
        null_model_scale = resolution / num_likes
        label_state, user_state, vote_state, movie_state, flow_state, volume_state = (
            IterationCheckpoint() for _ in range(6)
        )
        labels = movie_degrees.selectExpr(
            "movie_id", "movie_id AS community", "degree AS volume"
        )
        best_modularity = -resolution
        while True:
            vote_splits = _count_community_edges(
                network.from_movies(label_state.advance(labels)),
                user_degrees,
                network.skew.of("user_id"),
            )
            user_assignments = (
                _select_best_communities(votes, "user", null_model_scale)
                for votes in vote_splits
            )
            users = user_state.advance(reduce(DataFrame.union, user_assignments))
            vote_splits = _count_community_edges(
                network.from_users(_with_volume(users)),
                movie_degrees,
                network.skew.of("movie_id"),
            )
            votes = vote_state.advance(reduce(DataFrame.union, vote_splits))
            movies = movie_state.advance(
                _select_best_communities(votes, "movie", null_model_scale)
            )
            flows = flow_state.advance(_aggregate_community_flows(votes, movies))
            volumes, (modularity,) = volume_state.advance_measured(
                _compute_community_volumes(flows),
                f"coalesce(sum(inside - {null_model_scale}D * given * received), 0) / {num_likes}",
            )
            log.info("Modularity of the taste communities: %.4f", modularity)
            if modularity < best_modularity + min_gain:
                break
            best_modularity = modularity
            with_merge_targets = balanced_join(
                movies,
                _select_merge_targets(flows, volumes, null_model_scale, scratch),
                "community",
                "left",
            )
            merged = with_merge_targets.selectExpr(
                "movie_id", "degree", "coalesce(host, community) AS community"
            )
            labels = _with_volume(scratch.store(merged))
    for state in (label_state, vote_state, flow_state, volume_state):
        state.release()

    members = union_members(users, movies).withColumnRenamed(
        "community", "community_id"
    )
    sizes = members.groupBy("community_id").agg(
        expr("count_if(kind = 'user') AS community_users"),
        expr("count_if(kind = 'movie') AS community_movies"),
    )
    return balanced_join(members, sizes, "community_id").select(
        "kind", "member_id", "community_id", "community_users", "community_movies"
    )


def _with_volume(nodes: DataFrame) -> DataFrame:
    """Replace each node's ``degree`` with ``volume``, its community's total degree on that side of the graph."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return balanced_join(nodes.drop("degree"), volumes, "community")


def _count_community_edges(
    edges: DataFrame, degrees: DataFrame, hot_keys: HotKeys
) -> list[DataFrame]:
    """Count ``likes`` per node and community, returning one DataFrame for regular keys, then one for any hot keys.

    Edges with regular keys are shuffled once, then counted and compared within their partition.
    """
    edge_splits = (
        split
        for split in hot_keys.gather(
            edges.select(*hot_keys.keys, "community", "volume")
        )
        if split is not None
    )
    vote_splits = (
        split.groupBy(split.columns).agg(count("*").alias("likes"))
        for split in edge_splits
    )
    return [
        votes.join(split_degrees, hot_keys.keys)
        for votes, split_degrees in zip(vote_splits, hot_keys.set_apart(degrees))
    ]


def _select_best_communities(
    votes: DataFrame, side: str, null_model_scale: float
) -> DataFrame:
    """Select the community with the highest modularity gain for each node on one side of the graph.

    Gains on the same side are independent, so all nodes can move at once without reducing modularity.
    """
    best_community = expr(
        f"min(struct({null_model_scale}D * degree * volume - likes AS loss, community)).community AS community"
    )
    return votes.groupBy(f"{side}_id", "degree").agg(best_community)


def _aggregate_community_flows(movie_votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Sum the ``likes`` from users in each ``source`` community to movies in each ``target`` community."""
    targets = movies.selectExpr("movie_id", "community AS target")
    sources = movie_votes.selectExpr("movie_id", "community AS source", "likes")
    return (
        balanced_join(sources, targets, "movie_id")
        .groupBy("source", "target")
        .agg(*sum_columns("likes"))
    )


def _compute_community_volumes(flows: DataFrame) -> DataFrame:
    """Sum each community's likes: ``given`` by its users, ``received`` by its movies and internal (``inside``)."""
    endpoints = flows.selectExpr(
        "stack(2, source, likes, 0L, IF(source = target, likes, 0L), target, 0L, likes, 0L)"
        " AS (community, given, received, inside)"
    )
    return endpoints.groupBy("community").agg(
        *sum_columns("given", "received", "inside")
    )


def _select_merge_targets(
    flows: DataFrame, volumes: DataFrame, null_model_scale: float, scratch: ScratchSpace
) -> DataFrame:
    """Select each community's merge target (``host``): the larger community with the highest positive gain.

    A community that is itself a merge target is not merged into another.
    """
    community_edges = (
        flows.filter("source <> target")
        .selectExpr(
            "least(source, target) AS a", "greatest(source, target) AS b", "likes"
        )
        .groupBy("a", "b")
        .agg(*sum_columns("likes"))
    )
    for endpoint in "ab":
        stats_expr = f"struct(given + received AS size, community, given, received) AS of_{endpoint}"
        community_edges = balanced_join(
            scratch.store(community_edges),
            volumes.selectExpr(f"community AS {endpoint}", stats_expr),
            endpoint,
        ).drop(endpoint)
    merge_targets = scratch.store(
        community_edges.selectExpr(
            "least(of_a, of_b) AS guest", "greatest(of_a, of_b) AS host", "likes"
        )
        .selectExpr(
            "guest.*",
            "likes",
            "host.given AS host_given",
            "host.received AS host_received",
            "host",
        )
        .withColumn("host", col("host.community"))
        .withColumn(
            "loss",
            expr(
                f"{null_model_scale}D * given * host_received + {null_model_scale}D * host_given * received - likes"
            ),
        )
        .filter("loss < 0")
        .groupBy("community")
        .agg(expr("min(struct(loss, host)).host AS host"))
    )
    return merge_targets.join(
        merge_targets.selectExpr("host AS community").distinct(),
        "community",
        "left_anti",
    )
