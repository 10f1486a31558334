"""Iterative scoring algorithms in which movie scores and user weights depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from cinetally.graph.blocks import Relay, UserBlocks, as_it_is
from cinetally.graph.linear import solve
from cinetally.operators.aggregates import liked_pairs, user_scores
from cinetally.storage.scratch import IterationCheckpoint, ScratchSpace


def debiased_movie_scores(
    ratings: DataFrame, reg_param: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return each movie's raw mean and its score adjusted for user bias.

    A score is modelled as the global mean plus a user bias plus a movie bias, fitted by least
    squares with L2 regularisation of strength ``reg_param``. The optimal user biases follow from the
    movie biases in closed form, which leaves one equation per movie.
    """
    with UserBlocks(user_scores(ratings)) as network, ScratchSpace() as scratch:
        global_mean = network.edges.agg(avg("score")).first()[0] or 0.0
        user_bias_relay = Relay(
            "overall",
            inward=lambda mean, score: score - mean,
            settle=lambda total, count: total / (count + reg_param),
            outward={
                "target": lambda user_bias, score: score - global_mean - user_bias,
                "total": lambda _, score: score,
            },
        )
        shrinkage_relay = user_bias_relay._replace(
            settle=lambda _, count: reg_param / (count + reg_param),
            outward={"doubt": as_it_is},
        )
        movies = (
            network.edges.select("movie_id")
            .distinct()
            .withColumn("overall", lit(global_mean))
        )
        system = network.relay(movies, user_bias_relay, shrinkage_relay).selectExpr(
            "movie_id",
            "num_raters",
            "total / num_raters AS plain_mean",
            f"num_raters + {reg_param}D AS diagonal",
            f"doubt + {reg_param}D AS margin",
            "target",
        )
        coupling_relay = Relay(
            "value", as_it_is, user_bias_relay.settle, {"coupled": as_it_is}
        )

        def propagate_biases(movie_biases: DataFrame) -> DataFrame:
            return network.relay(movie_biases, coupling_relay).drop("num_raters")

        solved = solve(
            scratch.store(system), propagate_biases, tolerance, base=global_mean
        )
    return solved.selectExpr(
        "movie_id", "num_raters", "plain_mean", "solution AS debiased_score"
    )


def trust_weighted_means(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each movie's mean score weighted by user trust.

    Trust starts at 1. After each iteration it is updated to ``n / (2 + s)``, where ``n`` is the user's
    number of scores and ``s`` is the sum of their squared deviations from the current movie means.
    """
    trust_relay = Relay(
        "trusted_mean",
        inward=lambda mean, score: (score - mean) * (score - mean),
        settle=lambda sum_squared_errors, count: count / (2 + sum_squared_errors),
        outward={
            "weighted": lambda user_trust, score: user_trust * score,
            "trust": as_it_is,
        },
    )
    with UserBlocks(user_scores(ratings)) as network:
        state = IterationCheckpoint()
        num_raters = F.count("*").alias("num_raters")
        means = state.advance(
            network.edges.groupBy("movie_id").agg(
                num_raters, avg("score").alias("trusted_mean")
            )
        )
        for _ in range(iterations - 1):
            totals = network.relay(means, trust_relay)
            means = state.advance(
                totals.selectExpr(
                    "movie_id", "num_raters", "weighted / trust AS trusted_mean"
                )
            )
    return means


def movie_walk_scores(
    ratings: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Compute PageRank over the liked movies: the stationary distribution of a random walk.

    With probability ``damping`` the walk moves from a movie to a user who likes it, then to a movie that
    user likes; otherwise it teleports to any liked movie. Solving for score divided by degree makes the system symmetric.
    """
    with UserBlocks(liked_pairs(ratings)) as network, ScratchSpace() as scratch:
        movie_degrees = scratch.store(
            network.edges.groupBy("movie_id").agg(F.count("*").alias("num_fans"))
        )
        system = movie_degrees.selectExpr(
            "*",
            "num_fans AS diagonal",
            f"{1 - damping}D * num_fans AS margin",
            "1D AS target",
        )
        transition_relay = Relay(
            "value",
            as_it_is,
            lambda total, count: total / count,
            {"arriving": as_it_is},
        )

        def propagate_scores(scores_per_edge: DataFrame) -> DataFrame:
            return network.relay(scores_per_edge, transition_relay).selectExpr(
                "movie_id", f"{damping}D * arriving AS coupled"
            )

        # Halve the tolerance because normalising by the total can double the error.
        solved = solve(system, propagate_scores, tolerance / 2)
    raw_score = col("solution") * col("num_fans")
    return solved.select(
        "movie_id",
        "num_fans",
        (raw_score / solved.agg(F.sum(raw_score)).scalar()).alias("score"),
    )
