"""Recommend movies using item-to-item association rules mined from rating co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit

from cinetally.functions.dates import is_valid_timestamp
from cinetally.functions.ratings import has_ids
from cinetally.models.holdout import split_leave_last_out
from cinetally.operators.neighbours import find_nearest_neighbours
from cinetally.operators.overlap import Audiences, both_directions
from cinetally.operators.ranking import with_running_totals
from cinetally.operators.skew import SkewProfile, balanced_join
from cinetally.operators.unseen import top_k_unseen
from cinetally.storage.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

# A movie's rules are batched into arrays of at most this length.
_RULES_PER_ROW = 4096


def split_train_test(
    ratings: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split user-movie pairs with valid timestamps, holding out the latest pair of each user with enough history."""
    pairs = (
        ratings.filter(has_ids() & is_valid_timestamp())
        .groupBy("user_id", "movie_id")
        .agg(F.max("ts").alias("ts"))
    )
    training, held_out = split_leave_last_out(pairs, scratch)
    return training.drop("ts"), held_out.drop("ts")


class Recommender:
    """Association rule recommender trained on distinct ``(user_id, movie_id)`` pairs, with exact co-occurrence counts.

    A rule A -> B requires at least ``min_common`` users who rated both movies, regardless of history
    length, and a confidence of at least ``min_confidence``. Confidence is their share of A's audience,
    with ``shrinkage`` added to the denominator to discount small samples. A movie's score for a user
    is the sum over all rules from their history. When many accounts share a very long history, the
    rule count grows quadratically with its length; set ``max_rules`` to keep only each movie's top rules.
    """

    def __init__(
        self,
        pairs: DataFrame,
        min_common: int = 6,
        min_confidence: float = 0.1,
        shrinkage: int = 50,
        max_rules: int | None = None,
    ):
        self.pairs = materialize(pairs)
        self._skew = SkewProfile(self.pairs)
        self._users = materialize(
            self.pairs.groupBy("user_id").agg(count("*").alias("num_seen"))
        )
        audience_sizes = self.pairs.groupBy("movie_id").agg(
            count("*").alias("audience")
        )
        ranked = with_running_totals(
            audience_sizes, [desc("audience"), "movie_id"], {"position": lit(1)}
        )
        self.popularity, (self.num_movies,) = materialize_with_metrics(
            ranked.drop("audience"), "count(*)"
        )
        audiences = Audiences(self.pairs, min_common)
        if max_rules is None:
            overlaps = both_directions(audiences.overlaps())
        else:
            # A movie's rules share a denominator, so ranking by co-occurrence count also ranks by confidence.
            neighbours = find_nearest_neighbours(audiences, max_rules, by="common")
            overlaps = balanced_join(
                neighbours, audiences.movies, "movie_id", costly=True
            )
        rules = overlaps.selectExpr(
            "movie_id",
            "other_movie_id",
            f"common / (audience + {shrinkage}) AS confidence",
        )
        self.rules = materialize(rules.filter(col("confidence") >= min_confidence))

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unseen movies, falling back to popularity when the rules yield too few."""
        # Rules are shuffled once per rater of their movie, so use the narrowest numeric types that fit.
        position = "int(position)" if self.num_movies < 2**31 else "position"
        # Fixed-point scores (millionths) make the sum order-independent, so results are deterministic.
        boost = expr(f"struct({position} AS position, int(confidence * 1e6) AS score)")
        boosts = (
            balanced_join(
                self.rules,
                self.popularity.toDF("other_movie_id", "position"),
                "other_movie_id",
            )
            .groupBy("movie_id", expr(f"position DIV {_RULES_PER_ROW}"))
            .agg(collect_list(boost).alias("boosts"))
            .select("movie_id", "boosts")
        )
        movies = materialize(self.popularity.join(boosts, "movie_id", "left"))
        seen = balanced_join(self.pairs, movies, "movie_id", skew=self._skew)
        users = self._users.selectExpr(
            "*", "1L AS first_position", f"{self.num_movies}L AS last_position"
        )
        recommendations = top_k_unseen(
            self.popularity, users, seen.drop("movie_id"), k, self._skew.of("user_id")
        )
        return recommendations.select("user_id", "place", "movie_id")

    def hits(
        self, recommendations: DataFrame, held_out: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return one row counting held-out pairs, model hits and baseline hits (the ``k`` most rated unseen movies)."""
        targets = balanced_join(
            held_out,
            self.popularity.selectExpr("movie_id", "position AS wanted"),
            "movie_id",
        )
        seen = balanced_join(
            self.pairs, self.popularity, "movie_id", skew=self._skew
        ).select("user_id", "position")
        seen_counts = (
            balanced_join(
                seen, materialize(targets.drop("movie_id")), "user_id", skew=self._skew
            )
            .groupBy("user_id", "wanted")
            .agg(expr("count_if(position < wanted) AS seen_before"))
        )
        baseline_hits = seen_counts.filter(f"wanted - seen_before <= {k}")
        model_hits = recommendations.join(held_out, ["user_id", "movie_id"])
        return held_out.agg(count("*").alias("held_out")).withColumns(
            {
                "model_hits": model_hits.agg(count("*")).scalar(),
                "baseline_hits": baseline_hits.agg(count("*")).scalar(),
            }
        )
