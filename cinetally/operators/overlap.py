"""Exact co-occurrence metrics for movie pairs with enough raters in common.

This is a row-wise sparse matrix product: each movie receives compressed batches of the more popular
movies its raters also rated, and counts them locally. Only candidate pairs that can qualify are
shuffled, and the most rated movie, which has no more popular partner, requires no work.

Three lossless pruning rules reduce the remaining work:

* A movie with fewer raters than the required overlap cannot be in any pair.
* Two audiences of very different size cannot reach a required Jaccard similarity.
* Each movie defers up to ``min_common - 1`` of its heaviest raters, and a user generates no pair for
  two movies that both defer them. Deferred users alone are too few to qualify a pair, so every
  qualifying pair is still generated by another user, and their contribution is then added from the
  two short lists. A user who rated the whole catalogue thus generates no pairs, yet counts in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
)

from cinetally.operators.meetings import TopKSpec, PopularityIndex, count_cooccurrences
from cinetally.operators.pairs import BLOCK_SIZE, partner_lists, explode_partners
from cinetally.operators.ranking import top_k_per_group, with_running_totals
from cinetally.operators.sizes import bounded_task_count, fits_broadcast
from cinetally.operators.skew import SkewProfile, balanced_join
from cinetally.session import run_concurrently
from cinetally.storage.scratch import materialize, materialize_with_metrics

RATERS_PER_LANE = 20_000

# Maps each output column to a mergeable aggregate (sum, min or max) and its SQL input over ``a.score`` and ``b.score``.
AggregateSpecs = Mapping[str, tuple[str, str]]

_PAIR_COLUMNS = ("movie_a", "movie_b", "audience_a", "audience_b")
_NUM_PAIRS_SQL = "sum(history / 2 * (history - 1))"


class Audiences:
    """Rater sets of the movies with at least ``min_common`` raters, with heavy users tracked separately.

    ``edges`` is a materialized table with one row per ``user_id`` and ``movie_id``, plus a ``score`` if the
    aggregates need one. The last two arguments control how finely long histories and large audiences are
    partitioned; they affect performance, not the result. Shuffle volume is lowest when the edges are
    clustered by movie, as in the output of ``rated_pairs`` keyed by movie.
    """

    def __init__(
        self,
        edges: DataFrame,
        min_common: int,
        block_size: int = BLOCK_SIZE,
        raters_per_lane: int = RATERS_PER_LANE,
    ):
        self.min_common = min_common
        self._block_size = block_size
        self._per_lane = raters_per_lane
        self._values = [
            column for column in edges.columns if column not in ("user_id", "movie_id")
        ]
        movie_counts = (
            edges.groupBy("movie_id")
            .agg(count("*").alias("audience"))
            .filter(f"audience >= {min_common}")
        )
        user_counts = edges.groupBy("user_id").agg(count("*").alias("history"))
        order_by = [desc("audience"), desc("movie_id")]
        metrics = ("max(history)", "sum(history)", _NUM_PAIRS_SQL)
        self._ranked, (self._histories, (self._longest, num_edges, self._num_pairs)) = (
            run_concurrently(
                edges.sparkSession,
                lambda: materialize(
                    with_running_totals(movie_counts, order_by, {"rank": lit(1)})
                ),
                lambda: materialize_with_metrics(
                    user_counts, *(f"coalesce({metric}, 0)" for metric in metrics)
                ),
            )
        )
        self.movies = self._ranked.drop("rank")
        self.skew = SkewProfile(edges)
        self._popularity = PopularityIndex(self._ranked, raters_per_lane)
        ranks = self._ranked.select("movie_id", "rank")
        if fits_broadcast(ranks):
            self._edges = edges.join(ranks, "movie_id")
        else:
            self._edges = self.skew.of("movie_id").join(edges, ranks)

        # A user is heavy if their pairs alone outnumber all edges, so there are fewer than sqrt(num_edges) of them.
        self._heavy_from = max(block_size, math.isqrt(2 * num_edges)) + 1
        self.heavy_edges = None
        if self._longest >= self._heavy_from:
            heavy_users = materialize(
                self._histories.filter(f"history >= {self._heavy_from}")
            )
            heavy_user_edges = balanced_join(
                edges, heavy_users, "user_id", skew=self.skew
            )
            self.heavy_edges = materialize(
                balanced_join(heavy_user_edges, ranks, "movie_id", costly=True)
            )

    def overlaps(
        self,
        min_similarity: float = 0.0,
        figures: AggregateSpecs | None = None,
        *,
        hold_back_all: bool = False,
        nearest: TopKSpec | None = None,
    ) -> DataFrame:
        """Return each qualifying pair once, with audience sizes, ``common``, Jaccard ``similarity`` and ``figures``.

        ``movie_a`` is the less rated of the two. With ``hold_back_all``, heavy users are counted but generate
        no pairs, which omits pairs whose common raters are all heavy. With ``nearest``, pairs known to be
        outside the top k of both movies are pruned during counting.
        """
        figures = {"common": ("sum", "users"), **(figures or {})}
        edges = self._edges
        deferred = None
        num_pairs = self._num_pairs
        regular_users = self._histories.filter(f"history < {self._heavy_from}")
        sizes = regular_users.selectExpr("user_id", "history AS size", "0L AS passives")
        if self.heavy_edges is not None:
            deferred = _select_deferred_raters(
                self.heavy_edges,
                self._values,
                None if hold_back_all else self.min_common - 1,
            )
            heavy_users = materialize(
                self.heavy_edges.select("user_id", "history").distinct()
            )
            fully_deferred = (
                heavy_users
                if hold_back_all
                else heavy_users.orderBy(desc("history")).limit(self.min_common - 1)
            )
            num_pairs -= fully_deferred.selectExpr(_NUM_PAIRS_SQL).first()[0] or 0
            flagged_edges = balanced_join(
                self.heavy_edges, deferred.drop("held"), "movie_id", "left"
            ).selectExpr(
                *edges.columns, "((history, user_id) >= lightest) IS TRUE AS is_held"
            )
            regular_edges = balanced_join(
                edges, heavy_users, "user_id", "left_anti", skew=self.skew
            )
            edges = regular_edges.withColumn("is_held", lit(False)).unionByName(
                flagged_edges
            )
            sizes = sizes.union(
                flagged_edges.groupBy("user_id").agg(count("*"), count_if("is_held"))
            )
        partners_df = partner_lists(
            edges.withColumn("standing", -col("rank")),
            "user_id",
            ["standing", *self._values],
            passive=None if deferred is None else "is_held",
            largest=self._longest,
            sizes=sizes,
            block_size=self._block_size,
        ).selectExpr(
            "-a.standing AS rank",
            "xxhash64(user_id) AS user",
            "partners.standing AS standings",
            *(f"double(a.{name}) AS a_{name}" for name in self._values),
            *(
                f"CAST(partners.{name} AS ARRAY<DOUBLE>) AS b_{name}"
                for name in self._values
            ),
        )
        shards = self._lanes(deferred, min_similarity)
        cooccurrences = explode_partners(
            count_cooccurrences(
                partners_df,
                shards,
                self._popularity,
                self._values,
                num_pairs,
                min_similarity,
                nearest,
            )
        )

        def threshold_sql(common_sql: str) -> str:
            return f"{common_sql} >= {self.min_common} AND {_jaccard_sql(common_sql)} >= {min_similarity}D"

        pair_stats = self._tallied(cooccurrences, shards, figures).filter(
            threshold_sql("least(common + may_gain, audience_a)")
        )
        if deferred is not None:
            pair_stats = materialize(pair_stats)
            deferred_inputs = _join_common_deferred_raters(
                pair_stats.filter("may_gain > 0"), deferred
            ).selectExpr(*_PAIR_COLUMNS, *_aggregate_input_exprs(figures))
            pair_stats = (
                pair_stats.drop("may_gain")
                .unionByName(deferred_inputs)
                .groupBy(*_PAIR_COLUMNS)
                .agg(*_aggregate_exprs(figures))
            )
        qualifying = pair_stats.filter(threshold_sql("common"))
        return qualifying.selectExpr(
            *_PAIR_COLUMNS, *figures, f"{_jaccard_sql('common')} AS similarity"
        )

    def _lanes(self, deferred: DataFrame | None, min_similarity: float) -> DataFrame:
        """Return one row per shard (``lane``) in which a movie's partners are counted; popular movies have several."""
        movies = self._ranked.withColumn("num_held", lit(0))
        if deferred is not None:
            deferred_counts = deferred.selectExpr("movie_id", "size(held) AS num_held")
            movies = self._ranked.join(deferred_counts, "movie_id", "left").fillna(
                {"num_held": 0}
            )
        # Counts are final for a single-shard movie. With several shards, partial counts must be summed before pruning.
        min_count_sql = f"greatest({self.min_common}, floor({min_similarity}D * audience)) - num_held"
        return movies.selectExpr(
            "rank",
            f"explode(sequence(0L, (audience - 1) DIV {self._per_lane})) AS lane",
            "bigint(movie_id) AS movie_a",
            "audience AS audience_a",
            "bigint(num_held) AS may_gain",
            f"IF(audience > {self._per_lane}, 1, {min_count_sql}) AS needed",
        )

    def _tallied(
        self, cooccurrences: DataFrame, shards: DataFrame, figures: AggregateSpecs
    ) -> DataFrame:
        """Aggregate ``figures`` for the pairs that can reach ``min_common`` with up to ``may_gain`` deferred raters."""
        can_qualify = f"common + may_gain >= {self.min_common}"
        entries = cooccurrences.select("movie_a", "audience_a", "may_gain", "b.*")
        candidates = entries.filter(f"{can_qualify} OR audience_a > {self._per_lane}")
        side_structs = {
            side: struct(*(col(f"{side}_{name}").alias(name) for name in self._values))
            for side in "ab"
        }
        partner_keys = ["rank", "lane"]
        pair_keys = ["movie_a", "audience_a", "may_gain", *partner_keys]
        agg_inputs = candidates.withColumns(side_structs).selectExpr(
            *pair_keys, *_aggregate_input_exprs(figures)
        )
        if not self._values:
            # The counts are pre-aggregated, so one shuffle serves both the shard merge and the partner id join.
            agg_inputs = agg_inputs.repartition(
                bounded_task_count(agg_inputs), *partner_keys
            )
        pair_stats = (
            agg_inputs.groupBy(pair_keys)
            .agg(*_aggregate_exprs(figures))
            .filter(can_qualify)
        )
        joined = pair_stats.join(
            shards.selectExpr(
                *partner_keys, "movie_a AS movie_b", "audience_a AS audience_b"
            ),
            partner_keys,
        )
        id_casts = {
            name: col(name).cast(self.movies.schema["movie_id"].dataType)
            for name in ("movie_a", "movie_b")
        }
        return joined.withColumns(id_casts).select(*_PAIR_COLUMNS, "may_gain", *figures)


def audience_overlaps(
    edges: DataFrame,
    min_common: int,
    *,
    min_similarity: float = 0.0,
    figures: AggregateSpecs | None = None,
    **partition_options: int,
) -> DataFrame:
    """Build ``Audiences`` from the edges and return its ``overlaps``."""
    return Audiences(edges, min_common, **partition_options).overlaps(
        min_similarity, figures
    )


def both_directions(overlaps: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``movie_id``, its ``audience`` and ``other_movie_id``."""
    return overlaps.selectExpr(
        "stack(2, movie_a, audience_a, movie_b, movie_b, audience_b, movie_a) AS (movie_id, audience, other_movie_id)",
        "common",
        "similarity",
    )


def _jaccard_sql(common_sql: str) -> str:
    return f"{common_sql} / (audience_a + audience_b - {common_sql})"


def _aggregate_input_exprs(figures: AggregateSpecs) -> list[str]:
    return [f"{input_sql} AS {name}" for name, (_, input_sql) in figures.items()]


def _aggregate_exprs(figures: AggregateSpecs) -> list[Column]:
    return [
        expr(f"{aggregate}({name}) AS {name}")
        for name, (aggregate, _) in figures.items()
    ]


def _select_deferred_raters(
    heavy_edges: DataFrame, value_cols: list[str], max_raters: int | None
) -> DataFrame:
    """Collect each movie's heaviest raters into ``held``, with their minimum ``(history, user_id)`` as ``lightest``."""
    if max_raters is not None:
        heavy_edges = top_k_per_group(
            heavy_edges, ["movie_id"], [desc("history"), desc("user_id")], max_raters
        )
    raters = collect_list(struct("user_id", *value_cols)).alias("held")
    return materialize(
        heavy_edges.groupBy("movie_id").agg(
            raters, expr("min((history, user_id)) AS lightest")
        )
    )


def _join_common_deferred_raters(pairs: DataFrame, deferred: DataFrame) -> DataFrame:
    """Return one row per pair and user deferred by both of its movies, with structs ``a`` and ``b``."""
    skew = SkewProfile(pairs)
    for side in "ab":
        lookup = deferred.selectExpr(
            f"movie_id AS movie_{side}",
            f"held AS held_{side}",
            f"held.user_id AS users_{side}",
        )
        pairs = balanced_join(pairs, lookup, f"movie_{side}", skew=skew)
    return pairs.selectExpr(
        "*", "1L AS users", "explode(array_intersect(users_a, users_b)) AS user_id"
    ).selectExpr(
        "*",
        *(
            f"element_at(held_{side}, int(array_position(users_{side}, user_id))) AS {side}"
            for side in "ab"
        ),
    )
