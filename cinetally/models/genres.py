"""Infer a movie's genre from the users who rated it.

A user's genre affinity is how far the genre's share of their other movies exceeds the base rate. A movie's
signal is the mean affinity of its raters, which a linear discriminant converts to a probability.

Predictions are out-of-fold to prevent label leakage. Each fold of movies is scored by a model that excludes
that fold's labels from the affinities, the base rate, the discriminant and the tuning of its two
hyperparameters. All models share the same two passes over the ratings, with one set of columns per model.
"""

from __future__ import annotations

import math
from itertools import product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    exp,
    expr,
    lit,
    pmod,
    struct,
    var_pop,
    xxhash64,
)

from cinetally.operators.aggregates import rated_pairs, sum_columns
from cinetally.operators.skew import SkewProfile, balanced_join
from cinetally.storage.scratch import ScratchSpace, materialize

# Each model selects one value per hyperparameter. A movie with this many raters has half the weight of a rare one.
_HALF_WEIGHT_AUDIENCES = (100, 1000)
# Neutral pseudo-counts added to every user's history and every movie's audience.
_SHRINKAGES = (1, 10)
_PARAM_GRID = tuple(product(_HALF_WEIGHT_AUDIENCES, _SHRINKAGES))


def infer_genre(
    ratings: DataFrame, movies: DataFrame, genre: str, num_folds: int = 5
) -> DataFrame:
    """Return each rated movie with its ``has_genre`` label (null if it has no genres) and predicted ``probability``."""
    has_genre = bool_or(col("genres").contains(genre)).alias("has_genre")
    with ScratchSpace() as scratch:
        pairs = scratch.store(rated_pairs(ratings))
        labelled = scratch.store(
            pairs.groupBy("movie_id")
            .agg(count("*").alias("num_raters"))
            .join(
                movies.filter("genres <> ''").groupBy("movie_id").agg(has_genre),
                "movie_id",
                "left",
            )
            .withColumn("fold", pmod(xxhash64("movie_id"), lit(num_folds)))
        )
        scored = materialize(
            _compute_audience_signals(pairs, labelled, num_folds, scratch)
        )
    log_odds = array(*_fit_best_discriminants(scored, num_folds))[col("fold")]
    return scored.select(
        "movie_id",
        "num_raters",
        "has_genre",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _label_weight_columns(labelled: DataFrame, num_folds: int) -> dict[str, Column]:
    """Build a label's ``weight`` and weighted ``excess`` over the base rate, per fold and half-weight audience."""
    weights = {
        f"{fold}_{half_weight}": f"IF(fold <> {fold} AND has_genre IS NOT NULL, {half_weight} / ({half_weight} + num_raters), 0)"
        for fold, half_weight in product(range(num_folds), _HALF_WEIGHT_AUDIENCES)
    }
    label = "IF(has_genre, 1, 0)"
    base_rates = labelled.selectExpr(
        *(
            f"try_divide(sum({weight} * num_raters * {label}), sum({weight} * num_raters))"
            for weight in weights.values()
        )
    ).first()
    columns = {}
    for (name, weight), base_rate in zip(weights.items(), base_rates):
        columns[f"weight_{name}"] = expr(weight)
        columns[f"excess_{name}"] = expr(f"{weight} * ({label} - {base_rate or 0.0}D)")
    return columns


def _compute_audience_signals(
    pairs: DataFrame, labelled: DataFrame, num_folds: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``signals``, ordered by fold and then hyperparameters. Affinities exclude the movie's own label."""
    weight_columns = _label_weight_columns(labelled, num_folds)
    skew = SkewProfile(pairs)
    edges = balanced_join(pairs, labelled, "movie_id", skew=skew)
    user_totals = (
        edges.withColumns(weight_columns)
        .groupBy("user_id")
        .agg(struct(*sum_columns(*weight_columns)).alias("rater"))
    )

    def build_signal(name: str, shrinkage: int) -> Column:
        affinity = f"(rater.excess_{name} - excess_{name}) / (rater.weight_{name} - weight_{name} + {shrinkage})"
        return expr(f"sum({affinity}) / (count(*) + {shrinkage})")

    signals = [
        build_signal(f"{fold}_{half_weight}", shrinkage)
        for fold in range(num_folds)
        for half_weight, shrinkage in _PARAM_GRID
    ]
    with_raters = balanced_join(
        edges, scratch.store(user_totals), "user_id", skew=skew
    ).withColumns(weight_columns)
    return with_raters.groupBy(labelled.columns).agg(array(*signals).alias("signals"))


def _fit_best_discriminants(scored: DataFrame, num_folds: int) -> list[Column]:
    """Return a log-odds column per fold, using the hyperparameters with the best separation on the other folds."""
    moments = (
        scored.selectExpr(
            "has_genre", "fold", "posexplode(signals) AS (number, signal)"
        )
        .filter(f"number DIV {len(_PARAM_GRID)} <> fold")
        .groupBy("number", "has_genre")
        .agg(
            count("*").alias("size"),
            avg("signal").alias("centre"),
            var_pop("signal").alias("variance"),
        )
    )
    # Safe to collect: at most three rows per fold and hyperparameter combination.
    class_moments = {(row.number, row.has_genre): row for row in moments.collect()}
    discriminants = [
        _fit_fisher_discriminant(
            class_moments.get((index, True)),
            class_moments.get((index, False)),
            col("signals")[index],
        )
        for index in range(num_folds * len(_PARAM_GRID))
    ]
    candidates_by_fold = (
        discriminants[start : start + len(_PARAM_GRID)]
        for start in range(0, len(discriminants), len(_PARAM_GRID))
    )
    return [max(candidates, key=itemgetter(0))[1] for candidates in candidates_by_fold]


def _fit_fisher_discriminant(
    positive: Row | None, negative: Row | None, signal: Column
) -> tuple[float, Column]:
    """Return the Fisher criterion and log odds, given the signal's moments in the positive and negative classes."""
    sizes = [moments.size if moments else 0 for moments in (positive, negative)]
    prior = math.log((sizes[0] + 1) / (sizes[1] + 1))
    if not all(sizes):
        return 0.0, lit(prior)
    pooled_variance = (
        positive.size * positive.variance + negative.size * negative.variance
    ) / sum(sizes)
    mean_diff = positive.centre - negative.centre
    slope = mean_diff / max(pooled_variance, 1e-9)
    return mean_diff * slope, prior + slope * (
        signal - (positive.centre + negative.centre) / 2
    )
