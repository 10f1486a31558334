"""Score user accounts for signs of rating manipulation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cinetally.functions.dates import is_valid_timestamp, time_bucket
from cinetally.functions.ratings import has_ids, has_movie, is_finite, within_scale
from cinetally.operators.aggregates import avg_rating_by_movie, rated_pairs, sum_columns
from cinetally.operators.histories import MIN_MOVIES, UserHistories
from cinetally.operators.skew import balanced_join
from cinetally.operators.times import with_rating_date
from cinetally.plans.charts import rating_bursts
from cinetally.session import run_concurrently
from cinetally.sources.lines import RATING_COLUMNS
from cinetally.storage.scratch import ScratchSpace, materialize

# Each weight is the maximum score from that signal alone. The last three are common among legitimate users.
SIGNAL_WEIGHTS = {
    "campaign": 0.95,
    "copied": 0.8,
    "haste": 0.7,
    "dissent": 0.4,
    "extremes": 0.2,
    "unlisted": 0.1,
}

_LOW_VOTE, _HIGH_VOTE = 1.0, 4.5
_DEVIATION_THRESHOLD_STARS = 2
_RAPID_RATING_SECONDS = 2
# Added to each user's rating count so that a single outlier does not produce a strong signal.
_SMOOTHING_PSEUDOCOUNT = 3


def suspicious_raters(
    ratings: DataFrame, movies: DataFrame, weights: Mapping[str, float] = SIGNAL_WEIGHTS
) -> DataFrame:
    """Return each user's suspicion ``score`` and its signals, all in [0, 1], plus the ``main_signal``.

    * ``campaign``: extreme ratings that agree with a one-sided burst of ratings for a movie.
    * ``copied``: similarity to a near-duplicate account's set of movies, if there is one. Requires at
      least 20 movies and is approximate: up to 1 in 500 matches at the similarity threshold is missed.
    * ``haste``: ratings submitted in rapid succession.
    * ``dissent``: ratings far from the movie's mean.
    * ``extremes``: ratings at or beyond the ends of the scale.
    * ``unlisted``: ratings for movie IDs missing from the catalogue.

    Signals are combined as independent evidence (noisy-OR). The score ranks accounts for review and
    is not a probability. Exact duplicate ratings are treated as redeliveries and counted once.
    """
    with ScratchSpace() as scratch:
        deduplicated = scratch.store(
            ratings.filter(has_ids()).select(*RATING_COLUMNS).distinct()
        )
        behavior_signals, copy_signal = run_concurrently(
            deduplicated.sparkSession,
            lambda: materialize(
                _compute_behavior_signals(deduplicated, movies, scratch)
            ),
            lambda: _compute_copy_signal(deduplicated),
        )
    signals = behavior_signals.join(copy_signal, "user_id", "left").fillna(
        {"copied": 0.0}
    )
    weighted_exprs = {name: f"{weight}D * {name}" for name, weight in weights.items()}
    score_expr = "1 - " + " * ".join(
        f"(1 - {expr})" for expr in weighted_exprs.values()
    )
    signal_structs = ", ".join(
        f"struct({expr} AS amount, '{name}' AS name)"
        for name, expr in weighted_exprs.items()
    )
    return signals.selectExpr(
        "user_id",
        "num_ratings",
        f"{score_expr} AS score",
        f"IF({score_expr} > 0, array_max(array({signal_structs})).name, NULL) AS main_signal",
        *SIGNAL_WEIGHTS,
    )


def _compute_behavior_signals(
    ratings: DataFrame, movies: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    listed_movies = (
        movies.filter(has_movie())
        .selectExpr("movie_id", "true AS is_listed")
        .distinct()
    )
    movie_stats = scratch.store(
        avg_rating_by_movie(ratings.filter(within_scale())).join(
            listed_movies, "movie_id", "full"
        )
    )
    bursts = scratch.store(
        rating_bursts(ratings).selectExpr(
            "movie_id", "rating_date", "avg_rating AS burst_mean"
        )
    )
    enriched = with_rating_date(ratings).withColumn(
        "rating", when(is_finite(), col("rating"))
    )
    enriched = balanced_join(enriched, movie_stats, "movie_id", "left")
    enriched = balanced_join(enriched, bursts, ["movie_id", "rating_date"], "left")

    conditions = {
        "campaign": f"""(rating <= {_LOW_VOTE} AND burst_mean <= {_LOW_VOTE} + 0.5)
                     OR (rating >= {_HIGH_VOTE} AND burst_mean >= {_HIGH_VOTE})""",
        "dissent": f"abs(rating - avg_rating) >= {_DEVIATION_THRESHOLD_STARS}",
        "extremes": f"rating <= {_LOW_VOTE} OR rating > {_HIGH_VOTE}",
        "unlisted": "is_listed IS NULL",
    }
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    user_counts = (
        enriched.groupBy(
            "user_id",
            when(is_valid_timestamp(), time_bucket(_RAPID_RATING_SECONDS)).alias(
                "moment"
            ),
        )
        .agg(count("*").alias("num_ratings"), *count_exprs)
        .groupBy("user_id")
        .agg(
            *sum_columns("num_ratings", *conditions),
            F.expr("sum(IF(moment IS NULL, 0, num_ratings - 1)) AS haste"),
        )
    )
    smoothed_signals = ("haste", "dissent", "extremes", "unlisted")
    # Take the square root because campaign accounts dilute one targeted rating with a few normal ones.
    return user_counts.selectExpr(
        "user_id",
        "num_ratings",
        "sqrt(campaign / num_ratings) AS campaign",
        *(
            f"{name} / (num_ratings + {_SMOOTHING_PSEUDOCOUNT}) AS {name}"
            for name in smoothed_signals
        ),
    )


def _compute_copy_signal(ratings: DataFrame) -> DataFrame:
    """Compute ``copied`` for users with at least ``MIN_MOVIES`` movies, without enumerating user pairs."""
    with ScratchSpace() as scratch:
        histories = UserHistories(
            scratch.store(rated_pairs(ratings, by="user_id", at_least=MIN_MOVIES))
        )
        users = balanced_join(
            histories.users, histories.resemblance(), "history", "left"
        )
    return users.selectExpr("user_id", "IF(holders > 1, 1D, similarity) AS copied")
