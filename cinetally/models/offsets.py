"""Model a rating as the global mean plus a movie bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from cinetally.functions.ratings import HIGHEST_RATING, LOWEST_RATING
from cinetally.operators.skew import SkewProfile, balanced_join
from cinetally.storage.scratch import IterationCheckpoint


@dataclass(frozen=True)
class BiasModel:
    """Materialized biases, ``user_offset`` and ``movie_offset``, each with a ``weight`` (rating count plus shrinkage).

    The tables also hold the unadjusted mean rating, as ``user_mean`` and ``movie_mean``.
    """

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        skew: SkewProfile,
        shrinkage: float = 3.0,
        num_iterations: int = 2,
    ) -> BiasModel:
        """Alternately fit movie and user biases, regularized toward zero as if by ``shrinkage`` neutral ratings."""
        mean = (
            ratings.agg(avg("rating")).first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )
        checkpoints = {"user": IterationCheckpoint(), "movie": IterationCheckpoint()}

        def fit_biases(df: DataFrame, entity: str, fixed_entity: str) -> DataFrame:
            weight = count("*") + shrinkage
            bias = F.sum(col("rating") - mean - col(f"{fixed_entity}_offset")) / weight
            stats = {"offset": bias, "weight": weight, "mean": avg("rating")}
            agg_exprs = (stat.alias(f"{entity}_{name}") for name, stat in stats.items())
            return checkpoints[entity].advance(
                df.groupBy(f"{entity}_id").agg(*agg_exprs)
            )

        def run_iteration(with_user_biases: DataFrame) -> tuple[DataFrame, DataFrame]:
            movie_biases = fit_biases(with_user_biases, "movie", "user")
            return (
                fit_biases(
                    balanced_join(ratings, movie_biases, "movie_id", skew=skew),
                    "user",
                    "movie",
                ),
                movie_biases,
            )

        users, movies = run_iteration(ratings.withColumn("user_offset", lit(0.0)))
        for _ in range(num_iterations - 1):
            users, movies = run_iteration(
                balanced_join(ratings, users, "user_id", skew=skew)
            )
        return cls(mean, users, movies)

    def transform(self, df: DataFrame, skew: SkewProfile) -> DataFrame:
        """Add both biases and the ``expected`` rating. Unseen users and movies get a bias of 0."""
        joined = balanced_join(df, self.movies, "movie_id", "left", skew=skew)
        joined = balanced_join(joined, self.users, "user_id", "left", skew=skew)
        filled = joined.fillna(0.0, ["user_offset", "movie_offset"])
        return filled.withColumn(
            "expected", self.mean + col("user_offset") + col("movie_offset")
        )

    def leave_one_out(self, training: DataFrame, skew: SkewProfile) -> DataFrame:
        """Return the training rows with biases that exclude each row's own contribution.

        These resemble the biases of an unseen rating, so a downstream model can be calibrated on them.
        """
        residual = col("rating") - col("expected")
        adjusted_biases = {
            f"{entity}_offset": col(f"{entity}_offset")
            - residual / (col(f"{entity}_weight") - 1)
            for entity in ("user", "movie")
        }
        return (
            self.transform(training, skew).withColumns(adjusted_biases).drop("expected")
        )
