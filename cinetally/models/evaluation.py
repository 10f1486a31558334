"""Train a model once and persist its output (``result``) along with its holdout metrics (``figures``)."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import first

from cinetally.models.ratings import predict_held_out_ratings, prediction_errors
from cinetally.models.recommend import Recommender, split_train_test
from cinetally.storage.scratch import ScratchSpace, new_folder

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Model output and metrics, stored as Parquet under these field names in the output folder (default: scratch)."""

    result: DataFrame
    figures: DataFrame


def evaluate_rating_model(
    ratings: DataFrame, output_dir: str | None = None
) -> EvaluationResult:
    """Predict each user's latest rating and compare the RMSE with a movie-mean baseline."""
    with ScratchSpace() as scratch:
        return _write_evaluation(
            predict_held_out_ratings(ratings, scratch), prediction_errors, output_dir
        )


def evaluate_recommender(
    ratings: DataFrame, output_dir: str | None = None
) -> EvaluationResult:
    """Generate recommendations for all users and compare the hit count with a popularity baseline."""
    with ScratchSpace() as scratch:
        training, held_out = split_train_test(ratings, scratch)
        model = Recommender(training)
        return _write_evaluation(
            model.recommend(), lambda recs: model.hits(recs, held_out), output_dir
        )


def _write_evaluation(
    result: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> EvaluationResult:
    spark = result.sparkSession
    folder = output_dir or new_folder(spark, "model").path

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    result = write_and_reload(result, "result")
    metrics, observation = compute_metrics(result), Observation()
    metrics = write_and_reload(
        metrics.observe(
            observation, *(first(name).alias(name) for name in metrics.columns)
        ),
        "figures",
    )
    log.info("Held-out figures: %s", observation.get)
    return EvaluationResult(result, metrics)
