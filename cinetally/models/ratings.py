"""Predict rating values and the probability that a rating is positive."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, greatest, least, lit, rint

from cinetally.functions.dates import epoch_seconds, is_valid_timestamp
from cinetally.functions.ratings import (
    HIGHEST_RATING,
    LOWEST_RATING,
    has_ids,
    is_liked,
    within_scale,
)
from cinetally.models.holdout import split_leave_last_out
from cinetally.models.offsets import BiasModel
from cinetally.operators.aggregates import get_latest_ratings
from cinetally.operators.skew import SkewProfile
from cinetally.storage.scratch import ScratchSpace, materialize


def predict_held_out_ratings(
    ratings: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return each user's held-out latest rating with the model's ``prediction`` and the movie mean as ``baseline``.

    Intermediate ratings are stored in ``scratch``, which may be released once the result has been written.
    """
    scratch = scratch or ScratchSpace()
    training, held_out = split_leave_last_out(
        get_latest_ratings(ratings.filter(within_scale())), scratch
    )
    training = scratch.store(training.drop("ts"))
    skew = SkewProfile(training.unionByName(held_out.drop("ts")))
    model = BiasModel.fit(training, skew)
    return model.transform(held_out, skew).select(
        "user_id",
        "movie_id",
        "rating",
        least(greatest("expected", lit(LOWEST_RATING)), lit(HIGHEST_RATING)).alias(
            "prediction"
        ),
        coalesce("movie_mean", lit(model.mean)).alias("baseline"),
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out ratings and the RMSE of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(prediction - rating, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - rating, 2))) AS baseline_rmse",
    )


def predict_liked_ratings(ratings: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``liked`` label and its predicted ``probability`` for each rating on or after the cutoff.

    A logistic regression maps the user and movie biases to a probability. Both the biases and
    the regression are trained only on ratings from before the cutoff.
    """
    valid_ratings = ratings.filter(has_ids() & within_scale() & is_valid_timestamp())
    is_before_cutoff = col("ts") < epoch_seconds(cutoff)
    training = valid_ratings.filter(is_before_cutoff).drop("ts")
    skew = SkewProfile(valid_ratings)
    model = BiasModel.fit(training, skew)
    probability = _fit_logistic_regression(
        model.leave_one_out(training, skew), ["user_offset", "movie_offset"]
    )
    return model.transform(valid_ratings.filter(~is_before_cutoff), skew).select(
        "user_id",
        "movie_id",
        "ts",
        is_liked().alias("liked"),
        probability.alias("probability"),
    )


def _fit_logistic_regression(training: DataFrame, features: list[str]) -> Column:
    # Biases rounded to two decimals have low cardinality, so fit on count-weighted bins instead of individual ratings.
    feature_bin = array(*(rint(col(feature) * 100) / 100 for feature in features))
    bin_counts = materialize(
        training.groupBy(
            feature_bin.alias("cell"), is_liked().cast("double").alias("label")
        ).count()
    )
    num_liked, total = bin_counts.selectExpr(
        "coalesce(sum(label * count), 0)", "coalesce(sum(count), 0)"
    ).first()
    if num_liked in (0, total):
        return lit((num_liked + 1) / (total + 2))
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    model = regression.fit(bin_counts.withColumn("features", array_to_vector("cell")))
    terms = (
        weight * col(name)
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    )
    log_odds = model.intercept + sum(terms)
    return 1 / (1 + exp(-log_odds))
