"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cinetally.models import evaluation, forecast, genres, ratings, segments, suspicion
from cinetally.plans.reports import COMEDY
from cinetally.sources.tables import read_movies, read_ratings


def predict_held_out_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each user's held-out latest rating, and save the RMSE of the model and the movie-mean baseline."""
    return evaluation.evaluate_rating_model(
        read_ratings(spark, data_dir), output_dir
    ).result.drop("baseline")


def rating_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the rating model and the movie-mean baseline, as one row to track over time."""
    return evaluation.evaluate_rating_model(read_ratings(spark, data_dir)).figures


def recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen movies per user, and save the hit counts of the model and the popularity baseline."""
    return evaluation.evaluate_recommender(
        read_ratings(spark, data_dir), output_dir
    ).result


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout hit counts of the recommender and the popularity baseline, as one row to track over time."""
    return evaluation.evaluate_recommender(read_ratings(spark, data_dir)).figures


def predict_liked_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the probability of 3 stars or more for each rating on or after ``cutoff``, training on earlier ones."""
    return ratings.predict_liked_ratings(read_ratings(spark, data_dir), cutoff)


def infer_comedy_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each movie is a comedy from its raters, to impute missing genres."""
    inferred = genres.infer_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), COMEDY
    )
    return inferred.withColumnRenamed("has_genre", "is_comedy")


def cluster_raters_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by genre profile."""
    return segments.cluster_raters_by_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def forecast_december_ratings(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast each movie's rating count for December of ``year``, using data up to the end of November."""
    return forecast.forecast_december_ratings(read_ratings(spark, data_dir), year)


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for coordinated voting, copied histories and bot-like activity, and list the reasons."""
    return suspicion.suspicious_raters(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
