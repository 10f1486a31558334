"""Entry points that run the batch jobs against a data directory.

Each run writes to a new scratch directory that exists for the lifetime of the application. To
persist a job's output, call the job directly with an output path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import archive, ingest, reports, upserts
from cinetally.jobs.reach import GenreReachSketches
from cinetally.jobs.totals import MovieTotals
from cinetally.sources.deliveries import delivery_cutoffs
from cinetally.sources.tables import (
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
)
from cinetally.sources.text import MOVIES_FILE, RATINGS_FILE, restore_input_folder
from cinetally.storage import scratch


def _create_output_dir(spark: SparkSession) -> str:
    return scratch.new_folder(spark, "output").path


def _publish_report(
    spark: SparkSession, data_dir: str, report: reports.Report
) -> DataFrame:
    (result,) = reports.publish_reports(
        spark,
        [report],
        restore_input_folder(spark, data_dir),
        _create_output_dir(spark),
    )
    return result


def _ingest(
    spark: SparkSession,
    data_dir: str,
    file_name: str,
    ingest_fn: Callable[..., DataFrame],
) -> DataFrame:
    return ingest_fn(
        spark,
        f"{restore_input_folder(spark, data_dir, file_name)}/{file_name}",
        _create_output_dir(spark),
    )


def run_genre_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four genre reports from the raw files and return their output lines."""
    return reports.run_genre_reports(
        spark, restore_input_folder(spark, data_dir), _create_output_dir(spark)
    )


def run_line_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three line-match reports from the raw files and return their output lines."""
    return reports.run_line_match_reports(
        spark, restore_input_folder(spark, data_dir), _create_output_dir(spark)
    )


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the titles of the 25 most rated movies."""
    return _publish_report(spark, data_dir, reports.MOST_RATED)


def count_rated_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of comedy entries whose highest rating is 3 or more."""
    return _publish_report(spark, data_dir, reports.COMEDIES)


def top_rated_in_genre_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the titles of the 10 romances with the highest average December rating."""
    return _publish_report(spark, data_dir, reports.ROMANCES)


def most_rated_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the titles of the 10 movies with the most December ratings."""
    return _publish_report(spark, data_dir, reports.MOST_RATED_IN_DECEMBER)


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ID, rating count and title of the 25 most rated movies, including lines with no timestamp."""
    return _publish_report(spark, data_dir, reports.MOST_RATED_TITLES)


def count_rated_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of movies with "Comedy" anywhere in their raw line and a rating of 3 or more."""
    return _publish_report(spark, data_dir, reports.MATCHING_COMEDIES)


def top_rated_matching_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the title and average December rating of the top 10 movies whose raw line contains "Romance"."""
    return _publish_report(spark, data_dir, reports.MATCHING_ROMANCES).select(
        "title", "avg_rating"
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rating log into a typed table with UTC months."""
    return _ingest(spark, data_dir, RATINGS_FILE, ingest.ingest_ratings)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalogue into a typed table."""
    return _ingest(spark, data_dir, MOVIES_FILE, ingest.ingest_movies)


def ingest_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the movie ID and rating from the log, so lines with an invalid timestamp are retained."""
    return _ingest(spark, data_dir, RATINGS_FILE, ingest.ingest_rating_pairs)


def ingest_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the ID and title from the catalogue, so lines without genres are retained."""
    return _ingest(spark, data_dir, MOVIES_FILE, ingest.ingest_movie_titles)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from both raw inputs with their rejection reason, and return line counts."""
    return ingest.quarantine_bad_lines(
        read_rating_lines(spark, data_dir),
        read_movie_lines(spark, data_dir),
        _create_output_dir(spark),
    )


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ratings by month, append new ratings from the log, and return row counts per month."""
    path = f"{_create_output_dir(spark)}/archive"
    archive.create_archive(read_ratings(spark, data_dir), path)
    archive.append_new_ratings(read_rating_lines(spark, data_dir), path)
    return archive.period_counts(spark, path)


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest rating per user and movie, upsert the log, and return each row with its outcome."""
    path = _create_output_dir(spark)
    upserts.create_current_ratings(read_ratings(spark, data_dir), path)
    return upserts.upsert_current_ratings(read_rating_lines(spark, data_dir), path)


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per movie, upsert the raw catalogue, and return each row with its outcome."""
    path = _create_output_dir(spark)
    upserts.create_catalogue(read_movies(spark, data_dir), path)
    return upserts.upsert_catalogue(read_movie_lines(spark, data_dir), path)


def refresh_movie_totals(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Store monthly totals per movie and refresh them incrementally from the log over several runs."""
    rating_lines = read_rating_lines(spark, data_dir)
    movie_totals = MovieTotals(spark, _create_output_dir(spark))
    movie_totals.create(read_ratings(spark, data_dir))
    for cutoff in delivery_cutoffs(rating_lines, runs):
        movie_totals.refresh(rating_lines, through=cutoff)
    return movie_totals.totals()


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per genre and year, and use them to estimate each genre's distinct liked movies and fans."""
    sketches = GenreReachSketches(spark, _create_output_dir(spark))
    sketches.add(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    return sketches.estimates()
