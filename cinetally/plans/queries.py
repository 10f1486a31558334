"""Entry points that run each analysis on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans import (
    charts,
    estimates,
    genres,
    movies,
    quality,
    raters,
    requests,
    similarity,
)
from cinetally.sources.tables import (
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
    read_report_requests,
)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, maximum and mean for each rated catalogue entry."""
    return movies.movie_rating_stats(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rank_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by rating count and by mean, with their cumulative share of ratings."""
    return movies.rank_all_movies(read_ratings(spark, data_dir))


def december_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality by comparing each movie's December ratings with other months."""
    return movies.december_lift(read_ratings(spark, data_dir))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram, quartiles and standard deviation for each movie."""
    return movies.movie_rating_distribution(read_ratings(spark, data_dir))


def monthly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most rated movies per calendar month, with their prior-month ranks."""
    return charts.monthly_movie_chart(read_ratings(spark, data_dir))


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 movies by rating count gain over the prior four-week average."""
    return charts.trending_movies(read_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely voting campaigns: days with at least ten times a movie's usual rating count."""
    return charts.rating_bursts(read_ratings(spark, data_dir))


def mean_before_each_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie's running rating count and mean just before each rating."""
    return charts.mean_before_each_rating(read_ratings(spark, data_dir))


def top_rated_per_genre_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by mean rating for each genre and month of year."""
    return genres.top_rated_per_genre_month(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 movies per genre by Bayesian average rating."""
    return genres.weighted_top_movies(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def genre_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of rating count and mean by genre, year and month."""
    return genres.genre_calendar_totals(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and rating statistics for each pair of co-occurring genres."""
    return genres.genre_pair_stats(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def ratings_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean by release decade and movie age."""
    return genres.ratings_by_movie_age(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, mean rating compared with other users, and favourite genre."""
    return raters.rater_profiles(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps longer than 30 minutes."""
    return raters.rating_sessions(read_ratings(spark, data_dir))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new users."""
    return raters.rater_cohort_retention(read_ratings(spark, data_dir))


def rerating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean time gap of re-ratings by old and new rating."""
    return raters.rerating_transitions(read_ratings(spark, data_dir))


def unseen_genre_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 popular movies in each user's favourite genre that they have not rated."""
    return raters.unseen_genre_picks(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def audit_rating_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten checks for nulls, duplicates and invalid values in the typed tables."""
    return quality.audit_rating_data(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs that are unrated, missing from the catalogue or duplicated in it."""
    return quality.catalogue_coverage(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with multiple movie IDs, which split their ratings and lower their rank."""
    return quality.duplicate_title_groups(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def reconcile_comedy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for the discrepancy between the two comedy counts."""
    return quality.reconcile_genre_counts(
        read_rating_lines(spark, data_dir), read_movie_lines(spark, data_dir)
    )


def month_shift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each requested time zone shifts monthly rating counts relative to UTC."""
    return requests.month_shift_by_zone(
        read_ratings(spark, data_dir), read_report_requests(spark, data_dir)
    )


def requested_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies for each saved request's genre, month, time zone and limit."""
    return requests.requested_top_rated(
        read_ratings(spark, data_dir),
        read_movies(spark, data_dir),
        read_report_requests(spark, data_dir),
    )


def requested_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies matching each saved request's genre and rating threshold."""
    return requests.requested_genre_counts(
        read_ratings(spark, data_dir),
        read_movies(spark, data_dir),
        read_report_requests(spark, data_dir),
    )


def also_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours based on users who liked both movies."""
    return similarity.also_liked_movies(read_ratings(spark, data_dir))


def movie_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating correlations for movie pairs across users who rated both."""
    return similarity.movie_pair_correlations(read_ratings(spark, data_dir))


def approx_copied_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely copied accounts from near-duplicate rating histories."""
    return similarity.approx_copied_accounts(read_ratings(spark, data_dir))


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each movie."""
    return estimates.approx_movie_audience(read_ratings(spark, data_dir))


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of fans shared by each genre pair."""
    return estimates.approx_genre_audience_overlap(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.5% of a year's ratings, using approximate counts."""
    return estimates.approx_most_rated_movies(read_ratings(spark, data_dir))


def approx_movie_life_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each movie reached 10%, 50% and 90% of its ratings."""
    return estimates.approx_movie_life_quantiles(read_ratings(spark, data_dir))
