"""The individual steps behind the standard reports, each run on the full tables of a data directory.

Use them as standalone extracts, or to debug an unexpected report step by step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import aggregates, filters, joins, ranking, times
from cinetally.sources.lines import select_valid_rows, parse_movie_lines
from cinetally.sources.tables import read_movie_lines, read_movies, read_ratings


def _avg_rating_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    avg_ratings = aggregates.avg_rating_by_movie(read_ratings(spark, data_dir))
    return joins.join_movie_stats(avg_ratings, read_movies(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and mean rating of each rated catalogue entry, without deduplicating titles."""
    return _avg_rating_by_entry(spark, data_dir).select("title", "avg_rating")


def filter_genre(
    spark: SparkSession, data_dir: str, genre: str = "Comedy"
) -> DataFrame:
    """Return the catalogue entries whose genres contain the given genre (Comedy by default)."""
    return filters.filter_genre(read_movies(spark, data_dir), genre)


def filter_line_contains(
    spark: SparkSession, data_dir: str, term: str = "Comedy"
) -> DataFrame:
    """Return the id and title of each raw catalogue line that contains the term (Comedy by default)."""
    lines = filters.filter_line_contains(read_movie_lines(spark, data_dir), term)
    return select_valid_rows(
        parse_movie_lines(lines, complete=False), ["line_id", "movie_id", "title"]
    )


def filter_min_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of 3 or more."""
    return filters.filter_min_rating(read_ratings(spark, data_dir))


def filter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings given in December (UTC)."""
    return filters.filter_month(with_month(spark, data_dir))


def having_max_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose highest rating is 3 or more."""
    return aggregates.having_max_rating(read_ratings(spark, data_dir))


def join_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated catalogue entry with its rating count."""
    return joins.join_movie_stats(
        count_by_movie(spark, data_dir), read_movies(spark, data_dir)
    )


def join_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating of 3 or more with its movie title."""
    return joins.join_movie_ratings(
        read_movies(spark, data_dir), filter_min_rating(spark, data_dir)
    )


def count_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of each movie, including movies missing from the catalogue."""
    return aggregates.count_by_movie(read_ratings(spark, data_dir))


def max_rating_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest rating of each movie."""
    return aggregates.max_rating_by_movie(read_ratings(spark, data_dir))


def avg_rating_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each movie."""
    return aggregates.avg_rating_by_movie(read_ratings(spark, data_dir))


def avg_rating_by_movie_f32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each movie as the 32-bit float that the line-match reports print."""
    return aggregates.avg_rating_by_movie_f32(read_ratings(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue entries that have a rating."""
    return aggregates.count_rows(join_movie_stats(spark, data_dir))


def count_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movies that have a rating."""
    return aggregates.count_distinct_movies(read_ratings(spark, data_dir))


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated catalogue entries, sorted by descending mean rating."""
    return ranking.sort_by_metric(_avg_rating_by_entry(spark, data_dir), "avg_rating")


def limit_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k (default 10) most rated catalogue entries, limited after the join so unmatched ids do not count."""
    return ranking.top_k(join_movie_stats(spark, data_dir), "num_ratings", k)


def top_k(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the k (default 25) most rated movie ids, including ids missing from the catalogue."""
    return ranking.top_k(count_by_movie(spark, data_dir), "num_ratings", k)


def with_rated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its UTC date and time."""
    return times.with_rated_at(read_ratings(spark, data_dir))


def with_rating_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its UTC date."""
    return times.with_rating_date(read_ratings(spark, data_dir))


def with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its UTC month of the year."""
    return times.with_month(read_ratings(spark, data_dir))


def rating_local_times(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Helsinki"
) -> DataFrame:
    """Return the local time, date and month of every rating in the time zone (Helsinki by default)."""
    return times.with_local_times(
        read_ratings(spark, data_dir).select("user_id", "movie_id", "ts"), time_zone
    )
