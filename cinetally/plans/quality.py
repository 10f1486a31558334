"""Data quality checks and report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from cinetally.functions.catalogue import title_key
from cinetally.functions.dates import is_valid_timestamp
from cinetally.functions.ratings import (
    HALF_STARS,
    MIN_LIKED_RATING,
    has_movie,
    has_user,
    meets_min_rating,
    rating_literal,
)
from cinetally.operators.aggregates import count_by_movie
from cinetally.plans.reports import COMEDY
from cinetally.sources.lines import (
    RATING_COLUMNS,
    select_valid_rows,
    parse_movie_lines,
    parse_rating_lines,
)


def audit_rating_data(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run ten data quality checks and return the ``checked`` and ``failed`` row counts for each.

    Ratings are scanned once, and failures are aggregated by movie before the catalogue join.
    """
    is_missing = isnull("rating") | isnan("rating")
    row_count = col("count")
    failure_exprs = {
        "null_user": when(~has_user(), row_count),
        "null_movie": when(~has_movie(), row_count),
        "missing_rating": when(is_missing, row_count),
        "off_scale": when(~is_missing & ~col("rating").isin(*HALF_STARS), row_count),
        "undated": when(~is_valid_timestamp(), row_count),
        "repeated_rating": row_count - 1,
    }
    failures_by_movie = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("movie_id")
        .agg(
            F.sum(row_count).alias("checked"),
            *(F.sum(expr).alias(name) for name, expr in failure_exprs.items()),
        )
    )
    catalogue_ids = (
        movies.filter(has_movie())
        .select("movie_id", lit(True).alias("listed"))
        .distinct()
    )
    rating_totals = failures_by_movie.join(catalogue_ids, "movie_id", "left").agg(
        *(F.sum(name).alias(name) for name in ("checked", *failure_exprs)),
        F.sum(when(has_movie() & isnull("listed"), col("checked"))).alias(
            "unlisted_movie"
        ),
    )

    def is_blank(column: str) -> Column:
        return isnull(column) | (col(column) == "")

    movie_totals = movies.agg(
        count("*").alias("checked"),
        (count("*") - count_distinct("movie_id")).alias("bad_catalogue_id"),
        count_if(is_blank("title")).alias("missing_title"),
        count_if(is_blank("genres")).alias("missing_genres"),
    )
    rating_checks, movie_checks = (
        totals.fillna(0).unpivot("checked", None, "check_name", "failed")
        for totals in (rating_totals, movie_totals)
    )
    return rating_checks.union(movie_checks).select("check_name", "checked", "failed")


def catalogue_coverage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find movie IDs that a catalogue join drops or duplicates: ``unlisted``, ``unrated`` or ``listed_again``."""
    entry_counts = (
        movies.filter(has_movie())
        .groupBy("movie_id")
        .agg(count("*").alias("num_entries"))
    )
    finding = F.expr("""CASE WHEN num_entries = 0 THEN 'unlisted'
                WHEN num_ratings = 0 THEN 'unrated'
                WHEN num_entries > 1 THEN 'listed_again' END""")
    joined = entry_counts.join(count_by_movie(ratings), "movie_id", "full").fillna(
        0, ["num_entries", "num_ratings"]
    )
    return joined.select(
        "movie_id", finding.alias("finding"), "num_entries", "num_ratings"
    ).filter("finding IS NOT NULL")


def duplicate_title_groups(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find titles shared by multiple movie IDs, ignoring case and spacing, with their combined rating count."""
    normalized_titles = (
        movies.filter(has_movie())
        .select(title_key().alias("title_key"), "movie_id")
        .filter("title_key <> ''")
    )
    groups = (
        normalized_titles.distinct()
        .join(count_by_movie(ratings), "movie_id", "left")
        .groupBy("title_key")
        .agg(
            sort_array(collect_list("movie_id")).alias("movie_ids"),
            coalesce(F.sum("num_ratings"), lit(0)).alias("num_ratings"),
        )
    )
    return groups.filter("size(movie_ids) > 1")


def reconcile_genre_counts(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    genre: str = COMEDY,
    min_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Return the movies that ``count_rated_in_genre`` and ``count_rated_matching`` count differently.

    The former counts complete lines, matches on the genres field and accepts NaN. The latter counts distinct IDs,
    allows incomplete lines, matches on the whole line and rejects NaN. Each input is parsed once for both.
    """
    ratings = select_valid_rows(
        parse_rating_lines(rating_lines, complete=False), ["movie_id", "rating", "ts"]
    )
    movies = select_valid_rows(
        parse_movie_lines(movie_lines, complete=False), ["movie_id", "genres", "line"]
    )
    threshold_flags = ratings.groupBy("movie_id").agg(
        bool_or(isnotnull("ts") & (col("rating") >= rating_literal(min_rating))).alias(
            "by_highest"
        ),
        bool_or(meets_min_rating(min_rating)).alias("by_any"),
    )
    matching_movies = (
        movies.filter(col("line").contains(genre))
        .groupBy("movie_id")
        .agg(count_if(col("genres").contains(genre)).alias("in_genre"))
    )
    counts = matching_movies.join(threshold_flags, "movie_id").selectExpr(
        "movie_id",
        "IF(by_highest, in_genre, 0L) AS genre_count",
        "IF(by_any, 1L, 0L) AS line_count",
    )
    return counts.filter("genre_count <> line_count")
