"""Upserts for tables with one current row per key: ratings by user and movie, and the catalogue.

A merge avoids shuffling the table's full snapshot and writes only the changed rows,
as a single new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr

from cinetally.functions.ratings import has_movie
from cinetally.operators.aggregates import get_latest_ratings
from cinetally.operators.ranking import top_k_per_group
from cinetally.sources.lines import (
    MOVIE_COLUMNS,
    select_valid_rows,
    parse_valid_ratings,
    parse_movie_lines,
)
from cinetally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from cinetally.storage.versioned import VersionedTable

# Each row records the version that last changed it, and whether the change was an insert or an update.
_AUDIT_SCHEMA = "changed_in INT, last_change STRING"


def current_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the current ratings table, keyed by user and movie."""
    return VersionedTable(
        spark, path, f"{RATINGS_SCHEMA}, {_AUDIT_SCHEMA}", key=["user_id", "movie_id"]
    )


def catalogue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the catalogue table, keyed by movie."""
    return VersionedTable(
        spark, path, f"{MOVIES_SCHEMA}, {_AUDIT_SCHEMA}", key=["movie_id"]
    )


def create_current_ratings(ratings: DataFrame, path: str) -> None:
    """Initialise the table with the latest archived rating per user and movie; do nothing if it exists."""
    current_ratings_table(ratings.sparkSession, path).replace(
        _with_audit_columns(get_latest_ratings(ratings)), version=0
    )


def upsert_current_ratings(rating_lines: DataFrame, path: str) -> DataFrame:
    """Upsert a rating log and return the table with each row's ``outcome``.

    The latest timestamp takes precedence, with ties broken by the higher rating, so late,
    duplicate and out-of-order deliveries are safe.
    """
    table = current_ratings_table(rating_lines.sparkSession, path)
    source = get_latest_ratings(parse_valid_ratings(rating_lines))
    return _merge(table, source, "ts > old.ts OR (ts = old.ts AND rating > old.rating)")


def create_catalogue(movies: DataFrame, path: str) -> None:
    """Initialise the table with the first row per movie, ordered by title and genres; do nothing if it exists."""
    sort_order = [asc_nulls_last("title"), asc_nulls_last("genres")]
    deduplicated_movies = top_k_per_group(
        movies.filter(has_movie()), ["movie_id"], sort_order, 1
    )
    catalogue_table(movies.sparkSession, path).replace(
        _with_audit_columns(deduplicated_movies), version=0
    )


def upsert_catalogue(movie_lines: DataFrame, path: str) -> DataFrame:
    """Upsert a raw catalogue and return the table with each row's ``outcome``.

    The last complete line per movie ID is used. Movies missing from the new catalogue are marked ``kept``.
    """
    valid_movies = select_valid_rows(
        parse_movie_lines(movie_lines), ["line_id", *MOVIE_COLUMNS]
    )
    source = top_k_per_group(valid_movies, ["movie_id"], [desc("line_id")], 1)
    table = catalogue_table(movie_lines.sparkSession, path)
    merged = _merge(
        table, source, "NOT (title <=> old.title AND genres <=> old.genres)"
    )
    source_ids = valid_movies.selectExpr("movie_id", "true AS is_relisted").distinct()
    outcome = "IF(is_relisted, outcome, 'kept') AS outcome"
    return merged.join(source_ids, "movie_id", "left").selectExpr(
        *MOVIE_COLUMNS, outcome
    )


def _merge(
    table: VersionedTable, source: DataFrame, update_condition: str
) -> DataFrame:
    """Upsert source rows that have a new key or satisfy ``update_condition`` against the stored row ``old``."""
    version = table.next_version()
    changes = table.with_stored(source, "old").filter(
        f"old IS NULL OR {update_condition}"
    )
    table.upsert(
        _with_audit_columns(changes, version, "IF(old IS NULL, 'inserted', 'updated')"),
        version,
    )
    outcome = expr(f"IF(changed_in = {version}, last_change, 'unchanged')")
    return table.read().withColumn("outcome", outcome).drop("changed_in", "last_change")


def _with_audit_columns(
    df: DataFrame, version: int = 0, change_type_expr: str = "'inserted'"
) -> DataFrame:
    return df.selectExpr(
        "*", f"{version} AS changed_in", f"{change_type_expr} AS last_change"
    )
