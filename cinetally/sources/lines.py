"""Parsing and validation of rating log and catalogue lines.

Malformed lines never fail a job or get lost: they are tagged with a ``reason``, which is null for valid lines.
``complete=True`` requires all fields. ``complete=False`` requires only movie and rating, or movie and title.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from cinetally.functions.fields import field_at, parse_integer, parse_number, split_line

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
MOVIE_COLUMNS = ("movie_id", "title", "genres")
VALIDATION_COLUMNS = ("bad_line", "reason")


def split_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the leading fields of ``line`` as string columns. Missing fields are null; extra fields are ignored."""
    fields = {name: field_at("_fields", index) for index, name in enumerate(names)}
    return (
        lines.withColumn("_fields", split_line("line"))
        .withColumns(fields)
        .drop("_fields")
    )


def parse_rating_lines(lines: DataFrame, *, complete: bool = True) -> DataFrame:
    """Parse the ``line`` column, adding ``user_id``, ``movie_id``, ``rating``, ``ts`` and ``reason``.

    The user field never causes a rejection; ``user_id`` is null for guests.
    """
    parsed = split_fields(lines, RATING_COLUMNS).withColumns(
        {
            "_is_short": isnull("ts" if complete else "rating"),
            "user_id": parse_integer("user_id"),
            "movie_id": parse_integer("movie_id"),
            "rating": parse_number("rating"),
            "ts": parse_integer("ts"),
        }
    )
    reason = (
        when(col("_is_short"), "missing_field")
        .when(isnull("movie_id"), "bad_movie_id")
        .when(isnull("rating"), "bad_rating")
    )
    if complete:
        reason = reason.when(isnull("ts"), "bad_ts")
    return parsed.withColumn("reason", reason).drop("_is_short")


def parse_movie_lines(lines: DataFrame, *, complete: bool = True) -> DataFrame:
    """Parse the ``line`` column, adding ``movie_id``, ``title``, ``genres`` and ``reason``."""
    parsed = split_fields(lines, MOVIE_COLUMNS).withColumn(
        "movie_id", parse_integer("movie_id")
    )
    is_missing = isnull("genres" if complete else "title")
    return parsed.withColumn(
        "reason",
        when(is_missing, "missing_field").when(isnull("movie_id"), "bad_movie_id"),
    )


def _with_pushdown_barrier(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    # The generator blocks predicate pushdown. Without it, Spark inlines the parser into a later filter
    # on ``reason`` and splits each line once per field reference, which takes three times as long.
    return parsed.select(inline(array(struct(*columns, "reason"))))


def select_valid_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from the valid rows."""
    return (
        _with_pushdown_barrier(parsed, columns).filter("reason IS NULL").drop("reason")
    )


def rejected(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and ``reason`` from the rejected rows."""
    return _with_pushdown_barrier(parsed, columns).filter("reason IS NOT NULL")


def parse_valid_ratings(
    lines: DataFrame, columns: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Parse a batch or streaming rating log and select the given columns from its valid, complete lines."""
    return select_valid_rows(parse_rating_lines(lines), columns)


def with_validation_columns(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from all rows, plus ``VALIDATION_COLUMNS``, which are null for valid rows."""
    return parsed.selectExpr(
        *columns, "IF(reason IS NULL, NULL, line) AS bad_line", "reason"
    )


@contextmanager
def sorted_out(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split the output of ``with_validation_columns`` into valid and rejected rows.

    The input is cached for the duration of the ``with`` block, so it is computed only once.
    """
    lines.persist()
    try:
        yield lines.filter("reason IS NULL").drop(*VALIDATION_COLUMNS), lines.filter(
            "reason IS NOT NULL"
        )
    finally:
        lines.unpersist()
