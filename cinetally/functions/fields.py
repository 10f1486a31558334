"""Parsing expressions for ``::``-delimited lines. Each function takes a column name.

Spark's casts are more lenient than the file format (they trim spaces and accept ``nan`` or
``4f``), so fields are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, split

SEPARATOR = "::"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A *[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


def split_line(line_col: str) -> Column:
    """Split a line into fields, with no quoting, escaping or trimming."""
    return split(line_col, SEPARATOR)


def field_at(fields_col: str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or it and all later fields are empty."""
    field = f"get({fields_col}, {index})"
    remaining_text = (
        f"array_join(slice({fields_col}, {index + 1}, size({fields_col})), '')"
    )
    return expr(f"IF({field} <> '' OR {remaining_text} <> '', {field}, NULL)")


def parse_integer(text_col: str) -> Column:
    """Parse an optionally signed 64-bit integer, returning null if invalid."""
    return expr(
        f"IF({text_col} RLIKE r'{INTEGER_PATTERN}', try_cast({text_col} AS BIGINT), NULL)"
    )


def parse_number(text_col: str) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity`` to the nearest float, returning null if invalid."""
    return expr(
        f"IF({text_col} RLIKE r'{NUMBER_PATTERN}', try_cast({text_col} AS FLOAT), NULL)"
    )
