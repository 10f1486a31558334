"""Column expressions derived from the title and genres of a catalogue entry."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    trim,
)


def genre_names() -> Column:
    """Split ``genres`` into distinct non-empty names, preserving case and whitespace."""
    return array_remove(array_distinct(split("genres", r"\|")), "")


def title_key() -> Column:
    """Normalise the title: lowercase A-Z, collapse repeated spaces and trim."""
    lowercase_title = translate("title", ascii_uppercase, ascii_lowercase)
    return trim(regexp_replace(lowercase_title, " {2,}", " "))


def release_year() -> Column:
    """Extract the four-digit year in parentheses at the end of the title, or null if there is none."""
    return regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")
