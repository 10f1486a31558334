"""Explode and aggregate genres, and match them to search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    sort_array,
    struct,
    substring,
    when,
)

from cinetally.functions.catalogue import genre_names
from cinetally.functions.ratings import has_movie
from cinetally.operators.filters import filter_genre
from cinetally.operators.skew import balanced_join

_NGRAM_LENGTH = 4


def _explode_genres(movies: DataFrame) -> DataFrame:
    return movies.filter(has_movie()).select(
        "movie_id", explode(genre_names()).alias("genre")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return distinct (``movie_id``, ``genre``) pairs across all catalogue entries."""
    return _explode_genres(movies).distinct()


def genre_sets(movies: DataFrame) -> DataFrame:
    """Collect each movie's genres into the sorted array ``genre_set``. Movies without a genre are omitted."""
    return (
        _explode_genres(movies)
        .groupBy("movie_id")
        .agg(sort_array(collect_set("genre")).alias("genre_set"))
    )


def movie_ids_in_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Return the distinct ``movie_id`` values of entries whose ``genres`` string contains ``genre``."""
    return filter_genre(movies, genre).filter(has_movie()).select("movie_id").distinct()


def most_frequent_genre(count_col: str) -> Column:
    """Return an aggregate for the non-null ``genre`` with the highest count, breaking ties in code point order."""
    sort_key = when(
        isnotnull("genre"), struct((-col(count_col)).alias("rank"), "genre")
    )
    return F.min(sort_key)["genre"]


def match_terms(movies: DataFrame, terms: DataFrame) -> DataFrame:
    """Return distinct (``genres``, ``term``) pairs where ``genres`` contains ``term``.

    A string can contain a term only if one of its n-grams equals the term's prefix. Using that as the
    join key leaves few candidates for the full substring check, regardless of the number of terms.
    """
    ngrams = expr(
        f"""array_distinct(flatten(transform(
                sequence(1, length(genres) + 1),
                start -> transform(sequence(0, {_NGRAM_LENGTH}), size -> substr(genres, start, size)))))"""
    )
    genre_ngrams = (
        movies.select("genres").distinct().withColumn("gram", explode(ngrams))
    )
    term_prefixes = (
        terms.select("term")
        .distinct()
        .withColumn("gram", substring("term", 1, _NGRAM_LENGTH))
    )
    return (
        balanced_join(genre_ngrams, term_prefixes, "gram")
        .filter("contains(genres, term)")
        .select("genres", "term")
    )
