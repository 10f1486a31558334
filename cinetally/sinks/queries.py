"""Text report queries over a data directory's typed tables. Queries that write read back and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.queries import join_movie_stats
from cinetally.operators.ranking import rank_order
from cinetally.plans import reports
from cinetally.sinks import text
from cinetally.sources.tables import read_movies, read_ratings
from cinetally.sources.text import scan_text_lines
from cinetally.storage import scratch

_RANKING_COLUMNS = ["movie_id", "num_ratings", "title"]


def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rated catalogue entry as an ``(id,(count,title))`` line."""
    return text.format_report_lines(
        join_movie_stats(spark, data_dir),
        text.ID_COUNT_TITLE_TEMPLATE,
        _RANKING_COLUMNS,
    )


def sink_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the titles of all rated catalogue entries to a directory of text files."""
    path = f"{scratch.new_folder(spark, 'output').path}/titles"
    text.write_titles(join_movie_stats(spark, data_dir), path)
    return scan_text_lines(spark, path)


def sink_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a one-line report with the number of well-rated comedies."""
    path = f"{scratch.new_folder(spark, 'output').path}/comedies.txt"
    count_df = reports.count_rated_in_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    text.write_count_report(count_df, path)
    return scan_text_lines(spark, path)


def sink_tuple_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 25 most rated movies to a single file of ``(id,(count,title))`` lines."""
    path = f"{scratch.new_folder(spark, 'output').path}/mostRatedMovies.txt"
    ranked = reports.most_rated_titles(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    text.write_tuple_report(
        ranked,
        path,
        text.ID_COUNT_TITLE_TEMPLATE,
        _RANKING_COLUMNS,
        rank_order(ranked, "num_ratings"),
    )
    return scan_text_lines(spark, path)
