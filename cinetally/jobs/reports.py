"""Build and publish text reports from ``ratings.dat`` and ``movies.dat``.

Each input is read once per run, regardless of the number of reports, and the log is pre-aggregated to
a few rows per movie as it is parsed. Malformed lines go to the ``rejected`` table in the output directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from cinetally.functions.dates import UTC, validate_time_zone
from cinetally.jobs.ingest import write_rejected_lines
from cinetally.operators.aggregates import condense
from cinetally.operators.ranking import rank_order
from cinetally.operators.times import with_month
from cinetally.plans import reports
from cinetally.session import run_concurrently
from cinetally.sinks import text
from cinetally.sources.lines import (
    MOVIE_COLUMNS,
    VALIDATION_COLUMNS,
    parse_movie_lines,
    parse_rating_lines,
    sorted_out,
    with_validation_columns,
)
from cinetally.sources.text import MOVIES_FILE, RATINGS_FILE, scan_text_lines
from cinetally.storage.scratch import materialize


@dataclass(frozen=True)
class Report(ABC):
    """A query over ratings and movies, and the name under which its result is published.

    A report that does not require timestamps or genres also includes lines where they are missing.
    """

    name: str
    question: Callable[[DataFrame, DataFrame], DataFrame]
    _: KW_ONLY
    needs_times: bool = True
    needs_genres: bool = True

    def path(self, output_dir: str) -> str:
        """Return the report's output path."""
        return f"{output_dir}/{self.name}.txt"

    @abstractmethod
    def publish(self, result: DataFrame, output_dir: str) -> None:
        """Write the query result as text."""


@dataclass(frozen=True)
class TitleFolderReport(Report):
    """A ranking written as a directory of titles. Existing output is never overwritten."""

    metric: str

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}"

    def publish(self, result: DataFrame, output_dir: str) -> None:
        text.write_titles(
            result, self.path(output_dir), rank_order(result, self.metric)
        )


@dataclass(frozen=True)
class CountFileReport(Report):
    """A count written as a single-sentence file. Reruns overwrite the file."""

    template: str = text.COMEDY_COUNT_TEMPLATE

    def publish(self, result: DataFrame, output_dir: str) -> None:
        text.write_count_report(result, self.path(output_dir), self.template)


@dataclass(frozen=True)
class TupleFileReport(Report):
    """A ranking written as a single file of formatted lines. Reruns overwrite the file."""

    metric: str
    template: str
    columns: tuple[str, ...]

    def publish(self, result: DataFrame, output_dir: str) -> None:
        sort_order = rank_order(result, self.metric)
        text.write_tuple_report(
            result, self.path(output_dir), self.template, self.columns, sort_order
        )


# Standard reports. Downstream consumers depend on these file and directory names.
MOST_RATED = TitleFolderReport(
    "mostRatedMovies", reports.most_rated_movies, "num_ratings"
)
COMEDIES = CountFileReport("comedies", reports.count_rated_in_genre)
ROMANCES = TitleFolderReport("romances", reports.top_rated_in_genre_month, "avg_rating")
MOST_RATED_IN_DECEMBER = TitleFolderReport(
    "mostRatedDecem", reports.most_rated_in_month, "num_ratings"
)
GENRE_REPORTS = (MOST_RATED, COMEDIES, ROMANCES, MOST_RATED_IN_DECEMBER)

MOST_RATED_TITLES = TupleFileReport(
    "mostRatedMovies",
    reports.most_rated_titles,
    "num_ratings",
    text.ID_COUNT_TITLE_TEMPLATE,
    ("movie_id", "num_ratings", "title"),
    needs_times=False,
    needs_genres=False,
)
MATCHING_COMEDIES = CountFileReport(
    "comedies", reports.count_rated_matching, needs_times=False, needs_genres=False
)
MATCHING_ROMANCES = TupleFileReport(
    "romances",
    reports.top_rated_matching_month,
    "avg_rating",
    text.TITLE_MEAN_TEMPLATE,
    ("title", "avg_rating"),
    needs_genres=False,
)
LINE_MATCH_REPORTS = (MOST_RATED_TITLES, MATCHING_COMEDIES, MATCHING_ROMANCES)


def run_genre_reports(
    spark: SparkSession, input_dir: str, output_dir: str, time_zone: str = UTC
) -> DataFrame:
    """Publish the four genre reports from complete input lines, then read back and return their output."""
    publish_reports(spark, GENRE_REPORTS, input_dir, output_dir, time_zone)
    return read_reports(spark, GENRE_REPORTS, output_dir)


def run_line_match_reports(
    spark: SparkSession, input_dir: str, output_dir: str, time_zone: str = UTC
) -> DataFrame:
    """Publish the three line-match reports, allowing partial input lines, then read back and return their output."""
    publish_reports(spark, LINE_MATCH_REPORTS, input_dir, output_dir, time_zone)
    return read_reports(spark, LINE_MATCH_REPORTS, output_dir)


def publish_reports(
    spark: SparkSession,
    report_specs: Sequence[Report],
    input_dir: str,
    output_dir: str,
    time_zone: str = UTC,
) -> list[DataFrame]:
    """Compute and publish the reports concurrently, and return their typed results in input order.

    If the output path of a ``TitleFolderReport`` already exists, the run fails before reading or
    overwriting anything. A line is rejected if none of the reports can use it.
    """
    validate_time_zone(time_zone)
    for report in report_specs:
        if isinstance(report, TitleFolderReport):
            text.check_path_available(spark, report.path(output_dir))

    rating_lines, movie_lines = (
        scan_text_lines(spark, f"{input_dir}/{name}")
        for name in (RATINGS_FILE, MOVIES_FILE)
    )
    parsed_ratings = parse_rating_lines(
        rating_lines, complete=all(report.needs_times for report in report_specs)
    )
    parsed_ratings = with_month(parsed_ratings, time_zone).withColumn(
        "has_time", isnotnull("ts")
    )
    group_cols = ["month", "has_time"]
    totals = condense(
        with_validation_columns(parsed_ratings, ["movie_id", "rating", *group_cols]),
        *group_cols,
        *VALIDATION_COLUMNS,
    )
    parsed_movies = parse_movie_lines(
        movie_lines, complete=all(report.needs_genres for report in report_specs)
    )
    with (
        sorted_out(totals) as (ratings, rejected_ratings),
        sorted_out(
            with_validation_columns(parsed_movies, [*MOVIE_COLUMNS, "line"])
        ) as (movies, rejected_movies),
    ):

        def publish(report: Report) -> DataFrame:
            report_ratings = (
                ratings.filter("has_time") if report.needs_times else ratings
            )
            report_movies = (
                movies.filter("genres IS NOT NULL") if report.needs_genres else movies
            )
            result = materialize(report.question(report_ratings, report_movies))
            report.publish(result, output_dir)
            return result

        # Run this write before the concurrent reports because it populates the caches they share.
        write_rejected_lines(
            spark,
            output_dir,
            {RATINGS_FILE: rejected_ratings, MOVIES_FILE: rejected_movies},
        )
        return run_concurrently(
            spark, *(partial(publish, report) for report in report_specs)
        )


def read_reports(
    spark: SparkSession, report_specs: Sequence[Report], output_dir: str
) -> DataFrame:
    """Read published reports into one (``report``, ``line``) row per output line."""
    report_dfs = (
        scan_text_lines(spark, report.path(output_dir)).select(
            lit(report.name).alias("report"), "line"
        )
        for report in report_specs
    )
    return reduce(lambda acc, df: acc.union(df), report_dfs)
