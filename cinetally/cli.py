"""Command-line interface. See ``python -m cinetally --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinetally.functions.dates import UTC, validate_time_zone
from cinetally.jobs import archive, ingest, reports, upserts
from cinetally.jobs.reach import GenreReachSketches
from cinetally.jobs.totals import MovieTotals
from cinetally.registry import named_queries
from cinetally.session import start_session
from cinetally.sources.deliveries import stream_deliveries
from cinetally.sources.lines import parse_valid_ratings
from cinetally.sources.tables import (
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
)
from cinetally.streaming import charts, genres, intake, raters

REPORT_SETS = {
    "genre": reports.run_genre_reports,
    "line-match": reports.run_line_match_reports,
}
INGEST_JOBS = {
    "ratings": ingest.ingest_ratings,
    "rating-pairs": ingest.ingest_rating_pairs,
    "movies": ingest.ingest_movies,
    "movie-titles": ingest.ingest_movie_titles,
}
STREAMING_JOBS = {
    "ingest": intake.IngestRatings,
    "dedup": intake.DedupRatings,
    "sliding-chart": charts.SlidingMovieChart,
    "current-means": raters.CurrentMovieMeans,
    "sessions": raters.RatingSessions,
}
CATALOGUE_STREAMING_JOBS = {
    "most-rated": charts.MostRatedMovies,
    "top-rated": charts.TopRatedInGenreMonth,
    "genre-threshold": genres.GenreThreshold,
    "daily-genres": genres.DailyGenreActivity,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:33}{inspect.getdoc(query)}")
        return
    if (
        args.command == "stream"
        and args.job in CATALOGUE_STREAMING_JOBS
        and not args.data_dir
    ):
        parser.error(f"{args.job} needs the catalogue: give --data-dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    try:
        result = args.run(start_session(args.master, dict(args.conf)), args)
    except (FileExistsError, AnalysisException) as error:
        parser.exit(1, f"cinetally: {error}\n")
    result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a set of text reports from ratings.dat and movies.dat."""
    return REPORT_SETS[args.set](spark, args.input_dir, args.output_dir, args.time_zone)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a text file into a typed table, storing malformed lines separately."""
    time_zone_args = [args.time_zone] if args.kind == "ratings" else []
    return INGEST_JOBS[args.kind](spark, args.path, args.output_dir, *time_zone_args)


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a table from the raw lines in a data directory, creating it if it does not exist."""
    if args.table == "catalogue":
        upserts.create_catalogue(read_movies(spark, args.data_dir), args.path)
        return (
            upserts.upsert_catalogue(read_movie_lines(spark, args.data_dir), args.path)
            .groupBy("outcome")
            .count()
        )
    ratings = read_ratings(spark, args.data_dir)
    lines = read_rating_lines(spark, args.data_dir)
    if args.table == "archive":
        archive.create_archive(ratings, args.path)
        archive.append_new_ratings(lines, args.path)
        return archive.period_counts(spark, args.path).orderBy(
            "period", ascending=False
        )
    if args.table == "current-ratings":
        upserts.create_current_ratings(ratings, args.path)
        return (
            upserts.upsert_current_ratings(lines, args.path).groupBy("outcome").count()
        )
    if args.table == "genre-reach":
        reach = GenreReachSketches(spark, args.path)
        if reach.sketches.next_version() == 0:
            reach.add(ratings, read_movies(spark, args.data_dir))
        reach.add(parse_valid_ratings(lines), read_movies(spark, args.data_dir))
        return reach.estimates().orderBy("year", "genre")
    movie_totals = MovieTotals(spark, args.path)
    movie_totals.create(ratings)
    movie_totals.refresh(lines, args.through)
    return movie_totals.totals()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job that reads rating lines from an inbox directory."""
    if args.job in CATALOGUE_STREAMING_JOBS:
        job = CATALOGUE_STREAMING_JOBS[args.job](
            spark, args.folder, read_movies(spark, args.data_dir)
        )
    else:
        job = STREAMING_JOBS[args.job](spark, args.folder)
    job.start(
        stream_deliveries(spark, args.inbox, args.max_batch_bytes), every=args.every
    ).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    result = named_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_time_zone(name: str) -> str:
    try:
        return validate_time_zone(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cinetally", description="Movie rating analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("set", choices=REPORT_SETS)
    report_parser.add_argument("input_dir")
    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument("kind", choices=INGEST_JOBS)
    ingest_parser.add_argument("path")
    for subparser in (report_parser, ingest_parser):
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--time-zone",
            type=_parse_time_zone,
            default=UTC,
            help="IANA zone in which months are taken",
        )

    maintain_parser = add_command("maintain", _run_maintenance)
    maintain_parser.add_argument(
        "table",
        choices=["archive", "current-ratings", "catalogue", "totals", "genre-reach"],
    )
    maintain_parser.add_argument("data_dir")
    maintain_parser.add_argument("path", help="folder of the stored table")
    maintain_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="last file date for totals",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS | CATALOGUE_STREAMING_JOBS)
    stream_parser.add_argument(
        "inbox", help="folder into which Parquet files of rating lines are moved"
    )
    stream_parser.add_argument(
        "folder", help="folder of the job's checkpoint and tables"
    )
    stream_parser.add_argument("--data-dir", help="data folder with the catalogue")
    stream_parser.add_argument(
        "--every",
        help="keep running and look for deliveries this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="take a backlog in batches of this size, oldest first",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser
