"""Tests for streaming job results and state recovery across restarts."""

from __future__ import annotations

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from cinetally.cli import main
from cinetally.functions.dates import epoch_seconds
from cinetally.session import temporary_settings
from cinetally.sources.deliveries import stream_deliveries
from cinetally.sources.tables import MOVIES_SCHEMA, RATING_LINES_SCHEMA
from cinetally.streaming import charts, genres, intake, queries, raters
from cinetally.streaming.job import StreamJob
from tests.support import (
    NO_BROADCAST,
    assert_full_copies_are_not_shuffled,
    assert_rows_equal,
    frame,
    write_table,
    written_plans,
)

JOBS = {
    intake.IngestRatings: queries.stream_ingest_ratings,
    intake.DedupRatings: queries.stream_dedup_ratings,
    charts.MostRatedMovies: queries.stream_most_rated_movies,
    charts.TopRatedInGenreMonth: queries.stream_top_rated_in_genre_month,
    charts.SlidingMovieChart: queries.stream_sliding_movie_chart,
    genres.GenreThreshold: queries.stream_genre_threshold,
    genres.DailyGenreActivity: queries.stream_daily_genre_activity,
    raters.CurrentMovieMeans: queries.stream_current_movie_means,
    raters.RatingSessions: queries.stream_rating_sessions,
}
FIRST_DAY = date(2024, 1, 10)


def process_available_deliveries(job: StreamJob, inbox: Path) -> None:
    job.start(stream_deliveries(job.spark, str(inbox))).awaitTermination()


def write_deliveries(inbox: Path, *lines: str) -> None:
    day_offset = len(list(inbox.iterdir()))
    rows = [
        (100 * day_offset + index, FIRST_DAY + timedelta(day_offset), line)
        for index, line in enumerate(lines)
    ]
    write_table(inbox / f"{day_offset}.parquet", RATING_LINES_SCHEMA, rows)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, inbox):
    job = intake.IngestRatings(spark, str(tmp_path / "job"))
    write_deliveries(inbox, "1::7::4::100")
    process_available_deliveries(job, inbox)
    write_deliveries(inbox, "2::7::4::100")
    os.utime(inbox / "1.parquet", (1, 1))
    process_available_deliveries(job, inbox)
    assert_rows_equal(job.result().select("user_id"), [(1,), (2,)])


def test_superseded_rating_is_retracted_from_aggregates(spark, tmp_path, inbox):
    job = raters.CurrentMovieMeans(spark, str(tmp_path / "job"))
    for lines, expected in [
        (
            ["1::7::5::100", "2::7::3::100", "1::8::2::100"],
            [(7, 2, 4.0, 5.0), (8, 1, 2.0, 2.0)],
        ),
        (["1::7::1::101", "2::7::5::99"], [(7, 2, 2.0, 3.0), (8, 1, 2.0, 2.0)]),
    ]:
        write_deliveries(inbox, *lines)
        process_available_deliveries(job, inbox)
        assert_rows_equal(job.result(), expected)


def test_late_events_merge_and_extend_sessions(spark, tmp_path, inbox):
    job = raters.RatingSessions(spark, str(tmp_path / "job"))
    for timestamps, expected in [
        (
            [10_000, 13_600, 15_401],
            [(10_000, 10_000, 1), (13_600, 13_600, 1), (15_401, 15_401, 1)],
        ),
        ([11_800], [(10_000, 13_600, 3), (15_401, 15_401, 1)]),
        ([8200, 13_600, 15_401], [(8200, 13_600, 5), (15_401, 15_401, 2)]),
    ]:
        write_deliveries(inbox, *(f"1::7::3::{ts}" for ts in timestamps))
        process_available_deliveries(job, inbox)
        assert_rows_equal(job.result().drop("user_id"), expected)


def test_movie_reenters_top_k_without_new_ratings(spark, tmp_path, inbox):
    movies_df = frame(spark, MOVIES_SCHEMA, [(1, "A", "Romance"), (2, "B", "Romance")])
    job = charts.TopRatedInGenreMonth(spark, str(tmp_path / "job"), movies_df, k=1)
    for line, top_movie in [("1::1::4::-1", 1), ("1::2::5::-1", 2), ("2::2::1::-1", 1)]:
        write_deliveries(inbox, line)
        process_available_deliveries(job, inbox)
        assert_rows_equal(job.result().select("movie_id"), [(top_movie,)])


def test_daily_window_closes_after_seven_days(spark, tmp_path, inbox):
    job = genres.DailyGenreActivity(
        spark, str(tmp_path / "job"), frame(spark, MOVIES_SCHEMA, [(1, "A", "Drama")])
    )
    event_date = FIRST_DAY - timedelta(7)
    write_deliveries(inbox, f"1::1::4::{epoch_seconds(event_date)}")
    write_deliveries(inbox, f"2::1::1::{epoch_seconds(event_date)}")
    process_available_deliveries(job, inbox)
    assert_rows_equal(job.result(), [("Drama", event_date, 1, 1, 4.0)])
    assert_rows_equal(job.late_lines.read().select("user_id"), [(2,)])


def test_deduplication_state_persists_across_cli_runs(spark, tmp_path, inbox):
    for lines in (
        ["guest::7::NaN::0", "1::7::-0::5"],
        ["::007::NaN::0::again", "1::7::0.0::5", "1::7::0::6"],
    ):
        write_deliveries(inbox, *lines)
        main(["stream", "dedup", str(inbox), str(tmp_path / "job")])
    assert list(
        (tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog")
    ), "the state is not in RocksDB"
    result_df = intake.DedupRatings(spark, str(tmp_path / "job")).result()
    assert_rows_equal(
        result_df, [(None, 7, float("nan"), 0), (1, 7, 0.0, 5), (1, 7, 0.0, 6)]
    )


@pytest.mark.parametrize("job_class", [raters.CurrentMovieMeans, raters.RatingSessions])
def test_micro_batch_does_not_shuffle_stored_state(spark, tmp_path, inbox, job_class):
    job = job_class(spark, str(tmp_path / "the job's folder"))
    with temporary_settings(spark, NO_BROADCAST), written_plans() as captured_plans:
        for line in ("1::1::3::100", "1::1::4::200"):
            write_deliveries(inbox, line)
            process_available_deliveries(job, inbox)
    assert_full_copies_are_not_shuffled(
        plan for plans in captured_plans.values() for plan in plans
    )
    assert job.result().count() == 1


def test_genre_ranking_stores_state_only_for_target_genre(spark, tmp_path, inbox):
    job = charts.TopRatedInGenreMonth(
        spark,
        str(tmp_path),
        frame(spark, MOVIES_SCHEMA, [(1, "", "Romance"), (2, "", "War")]),
    )
    write_deliveries(inbox, "1::1::3::-1", "1::2::5::-1", "1::3::5::-1")
    process_available_deliveries(job, inbox)
    assert_rows_equal(job.totals.read(), [(1, 1, 3.0)])
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_genre_threshold_processes_backlog_in_order_and_stores_only_target_genre(
    spark, tmp_path, inbox
):
    job = genres.GenreThreshold(
        spark,
        str(tmp_path),
        frame(spark, MOVIES_SCHEMA, [(1, "", "Comedy"), (2, "", "War")]),
    )
    write_deliveries(inbox, "1::1::2::100", "1::2::5::100", "2::1::3::100")
    write_deliveries(inbox, "3::1::5::100", "1::3::5::100")
    os.utime(inbox / "0.parquet", (1, 1))
    job.start(
        stream_deliveries(spark, str(inbox), max_batch_bytes=1)
    ).awaitTermination()
    assert job.total.next_version() == 2
    assert_rows_equal(job.result(), [(1, FIRST_DAY, 2, 3.0)])
    assert_rows_equal(job.announced.read(), [(1,)])
    assert not (tmp_path / "checkpoint" / "state").exists()
