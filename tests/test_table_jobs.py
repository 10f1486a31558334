"""Tests for table maintenance jobs: stored output, idempotency and crash recovery."""

from __future__ import annotations

import math
from datetime import date

import pytest

from cinetally.cli import main
from cinetally.crosscheck import duckdb_sql
from cinetally.jobs import archive, ingest, queries, upserts
from cinetally.jobs.totals import MovieTotals
from cinetally.sources.tables import (
    MOVIE_LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_LINES_SCHEMA,
    RATINGS_SCHEMA,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    stop_at_write,
    write_data_folder,
)

JANUARY = 1_000_000
FEBRUARY = 3_000_000
MARCH = 6_000_000


def make_rating_lines_df(spark, *lines_by_day: list[str]):
    rows = [
        (date(2024, 1, day), line)
        for day, lines in enumerate(lines_by_day, 1)
        for line in lines
    ]
    return frame(
        spark,
        RATING_LINES_SCHEMA,
        [(line_id, *row) for line_id, row in enumerate(rows)],
    )


def test_reload_atomically_overwrites_titles_and_rejected_lines(spark, tmp_path):
    source = tmp_path / "movies.dat"
    output_dir = str(tmp_path / "out")
    # Synthetic catalogues with malformed lines.
    source.write_text("1::A\n2\n")
    ingest.ingest_movie_titles(spark, str(source), output_dir)
    source.write_text("3::C\nx::D\nx::D\n")
    assert_rows_equal(
        ingest.ingest_movie_titles(spark, str(source), output_dir), [(3, "C")]
    )
    assert_rows_equal(
        ingest.read_rejected_lines(spark, output_dir), [("x::D", "bad_movie_id")] * 2
    )
    source.write_text("4::E\ny::F\n")
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        ingest.ingest_movie_titles(spark, str(source), output_dir)
    assert_rows_equal(
        ingest.read_rejected_lines(spark, output_dir), [("x::D", "bad_movie_id")] * 2
    )


def test_ingest_and_quarantine_both_reject_lines_starting_with_byte_order_mark(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path, movie_lines=enumerate(["\ufeff1::A::B", "\ufeff2::C::D", "3::E::F"])
    )
    assert_rows_equal(queries.ingest_movies(spark, data_dir), [(3, "E", "F")])
    assert_rows_equal(
        queries.quarantine_bad_lines(spark, data_dir).select("line_id"), [(0,), (1,)]
    )


def test_quarantine_line_counts_reconcile_with_input(spark, tmp_path):
    # Synthetic lines, two of them malformed.
    lines_df = make_rating_lines_df(spark, ["1::2::3::4", "1::2::x::4", ""])
    result_df = ingest.quarantine_bad_lines(
        lines_df, frame(spark, MOVIE_LINES_SCHEMA, []), str(tmp_path)
    )
    assert_rows_equal(
        result_df,
        [
            ("rating_lines", 1, "1::2::x::4", "bad_rating"),
            ("rating_lines", 2, "", "missing_field"),
        ],
    )
    counts_df = ingest.line_counts_table(spark, str(tmp_path)).read()
    assert_rows_equal(counts_df, [("rating_lines", 3, 1, 2), ("movie_lines", 0, 0, 0)])


def test_archive_appends_new_ratings_exactly_once_even_after_partial_run(
    spark, tmp_path
):
    path = str(tmp_path)
    table_dir = tmp_path / "ratings"
    initial_df = frame(
        spark,
        RATINGS_SCHEMA,
        [(1, 1, 4.0, JANUARY)] * 2
        + [(None, 1, math.nan, FEBRUARY), (1, None, None, None)],
    )
    duplicates = [f"1::1::4::{JANUARY}", f"guest::1::NaN::{FEBRUARY}"]
    lines_df = make_rating_lines_df(
        spark, duplicates, [f"2::1::4::{MARCH}", f"2::01::4.0::{MARCH}", "2::1::4::0"]
    )
    expected = [
        ("1970-01", 2, 0, 2),
        ("1970-02", 1, 0, 1),
        ("1970-03", 0, 1, 1),
        ("undated", 1, 1, 2),
    ]

    def run_and_verify() -> dict:
        archive.create_archive(initial_df, path)
        mtimes_before = {
            file: file.stat().st_mtime_ns
            for file in table_dir.glob("period=1970-0[12]/*")
        }
        archive.append_new_ratings(lines_df, path)
        assert {
            file: file.stat().st_mtime_ns
            for file in table_dir.glob("period=1970-0[12]/*")
        } == mtimes_before
        assert_rows_equal(archive.period_counts(spark, path), expected)
        return mtimes_before

    assert run_and_verify() == run_and_verify()
    # Simulate a crash before the March partition was committed.
    (march_file,) = table_dir.glob("period=1970-03/*.parquet")
    march_file.unlink()
    run_and_verify()


def test_ratings_upsert_applies_only_newer_ratings_and_recovers_from_crash(
    spark, tmp_path
):
    path = str(tmp_path)
    initial_rows = [(1, 1, 3.0, 100), (1, 2, 3.0, 100), (1, 3, 3.0, 100)]
    upserts.create_current_ratings(
        frame(spark, RATINGS_SCHEMA, [*initial_rows, (1, 1, 5.0, 50)]), path
    )
    lines_df = make_rating_lines_df(
        spark,
        [
            "1::1::5::99",
            "1::2::3.5::100",
            "2::1::1::7",
            "2::1::NaN::8",
            "guest::1::1::7",
        ],
    )
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        upserts.upsert_current_ratings(lines_df, path)
    assert_rows_equal(
        upserts.current_ratings_table(spark, path).read(),
        [(*row, 0, "inserted") for row in initial_rows],
    )

    expected = [(1, 1, 3.0, 100, "unchanged"), (1, 3, 3.0, 100, "unchanged")]
    expected += [(1, 2, 3.5, 100, "updated"), (2, 1, 1.0, 7, "inserted")]
    assert_rows_equal(upserts.upsert_current_ratings(lines_df, path), expected)
    assert_rows_equal(
        upserts.upsert_current_ratings(lines_df, path),
        [(*row[:4], "unchanged") for row in expected],
    )


def test_catalogue_upsert_is_idempotent_and_recovers_from_crash(spark, tmp_path):
    path = str(tmp_path)
    initial_rows = [(1, "A", "Drama"), (2, None, "Drama"), (3, "C", None)]
    discarded_rows = [(1, None, "Action"), (1, "a", "Action"), (None, "X", "X")]
    upserts.create_catalogue(
        frame(spark, MOVIES_SCHEMA, initial_rows + discarded_rows), path
    )
    lines = ["1::Old::Drama", "1::A::Drama", "2::::Drama", "4::D::Crime", "3::C::"]
    lines_df = frame(spark, MOVIE_LINES_SCHEMA, enumerate(lines))
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        upserts.upsert_catalogue(lines_df, path)
    assert_rows_equal(
        upserts.catalogue_table(spark, path).read(),
        [(*row, 0, "inserted") for row in initial_rows],
    )

    expected = [(1, "A", "Drama", "unchanged"), (3, "C", None, "kept")]
    expected += [(2, "", "Drama", "updated"), (4, "D", "Crime", "inserted")]
    assert_rows_equal(upserts.upsert_catalogue(lines_df, path), expected)
    expected_on_rerun = [
        (*row[:3], "kept" if row[0] == 3 else "unchanged") for row in expected
    ]
    assert_rows_equal(upserts.upsert_catalogue(lines_df, path), expected_on_rerun)


def test_totals_count_each_delivery_once_despite_out_of_order_arrival_and_crashes(
    spark, tmp_path
):
    movie_totals = MovieTotals(spark, str(tmp_path))
    movie_totals.create(
        frame(spark, RATINGS_SCHEMA, [(1, 1, 2.0, JANUARY), (1, 1, None, 0)])
    )
    lines_df = make_rating_lines_df(
        spark,
        *([f"1::1::{rating}::{JANUARY}"] for rating in ("3", "unreadable", "4", "NaN")),
    )
    movie_totals.refresh(lines_df.filter("line_id > 0"), through=date(2024, 1, 3))
    assert_rows_equal(
        movie_totals.covered_dates(), [(date(2024, 1, 2),), (date(2024, 1, 3),)]
    )
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        movie_totals.refresh(lines_df)
    for _ in range(2):
        movie_totals.refresh(lines_df)
        assert_rows_equal(
            movie_totals.totals(), [(1, 1, 4, 3, 9.0, 4.0), (1, 0, 1, 0, None, None)]
        )
    assert movie_totals.covered_dates().count() == 4


def test_cli_refreshes_totals_incrementally(spark, small_dir, tmp_path):
    main(["maintain", "totals", small_dir, str(tmp_path), "--through", "2024-06-30"])
    main(["maintain", "totals", small_dir, str(tmp_path)])
    assert_matches_sql(
        MovieTotals(spark, str(tmp_path)).totals(),
        duckdb_sql(queries.refresh_movie_totals),
        small_dir,
    )
