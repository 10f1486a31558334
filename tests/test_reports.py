"""End-to-end tests for the standard reports, using text files small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cinetally.cli import main
from cinetally.jobs import ingest
from cinetally.jobs.reports import run_genre_reports, run_line_match_reports
from cinetally.plans import reports
from cinetally.session import temporary_settings
from cinetally.sinks import text
from tests.support import NO_BROADCAST, assert_rows_equal, frame, collect_tuples

MOVIE_LINES = """\
1::Alpha (1995)::Comedy|Romance
2::Beta: Part II (1996)::Comedy
3::Comedy of Gamma (1997)::Drama
4::Delta, The (1998)::Drama|Romance
5::Romance of Epsilon (1999)::Action
6::"Zeta" (2000)::Dark Comedy
7::Eta (2000)::Comedy|Romance
"""
# Movie 99 is not in MOVIE_LINES. Four timestamps are the seconds on either side of the December 2000 boundaries (UTC).
RATING_LINES = """\
1::1::5::975628800
2::1::4::976000000
3::1::4::945000000
4::1::1::975628799
1::2::2.5::960000000
2::2::2::976000000
1::3::4::960000000
1::4::4.5::978307199
2::4::0.5::978307200
1::5::5::976000000
1::6::3::960000000
1::99::5::976000000
2::99::5::976000000
3::99::5::960000000
"""
ALPHA, BETA, GAMMA, DELTA, EPSILON, ZETA, _ = (
    line.split("::")[1] for line in MOVIE_LINES.splitlines()
)


def write_input_files(
    input_dir: Path, extra_ratings: str = "", extra_movies: str = ""
) -> str:
    (input_dir / "ratings.dat").write_text(RATING_LINES + extra_ratings)
    (input_dir / "movies.dat").write_text(MOVIE_LINES + extra_movies)
    return str(input_dir)


def read_output_titles(out_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(out_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    input_dir = write_input_files(tmp_path_factory.mktemp("input"))
    return (
        ingest.ingest_ratings(
            spark, f"{input_dir}/ratings.dat", f"{input_dir}/ratings"
        ),
        ingest.ingest_movies(spark, f"{input_dir}/movies.dat", f"{input_dir}/movies"),
    )


def test_genre_reports_are_written_in_rank_order_and_not_overwritten(spark, tmp_path):
    # The four extra lines are deliberately malformed.
    input_dir = write_input_files(tmp_path, "\n1::2::5\n\n", "8::Theta::\n")
    out_dir = tmp_path / "out"
    result = run_genre_reports(spark, input_dir, str(out_dir))
    expected = {
        "mostRatedMovies": [ALPHA, BETA, DELTA, GAMMA, EPSILON, ZETA],
        "romances": [DELTA, ALPHA],
        "mostRatedDecem": [ALPHA, BETA, DELTA, EPSILON],
    }
    summary = "2 comedies were rated with 3 or more points."
    assert {name: read_output_titles(out_dir / name) for name in expected} == expected
    assert_rows_equal(
        result,
        [
            ("comedies", summary),
            *((name, title) for name in expected for title in expected[name]),
        ],
    )
    rejected_counts = {
        ("ratings.dat", ""): 2,
        ("ratings.dat", "1::2::5"): 1,
        ("movies.dat", "8::Theta::"): 1,
    }
    rejected_lines = ingest.rejected_lines_table(spark, str(out_dir)).read()
    assert_rows_equal(
        rejected_lines,
        [(*key, "missing_field", count) for key, count in rejected_counts.items()],
    )

    with pytest.raises(FileExistsError):
        run_genre_reports(
            spark, write_input_files(tmp_path, "1::2::5::1\n"), str(out_dir)
        )
    assert (out_dir / "comedies.txt").read_text() == f"{summary}\n"


def test_line_match_reports_are_single_files_overwritten_on_rerun(spark, tmp_path):
    out_dir = tmp_path / "out"
    run_line_match_reports(spark, write_input_files(tmp_path), str(out_dir))
    assert (out_dir / "mostRatedMovies.txt").read_text().splitlines()[:2] == [
        f"(1,(4,{ALPHA}))",
        f"(2,(2,{BETA}))",
    ]
    assert (
        out_dir / "comedies.txt"
    ).read_text() == "3 comedies were rated with 3 or more points.\n"
    assert (
        out_dir / "romances.txt"
    ).read_text() == f"({EPSILON},5.0)\n({DELTA},4.5)\n({ALPHA},4.3333335)\n"

    (out_dir / "notes.txt").write_text("not a report")
    run_line_match_reports(
        spark, write_input_files(tmp_path, "1::2::3\n1::7::NaN::-1\n"), str(out_dir)
    )
    assert (out_dir / "comedies.txt").read_text().startswith("4 comedies")
    assert (out_dir / "romances.txt").read_text().startswith("(Eta (2000),NaN)\n")
    names = {path.name for path in out_dir.iterdir() if path.suffix != ".crc"}
    assert names == {
        "mostRatedMovies.txt",
        "comedies.txt",
        "romances.txt",
        "rejected",
        "notes.txt",
    }


def test_december_filter_respects_time_zone_option(spark, tmp_path, capsys):
    main(
        [
            "report",
            "line-match",
            write_input_files(tmp_path),
            str(tmp_path / "out"),
            "--time-zone",
            "Europe/Athens",
        ]
    )
    assert (
        tmp_path / "out" / "romances.txt"
    ).read_text() == f"({EPSILON},5.0)\n({ALPHA},3.5)\n"
    assert "3 comedies were rated" in capsys.readouterr().out


def test_top_k_counts_unmatched_ids_toward_limit_and_breaks_ties_by_lower_id(loaded):
    top_k = {
        k: collect_tuples(
            reports.most_rated_movies(*loaded, k=k).select("movie_id", "num_ratings")
        )
        for k in (2, 3)
    }
    assert top_k == {2: [(1, 4)], 3: [(1, 4), (2, 2)]}


def test_reports_with_duplicate_movie_id(loaded):
    ratings, movies = loaded
    with_duplicate = movies.union(movies.filter("movie_id = 1"))
    assert reports.most_rated_movies(ratings, with_duplicate, k=1).count() == 2
    assert reports.most_rated_titles(ratings, with_duplicate, k=1).count() == 1
    assert reports.most_rated_in_month(ratings, with_duplicate, k=1).count() == 1
    assert collect_tuples(reports.count_rated_in_genre(ratings, with_duplicate)) == [
        (3,)
    ]
    assert collect_tuples(
        reports.count_rated_matching(ratings, with_duplicate)
    ) == collect_tuples(reports.count_rated_matching(ratings, movies))


def test_nan_rating_is_counted_in_genre_report_but_not_line_match_report(spark, loaded):
    ratings = frame(spark, "movie_id BIGINT, rating FLOAT", [(2, float("nan"))])
    assert collect_tuples(reports.count_rated_in_genre(ratings, loaded[1])) == [(1,)]
    assert collect_tuples(reports.count_rated_matching(ratings, loaded[1])) == [(0,)]


def test_reports_accept_custom_genre_month_and_threshold(loaded):
    assert collect_tuples(
        reports.count_rated_in_genre(*loaded, genre="Drama", min_rating=4.5)
    ) == [(1,)]
    assert collect_tuples(
        reports.top_rated_in_genre_month(*loaded, genre="Comedy", month=6, k=1).select(
            "title"
        )
    ) == [(ZETA,)]


def test_write_titles_sorts_globally_across_part_files(spark, tmp_path):
    titles = spark.range(2000).selectExpr("-id AS place", "string(id) AS title")
    with temporary_settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        text.write_titles(titles, str(tmp_path / "titles"), ["place"])
    assert len(list(tmp_path.glob("titles/part-*"))) > 1
    assert read_output_titles(tmp_path / "titles") == [
        str(i) for i in reversed(range(2000))
    ]


def test_sinks_do_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "keep").write_text("mine")
    with pytest.raises(FileExistsError):
        text.write_titles(
            frame(spark, "title STRING", [("Alpha",)]), str(tmp_path / "taken")
        )
    with pytest.raises(Py4JJavaError):
        text.write_count_report(
            frame(spark, "num_movies BIGINT", [(1,)]), str(tmp_path / "taken")
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["taken", "keep"]


def test_write_titles_leaves_no_output_directory_on_failure(spark, tmp_path):
    failing_df = spark.range(2).selectExpr(
        "IF(id = 0, 'Alpha', raise_error('lost')) AS title"
    )
    with pytest.raises(Exception, match="lost"):
        text.write_titles(failing_df, str(tmp_path / "titles"))
    assert not (tmp_path / "titles").exists()
