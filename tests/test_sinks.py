"""Tests that report sinks write one line per row, regardless of title contents."""

from __future__ import annotations

from cinetally.sinks import queries
from tests.support import assert_rows_equal, write_data_folder


def test_line_breaks_become_spaces_and_null_titles_become_empty_strings(
    spark, tmp_path
):
    movies = [(1, "Two\nLines", None), (2, None, None), (3, "A\r\nB\rC", None)]
    data_dir = write_data_folder(
        tmp_path, movies=movies, ratings=[(1, movie, 3.0, 1) for movie in (1, 2, 3)]
    )
    assert_rows_equal(
        queries.sink_titles(spark, data_dir), [("Two Lines",), ("",), ("A B C",)]
    )
    assert_rows_equal(
        queries.sink_tuple_report(spark, data_dir),
        [("(1,(1,Two Lines))",), ("(2,(1,))",), ("(3,(1,A B C))",)],
    )
