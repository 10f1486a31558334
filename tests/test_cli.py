"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from cinetally.cli import main
from cinetally.registry import named_queries


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    main(["query", "audit_rating_data", small_dir, "--output", str(tmp_path / "audit")])
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 10


@pytest.mark.parametrize(
    ("table", "shown"),
    [
        ("current-ratings", "inserted"),
        ("catalogue", "kept"),
        ("genre-reach", "approx_fans"),
    ],
)
def test_maintain_creates_and_updates_table(
    spark, small_dir, tmp_path, capsys, table, shown
):
    main(["maintain", table, small_dir, str(tmp_path)])
    assert shown in capsys.readouterr().out
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 2


def test_ingest_derives_month_in_given_time_zone(spark, tmp_path, capsys):
    (tmp_path / "log").write_text("1::7::4::-1\n")
    main(
        [
            "ingest",
            "ratings",
            str(tmp_path / "log"),
            str(tmp_path / "out"),
            "--time-zone",
            "Asia/Tokyo",
        ]
    )
    assert "|7|4.0|-1|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "arguments",
    [
        ["report", "genre", "in", "out", "--time-zone", "No/Where"],
        ["stream", "most-rated", "inbox", "job"],
        ["query", "no_such_query", "data"],
        ["--conf", "no-equals-sign", "list"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
