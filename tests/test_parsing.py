"""Tests for line parsing and date handling. The malformed lines are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import array, month

from cinetally.functions.dates import (
    MIN_TS,
    MAX_TS,
    epoch_seconds,
    local_date,
    month_proxy_timestamp,
    zone_names,
)
from cinetally.operators.times import with_local_times, with_month
from cinetally.session import temporary_settings
from cinetally.sources.lines import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    parse_movie_lines,
    parse_rating_lines,
)
from cinetally.sources.text import scan_text_lines
from tests.support import assert_rows_equal, frame, collect_tuples

VALID_RATING_LINES = {
    "1::2::3.5::4": (1, 2, 3.5, 4),
    "guest::+7:: .5 ::-1": (None, 7, 0.5, -1),
    "::007::4.::0::": (None, 7, 4.0, 0),
    "1::9223372036854775807::1e1::5::surplus": (1, 2**63 - 1, 10.0, 5),
    "1::2::-NaN::5": (1, 2, math.nan, 5),
    "1::2::1e99::5": (1, 2, math.inf, 5),
}
INVALID_RATING_LINES = {
    "": "missing_field",
    "1,2,3,4": "missing_field",
    "1::2::3::": "missing_field",
    "1::x::3::::": "missing_field",
    "1:: 2::3::4": "bad_movie_id",
    "1::9223372036854775808::3::4": "bad_movie_id",
    "user::movie::rating::ts": "bad_movie_id",
    "1::2::nan::4": "bad_rating",
    "1::2::3f::4": "bad_rating",
    "1::2::::4": "bad_rating",
    "1::2:::3::4": "bad_rating",
    "1::2::3::4 ": "bad_ts",
    "1::2::3::4.0": "bad_ts",
    "1::2::3::::5": "bad_ts",
}


def make_lines_df(spark, lines):
    return frame(spark, "line STRING", [(line,) for line in lines])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_rating_lines_and_flags_invalid_ones(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_rating_lines(
            make_lines_df(spark, [*VALID_RATING_LINES, *INVALID_RATING_LINES])
        )
        assert_rows_equal(
            parsed.filter("reason IS NULL").select(*RATING_COLUMNS),
            VALID_RATING_LINES.values(),
        )
        assert_rows_equal(
            parsed.filter("reason IS NOT NULL").select("line", "reason"),
            INVALID_RATING_LINES.items(),
        )


def test_partial_rating_parsing_does_not_require_timestamp(spark):
    parsed = parse_rating_lines(
        make_lines_df(spark, ["1::2::3", "1::2::3::soon", "1::2::"]), complete=False
    )
    assert_rows_equal(
        parsed.select("rating", "ts", "reason"),
        [(3.0, None, None)] * 2 + [(None, None, "missing_field")],
    )


def test_parses_movie_lines_with_required_or_optional_genres(spark):
    lines = make_lines_df(
        spark,
        [
            '1:: "Open quote ::Drama',
            "3::A::B::C",
            "5::::Drama",
            "4::T::",
            "6::",
            "x::T::Drama",
        ],
    )
    complete_rows = [(1, ' "Open quote ', "Drama"), (3, "A", "B"), (5, "", "Drama")]
    for require_genres, expected in (
        (True, complete_rows),
        (False, [*complete_rows, (4, "T", None)]),
    ):
        parsed = parse_movie_lines(lines, complete=require_genres)
        assert_rows_equal(
            parsed.filter("reason IS NULL").select(*MOVIE_COLUMNS), expected
        )


def read_by_hand(line: str) -> tuple | None:
    fields = line.split("::")
    while fields and not fields[-1]:
        fields.pop()
    if len(fields) < 4 or not all(
        re.fullmatch("[+-]?[0-9]+", fields[index]) for index in (1, 3)
    ):
        return None
    if not re.fullmatch(
        r" *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *",
        fields[2],
    ):
        return None
    with np.errstate(over="ignore"):
        return line, int(fields[1]), float(np.float32(fields[2])), int(fields[3])


def test_parser_matches_reference_on_fuzzed_lines(spark):
    rng = random.Random(0)
    replacements = ["", ":", "::", " ", "\t", "+", "-", ".", "e", "0", "NaN", "\x85"]
    lines = []
    for _ in range(5000):
        tokens = list("12::34::3.5::567")
        for _ in range(rng.randrange(4)):
            tokens[rng.randrange(len(tokens))] = rng.choice(replacements)
        lines.append("".join(tokens))
    parsed = parse_rating_lines(make_lines_df(spark, lines)).filter("reason IS NULL")
    assert_rows_equal(
        parsed.select("line", "movie_id", "rating", "ts"),
        filter(None, map(read_by_hand, lines)),
    )


def test_text_scan_keeps_empty_lines_and_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "log").write_bytes('a\r\n\n"é\nlast'.encode())
    assert_rows_equal(
        scan_text_lines(spark, str(tmp_path / "log")),
        [("a",), ("",), ('"é',), ("last",)],
    )


def test_month_is_null_for_missing_or_invalid_timestamps(spark):
    months = {-1: 12, 1: 1, MIN_TS: 1, MAX_TS: 12} | dict.fromkeys(
        [None, 0, MIN_TS - 1, MAX_TS + 1, -(2**63)]
    )
    assert_rows_equal(
        with_month(frame(spark, "ts BIGINT", [(ts,) for ts in months])), months.items()
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "Pacific/Auckland"])
def test_local_times_handle_dst_transitions(spark, zone):
    timestamps = [
        -1,
        *range(epoch_seconds(date(2021, 1, 1)), epoch_seconds(date(2022, 1, 1)), 3000),
    ]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    local_times = [
        (epoch + timedelta(seconds=ts)).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for ts in timestamps
    ]
    result = with_local_times(
        frame(spark, "ts BIGINT", [(ts,) for ts in timestamps]), zone
    )
    assert_rows_equal(
        result,
        [(ts, dt, dt.date(), dt.month) for ts, dt in zip(timestamps, local_times)],
    )


def test_month_proxy_preserves_month_in_every_time_zone(spark):
    df = spark.range(
        epoch_seconds(date(2020, 2, 26)), epoch_seconds(date(2020, 3, 4)), 1800
    ).toDF("ts")
    months = array(*(month(local_date(zone)) for zone in sorted(zone_names())))
    assert collect_tuples(df.select(months)) == collect_tuples(
        df.select(month_proxy_timestamp().alias("ts")).select(months)
    )


def test_rejects_unknown_time_zone(spark):
    with pytest.raises(ValueError, match="IANA"):
        with_month(spark.range(1).toDF("ts"), "europe/helsinki")
