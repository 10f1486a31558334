"""A small edge-case dataset: nulls, duplicates, ties, extreme values, hot keys and malformed lines.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from cinetally.functions.dates import MIN_TS, MAX_TS, epoch_seconds
from cinetally.functions.ratings import HALF_STARS

HOT_MOVIE, HOT_USER = 7, 3
EXTREME_IDS = [0, -5, 2**31, 2**63 - 1, -(2**63)]
MOVIE_IDS = [*range(1, 36), *EXTREME_IDS]
USER_IDS = [*range(1, 46), *EXTREME_IDS]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0, 2.99, 10.0]
MONTH_STARTS = [
    epoch_seconds(date(year, month, 1))
    for year in (2021, 2022, 2023)
    for month in (1, 3, 10, 11, 12)
]
EXTREME_TIMESTAMPS = [
    MIN_TS - 1,
    MIN_TS + 50 * 86_400,
    MAX_TS - 86_400,
    MAX_TS + 1,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, -86_401, 1, *EXTREME_TIMESTAMPS]
TITLES = [
    None,
    "",
    "   ",
    "Alpha (1995)",
    " ALPHA  (1995) ",
    "alpha (1995)\t",
    "Älpha (1995)",
    "Beta (1999) (2024)",
    'Comedy of "Gamma (2001)',
    "Delta: A Romance (0007)",
    "Epsilon (٢٠٠١)",
    "～ (1987)",
    "\U0001f3ac (1987)",
    "100%_s (20011)",
    "Long " * 900 + "(1960)",
]
GENRES = [
    None,
    "",
    "|",
    "Comedy",
    "comedy",
    "Dark Comedy",
    "Comedy|Romance",
    "Romance|Comedy|Romance",
    "Drama||Romance",
    " Drama|Action|Comedy",
    "Dr_ma",
    "～|\U0001f3ac|Drama",
]
MALFORMED_RATING_LINES = [
    "",
    "::",
    "::::::::",
    "user::movie::rating::time",
    "1,7,4,1700000000",
    "1::7",
    "1::7::",
    "1::7::4",
    "1::8::5::",
    "1::9::5::::",
    "1::9::5::::x",
    "1::7::::1700000000",
    "1::7:::4::1700000000",
    "1:: 7::4::1700000000",
    "1::7.0::4::1700000000",
    "1::٧::4::1700000000",
    "1::9223372036854775808::4::1700000000",
    "1::7::nan::1700000000",
    "1::7::4f::1700000000",
    "1::7::0x4::1700000000",
    "1::7::\t4::1700000000",
    "1::7::4::1700000000 ",
    "1::7::4::1700000000\u2028",
    "1::7::4::99999999999999999999",
]
EDGE_CASE_RATING_LINES = [
    "guest::+7::4::1701388800",
    "::007::4.0::1701388800",
    "99999999999999999999::7:: 4e0 ::+1701388800::surplus::" + "x" * 3000,
    "2::11::.5::-1::",
    "2::11::5.::0",
    "2::12::-NaN::1701388800",
    "2::12::NaN::1701388800",
    "2::13::-0::1701388800",
    "2::13::0::1701388800",
    "2::14::1e999::1701388799",
    "2::14::-Infinity::1701388799",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "x::T::Comedy",
    " 1::T::Comedy",
    "3::A::B::Comedy",
    "4::Romance::",
    "5::::Comedy",
    "6::",
    "8::Comedy",
    "+09::T::::Romance",
]


def _random_rating(rng: random.Random) -> tuple:
    def maybe_inject_edge_case(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    offset_seconds = rng.choice(
        [
            -1,
            0,
            1,
            1799,
            1800,
            1801,
            3600,
            5401,
            -20_000,
            30_000,
            rng.randrange(40 * 86_400),
        ]
    )
    return (
        maybe_inject_edge_case(
            HOT_USER if rng.random() < 1 / 3 else rng.choice(USER_IDS),
            [None, rng.randrange(100, 200)],
        ),
        maybe_inject_edge_case(
            HOT_MOVIE if rng.random() < 1 / 3 else rng.choice(MOVIE_IDS),
            [None, rng.randrange(100, 200)],
        ),
        maybe_inject_edge_case(rng.choice(HALF_STARS), EDGE_CASE_RATINGS),
        maybe_inject_edge_case(
            rng.choice(MONTH_STARTS) + offset_seconds, EDGE_CASE_TIMESTAMPS
        ),
    )


def _format_line(*fields) -> str:
    replacements = {"None": "", "nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    return "::".join(replacements.get(str(field), str(field)) for field in fields)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = [_random_rating(rng) for _ in range(2400)]
    ratings += rng.sample(ratings, 100) + [(9, 9, 4.0, MONTH_STARTS[4])] * 600
    ratings += [
        (user_id, *row[1:])
        for row in ratings[:300]
        if row[0] == HOT_USER
        for user_id in (301, 302, 303)
    ]
    rng.shuffle(ratings)

    def generate_movies() -> list[tuple]:
        ids = [
            *rng.sample(MOVIE_IDS, 34),
            *rng.choices(MOVIE_IDS, k=8),
            *[2] * 20,
            None,
            None,
            900,
        ]
        return [(movie_id, rng.choice(TITLES), rng.choice(GENRES)) for movie_id in ids]

    lines = [
        _format_line(*row)
        for row in [_random_rating(rng) for _ in range(900)] + rng.sample(ratings, 150)
    ]
    lines += rng.sample(lines, 80) + MALFORMED_RATING_LINES + EDGE_CASE_RATING_LINES
    rng.shuffle(lines)
    search_terms = [
        "Comedy",
        "Romance",
        "",
        "a",
        "Dr_ma",
        "y|R",
        "Comedy|Romance",
        "%",
        "\U0001f3ac",
        "Puppetry",
    ]
    time_zones = [
        None,
        "UTC",
        "Europe/Helsinki",
        "Pacific/Kiritimati",
        "America/Los_Angeles",
    ]
    time_zones += ["utc", "+02:00", "", "No/Where"]
    return {
        "ratings": ratings,
        "movies": generate_movies(),
        "rating_lines": [
            (i, date(2023, 10, 1) + timedelta(rng.randrange(100)), line)
            for i, line in enumerate(lines)
        ],
        "movie_lines": list(
            enumerate(
                [_format_line(*movie) for movie in generate_movies()]
                + EDGE_CASE_MOVIE_LINES
            )
        ),
        "report_requests": [
            (
                request_id,
                rng.choice(search_terms),
                rng.choice([0, 1, 2, 11, 12, 12, 13]),
                rng.choice(time_zones),
                rng.choice([-math.inf, 2.99, 5.0, 10.0, math.inf, math.nan]),
                rng.choice([-1, 0, 1, 3, 10, 2**31 - 1]),
            )
            for request_id in range(120)
        ],
    }
