"""Tests each exact query on small synthetic inputs against hand-computed expected rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import nan, sqrt

import pytest

from cinetally.functions.dates import DAY_SECONDS
from cinetally.registry import named_queries
from tests.support import assert_rows_equal, write_data_folder

DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
# Midnight UTC on Thursday 1 December 2022 and on Monday 2 January 2023.
DEC_1, JAN_2 = 1_669_852_800, 1_672_617_600
ALPHA = (1, "Alpha (1999)", "Comedy|Romance")
BETA = (2, "Beta (2023)", "Comedy")

SHARED_INPUTS = {
    "ratings": [
        (1, 1, 4.0, DEC_1),
        (1, 2, 2.0, DEC_1 + 1800),
        (2, 1, 5.0, DEC_1),
        (2, 1, 3.0, JAN_2),
        (3, 9, 1.0, JAN_2),
        (None, 2, nan, 0),
    ],
    "movies": [ALPHA, BETA, BETA, (3, " alpha  (1999)", None)],
    "report_requests": [
        (1, "Comedy", 12, None, 3.0, 5),
        (2, "Rom", 11, "America/New_York", 2.0, 1),
        (3, "", 13, "Nowhere", 2.0, 5),
    ],
}

SHARED_EXPECTED_ROWS = {
    "audit_rating_data": [
        *(
            (check, 6, 1)
            for check in ("null_user", "unlisted_movie", "missing_rating", "undated")
        ),
        *((check, 6, 0) for check in ("null_movie", "off_scale", "repeated_rating")),
        *[
            ("bad_catalogue_id", 4, 1),
            ("missing_title", 4, 0),
            ("missing_genres", 4, 1),
        ],
    ],
    "catalogue_coverage": [
        (9, "unlisted", 0, 1),
        (3, "unrated", 1, 0),
        (2, "listed_again", 2, 2),
    ],
    "december_lift": [(1, 2, 4.5, 1, 3.0, 10 / 9), (2, 1, 2.0, 0, None, 5 / 3)],
    "duplicate_title_groups": [("alpha (1999)", [1, 3], 3)],
    "genre_pair_stats": [("Comedy", "Romance", 1, 3, 4.0)],
    "mean_before_each_rating": [
        (1, 1, 4.0, DEC_1, 0, None),
        (1, 2, 2.0, DEC_1 + 1800, 0, None),
        (2, 1, 5.0, DEC_1, 0, None),
        (2, 1, 3.0, JAN_2, 2, 4.5),
        (3, 9, 1.0, JAN_2, 0, None),
    ],
    "month_shift_by_zone": [
        *[("UTC", 12, 3, 0), ("UTC", 1, 2, 0)],
        *[("America/New_York", 11, 3, 3), ("America/New_York", 1, 2, 0)],
    ],
    "monthly_movie_chart": [
        *[(DECEMBER, 1, 1, 2, None), (DECEMBER, 2, 2, 1, None)],
        *[(JANUARY, 1, 1, 1, 1), (JANUARY, 2, 9, 1, None)],
    ],
    "movie_rating_distribution": [
        (1, 3, [0, 0, 0, 0, 0, 1, 0, 1, 0, 1], 3.0, 4.0, 5.0, sqrt(2 / 3)),
        (2, 1, [0, 0, 0, 1, 0, 0, 0, 0, 0, 0], 2.0, 2.0, 2.0, 0.0),
        (9, 1, [0, 1, 0, 0, 0, 0, 0, 0, 0, 0], 1.0, 1.0, 1.0, 0.0),
    ],
    "movie_rating_stats": [
        (*ALPHA, 3, 5.0, 4.0),
        (*BETA, 2, nan, nan),
        (*BETA, 2, nan, nan),
    ],
    "rank_all_movies": [
        (1, 3, 4.0, 1, 1, 0.6),
        (2, 1, 2.0, 2, 2, 0.8),
        (9, 1, 1.0, 3, 3, 1.0),
    ],
    "rater_cohort_retention": [
        (DECEMBER, 0, 2, 2, 1.0),
        (DECEMBER, 1, 1, 2, 0.5),
        (JANUARY, 0, 1, 1, 1.0),
    ],
    "rater_profiles": [
        (1, 2, 3.0, 4.0, "Comedy"),
        (2, 1, 4.0, 4.0, "Comedy"),
        (3, 1, 1.0, None, None),
    ],
    "rating_sessions": [
        (1, DEC_1, DEC_1 + 1800, 2, 2, 3.0),
        (2, DEC_1, DEC_1, 1, 1, 5.0),
        (2, JAN_2, JAN_2, 1, 1, 3.0),
        (3, JAN_2, JAN_2, 1, 1, 1.0),
    ],
    "ratings_by_movie_age": [
        (1990, 23, 2, 1, 4.5),
        (1990, 24, 1, 1, 3.0),
        (2020, -1, 1, 1, 2.0),
    ],
    "requested_genre_counts": [(1, 1, 1), (2, 1, 1), (3, 3, 2)],
    "requested_top_rated": [(1, 1, 1, 2, 4.5), (1, 2, 2, 1, 2.0), (2, 1, 1, 2, 4.5)],
    "rerating_transitions": [(5.0, 3.0, 1, 32.0 * DAY_SECONDS)],
    "top_rated_per_genre_month": [
        *[
            ("Comedy", 12, 1, 1, 2, 4.5),
            ("Comedy", 12, 2, 2, 1, 2.0),
            ("Comedy", 1, 1, 1, 1, 3.0),
        ],
        *[("Romance", 12, 1, 1, 2, 4.5), ("Romance", 1, 1, 1, 1, 3.0)],
    ],
    "trending_movies": [
        *[(date(2022, 11, 28), 1, 1, 2, 0, 2.0), (date(2022, 11, 28), 2, 2, 1, 0, 1.0)],
        *[(date(2023, 1, 2), 1, 1, 1, 0, 1.0), (date(2023, 1, 2), 2, 9, 1, 0, 1.0)],
    ],
    "unseen_genre_picks": [(2, 1, "Comedy", 2, 1)],
    "weighted_top_movies": [
        *[("Comedy", 1, 1, 3, 4.0, 87 / 28), ("Comedy", 2, 2, 1, 2.0, 77 / 26)],
        ("Romance", 1, 1, 3, 4.0, 87 / 28),
    ],
}


def make_rating_rows(
    users: range, *movies: int, rating: float = 4.0, ts: int | None = None
) -> list[tuple]:
    return [(user, movie, rating, ts) for user in users for movie in movies]


EXAMPLES = {
    name: (SHARED_INPUTS, rows) for name, rows in SHARED_EXPECTED_ROWS.items()
} | {
    "also_liked_movies": (
        {
            "ratings": [
                *make_rating_rows(range(3), 1, 2),
                *make_rating_rows(range(2), 3),
                (3, 1, 3.0, None),
                (3, 2, 2.5, None),
            ]
        },
        [(1, 1, 2, 3, 0.75), (2, 1, 1, 3, 0.75)],
    ),
    "genre_calendar_totals": (
        {"ratings": [(1, 1, 4.0, DEC_1), (3, 9, 1.0, DEC_1)], "movies": [ALPHA]},
        [
            (genre, year, month, *metrics)
            for genre, *metrics in [
                ("Comedy", 1, 1, 4.0),
                ("Romance", 1, 1, 4.0),
                (None, 2, 2, 2.5),
            ]
            for year, month in [(2022, 12), (2022, None), (None, 12), (None, None)]
        ],
    ),
    "movie_families": (
        {
            "ratings": [
                *make_rating_rows(range(3), 5, 6),
                *make_rating_rows(range(3, 6), 6, 7),
                *make_rating_rows(range(2), 8),
            ]
        },
        [(5, 5, 3), (6, 5, 3), (7, 5, 3), (8, 8, 1)],
    ),
    "movie_pair_correlations": (
        {
            "ratings": [
                *make_rating_rows(range(5), 1, 3),
                *make_rating_rows(range(5, 10), 2, 3),
                *make_rating_rows(range(10), 1, 2, rating=1.0),
            ]
        },
        [(1, 2, 10, -1.0), (1, 3, 10, None), (2, 3, 10, None)],
    ),
    "rating_bursts": (
        {
            "ratings": [
                *make_rating_rows(range(20), 1, ts=DEC_1),
                *make_rating_rows(range(19), 2, ts=DEC_1),
                *[
                    (0, 1, 2.0, DEC_1 - 30 * DAY_SECONDS),
                    (0, 1, 1.0, DEC_1 - 30 * DAY_SECONDS - 1),
                ],
            ]
        },
        [(1, DECEMBER, 20, 4.0, 1, 2.0)],
    ),
    "reconcile_comedy_counts": (
        {
            "movie_lines": list(
                enumerate(
                    [
                        "1::A::Comedy",
                        "1::A::Comedy",
                        "2::Comedy Hour::Drama",
                        "3::C::Comedy",
                    ]
                )
            ),
            "rating_lines": [
                (line_id, JANUARY, line)
                for line_id, line in enumerate(
                    ["7::1::3::5", "7::2::4", "7::3::NaN::5"]
                )
            ],
        },
        [(1, 2, 1), (2, 0, 1), (3, 1, 0)],
    ),
    # Raters equidistant from the mean get equal trust weights, so the mean is unchanged.
    "trust_weighted_means": (
        {
            "ratings": [
                (1, 1, 1.0, None),
                (1, 1, 3.0, None),
                (2, 1, 4.0, None),
                (3, 2, 5.0, None),
                (4, 2, nan, None),
            ]
        },
        [(1, 2, 3.0), (2, 1, 5.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_query(name: str):
        data_dir = write_data_folder(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        return pool.submit(
            lambda: named_queries()[name](spark.newSession(), data_dir).toArrow()
        )

    yield {name: submit_query(name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][1])
