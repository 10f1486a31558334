"""Predicates on the ids and value of a rating.

Spark orders NaN above every number, so a bare ``rating >= 3`` would accept it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, lit

HALF_STARS = tuple(half_stars / 2 for half_stars in range(1, 11))
LOWEST_RATING = HALF_STARS[0]
HIGHEST_RATING = HALF_STARS[-1]
MIN_LIKED_RATING = 3.0


def has_movie() -> Column:
    """Check that ``movie_id`` is not null."""
    return isnotnull("movie_id")


def has_user() -> Column:
    """Check that ``user_id`` is not null."""
    return isnotnull("user_id")


def has_ids() -> Column:
    """Check that neither ``user_id`` nor ``movie_id`` is null."""
    return has_user() & has_movie()


def is_finite() -> Column:
    """Check that the rating is finite, whether or not it is within the rating scale."""
    return F.abs("rating") < math.inf


def within_scale() -> Column:
    """Check that the rating is between ``LOWEST_RATING`` and ``HIGHEST_RATING``, inclusive."""
    return col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def rating_literal(value: float) -> Column:
    """Return a literal with the same precision as the ratings, so a rating of 0.7 meets a threshold of 0.7."""
    return lit(value).cast("float")


def meets_min_rating(min_rating: float) -> Column:
    """Check that the rating is at least ``min_rating`` and is not NaN."""
    return (col("rating") >= rating_literal(min_rating)) & ~isnan("rating")


def is_liked() -> Column:
    """Check that the rating counts as a like: finite and at least ``MIN_LIKED_RATING``."""
    return is_finite() & (col("rating") >= rating_literal(MIN_LIKED_RATING))
