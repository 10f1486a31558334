"""Date and time conversions for epoch seconds, in UTC or a named time zone."""

from __future__ import annotations

import zoneinfo
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    last_day,
    lit,
    make_date,
    month,
    unix_date,
    when,
)

UTC = "UTC"
DECEMBER = 12
DAY_SECONDS = 86_400

# The only IANA alias that Java does not support.
_JAVA_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


def epoch_seconds(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - date(1970, 1, 1)).days * DAY_SECONDS


MIN_TS = epoch_seconds(date.min)
MAX_TS = epoch_seconds(date.max) + DAY_SECONDS - 1


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding the ``Factory`` and ``localtime`` placeholders."""
    return frozenset(zoneinfo.available_timezones() - {"Factory", "localtime"})


def is_valid_timestamp(ts: str = "ts") -> Column:
    """Check that a timestamp is not null, is not the sentinel 0, and falls within the years 1 to 9999."""
    return expr(
        f"{ts} IS NOT NULL AND {ts} <> 0 AND {ts} >= {MIN_TS} AND {ts} <= {MAX_TS}"
    )


def time_bucket(seconds: int, ts: str = "ts") -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a valid timestamp."""
    return expr(f"floor({ts} / {seconds})")


def validate_time_zone(zone: str) -> str:
    """Return ``zone`` if it is an exact IANA name, otherwise raise ``ValueError``."""
    if zone != UTC and zone not in zone_names():
        raise ValueError(f"{zone!r} is not an IANA time zone name")
    return zone


def _wall_clock_seconds(zone: str, ts: str) -> str:
    # Spark resolves a literal time zone once. Reading it from a column costs several microseconds per row.
    if validate_time_zone(zone) == UTC:
        return ts
    return f"unix_seconds(from_utc_timestamp(timestamp_seconds({ts}), '{_JAVA_ZONE_ALIASES.get(zone, zone)}'))"


def local_time(zone: str, ts: str = "ts") -> Column:
    """Return the DST-aware wall-clock time in a time zone, or null if the timestamp is invalid."""
    since_epoch = f"CAST({_wall_clock_seconds(zone, ts)} AS INTERVAL SECOND)"
    return when(
        is_valid_timestamp(ts), expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")
    )


def local_date(zone: str, ts: str = "ts") -> Column:
    """Return the date in a time zone, or null if the timestamp is invalid."""
    epoch_day = time_bucket(DAY_SECONDS, _wall_clock_seconds(zone, ts))
    return when(is_valid_timestamp(ts), date_from_unix_date(epoch_day.cast("int")))


def utc_date(ts: str = "ts") -> Column:
    """Return the UTC date, or null if the timestamp is invalid."""
    return local_date(UTC, ts)


def month_proxy_timestamp(ts: str = "ts") -> Column:
    """Return a proxy timestamp with the same month of the year as a valid ``ts`` in every time zone.

    UTC offsets are under 24 hours, so only the first and last UTC day of a month can fall in a
    different local month. All other days map to one proxy value per month. Grouping by this value
    pre-aggregates the ratings before they are replicated for each time zone.
    """
    day = utc_date(ts)
    is_month_boundary = (dayofmonth(day) == 1) | (day == last_day(day))
    mid_month = (
        unix_date(make_date(lit(2000), month(day), lit(15))).cast("bigint")
        * DAY_SECONDS
    )
    return when(is_month_boundary, col(ts)).otherwise(mid_month)
