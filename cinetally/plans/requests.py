"""Batch evaluation of saved report requests in a single pass over the ratings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    month,
    when,
)

from cinetally.functions.dates import (
    UTC,
    is_valid_timestamp,
    local_date,
    month_proxy_timestamp,
    utc_date,
    zone_names,
)
from cinetally.functions.ratings import has_movie, is_finite
from cinetally.operators.aggregates import (
    finite_rating_totals,
    max_rating_by_movie,
    avg_rating_from_totals,
    sum_columns,
)
from cinetally.operators.genres import match_terms
from cinetally.operators.ranking import (
    window_group_limit_threshold,
    top_movies_per_group,
)
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import materialize


def _filter_valid_time_zones(requests: DataFrame) -> DataFrame:
    """Keep requests whose time zone exactly matches an IANA name, defaulting nulls to UTC."""
    quoted_zones = ", ".join(f"'{zone}'" for zone in sorted(zone_names()))
    return requests.fillna({"time_zone": UTC}).filter(f"time_zone IN ({quoted_zones})")


def _expand_by_time_zone(df: DataFrame, zones: Collection[str]) -> DataFrame:
    """Explode each row into one row per ``time_zone``, adding the local ``month`` of its ``ts``."""
    map_args = [
        expr for zone in sorted(zones) for expr in (lit(zone), month(local_date(zone)))
    ]
    return df.select(
        "*",
        explode(create_map(*map_args).cast("map<string,int>")).alias(
            "time_zone", "month"
        ),
    )


def _count_entries_by_term(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Count catalogue entries whose genres contain a requested term, per ``movie_id`` and ``term``."""
    term_matches = materialize(
        match_terms(movies, requests.selectExpr("genre AS term"))
    )
    matching_entries = balanced_join(
        movies.filter(has_movie()).select("movie_id", "genres"), term_matches, "genres"
    )
    return matching_entries.groupBy("movie_id", "term").agg(
        count("*").alias("num_entries")
    )


def month_shift_by_zone(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Count ratings per requested time zone and local month. ``moved_in`` counts those from a different UTC month."""
    # The collect is bounded by the few hundred IANA names, regardless of the number of requests.
    zones = [
        row.time_zone
        for row in _filter_valid_time_zones(requests)
        .select("time_zone")
        .distinct()
        .collect()
    ]
    counts_by_ts = (
        ratings.filter(is_valid_timestamp())
        .groupBy(month_proxy_timestamp().alias("ts"))
        .count()
    )
    shifted_count = when(col("month") != month(utc_date()), col("count")).otherwise(0)
    return (
        _expand_by_time_zone(counts_by_ts, zones)
        .groupBy("time_zone", "month")
        .agg(
            F.sum("count").alias("num_ratings"), F.sum(shifted_count).alias("moved_in")
        )
    )


def requested_top_rated(
    ratings: DataFrame, movies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``top_k`` movies by mean rating for each request's genre, month and time zone.

    Requests that differ only in ``top_k`` share one ranking. Invalid requests produce no rows.
    """
    group_keys = ["term", "time_zone", "month"]
    valid_requests = _filter_valid_time_zones(requests).filter(
        "top_k >= 1 AND month_no BETWEEN 1 AND 12"
    )
    request_params = valid_requests.selectExpr(
        "request_id", "genre AS term", "time_zone", "month_no AS month", "top_k"
    )
    request_groups = request_params.groupBy(*group_keys).agg(
        F.max("top_k").alias("longest")
    )
    # The collect is bounded by twelve rows per IANA name, regardless of the number of requests.
    zone_months = (
        request_groups.groupBy("time_zone", "month")
        .agg(F.max("longest").alias("longest"))
        .collect()
    )

    totals = finite_rating_totals(
        ratings.filter(is_valid_timestamp()), month_proxy_timestamp().alias("ts")
    )
    avg_ratings = (
        _expand_by_time_zone(totals, {row.time_zone for row in zone_months})
        .filter(
            concat_ws(" ", "time_zone", "month").isin(
                [f"{row.time_zone} {row.month}" for row in zone_months]
            )
        )
        .groupBy("movie_id", "time_zone", "month")
        .agg(*sum_columns("num_ratings", "rating_sum"))
        .select(
            "movie_id", "time_zone", "month", "num_ratings", avg_rating_from_totals()
        )
    )
    movie_terms = _count_entries_by_term(movies, valid_requests).drop("num_entries")
    candidates = avg_ratings.join(
        balanced_join(movie_terms, request_groups, "term", costly=True),
        ["movie_id", "time_zone", "month"],
    )
    max_top_k = max((row.longest for row in zone_months), default=1)
    # Fall back to per-group limits so that one very large top_k does not disable pruning for the other groups.
    rank_limit = (
        max_top_k
        if max_top_k <= window_group_limit_threshold(ratings)
        else col("longest")
    )
    ranked = top_movies_per_group(candidates, group_keys, "avg_rating", rank_limit)
    results = balanced_join(request_params, ranked, group_keys).filter("place <= top_k")
    return results.select(
        "request_id", "place", "movie_id", "num_ratings", "avg_rating"
    )


def requested_genre_counts(
    ratings: DataFrame, movies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count entries and distinct movies in each request's genre with a finite rating of at least its ``min_rating``."""
    counts_by_max_rating = (
        _count_entries_by_term(movies, requests)
        .join(max_rating_by_movie(ratings.filter(is_finite())), "movie_id")
        .groupBy(col("term").alias("genre"), "max_rating")
        .agg(*sum_columns("num_entries"), count("*").alias("num_movies"))
    )
    count_cols = ("num_entries", "num_movies")
    agg_exprs = [
        F.expr(f"sum(IF(max_rating >= min_rating, {name}, 0)) AS {name}")
        for name in count_cols
    ]
    request_params = requests.select("request_id", "genre", "min_rating")
    return (
        balanced_join(request_params, counts_by_max_rating, "genre", "left")
        .groupBy("request_id")
        .agg(*agg_exprs)
    )
