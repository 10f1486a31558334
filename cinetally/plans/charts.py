"""Movie time-series analyses in UTC: charts, trends, bursts and running averages.

Ratings are pre-aggregated by movie and period, so a window partitioned by movie holds one row per
period regardless of how many ratings the movie has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, try_divide, unix_date

from cinetally.functions.dates import is_valid_timestamp, utc_date
from cinetally.functions.ratings import has_movie, is_finite
from cinetally.operators.aggregates import finite_rating_totals, avg_rating_from_totals
from cinetally.operators.ranking import top_movies_per_group
from cinetally.operators.skew import balanced_join
from cinetally.operators.timelines import with_preceding_totals
from cinetally.storage.scratch import materialize


def _count_by_period(ratings: DataFrame, unit: str) -> DataFrame:
    period = trunc(utc_date(), unit).alias(f"{unit}_start")
    return (
        ratings.filter(has_movie() & is_valid_timestamp())
        .groupBy(period, "movie_id")
        .agg(F.count("*").alias("num_ratings"))
    )


def _trailing_sum(value_col: str, date_col: str, days: int) -> Column:
    """Sum ``value_col`` per movie over the preceding ``days`` days, excluding the current row's date."""
    trailing_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    return coalesce(F.sum(value_col).over(trailing_window), lit(0))


def monthly_movie_chart(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each calendar month's ``k`` most rated movies with their prior-month rank, even if outside the top ``k``.

    To avoid ranking a whole month, the previous rank is computed by counting the movies ranked at
    or above the entry, which each task can partially aggregate.
    """
    counts = materialize(_count_by_period(ratings, "month"))
    chart = top_movies_per_group(counts, ["month_start"], "num_ratings", k)
    previous_counts = counts.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "movie_id",
        "num_ratings AS earlier",
    )
    entries = materialize(
        chart.join(previous_counts, ["month_start", "movie_id"], "left")
    )

    comparison_counts = previous_counts.toDF("month_start", "rival_id", "rival_ratings")
    previous_ranks = (
        balanced_join(
            comparison_counts, entries.filter("earlier IS NOT NULL"), "month_start"
        )
        .filter(
            "rival_ratings > earlier OR (rival_ratings = earlier AND rival_id <= movie_id)"
        )
        .groupBy("month_start", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return entries.join(previous_ranks, ["month_start", "place"], "left").drop(
        "earlier"
    )


def trending_movies(ratings: DataFrame, k: int = 10, prior_weeks: int = 4) -> DataFrame:
    """Return the top ``k`` movies per week (starting Monday) by rating count gain over their trailing average."""
    gains = (
        _count_by_period(ratings, "week")
        .withColumn(
            "prior_ratings", _trailing_sum("num_ratings", "week_start", 7 * prior_weeks)
        )
        .withColumn("gain", col("num_ratings") - col("prior_ratings") / prior_weeks)
    )
    return top_movies_per_group(
        gains.filter("gain > 0"), ["week_start"], "gain", k
    ).select("week_start", "place", "movie_id", "num_ratings", "prior_ratings", "gain")


def rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find days when a movie's rating count reaches ``min_ratings`` and ``factor`` times its trailing daily average."""
    daily_totals = finite_rating_totals(
        ratings.filter(is_valid_timestamp()), utc_date().alias("rating_date")
    ).withColumns(
        {
            "prior_ratings": _trailing_sum("num_ratings", "rating_date", prior_days),
            "prior_sum": _trailing_sum("rating_sum", "rating_date", prior_days),
        }
    )
    count = col("num_ratings")
    return daily_totals.filter(
        (count >= min_ratings) & (count * prior_days >= col("prior_ratings") * factor)
    ).select(
        "movie_id",
        "rating_date",
        "num_ratings",
        avg_rating_from_totals(),
        "prior_ratings",
        try_divide("prior_sum", "prior_ratings").alias("prior_mean"),
    )


def mean_before_each_rating(ratings: DataFrame) -> DataFrame:
    """Return finite ratings with valid timestamps, each with its movie's count and mean of strictly earlier ratings."""
    valid_ratings = ratings.filter(
        has_movie() & is_finite() & is_valid_timestamp()
    ).select("user_id", "movie_id", "rating", "ts")
    increments = valid_ratings.selectExpr(
        "*", "1 AS earlier_ratings", "rating AS earlier_sum"
    )
    return with_preceding_totals(
        increments, "movie_id", ["earlier_ratings", "earlier_sum"]
    ).select(
        *valid_ratings.columns,
        "earlier_ratings",
        try_divide("earlier_sum", "earlier_ratings").alias("earlier_mean"),
    )
