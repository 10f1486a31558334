"""User-level analyses: profiles, sessions, cohort retention, re-ratings and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    trunc,
    when,
)

from cinetally.functions.dates import is_valid_timestamp, utc_date
from cinetally.functions.ratings import has_ids, has_user, is_finite
from cinetally.operators.aggregates import rated_pairs, sum_columns, user_scores
from cinetally.operators.genres import genre_sets, most_frequent_genre, movie_genres
from cinetally.operators.ranking import with_running_totals
from cinetally.operators.skew import HotKeys, balanced_join
from cinetally.operators.timelines import SESSION_GAP_SECONDS, neighbours, sessions
from cinetally.operators.unseen import top_k_unseen
from cinetally.storage.scratch import materialize


def rater_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's movie count, mean score, other users' mean for the same movies, and favourite genre."""
    # Bucket scores by magnitude to avoid catastrophic cancellation when subtracting a huge score from the sum.
    scores = materialize(user_scores(ratings)).withColumn(
        "band", expr("int(log(256, greatest(abs(score), 1)))")
    )
    band_totals = scores.groupBy("movie_id", "band").agg(
        count("*").alias("raters"), F.sum("score").alias("total")
    )
    band_window = Window.partitionBy("movie_id").orderBy("band")
    sum_below, sum_above = (
        coalesce(F.sum("total").over(band_window.rowsBetween(*frame)), lit(0.0))
        for frame in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    )
    band_stats = band_totals.withColumns(
        {
            "raters": F.sum("raters").over(Window.partitionBy("movie_id")),
            "rest": sum_below + sum_above,
        }
    )
    stats_with_genres = materialize(
        band_stats.join(genre_sets(movies), "movie_id", "left")
    )
    with_others_mean = balanced_join(
        scores, stats_with_genres, ["movie_id", "band"]
    ).selectExpr(
        "user_id",
        "score",
        "try_divide(total - score + rest, raters - 1) AS others",
        "genre_set",
    )
    # Repartition by user before exploding genres, so each task aggregates a bounded number of users.
    partitioned = HotKeys(scores, ["user_id"]).partition(with_others_mean)
    # Exploding duplicates each score once per genre, so only the first row contributes to the means.
    exploded = partitioned.selectExpr(
        "*", "posexplode_outer(genre_set) AS (index, genre)"
    )
    masked_scores = exploded.selectExpr(
        "user_id",
        "genre",
        "IF(index > 0, NULL, score) AS own",
        "IF(index > 0, NULL, others) AS others",
    )
    user_genre_totals = masked_scores.groupBy("user_id", "genre").agg(
        count("*").alias("in_genre"),
        *(count(column).alias(f"{column}_count") for column in ("own", "others")),
        *sum_columns("own", "others"),
    )
    return user_genre_totals.groupBy("user_id").agg(
        F.sum("own_count").alias("num_movies"),
        expr("sum(own) / sum(own_count)").alias("own_mean"),
        expr("try_divide(sum(others), sum(others_count))").alias("others_mean"),
        most_frequent_genre("in_genre").alias("favourite_genre"),
    )


def rating_sessions(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's ratings with valid timestamps, splitting on gaps longer than ``gap_seconds``."""
    events = ratings.filter(has_ids() & is_valid_timestamp()).withColumn(
        "rating", when(is_finite(), col("rating"))
    )
    agg_exprs = (
        F.max("ts").alias("end_ts"),
        count("*").alias("num_ratings"),
        count_distinct("movie_id").alias("num_movies"),
        avg("rating").alias("avg_rating"),
    )
    return sessions(events, *agg_exprs, gap_seconds=gap_seconds).withColumnRenamed(
        "session_start", "start_ts"
    )


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by the UTC month of a user's first rating."""
    month = trunc(utc_date(), "month").alias("month")
    active_months = (
        ratings.filter(has_user() & is_valid_timestamp())
        .select("user_id", month)
        .distinct()
    )
    month_offset = expr(
        "12 * (year(month) - year(cohort_start)) + month(month) - month(cohort_start)"
    )
    cohorts = (
        active_months.withColumn(
            "cohort_start", F.min("month").over(Window.partitionBy("user_id"))
        )
        .withColumn("months_later", month_offset)
        .groupBy("cohort_start", "months_later")
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their cohort's first month, so the maximum count is the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_start"))
    )
    return with_cohort_size.withColumn("retention", expr("active_users / cohort_users"))


def rerating_transitions(ratings: DataFrame) -> DataFrame:
    """Return the count and mean time gap of re-ratings by old and new rating, ignoring exact duplicates."""
    transitions = neighbours(
        ratings.filter(has_ids() & is_finite() & is_valid_timestamp()),
        ["user_id", "movie_id"],
        "rating",
    )
    return transitions.groupBy(
        col("earlier.rating").alias("old_rating"),
        col("later.rating").alias("new_rating"),
    ).agg(
        count("*").alias("num_transitions"),
        expr("avg(later.ts - earlier.ts)").alias("avg_gap_seconds"),
    )


def unseen_genre_picks(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` movies by rater count in each user's favourite genre, excluding any they have rated."""
    pairs = materialize(rated_pairs(ratings))
    rater_counts = pairs.groupBy("movie_id").agg(count("*").alias("num_raters"))
    # Assign global row numbers so that each genre occupies a contiguous range of positions.
    sort_order = ["genre", desc("num_raters"), "movie_id"]
    candidates = materialize(rater_counts.join(movie_genres(movies), "movie_id"))
    ranking = materialize(
        with_running_totals(candidates, sort_order, {"position": lit(1)})
    )
    genre_ranges = ranking.groupBy("genre").agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )

    seen = balanced_join(
        pairs, ranking.select("movie_id", "genre", "position"), "movie_id"
    )
    favourite_genres = (
        seen.groupBy("user_id", "genre")
        .count()
        .groupBy("user_id")
        .agg(
            most_frequent_genre("count").alias("genre"),
            F.max("count").alias("num_seen"),
        )
    )
    user_ranges = balanced_join(favourite_genres, materialize(genre_ranges), "genre")
    recommendations = top_k_unseen(
        ranking,
        user_ranges,
        seen.select("user_id", "position"),
        k,
        HotKeys(pairs, ["user_id"]),
    )
    return recommendations.select("user_id", "place", "genre", "movie_id", "num_raters")
