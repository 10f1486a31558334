"""Leave-last-out train/test split: hold out each user's most recently rated movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cinetally.storage.scratch import ScratchSpace


def split_leave_last_out(
    pairs: DataFrame, scratch: ScratchSpace, min_movies: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split rows that are unique by user and movie into training and test sets.

    For each user with at least ``min_movies``, hold out the row with the greatest ``ts``, then ``movie_id``.
    """
    pairs = scratch.store(pairs)
    other_columns = [
        column
        for column in pairs.columns
        if column not in ("user_id", "ts", "movie_id")
    ]
    last_row = F.max(struct("ts", "movie_id", *other_columns)).alias("row")
    latest = pairs.groupBy("user_id").agg(count("*").alias("movies"), last_row)
    held_out = scratch.store(
        latest.filter(col("movies") >= min_movies).select("user_id", "row.*")
    )
    return pairs.join(held_out, ["user_id", "movie_id"], "left_anti"), held_out
