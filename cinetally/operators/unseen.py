"""Top-k unseen movies per user from a shared ranking."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr

from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.skew import HotKeys, balanced_join

# Pickle this module by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Positions are shuffled as ranges of at most this length, and expanded afterwards.
_POSITION_BUCKET_SIZE = 4096


def top_k_unseen(
    ranking: DataFrame, users: DataFrame, seen: DataFrame, k: int, hot_users: HotKeys
) -> DataFrame:
    """Return each user's top ``k`` unseen rows of a ranking keyed by ``position``, with ``user_id`` and ``place``.

    ``users`` gives each user's range of the ranking, ``first_position`` to ``last_position``, and
    ``num_seen``, the number of positions they have seen in it. ``seen`` lists ``user_id`` and ``position``.
    It may also have ``boosts``, an array of other positions recommended by the seen one, each with a
    positive integer ``score``. Positions are ranked by descending total score, then by ascending position.

    At most ``num_seen`` positions are skipped, so apart from boosted ones the result lies in the first
    ``k + num_seen``. The cost thus scales with the history and output sizes, not with users times movies.
    """
    candidate_ranges = (
        users.withColumn(
            "last", expr(f"least(last_position, first_position + num_seen + {k - 1})")
        )
        .selectExpr(
            "user_id",
            "last",
            f"explode(sequence(first_position, last, {_POSITION_BUCKET_SIZE})) AS position",
        )
        .selectExpr(
            "user_id",
            "position",
            f"least(last, position + {_POSITION_BUCKET_SIZE - 1}) AS until",
            "false AS is_seen",
        )
    )
    seen_ranges = seen.selectExpr("*", "position AS until", "true AS is_seen")
    ranges = seen_ranges.unionByName(candidate_ranges, allowMissingColumns=True)
    if "boosts" in seen.columns:
        ranges = ranges.selectExpr(
            "*", "boosts.position AS boosted", "boosts.score AS scores"
        ).drop("boosts")
        regular_df, hot_df = hot_users.gather(ranges)
        schema = "user_id BIGINT, position BIGINT, place INT"
        top_df = regular_df.sortWithinPartitions("user_id").mapInArrow(
            partial(_top_k_from_sorted_batches, k), schema
        )
        top_df = top_df.withColumn(
            "user_id", col("user_id").cast(ranges.schema["user_id"].dataType)
        )
        top_df = (
            top_df
            if hot_df is None
            else top_df.union(_top_k_by_aggregation(hot_users.partition(hot_df), k))
        )
    else:
        top_df = _top_k_by_aggregation(hot_users.partition(ranges), k)
    return balanced_join(top_df, ranking, "position", costly=True)


def _top_k_by_aggregation(ranges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` unseen positions of users whose position ranges may span many partitions."""
    if "boosted" in ranges.columns:
        # A seen position is at index 0 of its exploded array, followed by the positions it boosts.
        entries = ranges.selectExpr(
            "*",
            "posexplode(concat(sequence(position, until), coalesce(boosted, array()))) AS (index, entry)",
        ).selectExpr(
            "user_id",
            "entry",
            "is_seen AND index = 0",
            "coalesce(get(scores, index - 1), 0)",
        )
    else:
        entries = ranges.selectExpr(
            "user_id", "explode(sequence(position, until))", "is_seen", "0"
        )
    totals = (
        entries.toDF("user_id", "position", "is_seen", "score")
        .groupBy("user_id", "position")
        .agg(bool_or("is_seen").alias("is_seen"), F.sum("score").alias("score"))
    )
    top_df = top_k_per_group(
        totals.filter("NOT is_seen"), ["user_id"], [desc("score"), "position"], k
    )
    return top_df.select("user_id", "position", "place")


def _top_k_from_sorted_batches(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``k`` unseen positions from user-sorted batches. Only the last user's totals carry over."""
    pending = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        users, starts, ends = (
            batch[name].to_numpy() for name in ("user_id", "position", "until")
        )
        row_indices = np.repeat(np.arange(len(batch)), ends - starts + 1)
        positions = (
            starts[row_indices]
            + np.arange(len(row_indices))
            - np.searchsorted(row_indices, row_indices)
        )
        expanded = (
            users[row_indices],
            positions,
            np.zeros_like(row_indices),
            np.asarray(batch["is_seen"])[row_indices],
        )
        boosted, scores = (
            batch[name].flatten().to_numpy() for name in ("boosted", "scores")
        )
        boost_users = np.repeat(
            users, batch["boosted"].value_lengths().fill_null(0).to_numpy()
        )
        totals = _sum_by_user_position(
            np.hstack(
                (
                    pending,
                    expanded,
                    (boost_users, boosted, scores, np.zeros_like(scores)),
                )
            )
        )
        completed, pending = np.split(
            totals, [np.searchsorted(totals[0], users[-1])], axis=1
        )
        yield _top_k_from_totals(completed, k)
    yield _top_k_from_totals(pending, k)


def _sum_by_user_position(entries: np.ndarray) -> np.ndarray:
    """Sum (user, position, score, seen count) entries by user and position, sorted by those keys."""
    users = pa.array(entries[0]).dictionary_encode()
    positions = entries[1]
    user_ranks = np.argsort(np.argsort(users.dictionary.to_numpy()))[
        users.indices.to_numpy()
    ]
    keys = user_ranks * (np.ptp(positions) + 1) + positions - positions.min()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return np.vstack(
        (
            entries[:2, order[group_starts]],
            *(np.add.reduceat(values[order], group_starts) for values in entries[2:]),
        )
    )


def _top_k_from_totals(totals: np.ndarray, k: int) -> pa.RecordBatch:
    users, positions, scores = (column[totals[3] == 0] for column in totals[:3])
    ranks = np.arange(1, len(users) + 1) - np.searchsorted(users, users)
    top_indices = np.lexsort((-scores, users))[ranks <= k]
    columns = {
        "user_id": users[top_indices],
        "position": positions[top_indices],
        "place": ranks[ranks <= k].astype(np.int32),
    }
    return pa.record_batch(columns)
