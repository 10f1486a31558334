"""Tests comparing the skew-aware operators with naive reference implementations that would not scale."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, spark_partition_id, struct

from cinetally.operators.aggregates import condense, stats_by_movie
from cinetally.operators.overlap import audience_overlaps
from cinetally.operators.pairs import partner_lists
from cinetally.operators.ranking import (
    sort_by_metric,
    top_k_per_group,
    with_running_totals,
)
from cinetally.operators.skew import HotKeys, balanced_join
from cinetally.operators.timelines import TIME_BUCKET_SECONDS, neighbours
from cinetally.operators.unseen import top_k_unseen
from cinetally.session import temporary_settings
from cinetally.sources.tables import read_ratings
from cinetally.storage.scratch import materialize
from tests.support import NO_BROADCAST, assert_rows_equal, frame, collect_tuples

MANY_TASKS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with temporary_settings(spark, MANY_TASKS):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(900).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END) AS key", "id"
    )
    labels = [(1, "hot"), (1, "twice"), (4, "cold"), (None, "null"), (2, "unused")]
    lookup = frame(spark, "key BIGINT, label STRING", labels)
    assert_rows_equal(
        balanced_join(df, lookup, "key", how),
        collect_tuples(df.join(lookup, "key", how)),
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key"
    )
    partition_sizes = (
        HotKeys(df, ["key"]).partition(df).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in collect_tuples(partition_sizes)) < 40_000 / 2


def test_salts_are_independent_of_row_order_within_partition(spark):
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id % 2 AS key", "id % 7 AS user_id", "double(id) AS tag"
    )
    hot_keys = HotKeys(df, ["key"])
    assert_rows_equal(
        hot_keys.split(df.sortWithinPartitions(desc("tag"))),
        collect_tuples(hot_keys.split(df)),
    )


def test_pre_aggregation_preserves_movie_stats(spark, awkward_dir):
    ratings = read_ratings(spark, awkward_dir)
    assert_rows_equal(
        stats_by_movie(condense(ratings, "user_id")),
        collect_tuples(stats_by_movie(ratings)),
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_partner_lists_emit_each_pair_with_an_active_member_once(spark, block_size):
    sizes = {0: 40, 1: 20, 2: 13, 3: 10}
    members = [
        (team, member, team == 0 or member % 3 == 0)
        for team in sizes
        for member in range(sizes[team])
    ]
    df = frame(spark, "team INT, id INT, idle BOOLEAN", [*members, (9, 1, False)])
    result = partner_lists(df, "team", ["id"], passive="idle", block_size=block_size)
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    ]
    assert_rows_equal(
        result.selectExpr("team", "a.id", "explode(partners.id)"), expected
    )
    assert result.agg(F.max(F.size("partners.id"))).first()[0] <= 3 * block_size


@pytest.mark.parametrize(
    ("min_common", "min_similarity"), [(1, 0.0), (3, 0.0), (5, 0.3)]
)
def test_audience_overlaps_match_brute_force_on_skewed_data(
    spark, min_common, min_similarity
):
    rng = random.Random(min_common)
    histories = [range(90), *(rng.sample(range(90), size) for size in (80, 70, 60, 50))]
    histories += [{0, *rng.sample(range(40), rng.randrange(9))} for _ in range(80)]
    edges = [
        (user, movie, float(rng.randrange(1, 6)))
        for user, movies in enumerate(histories)
        for movie in movies
    ]
    raters = defaultdict(dict)
    for user, movie, score in edges:
        raters[movie][user] = score
    expected = []
    for a, b in combinations(
        sorted(raters, key=lambda movie: (len(raters[movie]), movie)), 2
    ):
        common_raters = raters[a].keys() & raters[b].keys()
        jaccard = len(common_raters) / len(raters[a].keys() | raters[b].keys())
        if len(common_raters) >= min_common and jaccard >= min_similarity:
            score_diff = sum(
                raters[a][user] - raters[b][user] for user in common_raters
            )
            expected.append(
                (
                    a,
                    b,
                    len(raters[a]),
                    len(raters[b]),
                    len(common_raters),
                    score_diff,
                    jaccard,
                )
            )

    result = audience_overlaps(
        materialize(
            frame(spark, "user_id BIGINT, movie_id BIGINT, score DOUBLE", edges)
        ),
        min_common,
        min_similarity=min_similarity,
        figures={"lead": ("sum", "a.score - b.score")},
        block_size=8,
        raters_per_lane=10,
    )
    assert_rows_equal(result, expected)


def test_user_who_rated_every_movie_does_not_cause_pair_explosion(spark):
    """The test would never finish if this user's 45 billion movie pairs were generated."""
    heavy_user = spark.range(300_000).selectExpr("0L AS user_id", "id AS movie_id")
    other_users = frame(
        spark,
        "user_id BIGINT, movie_id BIGINT",
        [(1, 5), (1, 6), (1, 7), (2, 5), (2, 6)],
    )
    assert_rows_equal(
        audience_overlaps(materialize(heavy_user.union(other_users)), 3),
        [(5, 6, 3, 3, 3, 1.0)],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 1, pmod(hash(id), 50)) AS amount"
    )
    result = with_running_totals(
        df, [desc("amount"), "id"], {"place": lit(1), "so_far": col("amount")}
    )
    ordered = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    totals = accumulate(amount for _, amount in ordered)
    assert_rows_equal(
        result,
        [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(ordered, totals), 1)
        ],
    )


def test_top_k_per_group_handles_large_k(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS side")
    result = top_k_per_group(df, ["side"], ["id"], 1500)
    assert_rows_equal(result, [(i, i % 2, i // 2 + 1) for i in range(3000)])


def test_sort_by_metric_orders_nan_ties_and_nulls(spark):
    ordered = [
        (9, "z", float("nan")),
        (2, "a", 5.0),
        (3, "\uff5e", 5.0),
        (3, "\U0001f3ac", 5.0),
    ]
    ordered += [(1, "a", -1.0), (0, "a", None)]
    df = frame(spark, "movie_id BIGINT, title STRING, mean DOUBLE", reversed(ordered))
    assert collect_tuples(sort_by_metric(df, "mean").drop("mean")) == [
        row[:2] for row in ordered
    ]


def test_neighbours_match_window_lag_across_time_buckets(spark):
    ts_expr = f"hash(id) % 300 * {TIME_BUCKET_SECONDS // 3}L AS ts"
    df = spark.range(2000).selectExpr("id % 5 AS key", ts_expr, "id % 2 AS value")
    event = struct("ts", "value")
    previous = lag(event).over(Window.partitionBy("key").orderBy("ts", "value"))
    expected = (
        df.distinct()
        .select("key", previous.alias("earlier"), event.alias("later"))
        .filter("earlier IS NOT NULL")
    )
    assert_rows_equal(neighbours(df, ["key"], "value"), collect_tuples(expected))


def test_top_k_unseen_handles_long_user_history(spark):
    seen = (
        spark.range(1, 10_000)
        .filter("id <> 5000")
        .selectExpr("1L AS user_id", "id AS position")
    )
    seen = seen.union(
        frame(spark, "user_id BIGINT, position BIGINT", [(2, 21), (2, 99), (3, 7)])
    )
    ranges = [(1, 1, 20_000, 9998), (2, 20, 22, 1), (3, 7, 7, 1)]
    users = frame(
        spark,
        "user_id BIGINT, first_position BIGINT, last_position BIGINT, num_seen BIGINT",
        ranges,
    )
    result = top_k_unseen(
        spark.range(1, 20_001).toDF("position"),
        users,
        seen,
        3,
        HotKeys(seen, ["user_id"]),
    )
    expected = [(1, 5000, 1), (1, 10_000, 2), (1, 10_001, 3), (2, 20, 1), (2, 22, 2)]
    assert_rows_equal(result.select("user_id", "position", "place"), expected)
