"""Detect users with duplicate or near-duplicate sets of rated movies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from cinetally.operators.lookup import LookupTable
from cinetally.operators.pairs import partner_lists, tiled_pairs, explode_partners
from cinetally.operators.skew import HotKeys, balanced_join, distinct_by
from cinetally.storage.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

MIN_MOVIES = 20
MIN_SIMILARITY = 0.7
MAX_FALSE_NEGATIVE_RATE = 0.002

# Typical similarity between unrelated histories, caused by widely rated movies.
_BACKGROUND_SIMILARITY = 0.07
# Limit the signature bands per row to keep the aggregate narrow enough for code generation.
_BANDS_PER_ROW = 8
# Each movie flips one bit of these words, so their Hamming distance is a lower bound on the number
# of movies in which two histories differ.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_MEMBER_COLUMNS = ["history", "size", *_PARITY_COLUMNS]


class UserHistories:
    """Deduplicated histories (sets of rated movies) of users with at least ``min_movies`` movies.

    ``pairs`` must be a materialized table of distinct user-movie pairs. ``users`` maps each qualifying
    user to a ``history`` ID (the lowest user ID with the same movies), its ``size`` and its user count
    (``holders``). Searching distinct histories makes many identical accounts as cheap as a single one.
    Shuffling is minimal when ``pairs`` is co-located by user, as ``rated_pairs`` returns with ``by="user_id"``.
    """

    def __init__(self, pairs: DataFrame, min_movies: int = MIN_MOVIES):
        # Fingerprint each set with two independent, order-insensitive 64-bit digests to avoid collecting it.
        digests = [
            bit_xor(xxhash64(lit(name), "movie_id")).alias(name)
            for name in ("high", "low")
        ]
        fingerprint_cols = ["size", "high", "low"]
        users = pairs.groupBy("user_id").agg(count("*").alias("size"), *digests)
        users = materialize(users.filter(col("size") >= min_movies))
        histories = users.groupBy(fingerprint_cols).agg(
            F.min("user_id").alias("history"), count("*").alias("holders")
        )
        self.users, (self.count, self.most_holders) = materialize_with_metrics(
            balanced_join(users, histories, fingerprint_cols).select(
                "user_id", "history", "size", "holders"
            ),
            "count_if(user_id = history)",
            "coalesce(max(holders), 0)",
        )
        self._contents = pairs.selectExpr("user_id AS history", "movie_id")

    def similar(
        self, min_similarity: float = MIN_SIMILARITY, band_width: int | None = None
    ) -> DataFrame:
        """Return similar history pairs ``a`` < ``b`` with their Jaccard ``similarity`` and ``common_movies``.

        MinHash LSH (Broder, 1997) generates candidates, which are verified exactly against ``min_similarity``.
        The miss probability is ``MAX_FALSE_NEGATIVE_RATE`` at the threshold and lower above it. Which pairs
        are missed depends on ``band_width``, which by default is derived from the number of histories.
        """
        with ScratchSpace() as scratch:
            members, max_bucket_size = self._shared_buckets(
                min_similarity, band_width, scratch
            )
            candidates = tiled_pairs(
                members, "bucket", _MEMBER_COLUMNS, largest=max_bucket_size
            )
            return materialize(self._checked(candidates, min_similarity, scratch))

    def resemblance(
        self, min_similarity: float = MIN_SIMILARITY, band_width: int | None = None
    ) -> DataFrame:
        """Return each ``history`` that ``similar`` would match, with its ``similarity`` to one of its matches.

        Members are first compared with their bucket's leader (the lowest history ID). The remaining pairs
        are compared unless both sides already have a match, so a cluster of near-duplicates has linear cost.
        """
        with ScratchSpace() as scratch:
            members, _ = self._shared_buckets(min_similarity, band_width, scratch)
            leaders = scratch.store(
                members.groupBy("bucket").agg(
                    F.min(struct(*_MEMBER_COLUMNS)).alias("leader")
                )
            )
            non_leaders = scratch.store(
                balanced_join(members, leaders, "bucket").filter(
                    "history <> leader.history"
                )
            )
            leader_pairs = non_leaders.select(
                struct(*_MEMBER_COLUMNS).alias("a"), col("leader").alias("b")
            )
            leader_matches = scratch.store(
                _max_similarity_per_history(
                    self._checked(leader_pairs, min_similarity, scratch)
                )
            )
            flagged = non_leaders.join(leader_matches, "history", "left").withColumn(
                "is_settled", isnotnull("similarity")
            )
            remaining_pairs = explode_partners(
                partner_lists(flagged, "bucket", _MEMBER_COLUMNS, passive="is_settled")
            )
            matches = leader_matches.union(
                _max_similarity_per_history(
                    self._checked(remaining_pairs, min_similarity, scratch)
                )
            )
            return materialize(
                matches.groupBy("history").agg(F.max("similarity").alias("similarity"))
            )

    def _shared_buckets(
        self, min_similarity: float, band_width: int | None, scratch: ScratchSpace
    ) -> tuple[DataFrame, int]:
        """Return the members of LSH buckets with more than one history, and the largest bucket size."""
        sketches = scratch.store(
            self._sketches(*choose_lsh_bands(self.count, min_similarity, band_width))
        )
        buckets = sketches.selectExpr("history", "explode(buckets) AS bucket")
        collisions = distinct_by(buckets, "bucket", "sharers").filter("sharers > 1")
        shared_buckets, (max_bucket_size,) = scratch.store_measured(
            collisions, "coalesce(max(sharers), 0)"
        )
        members = shared_buckets.drop("sharers").join(
            sketches.filter("part = 1").select(_MEMBER_COLUMNS), "history"
        )
        return scratch.store(members), max_bucket_size

    def _checked(
        self, pairs: DataFrame, min_similarity: float, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) whose exact Jaccard similarity is at least ``min_similarity``.

        Exact size and parity bounds prune most false positives before the shuffle.
        """
        hamming_expr = " + ".join(
            f"bit_count(a.{column} ^ b.{column})" for column in _PARITY_COLUMNS
        )
        candidates = scratch.store(
            pairs.filter(
                f"least(a.size, b.size) / greatest(a.size, b.size) >= {min_similarity}D"
            )
            .selectExpr(
                "a.history AS a",
                "b.history AS b",
                "a.size + b.size AS sizes",
                f"{hamming_expr} AS differing",
            )
            .filter(f"(sizes - differing) / (sizes + differing) >= {min_similarity}D")
            .drop("differing")
            .distinct()
        )
        candidate_ids = LookupTable(
            candidates.selectExpr("explode(array(a, b)) AS history").distinct(),
            scratch=scratch,
        )
        history_movies = scratch.store(candidate_ids.join_to(self._contents, "history"))
        movies_a, movies_b = (
            history_movies.selectExpr(f"history AS {side}", "movie_id") for side in "ab"
        )
        return (
            balanced_join(movies_a, candidates, "a")
            .join(movies_b, ["b", "movie_id"])
            .groupBy("a", "b", "sizes")
            .count()
            .selectExpr(
                "a",
                "b",
                "count AS common_movies",
                "count / (sizes - count) AS similarity",
            )
            .filter(col("similarity") >= min_similarity)
        )

    def _sketches(self, num_bands: int, band_width: int) -> DataFrame:
        """Compute each history's parity words and LSH ``buckets``, one digest of ``band_width`` MinHashes per band."""

        def build_bucket_expr(band: int) -> str:
            min_hashes = (
                f"min(xxhash64(scrambled ^ xxhash64({band}, {index})))"
                for index in range(band_width)
            )
            return f"xxhash64({', '.join(min_hashes)})"

        bit_index = f"pmod(xxhash64(movie_id), {64 * len(_PARITY_COLUMNS)})"
        parity_exprs = [
            expr(
                f"bit_xor(IF({bit_index} DIV 64 = {word}, shiftleft(1L, int({bit_index} % 64)), 0L)) AS {name}"
            )
            for word, name in enumerate(_PARITY_COLUMNS)
        ]

        def compute_sketches(history_movies: DataFrame) -> DataFrame:
            return (
                history_movies.selectExpr(
                    "*",
                    f"explode(sequence(1, {math.ceil(num_bands / _BANDS_PER_ROW)})) AS part",
                )
                .withColumn("scrambled", xxhash64("part", "movie_id"))
                .groupBy("history", "size", "part")
                .agg(
                    expr(
                        f"array({', '.join(map(build_bucket_expr, range(_BANDS_PER_ROW)))}) AS buckets"
                    ),
                    *parity_exprs,
                )
            )

        # Co-locate each history's movies first. Otherwise every partial aggregate would shuffle hundreds of hashes.
        hot_keys = HotKeys(self._contents, ["history"], pooled=True)
        regular_rows, hot_rows = hot_keys.gather(self._contents)
        history_sizes = self.users.filter("user_id = history").select("history", "size")
        sketches = compute_sketches(regular_rows.join(history_sizes, "history"))
        return (
            sketches
            if hot_rows is None
            else sketches.union(
                compute_sketches(hot_keys.join(hot_rows, history_sizes))
            )
        )


def _max_similarity_per_history(pairs: DataFrame) -> DataFrame:
    similarities = pairs.selectExpr("explode(array(a, b)) AS history", "similarity")
    return similarities.groupBy("history").agg(F.max("similarity").alias("similarity"))


def choose_lsh_bands(
    num_histories: int, min_similarity: float, band_width: int | None = None
) -> tuple[int, int]:
    """Return the number of MinHash bands and the number of hashes per band.

    Band width grows with the number of histories, so that each bucket holds about one unrelated history
    and false positives do not grow quadratically. More bands then compensate for the lost recall.
    """
    band_width = band_width or max(
        4, math.ceil(math.log(max(num_histories, 1), 1 / _BACKGROUND_SIMILARITY))
    )
    band_miss_probability = max(1 - min_similarity**band_width, MAX_FALSE_NEGATIVE_RATE)
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, band_miss_probability)),
        band_width,
    )
