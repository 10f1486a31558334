from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import queries
from cinetally.llm.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    VectorSummaries,
    exact_top_k,
    prune_candidate_pairs,
)
from tests.llm.support import (
    assert_query_matches_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, explain_plan, write_table

INT_VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"
FLOAT_VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def pairwise_scores(
    query_vectors: np.ndarray, candidates: np.ndarray, metric: str
) -> np.ndarray:
    return (
        query_vectors @ candidates.T
        if metric == INNER_PRODUCT
        else -np.square(query_vectors[:, None] - candidates).sum(axis=2)
    )


def make_summaries(
    vectors: np.ndarray, metric: str, as_queries: bool
) -> VectorSummaries:
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    return VectorSummaries(table, vectors.shape[1], metric, as_queries)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_upper_bounds_hold_and_tighten_at_each_level(metric):
    query_vectors, candidates = np.random.default_rng(0).normal(size=(2, 30, 150))
    levels = zip(
        make_summaries(query_vectors, metric, True).levels,
        make_summaries(candidates, metric, False).levels,
    )
    bounds = [
        *(left @ right.T for left, right in levels),
        pairwise_scores(query_vectors, candidates, metric),
    ]
    assert len(bounds) == 5 and all(
        (coarse >= fine).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_coarse_levels_prune_most_candidates_for_smooth_vectors():
    random_walks = np.random.default_rng(0).normal(size=(2000, 64)).cumsum(axis=1)
    query_summaries = make_summaries(random_walks[:20], EUCLIDEAN, True)
    candidate_summaries = make_summaries(random_walks, EUCLIDEAN, False)
    query_summaries.levels.pop()
    fifth_best = np.sort(pairwise_scores(random_walks[:20], random_walks, EUCLIDEAN))[
        :, -5
    ]
    assert (
        20 * 5
        <= len(
            prune_candidate_pairs(query_summaries, candidate_summaries, fifth_best)[0]
        )
        < 20 * 40
    )


@pytest.mark.parametrize(
    ("metric", "schema"),
    [
        (INNER_PRODUCT, INT_VECTORS_SCHEMA),
        (EUCLIDEAN, INT_VECTORS_SCHEMA),
        (EUCLIDEAN, FLOAT_VECTORS_SCHEMA),
    ],
)
def test_top_k_matches_brute_force_with_many_blocks_and_ties(spark, metric, schema):
    vectors = np.random.default_rng(1).integers(-2, 3, size=(900, 21))
    vectors[::3] = vectors[0]
    df = frame(spark, schema, enumerate(vectors.tolist()))
    result_df = exact_top_k(df.filter("vec_id < 300"), df, 4, metric, block_values=4000)
    expected = []
    for query_id, scores in enumerate(
        pairwise_scores(vectors[:300], vectors, metric).tolist()
    ):
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:4]
        score_type = int if schema == INT_VECTORS_SCHEMA else float
        expected += [
            (query_id, rank, vec_id, score_type(-score))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert_rows_equal(result_df, expected)
    assert "Broadcast" not in explain_plan(
        result_df
    ) and "Cartesian" not in explain_plan(result_df)


def test_nearest_vectors_matches_reference_sql(spark, medium_dir, tmp_path):
    edge_cases = [
        (-50, None),
        (-100, [1.0, None]),
        (-1, [np.nan]),
        (-2, [np.inf] * 64),
        (-150, []),
        (-200, [-0.001, 900.0]),
    ]
    sample_rows = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    write_table(
        tmp_path / "embeddings.parquet", FLOAT_VECTORS_SCHEMA, edge_cases + sample_rows
    )
    assert_query_matches_sql(
        spark, queries.nearest_vectors, str(tmp_path), "embeddings"
    )


def test_handles_edge_case_rows(spark):
    large_int = 2**31 + 1
    rows = [
        (1, [large_int, 1]),
        (2, [large_int, 1]),
        (2, [large_int, 1]),
        (3, [large_int, 2]),
        (3, [0, 1]),
    ]
    rows += [(4, [2**40]), (None, [9]), (5, None)]
    df = with_conflicting_columns(
        frame(spark, INT_VECTORS_SCHEMA, rows), "score", "query_id", "row_block"
    )
    expected = [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, large_int * large_int + 2),
        (1, 3, 2, large_int * large_int + 1),
    ]
    assert_rows_equal(exact_top_k(df.filter("vec_id = 1"), df, 5), expected)


def test_handles_empty_input(spark):
    empty_df = frame(spark, INT_VECTORS_SCHEMA, [])
    single_row_df = frame(spark, INT_VECTORS_SCHEMA, [(1, [1])])
    assert (
        exact_top_k(empty_df, single_row_df, 3).collect()
        == exact_top_k(single_row_df, empty_df, 3).collect()
        == []
    )
    assert_rows_equal(
        exact_top_k(single_row_df, single_row_df, 3, skip_own=False), [(1, 1, 1, 1)]
    )
