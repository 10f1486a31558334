from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cinetally.llm import components, jaccard, queries
from cinetally.llm.chosen_path import RecallBound
from cinetally.llm.jaccard import JaccardJoin, drop_near_duplicates, similarity_classes
from cinetally.session import temporary_settings
from cinetally.storage.scratch import ScratchSpace
from tests.llm.support import (
    documents,
    plain_words,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_rows_equal, frame, shuffled_columns


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = []
    for _, text in rows:
        words = plain_words(text)
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    classes = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left], degrees[right], merged = (
                degrees[left] + 1,
                degrees[right] + 1,
                classes[left] | classes[right],
            )
            for member in merged:
                classes[member] = merged
    return [
        (row[0], min(rows[i][0] for i in members), degree)
        for row, members, degree in zip(rows, classes, degrees)
    ]


def replace_words(words: list[str], num_edits: int, seed: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def classify_and_count_comparisons(
    df: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, int]:
    original_compare = jaccard._compare
    comparison_counts = []

    def compare_spy(tiles, join):
        comparison_counts.append(tiles.count())
        return original_compare(tiles, join)

    with patch.object(jaccard, "_compare", compare_spy):
        return similarity_classes(df, join), sum(comparison_counts)


def test_near_duplicate_classes_match_brute_force(spark, medium_dir):
    expected = brute_force(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    assert_rows_equal(queries.near_duplicate_classes(spark, medium_dir), expected)


def test_handles_clusters_chains_and_boilerplate_with_small_buckets_and_blocks(spark):
    cluster = generate_words(1, 200)
    chain = generate_words(2, 600)
    boilerplate = " ".join(generate_words(3, 30))
    texts = [
        *(replace_words(cluster, seed % 5, seed) for seed in range(150)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 500, 8)),
        *(
            f"{boilerplate} {' '.join(generate_words(10 + seed // 2, 90))} {seed % 2}"
            for seed in range(300)
        ),
    ]
    rows = list(enumerate(texts))
    with temporary_settings(spark, NO_BROADCAST):
        result_df = similarity_classes(
            documents(spark, rows), JaccardJoin(bucket_size=40, block_sets=25)
        )
    assert_rows_equal(result_df, brute_force(rows))


def test_links_cluster_core_without_pairwise_comparisons(spark):
    base_words, size = generate_words(5, 120), 20_000
    core_rows = [(seed, " ".join([*base_words, f"copy{seed}"])) for seed in range(size)]
    # The first border row is outside the core but similar to every core row. The second is similar only to the first.
    border_rows = [
        (size, " ".join(base_words[:102])),
        (size + 1, " ".join(base_words[:88])),
    ]
    result_df, comparisons = classify_and_count_comparisons(
        documents(spark, [*core_rows, core_rows[7], *border_rows])
    )
    expected = [
        *((doc_id, 0, size + 1) for doc_id in (*range(size), 7)),
        (size, 0, size + 2),
        (size + 1, 0, 1),
    ]
    assert_rows_equal(result_df, expected)
    assert comparisons < 1.01 * size


def test_classifies_templated_pages_without_pairwise_comparisons(spark):
    template = [f"fixed{i}" for i in range(104)]
    pages_per_length = 50
    lengths = [1 + page % 30 for page in range(30 * pages_per_length)]
    texts = (
        " ".join([*template, *(f"p{page}x{i}" for i in range(length))])
        for page, length in enumerate(lengths)
    )
    result_df, comparisons = classify_and_count_comparisons(
        documents(spark, enumerate(texts))
    )
    # Any two pages share 100 shingles, so they are similar if they have at most 25 page-specific words combined.
    degrees = [
        max(25 - length, 0) * pages_per_length - (2 * length <= 25)
        for length in lengths
    ]
    assert_rows_equal(
        result_df,
        [(page, 0 if degree else page, degree) for page, degree in enumerate(degrees)],
    )
    assert comparisons == 0


def test_compares_chained_revisions_only_with_candidate_blocks(spark):
    size, num_blocks = 600, 60
    rows = [
        (step, " ".join(f"w{i}" for i in range(8 * step, 8 * step + 100)))
        for step in range(size)
    ]
    result_df, comparisons = classify_and_count_comparisons(
        documents(spark, rows), JaccardJoin(block_sets=size // num_blocks)
    )
    assert_rows_equal(
        result_df,
        [(step, 0, 1 if step in (0, size - 1) else 2) for step in range(size)],
    )
    # Each revision shares a shingle with at most 22 others.
    assert comparisons <= 23 * size


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(400):
        words = [f"w{pair}x{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    expected = [
        (doc_id, doc_id, 0) if doc_id // 2 % 2 else (doc_id, doc_id - doc_id % 2, 1)
        for doc_id, _ in rows
    ]
    assert_rows_equal(similarity_classes(documents(spark, rows)), expected)


def test_runs_needed_increases_with_depth_and_recall():
    runs = [
        RecallBound(0.8, recall).runs_needed(depth)
        for recall, depth in ((0.9, 1), (0.9999, 1), (0.9999, 12))
    ]
    assert runs == sorted(set(runs)) and RecallBound(1, 0.9999).runs_needed(50) == 1
    with pytest.raises(ValueError):
        RecallBound(0.8, 1)


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(4, 120_000)
    short_texts = [None, "", "!!!", "!!!", "???", "Two words", "two, WORDS!", "two"]
    rows = [
        *enumerate(
            [
                *short_texts,
                " ".join(long_doc_words),
                replace_words(long_doc_words, 9, 1),
            ]
        ),
        *[
            (20, "a row that is there twice"),
            (20, "a row that is there twice"),
            (21, "one id"),
            (21, "two"),
        ],
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (None, "two")]), "class_id", "fingerprint", "stays"
    )
    assert_rows_equal(similarity_classes(df), brute_force(rows))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [*(rows[i] for i in (0, 2, 4, 5, 7, 8, 10, 12)), (None, "two")],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_single_task_and_distributed_connected_components_match(spark):
    nodes = np.random.default_rng(0).permutation(12).tolist()
    edges_df = frame(
        spark,
        "a BIGINT, b BIGINT",
        [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)],
    )
    expected = [*((node, 0) for node in nodes), (50, 50), (51, 50)]
    for links_per_task in (components.LINKS_PER_TASK, 0):
        with patch.object(
            components, "LINKS_PER_TASK", links_per_task
        ), ScratchSpace() as scratch:
            assert_rows_equal(components.label_components(edges_df, scratch), expected)


def test_signatures_are_not_shuffled_per_path(spark):
    rows = [
        (seed, replace_words(generate_words(seed // 2, 200), 1, seed))
        for seed in range(20)
    ]
    with temporary_settings(spark, NO_BROADCAST), shuffled_columns() as shuffles:
        deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[::2])
    path_shuffles = [columns for columns in shuffles if "path" in columns]
    assert path_shuffles and not any(
        "signature" in columns for columns in path_shuffles
    )
