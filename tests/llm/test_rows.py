from __future__ import annotations

import pytest

from cinetally.llm.jaccard import similarity_classes
from cinetally.llm.rows import ROW_KEY, select_keyed_texts, anti_join_by_row_key
from cinetally.operators import lookup
from cinetally.session import temporary_settings
from tests.llm.support import documents, generate_words
from tests.support import NO_BROADCAST, assert_rows_equal


@pytest.fixture
def shuffled_texts(spark, monkeypatch):
    """Disable broadcast joins and record the input row count of each join that shuffles document text."""
    row_counts = []
    original_join = lookup.balanced_join

    def join_spy(df, *args):
        if {"text", "row"} & set(df.columns):
            row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(lookup, "balanced_join", join_spy)
    with temporary_settings(spark, NO_BROADCAST):
        yield row_counts


def test_anti_join_avoids_shuffling_unmatched_rows(spark, shuffled_texts):
    rows = [
        *((i, f"text {i}") for i in range(500)),
        (None, "text 1"),
        (600, None),
        (99, "text 99"),
    ]
    excluded_keys = lookup.LookupTable(
        select_keyed_texts(documents(spark, rows[:10])).select(ROW_KEY)
    )
    assert_rows_equal(
        anti_join_by_row_key(documents(spark, rows), excluded_keys).select(
            "doc_id", "text"
        ),
        rows[10:],
    )
    assert 10 <= sum(shuffled_texts) < 20


def test_similarity_join_shuffles_only_texts_with_candidates(spark, shuffled_texts):
    rows = [(seed, " ".join(generate_words(seed, 60))) for seed in range(200)]
    result_df = similarity_classes(
        documents(spark, [*rows, (200, f"{rows[0][1]} more")])
    )
    assert_rows_equal(
        result_df,
        [(0, 0, 1), (200, 0, 1), *((doc_id, doc_id, 0) for doc_id in range(1, 200))],
    )
    assert 2 <= sum(shuffled_texts) < 10
