from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cinetally.llm import queries
from cinetally.llm.knapsack import fit_budget
from cinetally.llm.mixing import (
    Mixture,
    cyclic_weights,
    listed_weights,
    mix_documents,
    plan_mix,
)
from cinetally.session import temporary_settings
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import NO_BROADCAST, assert_rows_equal, frame, collect_tuples

SOURCE_TEXTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def exact_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((1, 2, 3)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            name: 3 * sizes[name]
            for name, weight in uncapped.items()
            if scale * weight > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= over_cap


def assert_meets_targets(plan: list, rows: list[tuple], within: float) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = exact_targets(source_sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert len(plan) == len(rows) and all(
        abs(sampled_sizes[name] - target) <= within for name, target in targets.items()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), max_size=5),
    st.integers(0, 400),
)
def test_fit_budget_is_optimal_for_small_budgets(histogram, budget):
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(np.dot(choice, lengths) - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(selected @ lengths - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_fit_budget_excludes_long_document_when_others_fit_exactly():
    for seed in range(20):
        selected = fit_budget(
            np.array([200_000, 300_000]),
            np.array([2, 1]),
            400_000,
            np.random.default_rng(seed),
        )
        assert selected.tolist() == [2, 0]


@pytest.mark.parametrize("unit", [1, 10_000])
def test_fit_budget_is_optimal_for_long_documents(unit):
    rng = np.random.default_rng(unit)
    for _ in range(60):
        lengths = np.unique(rng.integers(1, 300_000 // unit, 5)) * unit
        counts = rng.integers(1, 5, len(lengths))
        budget = int(rng.integers(counts @ lengths)) // 5000 * 5000
        subset_sums = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        selected = fit_budget(lengths, counts, budget, rng)
        assert selected @ lengths == min(
            subset_sums.tolist(), key=lambda total: (abs(total - budget), total)
        )
        assert (0 <= selected).all() and (selected <= counts).all()


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(5, 20_000)
    counts = 10**10 // lengths**2
    budget = 3 * 10**10 + 7
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected @ lengths == budget
    for mask in (lengths < 100, lengths > 10_000):
        assert selected[mask].sum() / counts[mask].sum() == pytest.approx(
            budget / (counts @ lengths), rel=0.01
        )


def test_source_mix_meets_every_target(spark, medium_dir):
    report = queries.source_mix(spark, medium_dir).collect()
    assert all(row.taken == row.copies * row.size for row in report)
    assert_meets_targets(
        report,
        read_table_rows(medium_dir, "documents", "doc_id", "source", "text"),
        within=0.5,
    )


def test_caps_cascade_and_skewed_length_sampling_is_independent_of_partitioning(spark):
    small_sources = [
        ("a", 10),
        ("B", 150),
        ("\U0001f600", 400),
        ("\uffff", 900),
        (None, 700),
        ("", 0),
    ]
    rows = [
        (-1 - i, source, "word")
        for i, source in enumerate(
            name for name, size in small_sources for _ in range(size)
        )
    ]
    rows += [(-9999, "", None), *((doc_id, "hot", "word") for doc_id in range(6000))]
    df = frame(spark, SOURCE_TEXTS_SCHEMA, rows)
    plan = plan_mix(df, queries.STANDARD_MIXTURE).collect()
    assert_meets_targets(plan, rows, within=0.5)
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_rows_equal(
            plan_mix(df.repartition(5), queries.STANDARD_MIXTURE), map(tuple, plan)
        )
    assert set(
        plan_mix(df, Mixture(cyclic_weights((1, 2, 3)), seed=1)).collect()
    ) != set(plan)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, "c d"),
        (2, None, None),
        (3, "unwanted", "x " * 100_000),
    ]
    df = with_conflicting_columns(
        frame(spark, SOURCE_TEXTS_SCHEMA, rows),
        "epoch",
        "copies",
        "source_key",
        "weight",
    )
    mixed_df = mix_documents(df, Mixture(listed_weights({None: 1}), max_repeats=2))
    assert mixed_df.columns == df.columns
    expected = [
        (doc_id, text, epoch) for doc_id, _, text in rows[:3] for epoch in (1, 2)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "text", "epoch"), expected)


def test_supports_custom_size_column(spark):
    rows = [
        (doc_id, "s", "", size) for doc_id, size in enumerate((7, 11, 13, 9, None, -1))
    ]
    df = frame(spark, f"{SOURCE_TEXTS_SCHEMA}, n_tokens INT", rows)
    plan_df = plan_mix(
        df, Mixture(listed_weights({"s": 1}), total_share=0.6), col("n_tokens")
    )
    assert sorted(
        collect_tuples(plan_df.filter("copies > 0").select("size", "copies"))
    ) == [(11, 1), (13, 1)]


def test_handles_empty_input(spark):
    assert (
        mix_documents(
            frame(spark, SOURCE_TEXTS_SCHEMA, []), queries.STANDARD_MIXTURE
        ).collect()
        == []
    )
