from __future__ import annotations

import math
import random

from cinetally.llm import decontamination, queries
from cinetally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from cinetally.session import temporary_settings
from tests.llm.support import (
    assert_query_matches_sql,
    documents,
    plain_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_rows_equal, frame, collect_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force(
    rows: list[tuple], items: list[tuple], rule: ContaminationRule = ContaminationRule()
) -> list[tuple]:
    windows = [
        (item_id, words[start : start + rule.window_words])
        for item_id, text in items
        if (words := plain_words(text))
        for start in range(max(len(words) - rule.window_words + 1, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, matched_positions, item_ids = plain_words(text), set(), set()
        for item_id, window in windows:
            k = min(rule.shingle_words, len(window))
            offsets = range(len(window) - k + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + i : start + i + k] == window[i : i + k]
                    for i in offsets
                )
                if num_matches >= math.ceil(rule.min_containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(item_ids - {None}),
                0 < len(words) <= 20 * len(matched_positions),
            )
        )
    return results


def test_contamination_report_matches_sql(spark, medium_dir):
    assert_query_matches_sql(
        spark, queries.benchmark_contamination, medium_dir, "documents", "benchmark"
    )


def test_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 10))))
        for item_id in range(15)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    for rule, settings in (
        (ContaminationRule(6), {}),
        (ContaminationRule(9, 2, 0.75), NO_BROADCAST),
    ):
        with temporary_settings(spark, settings):
            actual = find_contamination(
                documents(spark, rows), frame(spark, ITEMS_SCHEMA, items), rule
            )
            assert_rows_equal(actual.drop("spans"), brute_force(rows, items, rule))


def test_common_prefix_does_not_generate_candidates(spark, monkeypatch):
    prefix = "which of the following is true about"
    suffix = " ".join(generate_words(1, 6))
    rows = [
        *((doc_id, f"{prefix} {doc_id}") for doc_id in range(50)),
        (50, f"{prefix} {suffix}"),
    ]
    verify_inputs = []
    original_verify = decontamination._verify
    monkeypatch.setattr(
        decontamination,
        "_verify",
        lambda *args: verify_inputs.append(args[0]) or original_verify(*args),
    )
    actual = find_contamination(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, [(1, rows[-1][1])])
    )
    assert_rows_equal(actual.filter("contaminated").select("doc_id"), [(50,)])
    assert_rows_equal(
        verify_inputs[0]
        .filter("size(probes) > 0")
        .selectExpr("doc_id", "size(probes)"),
        [(50, 1)],
    )


def test_handles_edge_case_rows(spark):
    item_words = [f"w{i}" for i in range(14)]
    filler = generate_words(2, 30_000)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words)),
        (9, " ".join(item_words)),
        (1, None),
        (2, "?"),
        (None, "Solo"),
    ]
    texts = [
        *(
            None,
            "",
            "solo",
            " ".join(item_words[:12]),
            " ".join(item_words[:7]),
            " ".join(item_words[7:]),
            ",\n".join(item_words).upper(),
        ),
        *(" ".join(filler[:count] + item_words[1:]) for count in (247, 248, 30_000)),
    ]
    rows = [
        *enumerate(texts),
        (None, "solo"),
        (None, "clean"),
        (2, "solo"),
        (2, "clean"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "words", "token", "contaminated", "item_id"
    )
    benchmark = with_conflicting_columns(
        frame(spark, ITEMS_SCHEMA, items), "doc_id", "window", "item"
    )
    actual = find_contamination(docs, benchmark)
    expected = brute_force(rows, items)
    assert_rows_equal(actual.drop("spans"), expected)
    assert collect_tuples(actual.filter("doc_id = 6").select("spans")) == [
        ([{"first_word": 0, "end_word": 14}],)
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [
            row
            for row, (*_, is_contaminated) in zip(rows, expected)
            if not is_contaminated
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    assert_rows_equal(
        find_contamination(
            documents(spark, [(1, "a b")]), frame(spark, ITEMS_SCHEMA, [])
        ),
        [(1, 2, [], 0, [], False)],
    )
