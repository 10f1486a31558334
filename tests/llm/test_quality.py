from __future__ import annotations

import shutil
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import queries
from cinetally.llm.attention import GatedAttention
from cinetally.llm.passages import PassageBags, extract_passage_features
from cinetally.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, collect_tuples, write_table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_corrupted_text(
    seed: int, num_passages: int, corrupted_passage: int | None
) -> str:
    """Generate synthetic text of 64-word passages, corrupting the passage at the given index, if any."""
    words = generate_words(seed, 64 * num_passages)
    return " ".join(
        f"{word}$$$" if i // 64 == corrupted_passage else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_corrupted_text(seed, 6, None if seed % 2 else seed % 6))
        for seed in range(200)
    ]
    return fit_quality_model(
        documents(spark, rows),
        frame(spark, LABELS_SCHEMA, [(seed, seed % 2) for seed in range(200)]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5, seed=1)
    labels = np.array([1.0, 0.0, 1.0])
    network.weights["output"] = rng.normal(size=network.weights["output"].shape)
    bags = PassageBags(rng.normal(size=(8, 5)), np.array([1, 4, 3]))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
        network.weights[name] -= step


def test_passage_features_are_independent_of_batching():
    texts = ["a a a a", None, "a a a a", make_corrupted_text(1, 3, 1), "", "x"]
    batched = extract_passage_features(pa.array(texts), 64)
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()), 64).features
        for text in texts
    ]
    assert batched.sizes.tolist() == [1, 0, 1, 3, 0, 1]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark, model):
    rows = [
        (1, make_corrupted_text(1000, 30, 29)),
        (2, make_corrupted_text(1000, 30, None)),
    ]
    corrupted, clean = sorted(score_quality(documents(spark, rows), model).collect())
    assert corrupted.score < 0.3 and clean.score > 0.7
    assert np.argmax(corrupted.attention) == 29 and sum(
        corrupted.attention
    ) == pytest.approx(1, abs=1e-5)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    report = queries.quality_scores(spark, medium_dir).collect()
    assert len(report) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in report
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in report
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        (doc_id, 1 - label if held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, flipped_labels)
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), map(tuple, report))


def test_training_sample_respects_document_and_passage_limits(spark):
    docs_df = documents(
        spark,
        [
            (seed, make_corrupted_text(seed, 40 if seed == 0 else 2, None))
            for seed in range(30)
        ],
    )
    labels_df = frame(spark, LABELS_SCHEMA, [(seed, 1) for seed in range(100)])
    for limits, expected_sizes in (
        ({"max_documents": 30, "max_passages": 11}, [2] * 5),
        ({"max_documents": 3}, [2] * 3),
    ):
        with patch.object(GatedAttention, "fit") as mock_fit:
            fit_quality_model(docs_df, labels_df, **limits)
        assert mock_fit.call_args.args[0].sizes.tolist() == expected_sizes


def test_handles_edge_case_rows(spark, model):
    clean = make_corrupted_text(2000, 6, None)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean),
        (5, clean),
        (5, clean),
        (6, make_corrupted_text(7, 3000, None)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score", "features", "label")
    scores = collect_tuples(score_quality(df, model).select("doc_id", "score"))
    assert [score for _, score in scores[:3]] == [0, 0, 0] and len(
        {score for _, score in scores[3:6]}
    ) == 1
    filtered_df = drop_low_quality(df, model)
    assert filtered_df.columns == df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "extra") for doc_id in (None, 5, 5, 6)],
    )

    unusable_labels_df = frame(
        spark, LABELS_SCHEMA, [(1, 1), (2, 0), (None, 1), (5, None), (99, 1)]
    )
    untrained_model = fit_quality_model(
        df, with_conflicting_columns(unusable_labels_df, "text")
    )
    assert_rows_equal(
        score_quality(documents(spark, [(1, clean)]), untrained_model).select("score"),
        [(0.5,)],
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, frame(spark, LABELS_SCHEMA, []))
        ).collect()
        == []
    )
