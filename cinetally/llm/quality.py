"""Score document quality with multiple-instance learning.

Labels apply to whole documents, but quality problems are often local. Each document is therefore
treated as a bag of passages, and the model learns which passages to attend to. It is trained on a bounded
sample and then scores every passage of every document, using only the text and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from cinetally.llm.arrays import counts_to_offsets, text_slices
from cinetally.llm.attention import GatedAttention
from cinetally.llm.passages import NUM_FEATURES, PassageBags, extract_passage_features
from cinetally.storage.scratch import ScratchSpace

MIN_SCORE = 0.3
FOLDS = 5


class QualityModel(NamedTuple):
    network: GatedAttention
    passage_words: int


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for model evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels outside the holdout set."""
    return labels.filter(~is_held_out(col("doc_id")))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    passage_words: int = 64,
    steps: int = 1_200,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``documents.text``, joined on ``doc_id``.

    The training set has two limits: up to ``max_documents`` labelled documents are sampled using the seed,
    then added whole in sample order, skipping any that would push the total over ``max_passages``.

    Rows with no id, no label or no words are ignored. Rows are deduplicated, and conflicting labels
    for the same id are averaged. With no training data, the model scores every text 0.5.
    """
    avg_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = avg_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_documents)
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = sample.select(
        xxhash64("doc_id", "text", lit(seed)).alias("turn"),
        "label",
        _passage_features(passage_words).alias("features"),
    )
    bags, targets = _collect_bags(
        featurized.dropDuplicates(["turn"]), max_documents, max_passages
    )
    network = GatedAttention(NUM_FEATURES, seed)
    if len(targets):
        network.fit(bags, targets, steps)
    return QualityModel(network, passage_words)


def _passage_features(passage_words: int) -> Column:
    """Return a column with the passage features of ``text``, serialized as a float16 matrix."""

    @arrow_udf("binary")
    def passage_features(texts: pa.Array) -> pa.Array:
        matrices = []
        for batch_slice in text_slices(texts):
            features, sizes = extract_passage_features(
                texts[batch_slice], passage_words
            )
            matrices += np.split(
                features.astype(np.float16), counts_to_offsets(sizes)[1:]
            )[:-1]
        return pa.array([matrix.tobytes() for matrix in matrices], pa.binary())

    return passage_features("text")


def _collect_bags(
    featurized: DataFrame, max_documents: int, max_passages: int
) -> tuple[PassageBags, np.ndarray]:
    size = (octet_length("features") / (NUM_FEATURES * np.float16().nbytes)).cast(
        "long"
    )
    with ScratchSpace() as scratch:
        stored = scratch.store(featurized.withColumn("size", size)).filter("size > 0")
        keys, remaining = [], max_passages
        for key, num_passages in (
            stored.select("turn", "size").orderBy("turn").limit(max_documents).collect()
        ):
            if num_passages <= remaining:
                keys.append(key)
                remaining -= num_passages
        selected_keys = featurized.sparkSession.createDataFrame(
            pa.table({"turn": pa.array(keys, pa.int64())})
        )
        rows = sorted(
            stored.join(broadcast(selected_keys), "turn").collect(),
            key=lambda row: row.turn,
        )
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float16
    ).reshape(-1, NUM_FEATURES)
    bags = PassageBags(
        features.astype(np.float32), np.array([row.size for row in rows])
    )
    return bags, np.array([row.label for row in rows])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for the full ``text``, and per-passage ``attention`` weights.

    All rows are preserved, including duplicates. A text that is null or has no words scores 0 and has
    no passages. Existing columns with these names are overwritten.
    """
    prediction = _prediction_column(model)
    return documents.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return documents.filter(_prediction_column(model)["score"] >= min_score)


def _prediction_column(model: QualityModel) -> Column:
    @arrow_udf("score DOUBLE, attention ARRAY<FLOAT>")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(texts[batch_slice], model)
                for batch_slice in text_slices(texts)
            ]
        )

    return predict_quality("text")


def _predict_batch(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    features, sizes = extract_passage_features(texts, model.passage_words)
    activations = model.network.forward(PassageBags(features, sizes[sizes > 0]))
    scores = np.zeros(len(sizes))
    # Floating-point error in a matrix product depends on its shape, so round to keep scores independent of batching.
    scores[sizes > 0] = activations.scores.round(9)
    attention = pa.ListArray.from_arrays(
        counts_to_offsets(sizes).astype(np.int32),
        activations.attention.astype(np.float32),
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), attention], ["score", "attention"]
    )
