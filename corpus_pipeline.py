"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from cinetally.llm.decontamination import drop_contaminated
from cinetally.llm.jaccard import drop_near_duplicates
from cinetally.llm.mixing import mix_documents
from cinetally.llm.quality import drop_low_quality, fit_quality_model, training_labels
from cinetally.llm.queries import STANDARD_MIXTURE
from cinetally.llm.secrets import redact_secrets
from cinetally.llm.tables import read_table
from cinetally.storage.scratch import IterationCheckpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, training_labels(read_table(spark, sf_dir, "labels"))),
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each ``epoch`` in which the standard mixture samples it."""
    return mix_documents(docs, STANDARD_MIXTURE)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    checkpoint = IterationCheckpoint()
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
