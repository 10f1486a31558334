"""Queries that run each corpus operator on a full table in a data directory and return a flat report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, floor, size, transform

from cinetally.llm.decontamination import find_contamination
from cinetally.llm.extraction import extract_main_text
from cinetally.llm.jaccard import similarity_classes
from cinetally.llm.license_templates import LICENSE_NAMES
from cinetally.llm.licenses import scan_licenses
from cinetally.llm.mixing import Mixture, cyclic_weights, plan_mix
from cinetally.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    score_quality,
    training_labels,
)
from cinetally.llm.search import exact_top_k, filter_valid_vectors
from cinetally.llm.secrets import KINDS, PATTERN_KINDS, find_secrets
from cinetally.llm.tables import read_table
from cinetally.llm.tokens import count_tokens, from_rank_file
from cinetally.llm.warc import read_archive, write_archive
from cinetally.storage.scratch import new_folder

STANDARD_MIXTURE = Mixture(cyclic_weights((1, 2, 3)))
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION_STEPS = 256


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = ", ".join(map(repr, KINDS))
    span_struct_sql = f"struct(span.match_start, array_position(array({kinds}), span.kind), span.kind, span.end)"
    span_string_sql = "concat_ws(':', span.kind, span.match_start, span.end)"
    sorted_spans_sql = f"sort_array(transform(secrets, span -> {span_struct_sql}))"
    spans = scanned.selectExpr(
        "*", f"transform({sorted_spans_sql}, span -> {span_string_sql}) AS spans"
    )
    return spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        "sha2(concat_ws(',', filter(spans, span -> NOT startswith(span, 'random'))), 256) AS base_sha256",
        "concat_ws(',', spans) AS spans",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using the default byte-level vocabulary."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, from_rank_file()).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        documents, training_labels(read_table(spark, data_dir, "labels"))
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using Jaccard similarity >= 0.8 over five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back. Response sizes and digests come from the stored payload."""
    archive_dir = new_folder(spark, "warc").path
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(octet_length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th id, after quantising to steps of 1/256."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    quantised = vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(QUANTISATION_STEPS * x))
    )
    return exact_top_k(
        quantised.filter(col("vec_id") % QUERY_STRIDE == 0), quantised, NUM_NEIGHBOURS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, best score, and positions of MIT, Apache or GPL name matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", f"filter(matches, found -> found.template < {len(LICENSE_NAMES)}) base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', sort_array(array_distinct(matches.label))) AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    overlaps = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with site boilerplate removed."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", char_length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 1, 2, 3 and at most 3 epochs per source."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
