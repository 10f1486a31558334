"""Detect licence names and notices by diagonal voting, in pure Spark SQL.

Each word k-gram of a document is joined by hash to the template positions that have the same k-gram.
Each hit votes for a diagonal: its document position minus its template position. A verbatim copy
puts all its votes on one diagonal, while insertions and deletions shift later votes to a nearby one.
Nearby diagonals are therefore merged into a band, and a band is a match if its words, aligned in
order, cover enough of both the template and the document span.

Texts are read once and never shuffled; only the votes and one row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
)

from cinetally.llm.license_templates import TEMPLATES, Template
from cinetally.llm.rows import ROW_KEY, select_keyed_texts
from cinetally.llm.words import extract_words

GRAM_WORDS = 3
MAX_DRIFT = 12
# Limits the size of the broadcast index. The full texts of all common licences fit several times over.
MAX_TEMPLATE_CHARS = 2_000_000

_DOCUMENT_COLUMNS = [*ROW_KEY, "doc_id", "n_words"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Scan each document's full ``text`` and return its ``doc_id``, ``n_words`` and sorted ``matches``.

    A match has a zero-based ``first_word`` and exclusive ``end_word``, its ``template`` index, its
    ``label``, and a ``score``: the number of aligned words divided by the template length or the span
    length, whichever is greater. A single edit may insert or delete up to ``max_drift`` words. When inexact
    matches mostly overlap, only the top-scoring labels are reported, each with the match that aligns the most
    words. A full notice is therefore one match, and a paragraph is reported only when it appears on its own.

    Null or empty texts have no words and no matches. Duplicate rows are preserved, and a null id is
    treated like any other id. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all"
        )
    index = _build_template_index(documents.sparkSession, templates, ngram_size)
    diagonals = _count_diagonal_votes(_match_ngrams(documents, index))
    spans = _verify(_merge_nearby_diagonals(diagonals.repartition(*ROW_KEY), max_drift))
    matches = spans.groupBy(_DOCUMENT_COLUMNS).agg(
        expr("collect_list(match) FILTER (WHERE template.min_score >= 1) AS exact"),
        expr("collect_list(match) FILTER (WHERE template.min_score < 1) AS inexact"),
        F.sum("rows").alias("rows"),
    )
    best_score_sql = _suppress_overlaps_sql(
        "inexact", "rival.label <> own.label AND rival.score > own.score"
    )
    best_coverage_sql = _suppress_overlaps_sql(
        "best",
        "rival.score * (rival.end_word - rival.first_word) > own.score * (own.end_word - own.first_word)",
    )
    by_row = matches.withColumn("best", expr(best_score_sql)).withColumn(
        "copy", expr("explode(sequence(1, rows))")
    )
    return by_row.selectExpr(
        "doc_id", "n_words", f"sort_array(exact || {best_coverage_sql}) matches"
    )


def _suppress_overlaps_sql(matches: str, condition: str) -> str:
    """Build SQL that drops each match (``own``) mostly covered by another (``rival``) when ``condition`` holds."""
    overlap = "least(rival.end_word, own.end_word) - greatest(rival.first_word, own.first_word)"
    is_covered = f"2 * ({overlap}) > own.end_word - own.first_word"
    return f"filter({matches}, own -> NOT exists({matches}, rival -> {condition} AND {is_covered}))"


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Index every ``gram`` by ``template`` and position (``place``). A template shorter than a k-gram is one gram."""
    arrays = spark.range(1, numPartitions=1).select(
        *(
            lit(list(values)).alias(name)
            for name, values in zip(Template._fields, zip(*templates))
        )
    )
    rows = arrays.selectExpr(
        "posexplode(arrays_zip(label, text, min_score)) AS (number, fields)"
    )
    tokenized = (
        rows.select("number", "fields.*")
        .withColumn("words", extract_words("text"))
        .filter("size(words) > 0")
    )
    k = f"least({ngram_size}, size(words))"
    ngrams = tokenized.selectExpr(
        f"struct(number, label, min_score, size(words) AS length, {k} AS k) AS template",
        f"posexplode(transform(sequence(1, size(words) - {k} + 1), at -> slice(words, at, {k}))) AS (place, gram)",
    )
    return ngrams.withColumn(
        "is_unique", count("*").over(Window.partitionBy("template", "gram")) == 1
    )


def _match_ngrams(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return the k-gram hits against the template index, plus a sentinel row with a null template per document."""
    ngram_sizes = sorted(
        row.k for row in index.select("template.k").distinct().collect()
    ) or [1]
    tokenized = (
        select_keyed_texts(documents)
        .withColumn("words", extract_words("text"))
        .drop("text")
    )
    # Sentinel position -1 never matches; it retains documents with no hits without a second pass.
    offsets = tokenized.selectExpr(
        "*",
        "bigint(size(words)) AS n_words",
        "explode(sequence(-1, size(words) - 1)) AS at",
    )
    candidates = offsets.withColumn("k", explode(lit(ngram_sizes)))
    doc_words = [
        f"if(at >= 0 AND {i} < k, get(words, at + {i}), NULL)"
        for i in range(ngram_sizes[-1])
    ]
    template_words = [f"get(gram, {i})" for i in range(ngram_sizes[-1])]
    join_condition = (
        f"xxhash64({', '.join(doc_words)}) = xxhash64({', '.join(template_words)})"
    )
    joined = candidates.join(broadcast(index), expr(join_condition), "left")
    flagged = joined.withColumn("opens_row", expr(f"at < 0 AND k = {ngram_sizes[0]}"))
    return flagged.filter(
        "if(template IS NULL, opens_row, slice(words, at + 1, k) = gram AND k = template.k)"
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Aggregate ``votes`` per ``diagonal``. On the sentinel row, ``rows`` counts the document's input rows.

    A k-gram that repeats within a template also votes for a spurious diagonal, so a diagonal is kept
    only if it has a vote from a unique k-gram or covers the entire template.
    """
    diagonals = hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", expr("at - place AS diagonal")
    ).agg(
        expr("collect_set(struct(at, place)) AS votes"),
        expr("any(is_unique) AS anchored"),
        expr("count_if(opens_row) AS rows"),
    )
    return diagonals.filter(
        "template IS NULL OR anchored OR size(votes) > template.length - template.k"
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge adjacent diagonals within the template's edit tolerance into bands and combine their ``votes``."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    drift = expr(
        f"least({max_drift}, floor(template.length * (1 - template.min_score)))"
    )
    is_new_band = col("diagonal") - lag("diagonal").over(window) > drift
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    return banded.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(
        expr("sort_array(flatten(collect_list(votes))) AS votes"),
        F.sum("rows").alias("rows"),
    )


def _verify(bands: DataFrame) -> DataFrame:
    """Score each band by chaining votes that advance in both texts, and set ``match`` if it meets ``min_score``."""
    alignment_sql = """aggregate(
        votes,
        named_struct('at', get(votes, 0).at, 'place', get(votes, 0).place, 'words', template.k),
        (last, vote) -> if(
            vote.at > last.at AND vote.place > last.place,
            named_struct('at', vote.at, 'place', vote.place,
                         'words', last.words + least(template.k, vote.at - last.at, vote.place - last.place)),
            last))"""
    spans = bands.withColumn("walked", expr(alignment_sql)).selectExpr(
        "*",
        "bigint(get(votes, 0).at) AS first_word",
        "bigint(walked.at + template.k) AS end_word",
    )
    scored = spans.withColumn(
        "score", expr("walked.words / greatest(template.length, end_word - first_word)")
    )
    match_sql = "struct(first_word, end_word, template.number AS template, template.label, score)"
    return scored.withColumn(
        "match", expr(f"if(score >= template.min_score, {match_sql}, NULL)")
    )
