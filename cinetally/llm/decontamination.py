"""Find benchmark text in documents with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is a set of n word shingles with their offsets. A document span of the
same length matches the window if it has at least ``needed`` of them, so it must have one of any
n - needed + 1. The ones that are rarest in the corpus are chosen as the window's prefix. The steps are:

1. Scan the documents to count the benchmark's shingles and rank them by frequency.
2. Scan again to extract the positions that may hold a prefix token, with the surrounding words.
3. Join these probes to the prefixes, dropping candidates where the document is shorter than the window
   or the window would extend past the document's bounds.
4. Verify containment against the actual words.

The scans use only Bloom filters of bounded size, so the benchmark can be arbitrarily large, and
document text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    collect_set,
    count_if,
    expr,
    row_number,
)

from cinetally.llm.arrays import counts_to_offsets, text_slices
from cinetally.llm.bloom import build_filter, probe_filter
from cinetally.llm.rows import ROW_KEY, select_keyed_texts, anti_join_by_row_key
from cinetally.llm.words import TokenizedTexts, shingle_hashes, extract_words
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    A window is any ``window_words`` consecutive words of an item, or all of a shorter item. It matches where
    at least a ``min_containment`` fraction of its shingles appear at the same offsets; 1 requires an exact
    match. A document is contaminated if matches cover at least one in ``one_in`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    min_containment: float = 1.0
    one_in: int = 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report the full-text overlap of each document (``doc_id``, ``text``) with a benchmark (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, the matched ``spans`` (zero-based ``first_word`` and
    exclusive ``end_word``, merged and sorted), their word count ``n_hit``, the sorted distinct
    ``item_ids`` with a matching window, and ``contaminated``.

    Null or empty text has no words, in both documents and items. Duplicate documents each get an output
    row, and a null ``doc_id`` is kept. Duplicate items count once, and an item with a null id contributes
    matches but is not listed. Other columns are ignored; an empty benchmark matches nothing.
    """
    return _compute_contamination(documents, benchmark, rule, ScratchSpace()).drop(
        *ROW_KEY
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    with ScratchSpace() as scratch:
        report = _compute_contamination(documents, benchmark, rule, scratch)
        return anti_join_by_row_key(
            documents,
            LookupTable(report.filter("contaminated").select(ROW_KEY).distinct()),
        )


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    result_scratch: ScratchSpace,
) -> DataFrame:
    if not 0 < rule.min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    texts = select_keyed_texts(documents)
    with ScratchSpace() as scratch:
        windows = _build_benchmark_windows(benchmark, rule)
        shingles, (n_shingles, sizes, max_window_words) = scratch.store_measured(
            _shingle_windows(windows.drop("item_id").distinct()),
            "count(*)",
            "collect_set(k)",
            "max(size(words))",
        )
        frequencies = _count_corpus_frequencies(
            texts, build_filter(shingles.select("token"), n_shingles), sizes
        )
        prefixes = LookupTable(
            _select_prefix_shingles(shingles, frequencies),
            scratch=scratch,
            extra_bytes="24 * size(words)",
        )
        prefix_filter = build_filter(prefixes.rows.select("token"), prefixes.count)
        probed = result_scratch.store(
            _extract_probes(texts, prefix_filter, sizes, max_window_words)
        )
        matches = scratch.store(_verify(probed, prefixes).distinct())
        items = LookupTable(
            windows.select("window", "item_id").distinct(),
            scratch=scratch,
            extra_bytes="64",
        )
        item_ids = (
            items.join_to(matches, "window")
            .groupBy(ROW_KEY)
            .agg(collect_set("item_id").alias("items"))
        )
        by_document = _merge_spans(matches).join(item_ids, ROW_KEY)
        hits = LookupTable(
            by_document,
            scratch=result_scratch,
            extra_bytes="32 * (size(spans) + size(items))",
        )
    report = hits.join_to(probed.drop("probes"), ROW_KEY, "left").selectExpr(
        *(
            *ROW_KEY,
            "doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(n_hit, 0) AS n_hit",
        ),
        "sort_array(coalesce(items, array())) AS item_ids",
    )
    return report.withColumn(
        "contaminated", expr(f"n_hit > 0 AND {rule.one_in} * n_hit >= n_words")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Build each item's sliding windows: a digest, ``words``, shingle length ``k`` and shingle count ``needed``."""
    items = benchmark.select("item_id", extract_words("text").alias("item")).filter(
        "size(item) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(item) - {rule.window_words} + 1, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item_id", f"slice(item, start, {rule.window_words}) AS words"
    )
    k = f"least({rule.shingle_words}, size(words))"
    return windows.selectExpr(
        *("*", "unhex(sha2(concat_ws(' ', words), 256)) AS window", f"{k} AS k"),
        f"int(ceil({rule.min_containment} * (size(words) - {k} + 1))) AS needed",
    )


def _shingle_windows(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per shingle, with its ``offset`` and hash (``token``)."""

    @arrow_udf("long")
    def hash_shingles(shingles: pa.Array) -> pa.Array:
        words = TokenizedTexts(shingles)
        tokens = np.zeros(len(shingles), np.uint64)
        for size in np.unique(words.counts).tolist():
            rows = np.flatnonzero(words.counts == size)
            tokens[rows] = shingle_hashes(words.hashes, size)[words.firsts[rows]]
        return pa.array(tokens.view(np.int64))

    with_offsets = windows.selectExpr(
        "*", "explode(sequence(0, size(words) - k)) AS offset"
    )
    return with_offsets.withColumn(
        "token", hash_shingles(expr("concat_ws(' ', slice(words, offset + 1, k))"))
    )


def _filter_shingles(
    words: TokenizedTexts, bloom_filter: np.ndarray, sizes: list[int]
) -> np.ndarray:
    """Return the Bloom filter hits as a 3 x N array of text index, word position and token, sorted by position."""
    hits = [np.empty((3, 0), np.int64)]
    for size in sizes:
        tokens = shingle_hashes(words.hashes, size)
        pos = probe_filter(bloom_filter, tokens)
        text_idx = np.searchsorted(words.firsts, pos, side="right") - 1
        hits.append(
            np.stack((text_idx, pos, tokens[pos].view(np.int64)))[
                :, pos + size <= words.firsts[text_idx + 1]
            ]
        )
    hits = np.hstack(hits)
    return hits[:, np.argsort(hits[1], kind="stable")]


def _count_corpus_frequencies(
    texts: DataFrame, bloom_filter: Broadcast, sizes: list[int]
) -> DataFrame:
    """Count the corpus-wide ``frequency`` of each ``token`` that passes the Bloom filter."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized_chunks = (
                TokenizedTexts(batch["text"][chunk])
                for chunk in text_slices(batch["text"])
            )
            tokens = np.concatenate(
                [
                    _filter_shingles(words, bloom_filter.value, sizes)[2]
                    for words in tokenized_chunks
                ]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "frequency"]
            )

    counts = texts.select("text").mapInArrow(
        count_shingles, "token BIGINT, frequency BIGINT"
    )
    return counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that any match contains one."""
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    ranked = shingles.join(frequencies, "token", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    # Tokens absent from the corpus count towards the prefix length, but do not need to be probed.
    return ranked.filter("rank <= size(words) - k + 2 - needed AND frequency > 0").drop(
        "rank", "frequency"
    )


def _extract_probes(
    texts: DataFrame,
    bloom_filter: Broadcast,
    sizes: list[int],
    max_window_words: int | None,
) -> DataFrame:
    """Replace each text with ``n_words`` and its ``probes``.

    A probe holds a ``token`` that passes the Bloom filter, its word position ``at``, and the surrounding
    ``context``, which starts at word ``origin`` and covers any window that could contain the token.
    """

    def build_probes(words: TokenizedTexts) -> pa.ListArray:
        text_idx, pos, tokens = _filter_shingles(words, bloom_filter.value, sizes)
        text_start = words.firsts[text_idx]
        margin = max_window_words or 0
        start = np.maximum(pos - margin + 1, text_start)
        end = np.minimum(pos + margin, words.firsts[text_idx + 1])
        context = pa.array(
            list(map(words.phrase, start.tolist(), end.tolist())), pa.binary()
        )
        probes = pa.record_batch(
            {
                "token": tokens,
                "at": pos - text_start,
                "origin": start - text_start,
                "context": context,
            }
        )
        offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(words.counts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), probes.to_struct_array()
        )

    def probe_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                probe_columns = {"n_words": words.counts, "probes": build_probes(words)}
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in key_columns} | probe_columns
                )

    key_columns = [*ROW_KEY, "doc_id"]
    probes_ddl = (
        "probes ARRAY<STRUCT<token BIGINT, at BIGINT, origin BIGINT, context BINARY>>"
    )
    return texts.mapInArrow(
        probe_texts,
        "".join(f"{name} BIGINT, " for name in (*key_columns, "n_words")) + probes_ddl,
    )


def _verify(probed: DataFrame, prefixes: LookupTable) -> DataFrame:
    """Return each verified match of a ``window``, from ``first_word`` to the exclusive ``end_word``."""
    candidates = prefixes.join_to(
        probed.selectExpr(*ROW_KEY, "n_words", "inline(probes)"), "token"
    )
    aligned = candidates.selectExpr(
        "*", "at - offset AS first_word", "at - offset + size(words) AS end_word"
    )
    in_bounds = "size(words) <= n_words AND first_word >= 0 AND end_word <= n_words"
    span_words = (
        "slice(split(string(context), ' '), int(first_word - origin) + 1, size(words))"
    )
    with_spans = aligned.selectExpr(
        "*", f"explode(if({in_bounds}, array({span_words}), NULL)) AS stretch"
    )
    n_shared = "size(filter(sequence(1, size(words) - k + 1), i -> slice(stretch, i, k) = slice(words, i, k)))"
    return with_spans.filter(f"stretch = words OR {n_shared} >= needed").select(
        *ROW_KEY, "window", "first_word", "end_word"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans`` and count their words as ``n_hit``."""
    by_position = Window.partitionBy(ROW_KEY).orderBy("first_word", "end_word")
    is_new_span = col("first_word") > F.max("end_word").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = matches.withColumn("is_apart", is_new_span).withColumn(
        "span", count_if("is_apart").over(by_position)
    )
    spans = with_span_ids.groupBy(*ROW_KEY, "span").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
    return spans.groupBy(ROW_KEY).agg(
        expr("sort_array(collect_list(struct(first_word, end_word))) AS spans"),
        expr("sum(end_word - first_word) AS n_hit"),
    )
