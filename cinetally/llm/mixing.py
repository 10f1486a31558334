"""Mix sources to target weights, sampling whole documents to meet each source's token budget.

Each source is repeated for as many full epochs as fit its target. To fill the remaining budget, its
documents are counted by exact length, a bounded knapsack over that histogram sets a quota per length,
and a seeded ordering selects the documents. A histogram has at most as many rows as the longest
document has tokens, so no task has to hold all of a source's documents, however large the source is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from cinetally.llm.knapsack import fit_budget
from cinetally.llm.rows import ROW_KEY, pack_keyed_rows, row_key
from cinetally.llm.words import whitespace_word_count
from cinetally.operators.lookup import LookupTable
from cinetally.operators.ranking import with_running_totals
from cinetally.storage.scratch import ScratchSpace

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

# Number of hash buckets used to order documents with the same source and length.
_NUM_BUCKETS = 1024
_SOURCE_BYTES = "octet_length(source_key)"


def listed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name; the ``None`` key matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_totals(
            sources, [asc_nulls_last("source")], {"place": lit(1)}
        )
        weights = lit([float(weight) for weight in cycle])
        return numbered.withColumn(
            "weight", get(weights, ((col("place") - 1) % len(cycle)).cast("int"))
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Config for allocating ``total_share`` times all tokens by weight, with at most ``max_repeats`` epochs per source."""

    weigh: WeightFunction
    total_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Compute how many ``copies`` of each (``doc_id``, ``source``, ``text``) row the mix includes.

    The output also has ``doc_id``, ``source``, the row's ``size``, and its source's ``source_size`` and
    ``target``. Sizes are whitespace-delimited word counts unless an expression is given, such as a token count.
    Any budget a source cannot fill within ``max_repeats`` is redistributed to the others by weight.

    A null source is treated as a separate source. Rows with a null text or a null or negative size count
    as size 0 and are never selected, nor are sources without a positive weight. Duplicate rows and rows
    with a null id are planned like any other. Other columns are ignored, and empty input produces empty
    output. The plan is deterministic given the rows and the seed.
    """
    plan = _build_mix_plan(documents, mixture, size, ScratchSpace())
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(
    documents: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Apply the ``plan_mix`` plan, emitting each row with all its columns once per 1-based ``epoch`` it appears in.

    An existing ``epoch`` column is overwritten.
    """
    join_keys = [*ROW_KEY, "source_key"]
    with ScratchSpace() as scratch:
        by_row = _build_mix_plan(documents, mixture, size, scratch)
        by_key = by_row.groupBy(join_keys).agg(
            F.sum("copies").alias("copies"), expr("count(*) rows")
        )
        plan = LookupTable(
            by_key.filter("copies > 0"), "any(rows > 1)", extra_bytes=_SOURCE_BYTES
        )
    selected = plan.join_to(
        pack_keyed_rows(documents).withColumn("source_key", _source_key("row.source")),
        join_keys,
    )
    if plan.measured[0]:
        # Deduplicate before exploding, since ``copies`` is already summed over all rows with the same key.
        selected = selected.filter("rows = 1").union(
            selected.filter("rows > 1").dropDuplicates(join_keys)
        )
    repeated = selected.selectExpr(
        "row", "rows", "explode(sequence(0, copies - 1)) AS copy"
    )
    with_epoch = col("row").withField("epoch", expr("int(copy DIV rows) + 1"))
    return repeated.select(with_epoch.alias("row")).select("row.*")


def _source_key(source_col: str) -> Column:
    """Build a non-null join key from the source column."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))


def _build_mix_plan(
    documents: DataFrame, mixture: Mixture, size: Column | None, results: ScratchSpace
) -> DataFrame:
    size = (
        whitespace_word_count("text")
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    sort_key = xxhash64(*ROW_KEY, lit(mixture.seed))
    doc_sizes = results.store(
        documents.select(*row_key(), "doc_id", "source", size.alias("size"))
    ).withColumns(
        {
            "source_key": _source_key("source"),
            "turn": sort_key,
            "lane": pmod(sort_key, lit(_NUM_BUCKETS)),
        }
    )
    with ScratchSpace() as scratch:
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        weighted = mixture.weigh(scratch.store(sources))
        targets = LookupTable(
            _compute_source_targets(weighted, mixture, scratch),
            scratch=results,
            extra_bytes=_SOURCE_BYTES,
        )
        histograms = targets.join_to(
            doc_sizes.filter("size > 0").groupBy("source_key", "size").count(),
            "source_key",
        )
        quotas = LookupTable(
            _compute_quotas(histograms, mixture.seed),
            scratch=scratch,
            extra_bytes=_SOURCE_BYTES,
        )
        cutoffs = LookupTable(
            _compute_quota_cutoffs(doc_sizes, quotas),
            scratch=results,
            extra_bytes=_SOURCE_BYTES,
        )

    # Buckets before the cutoff are selected in full, so only documents in the cutoff bucket need ranking.
    joined = cutoffs.join_to(
        targets.join_to(doc_sizes, "source_key"), ["source_key", "size"], "left"
    )
    rank = row_number().over(
        Window.partitionBy("source_key", "size").orderBy("turn", *ROW_KEY)
    )
    cutoff_bucket = joined.filter("lane = last_lane").withColumn(
        "extra", rank <= col("last_quota")
    )
    other_buckets = joined.filter("NOT lane <=> last_lane").withColumn(
        "extra", expr("(lane < last_lane) IS TRUE")
    )
    return other_buckets.union(cutoff_bucket).withColumn(
        "copies", expr("if(size > 0, epochs + int(extra), 0)")
    )


def _compute_source_targets(
    weighted: DataFrame, mixture: Mixture, scratch: ScratchSpace
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining ``budget``.

    Uses water-filling: each target is the source's weight times a scale factor, up to its cap. The factor
    grows until the capped sources' excess is redistributed, which takes a few passes over the source table.
    """
    sources, (total,) = scratch.store_measured(
        weighted.selectExpr(
            "source_key", "source_size", "greatest(double(weight), 0) AS weight"
        ),
        "sum(source_size)",
    )
    cap = mixture.max_repeats * col("source_size")
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = scale * weight > cap
        num_capped, capped_size, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (mixture.total_share * total - capped_size) / uncapped_weight
        prev_num_capped = num_capped
    targets = sources.select(
        "source_key", "source_size", least(scale * weight, cap).alias("target")
    )
    return targets.selectExpr(
        "*",
        "int(bigint(round(target)) DIV greatest(source_size, 1)) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS budget",
    )


def _compute_quotas(histograms: DataFrame, seed: int) -> DataFrame:
    """Compute the ``quota`` of documents that get one extra copy, per source and ``size``."""

    def fit_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        rng = np.random.default_rng(
            [seed, xxhash.xxh3_64_intdigest(histogram["source_key"][0].as_buffer())]
        )
        budget = histogram["budget"][0].as_py()
        quota = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), budget, rng
        )
        return (
            histogram.select(["source_key", "size"])
            .append_column("quota", pa.array(quota))
            .filter(quota > 0)
        )

    by_source = histograms.filter("budget > 0").groupBy("source_key")
    return by_source.applyInArrow(
        fit_source, "source_key STRING, size BIGINT, quota BIGINT"
    )


def _compute_quota_cutoffs(doc_sizes: DataFrame, quotas: LookupTable) -> DataFrame:
    """Find the cutoff bucket (``last_lane``) and its remaining quota (``last_quota``) for each source and size."""
    buckets = (
        quotas.join_to(doc_sizes, ["source_key", "size"])
        .groupBy("source_key", "size", "quota", "lane")
        .count()
    )
    offset = F.sum("count").over(
        Window.partitionBy("source_key", "size").orderBy("lane")
    ) - col("count")
    cutoffs = buckets.withColumn("last_quota", col("quota") - offset).filter(
        "last_quota BETWEEN 1 AND count"
    )
    return cutoffs.selectExpr("source_key", "size", "lane AS last_lane", "last_quota")
