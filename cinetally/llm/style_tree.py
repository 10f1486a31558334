"""Build site style trees to separate a host's informative content from boilerplate (Yi, Liu and Li, 2003).

A host's DOMs are merged so that each node represents one position in its pages. A node's content
importance measures how much its text varies across pages: a text that appears there on f of m pages
has entropy log(f) / log(m), and its information is 1 minus that entropy. Presentation importance
measures how much the layout of the node's children varies, also as base-m entropy. Overall
importance combines the two bottom-up.

Pages are merged and subtrees are summed by partial aggregation, so no task sees all pages or all
nodes of a host.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cinetally.llm.arrays import to_record_batch, iter_rows, text_slices
from cinetally.llm.dom import Page, signed_hash, normalize_digits
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import IterationCheckpoint, ScratchSpace

MIN_PAGES = 3
# For a node with l layouts, its children have weight ATTENUATION ** l and its presentation has 1 minus that.
ATTENUATION = 0.9

_NODE_FIELDS = {
    "host": pa.string(),
    "node": pa.int64(),
    "parent": pa.int64(),
    "depth": pa.int32(),
    "label": pa.string(),
}
_FEATURE_COUNTS_SCHEMA = pa.schema(
    _NODE_FIELDS
    | {"is_layout": pa.bool_()}
    | dict.fromkeys(("feature", "pages", "chars", "unlinked_chars"), pa.int64())
)
_SLICE_BYTES = 4 * 1024 * 1024


def extract_host(url: Column | str) -> Column:
    """Extract the lower-case host from a URL, or null if it has none."""
    host = regexp_extract(
        make_valid_utf8(url),
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def site_style_trees(
    pages: DataFrame, min_pages: int = MIN_PAGES, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return one row per ``host`` and ``node`` that appears on at least ``max(min_pages, 2)`` of the host's pages.

    ``presentation`` and ``importance`` range from 0 to 1. ``information_share`` is the fraction of the
    host's informative text in the node's subtree. Link text counts as uninformative, and nodes below
    the page threshold count as fully informative. Pages with no host or no text are excluded. The
    result is materialized, in ``scratch`` if provided.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), make_valid_utf8("html").alias("html")
    ).dropna(subset="host")
    feature_counts = host_pages.mapInArrow(
        _count_page_features, from_arrow_schema(_FEATURE_COUNTS_SCHEMA)
    )
    features = feature_counts.groupBy(*_NODE_FIELDS, "is_layout", "feature").agg(
        *(F.sum(name).alias(name) for name in ("pages", "chars", "unlinked_chars"))
    )
    n_pages = "sum(pages) FILTER (WHERE is_layout)"
    nodes = features.groupBy(*_NODE_FIELDS).agg(
        expr(f"{n_pages} AS node_pages"),
        expr("count_if(is_layout) AS layouts"),
        expr("sum(chars) FILTER (WHERE is_layout) AS branch_chars"),
        expr("sum(if(is_layout, 0, chars)) AS own_chars"),
        expr(
            f"1 - try_divide(sum(if(is_layout, pages * ln(pages), 0)), {n_pages} * ln({n_pages})) AS presentation"
        ),
        expr(
            f"sum(unlinked_chars) - try_divide(sum(unlinked_chars * ln(pages)), ln({n_pages})) AS information"
        ),
    )
    shared_nodes = nodes.where(f"node_pages >= {max(min_pages, 2)}").selectExpr(
        "*",
        f"pow({ATTENUATION}, layouts) AS weight",
        "own_chars - bigint(rint(information)) AS repeated",
    )
    # Count unimportant characters so that infrequent nodes, which have none, can be omitted from the sums.
    unimportant = expr(
        "(1 - weight) * (1 - presentation) * branch_chars + weight * repeated AS unimportant"
    )
    checkpoint = IterationCheckpoint()
    try:
        node_stats = shared_nodes.select(
            *_NODE_FIELDS,
            "node_pages",
            "presentation",
            "branch_chars",
            "weight",
            "repeated",
            unimportant,
        )
        subtree_stats = _aggregate_subtrees(node_stats, checkpoint)
        host_totals = subtree_stats.where("parent IS NULL").selectExpr(
            "host", "branch_chars - repeated AS total"
        )
        trees = balanced_join(subtree_stats, host_totals, "host").selectExpr(
            *_NODE_FIELDS,
            "node_pages AS pages",
            "presentation",
            # Round to remove floating-point differences caused by summation order.
            "round(1 - unimportant / branch_chars, 10) AS importance",
            # If all pages are identical, template and content are indistinguishable, so treat everything as content.
            "coalesce(try_divide(branch_chars - repeated, total), 1) AS information_share",
        )
        return (scratch or ScratchSpace()).store(trees)
    finally:
        checkpoint.release()


def _count_page_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["html"], _SLICE_BYTES):
            rows = [
                (host, *row)
                for host, html in iter_rows([batch[chunk]])
                for row in _page_features(Page(html))
            ]
            yield to_record_batch(rows, _FEATURE_COUNTS_SCHEMA)


def _page_features(page: Page) -> Iterator[tuple]:
    """For each node with text in its subtree, yield its layout and subtree length, plus each of its own texts."""
    subtree_chars = Counter()
    text_lengths = defaultdict(lambda: [0, 0])
    for element, text, unlinked_chars in page.blocks:
        subtree_chars[element] += len(text)
        lengths = text_lengths[element.node, signed_hash(normalize_digits(text))]
        lengths[0] += len(text)
        lengths[1] += unlinked_chars
    node_info = {}
    layouts = defaultdict(dict)
    node_chars = Counter()
    for element in reversed(page.elements):
        if chars := subtree_chars[element]:
            subtree_chars[element.parent] += chars
            node_chars[element.node] += chars
            layouts[element.node] |= element.child_labels
            node_info[element.node] = (
                element.node,
                element.parent and element.parent.node,
                element.depth,
                element.label,
            )
    for node, info in node_info.items():
        yield *info, True, signed_hash("\n".join(layouts[node])), 1, node_chars[node], 0
    for (node, feature), lengths in text_lengths.items():
        yield *node_info[node], False, feature, 1, *lengths


def _aggregate_subtrees(nodes: DataFrame, checkpoint: IterationCheckpoint) -> DataFrame:
    """Sum the ``repeated`` and ``unimportant`` character counts over each node's subtree.

    ``unimportant`` is multiplied by the ``weight`` of each node it propagates up to. Uses pointer jumping:
    each iteration adds a node's sums to its ``ancestor`` and doubles that pointer's distance, so even deep
    trees need few iterations. ``damping`` is the product of the weights between a node and its ``ancestor``.
    """
    initial_state = nodes.selectExpr("*", "parent AS ancestor", "1D AS damping")
    nodes, (max_depth,) = checkpoint.advance_measured(
        initial_state, "coalesce(max(depth), 0)"
    )
    for _ in range(max_depth.bit_length()):
        subtotals = nodes.groupBy("host", col("ancestor").alias("node")).agg(
            expr("sum(repeated) AS repeated_below"),
            expr("sum(damping * unimportant) AS unimportant_below"),
        )
        ancestors = nodes.selectExpr(
            "host",
            "node AS ancestor",
            "ancestor AS further",
            "weight * damping AS damping_above",
        )
        joined = balanced_join(nodes, ancestors, ["host", "ancestor"], "left").join(
            subtotals, ["host", "node"], "left"
        )
        updates = {
            "repeated": expr("repeated + coalesce(repeated_below, 0)"),
            "unimportant": expr(
                "unimportant + weight * coalesce(unimportant_below, 0)"
            ),
            "ancestor": col("further"),
            "damping": expr("damping * damping_above"),
        }
        nodes = checkpoint.advance(joined.withColumns(updates).select(nodes.columns))
    return nodes
