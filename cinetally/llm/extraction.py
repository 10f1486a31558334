"""Extract the main text of web pages by pruning the low-importance subtrees of their site's style tree.

Entropy detects content repeated across a site, and link lists, regardless of markup. It cannot detect
adverts or reader comments, which differ on every page, or any boilerplate on a single-page host.
Those cases rely on markup hints such as ``nav``, ``footer`` and ``class="ad"``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Set
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.types import StringType

from cinetally.llm.arrays import iter_rows, text_slices
from cinetally.llm.dom import FLOW_TAGS, Block, Element, Page
from cinetally.llm.style_tree import extract_host, site_style_trees
from cinetally.operators.lookup import LookupTable
from cinetally.storage.scratch import ScratchSpace

MIN_IMPORTANCE = 0.4
# A subtree above this share of its site's information counts as content, even if many pages are duplicates.
MAX_NOISE_SHARE = 0.25

# Up to this many noise nodes, each page gets its host's full list; above it, only the nodes that the page contains.
_SHORT_LIST_LIMIT = 512
_HOST_BYTES = "octet_length(host)"
_SLICE_BYTES = 4 * 1024 * 1024


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    min_importance: float = MIN_IMPORTANCE,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    ``trees`` is the output of ``site_style_trees`` and is computed from ``pages`` by default. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. A ``br`` ends a block.

    The text is empty if the HTML is null or has no main text. A page without a host is filtered by markup
    alone. Duplicate rows are kept and count as separate pages, other columns are ignored, and empty input
    gives empty output. The HTML is not shuffled as long as the noise node lists can be broadcast.
    """
    with_host = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        make_valid_utf8("html").alias("html"),
    )
    with ScratchSpace() as scratch:
        trees = site_style_trees(pages, scratch=scratch) if trees is None else trees
        noise_nodes = trees.filter(
            f"importance < {min_importance} AND information_share < {MAX_NOISE_SHARE}"
        )
        with_noise = _with_noise_nodes(
            with_host, noise_nodes.select("host", "node"), scratch
        )
    return with_noise.mapInArrow(
        _extract_text_batches,
        pages.select("page_id", "url").schema.add("text", StringType()),
    )


def _with_noise_nodes(
    pages: DataFrame, noise_nodes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``noise`` array that includes all of a page's noise nodes and does not grow with its host's tree."""
    large_host_counts = (
        noise_nodes.groupBy("host").count().filter(f"count > {_SHORT_LIST_LIMIT}")
    )
    large_hosts = LookupTable(
        large_host_counts.select("host"), scratch=scratch, extra_bytes=_HOST_BYTES
    )
    by_host = (
        large_hosts.join_to(noise_nodes, "host", "left_anti")
        .groupBy("host")
        .agg(collect_list("node").alias("noise"))
    )
    with_noise = LookupTable(
        by_host, extra_bytes=f"{_HOST_BYTES} + 8 * size(noise)"
    ).join_to(pages, "host", "left")
    if not large_hosts.count:
        return with_noise

    join_key = ["host", "digest"]
    digest = xxhash64("html").alias("digest")
    large_host_pages = large_hosts.join_to(pages, "host", "left_semi").select(
        "host", digest, "html"
    )
    node_lists = large_host_pages.mapInArrow(
        _list_nodes, "host STRING, digest BIGINT, nodes ARRAY<BIGINT>"
    )
    page_nodes = scratch.store(node_lists).selectExpr(
        *join_key, "explode(nodes) AS node"
    )
    page_noise = LookupTable(
        noise_nodes, scratch=scratch, extra_bytes=_HOST_BYTES
    ).join_to(page_nodes, ["host", "node"], "left_semi")
    by_page = page_noise.groupBy(join_key).agg(collect_set("node").alias("own"))
    page_noise_lookup = LookupTable(
        by_page, extra_bytes=f"{_HOST_BYTES} + 8 * size(own)"
    )
    with_page_noise = page_noise_lookup.join_to(
        with_noise.select("*", digest), join_key, "left"
    )
    return with_page_noise.select(
        *pages.columns, coalesce("own", "noise").alias("noise")
    )


def _list_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["html"], _SLICE_BYTES):
            rows = iter_rows([batch[chunk].select(["html"])])
            nodes = [
                sorted({element.node for element in Page(html).elements})
                for (html,) in rows
            ]
            yield batch[chunk].select(["host", "digest"]).append_column(
                "nodes", pa.array(nodes, pa.list_(pa.int64()))
            )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["html"], _SLICE_BYTES):
            rows = iter_rows([batch[chunk].select(["html", "noise"])])
            texts = pa.array(
                [
                    main_text(Page(html), set(noise_nodes or ()))
                    for html, noise_nodes in rows
                ],
                pa.string(),
            )
            yield batch[chunk].select(["page_id", "url"]).append_column("text", texts)


def main_text(page: Page, noise_nodes: Set[int] = frozenset()) -> str:
    """Return a page's text after pruning the subtrees of ``noise_nodes`` and of elements marked as boilerplate.

    If ``article`` elements, or failing that ``main``, hold at least half of the remaining informative text,
    keep only their blocks. Otherwise drop only the blocks outside them that are mostly links.
    """
    blocks = _filter_content_blocks(page, noise_nodes)
    informative = [
        block
        for block in blocks
        if block.element.node not in noise_nodes and not _is_mostly_links(block)
    ]
    for in_container in (
        attrgetter("element.in_article"),
        attrgetter("element.in_main"),
    ):
        container_blocks = list(filter(in_container, blocks))
        if container_blocks and 2 * _unlinked_text_length(
            filter(in_container, informative)
        ) >= _unlinked_text_length(informative):
            return "\n".join(block.text for block in container_blocks)
    return "\n".join(
        block.text
        for block in _filter_content_blocks(page, noise_nodes, trust_articles=False)
        if block.element.in_article
        or block.element.in_main
        or not _is_mostly_links(block)
    )


def _filter_content_blocks(
    page: Page, noise_nodes: Set[int], trust_articles: bool = True
) -> list[Block]:
    """Return the blocks outside hidden, noise and boilerplate subtrees.

    A content container flagged as noise or boilerplate keeps its descendants, but loses its own text
    unless it is marked up as content.
    """
    containers = _find_content_containers(page)
    pruned = set()
    text_dropped = set()
    for element in page.elements:
        is_noise = element.node in noise_nodes and not _is_content_markup(
            element, trust_articles
        )
        is_boilerplate = is_noise or element.is_furniture
        if (
            element.parent in pruned
            or element.is_hidden
            or (is_boilerplate and element not in containers)
        ):
            pruned.add(element)
        elif is_boilerplate and not (element.in_article or element.is_main):
            text_dropped.add(element)
    return [
        block
        for block in page.blocks
        if block.element not in pruned and block.element not in text_dropped
    ]


def _is_mostly_links(block: Block) -> bool:
    return 2 * block.unlinked_chars < len(block.text)


def _unlinked_text_length(blocks: Iterable[Block]) -> int:
    """Count the characters outside links, plus one newline per block."""
    return sum(block.unlinked_chars + 1 for block in blocks)


def _is_content_markup(element: Element, trust_articles: bool) -> bool:
    """Return whether the element is plain content markup, which is not boilerplate even if articles repeat it."""
    return not element.is_named and (
        element.tag in FLOW_TAGS or (trust_articles and element.in_article)
    )


def _find_content_containers(page: Page) -> set[Element]:
    """Return the root, ``main``, articles containing an ``h1``, and their ancestors, such as a page-wide form."""
    h1_ancestors = set()
    containers = {page.elements[0]}
    for element in reversed(page.elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        if (
            element.is_main
            or (element.is_article and element in h1_ancestors)
            or element in containers
        ):
            containers.update((element, element.parent))
    return containers
