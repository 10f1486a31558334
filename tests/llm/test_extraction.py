from __future__ import annotations

import html
import math
import re
import time

import pytest

from cinetally.llm import queries
from cinetally.llm.dom import Page
from cinetally.llm.extraction import extract_main_text, main_text
from cinetally.llm.style_tree import site_style_trees
from cinetally.session import temporary_settings
from tests.llm.support import generate_words, read_table_rows, with_conflicting_columns
from tests.support import NO_BROADCAST, assert_rows_equal, frame

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def generate_paragraphs(seed: int) -> list[str]:
    return [
        " ".join(generate_words(100 * seed + i, 25)) for i in range(2 + seed % 3)
    ] + ["A line that every story has."]


def make_non_semantic_page(page_id: int, seed: int) -> str:
    """Build a synthetic page with no semantic markup identifying its main content."""
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_words(-page_id - 1, 5)
    )
    slogan = ("Buy the best kettle in town", "Holidays at half the price")[page_id % 2]
    return (
        f'<div class="x1"><div>The Daily Example</div><ul>{links}</ul></div><div class="x2">{slogan}</div>'
        f"<table><tr><td>Editor since 1999. Visitors today: {page_id}<td>"
        f'{"".join(f"<p>{line}" for line in generate_paragraphs(seed))}<div class="y">Tell your friends about us</div></table>'
        "<div>Printed on recycled electrons</div>"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("plain < text & more", "plain < text & more"),
        (
            "<p>a&amp;lt;b&nbsp; &#233;&#x1F600;\n\tc</p><p> </p><P>d<b>e</b> f<br>g",
            "a&lt;b é\U0001f600 c\nde f\ng",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>",
            "x",
        ),
        (
            '<div class="cookie-notice">c</div><p>x <span class="ad">buy <span>it</span></span>y</p>',
            "x y",
        ),
        (
            '<p>out</p><article><header><h1>t</h1></header><p>x<div id="comments"><article>c</article>',
            "t\nx",
        ),
        (
            '<form><div class="with-sidebar"><main><p>x<button>go</button></p><p hidden>h</main></div></form>',
            "x",
        ),
        ('<div class="ad">never closed<article><h1>t</h1>x</article>', "t\nx"),
        (
            '<ul><li><a href="/">Home</a><li>Some words and <a href="/">a link</a></ul>',
            "Some words and a link",
        ),
        (
            '<div class="shadow reading"><p>x</div></div></li><p>y<script>cut short',
            "x\ny",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_extracts_main_text_from_single_page(source, text):
    assert main_text(Page(source)) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "</p>",
        "<script ",
        "<p x=y ",
        "<b>x",
        "= ",
    ],
)
def test_pathological_markup_takes_linear_time(piece):
    start = time.process_time()
    main_text(Page("<i " * (piece == "= ") + piece * 100_000))
    assert time.process_time() - start < 10


def test_main_text_report_matches_article_content(spark, medium_dir):
    expected = []
    for page_id, url, source in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<b>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_text(spark, medium_dir), expected)


def test_entropy_alone_removes_boilerplate_when_most_pages_are_duplicates(spark):
    seeds = {i: i if i % 4 == 0 else 1 for i in range(40)}
    rows = [
        (i, f"https://User@Daily.Example:80/{i}", make_non_semantic_page(i, seed))
        for i, seed in seeds.items()
    ]
    other_host_page = (
        99,
        "http://other.example/",
        "<div class='x1'><div>The Daily Example</div></div>",
    )
    with temporary_settings(spark, NO_BROADCAST):
        actual = extract_main_text(
            frame(spark, PAGES_SCHEMA, [*rows, other_host_page])
        ).drop("url")
    assert_rows_equal(
        actual,
        [
            *((i, "\n".join(generate_paragraphs(seed))) for i, seed in seeds.items()),
            (99, "The Daily Example"),
        ],
    )


@pytest.mark.parametrize(
    ("layouts", "settings"), [(120, {}), (600, {}), (600, NO_BROADCAST)]
)
def test_removes_boilerplate_from_rare_layouts_within_host(spark, layouts, settings):
    rows, expected = [], []
    for i in range(3 * layouts):
        css_class = "x" + "".join(
            "bcfghjklmn"[int(digit)] for digit in str(i % layouts)
        )
        text = " ".join(generate_words(i, 25))
        rows.append(
            (
                i,
                "http://a.example/",
                f'<div class="{css_class}"><div>Slogan of {css_class}</div><p>{text}</div>',
            )
        )
        expected.append((i, text))
    rows += [
        (-i, "http://b.example/", f"<div>Slogan</div><p>{generate_paragraphs(i)[0]}")
        for i in (1, 2, 3)
    ]
    expected += [(-i, generate_paragraphs(i)[0]) for i in (1, 2, 3)]
    with temporary_settings(spark, settings):
        assert_rows_equal(
            extract_main_text(frame(spark, PAGES_SCHEMA, rows)).drop("url"), expected
        )


def test_importance_propagates_through_all_levels_of_deep_tree(spark):
    tree = site_style_trees(
        frame(
            spark, PAGES_SCHEMA, [(1, "http://a.example/", "<div>" * 16 + "same")] * 3
        )
    ).collect()
    expected = {depth: 0.9 ** (17 - depth) for depth in range(17)}
    assert {row.depth: row.importance for row in tree} == dict.fromkeys(expected, 0)
    rows = [(1, "http://a.example/", "<div>" * 16 + text) for text in "abc"]
    tree = site_style_trees(frame(spark, PAGES_SCHEMA, rows)).collect()
    assert {row.depth: row.importance for row in tree} == pytest.approx(expected)


@pytest.mark.parametrize(
    "layout",
    ["{}<article>{}</article>", "{}<main>{}</main>", "<main>{}<article>{}</main>out"],
)
def test_keeps_main_content_when_teaser_has_semantic_markup(layout):
    source = layout.format(
        f"<div><p>{'<p>'.join(generate_paragraphs(1))}</div>", "Read this next"
    )
    assert main_text(Page(source)) == "\n".join(
        [*generate_paragraphs(1), "Read this next"]
    )


def test_style_tree_removes_repeated_teaser_in_article_tag(spark):
    sources = [
        f"<div><p>{'<p>'.join(generate_paragraphs(i))}</div><article><p>Read this next</article>"
        for i in range(6)
    ]
    actual = extract_main_text(
        frame(
            spark,
            PAGES_SCHEMA,
            [(i, "http://a.example/", page) for i, page in enumerate(sources)],
        )
    )
    assert_rows_equal(
        actual.drop("url"), [(i, "\n".join(generate_paragraphs(i))) for i in range(6)]
    )


def test_importance_is_derived_from_entropy(spark):
    rows = [
        (
            i,
            "http://a.example/",
            f"<div id=same>aa</div><div id=half>{'bc'[i % 2]}</div><div id=own><{tag}>{tag[0]}",
        )
        for i, tag in enumerate(("p", "h1", "ul", "table"))
    ]
    tree = {
        row.label: row
        for row in site_style_trees(frame(spark, PAGES_SCHEMA, rows)).collect()
    }
    presentation = {label: row.presentation for label, row in tree.items()}
    assert presentation == {"body": 0, "div same": 0, "div half": 0, "div own": 1}
    importance = [tree[f"div {name}"].importance for name in ("same", "half", "own")]
    assert importance == pytest.approx([0, 0.9 * (1 - math.log(2, 4)), 1])
    assert tree["div own"].information_share == pytest.approx(4 / 6)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(0, 200_000))
    rows = [
        (1, None, None),
        (None, "", ""),
        (3, "no url", "<p>x"),
        (4, "http://b.example", f"<article>{long_text}"),
    ]
    rows += [(5, "http://a.example/", "<div>all alike</div>")] * 4
    actual = extract_main_text(
        with_conflicting_columns(
            frame(spark, PAGES_SCHEMA, rows), "host", "noise", "text"
        )
    )
    assert_rows_equal(
        actual,
        [
            (*row[:2], text)
            for row, text in zip(rows, ["", "", "x", long_text, *["all alike"] * 4])
        ],
    )
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).collect() == []
