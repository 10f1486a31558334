from __future__ import annotations

import re

import pytest

from cinetally.llm import queries
from cinetally.llm.license_templates import NOTICE_SCORE, TEMPLATES, Template
from cinetally.llm.licenses import scan_licenses
from tests.llm.support import (
    TEXTS_SCHEMA,
    documents,
    plain_words,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, explain_plan, collect_tuples, write_table

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.min_score < 1
}
NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "...",
    "mit",
    "MIT-License",
    "mit license mit license apache_LICENSE general public general public\nlicense",
    "submit license, mit licensed, M\u0130T license, mit license, général public license",
    " ".join(generate_words(0, 150_000)) + " Apache License",
]


def matches(spark, texts: list[str], *args) -> list[list]:
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), *args).collect()
        )
    ]


def test_license_scan_matches_naive_search_without_python_udfs(
    spark, medium_dir, tmp_path
):
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in read_table_rows(medium_dir, "documents", "text")
    ]
    write_table(tmp_path / "documents.parquet", TEXTS_SCHEMA, enumerate(texts))
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        hits = {
            i: label
            for i in range(len(words))
            for label, name in NAMES.items()
            if words[i : i + len(name)] == name
        }
        labels = ",".join(sorted(set(hits.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                min(hits, default=None),
                max(hits, default=None),
                labels,
            )
        )
    report_df = queries.license_scan(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", explain_plan(report_df)
    )
    assert explain_plan(report_df).count("FileScan") == 1
    rows = collect_tuples(report_df)
    assert sorted(row[:6] for row in rows) == expected
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and score == bool(labels)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row[6] for row in rows}


def test_each_notice_matches_in_full_and_outranks_similar_templates(spark):
    padding = " ".join(generate_words(1, 17))
    results = matches(
        spark, [f"{padding}\n{notice}\n{padding}" for notice in NOTICES.values()]
    )
    for (label, notice), doc_matches in zip(NOTICES.items(), results):
        fuzzy_matches = [
            (*match[:2], *match[3:])
            for match in doc_matches
            if TEMPLATES[match.template].min_score < 1
        ]
        assert fuzzy_matches == [(17, 17 + len(plain_words(notice)), label, 1.0)]


def test_license_match_spans_full_text_with_or_without_opening_paragraph(spark):
    condition = """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software."""
    warranty = """The software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
        shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software."""
    full_license = f"{NOTICES['mit']} {condition} {warranty}"
    texts = [
        condition,
        warranty,
        full_license,
        full_license.replace("substantial", "very large"),
    ]
    for text, doc_matches in zip(texts, matches(spark, texts)):
        assert [(match.label, *match[:2]) for match in doc_matches] == [
            ("mit", 0, len(plain_words(text)))
        ]


def test_each_standalone_notice_or_paragraph_yields_one_match(spark):
    templates = [template for template in TEMPLATES if template.min_score < 1]
    for fuzzy_template, doc_matches in zip(
        templates, matches(spark, [fuzzy_template.text for fuzzy_template in templates])
    ):
        fuzzy_matches = [
            (*match[:2], *match[3:])
            for match in doc_matches
            if TEMPLATES[match.template].min_score < 1
        ]
        assert fuzzy_matches == [
            (0, len(plain_words(fuzzy_template.text)), fuzzy_template.label, 1.0)
        ]


def test_matches_edited_notice_across_adjacent_alignment_diagonals(spark):
    words = plain_words(NOTICES["mit"])
    edited = [
        *words[:10],
        "three",
        "more",
        "words",
        *words[10:30],
        *words[32:45],
        "changed",
        *words[46:],
    ]
    swapped = words[len(words) // 2 :] + words[: len(words) // 2]
    results = matches(
        spark, [" ".join(text) for text in (edited, words + words, words[:25], swapped)]
    )
    (match,) = results[0]
    assert (match.label, match.first_word, match.end_word) == ("mit", 0, len(edited))
    assert NOTICE_SCORE < match.score == pytest.approx((len(words) - 3) / len(edited))
    assert [(match.first_word, match.score) for match in results[1]] == [
        (0, 1),
        (len(words), 1),
    ]
    assert results[2:] == [[], []]


def test_supports_custom_templates_with_single_or_repeated_words(spark):
    templates = [
        Template("one", "Copyleft"),
        Template("echo", "la la la la"),
        Template("nothing", "!"),
    ]
    (doc_matches,) = matches(spark, ["copyleft la la la la la"], templates)
    assert [(match.label, match.first_word) for match in doc_matches] == [
        ("one", 0),
        ("echo", 1),
        ("echo", 2),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "MIT License"),
        (0, "MIT License"),
        (0, "MIT License"),
        (0, "other text too"),
        (2, None),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "words", "template", "at", "k"
    )
    result_df = scan_licenses(df).selectExpr("doc_id", "n_words", "size(matches)")
    assert_rows_equal(
        result_df, [(None, 2, 1), (0, 2, 1), (0, 2, 1), (0, 3, 0), (2, 0, 0)]
    )
    assert scan_licenses(documents(spark, [])).collect() == []
