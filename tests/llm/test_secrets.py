from __future__ import annotations

import hashlib
import random
import re
import string

from cinetally.llm import queries
from cinetally.llm.secrets import find_secrets, redact_secrets
from tests.llm.support import (
    TEXTS_SCHEMA,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, explain_plan, collect_tuples, write_table

# All credentials in this file are fake test values.
RANDOM_KEY = "q8Zr2LmX0vTb7KpW4nYc9HdJ"
HEX_KEY = "0123456789abcdef" * 2 + "deadbeef"
ACCESS_KEY = "AKIA" + "ZZZZ9999" * 2
EDGE_CASE_TEXTS = [
    None,
    "",
    f'\U0001f600é token = "{HEX_KEY}" and {ACCESS_KEY}, {ACCESS_KEY[:-1]}',
    "PassWord: 'hunter22' API_KEY=abc apikey=abcdef token:token:abcdefgh \u017fecret=abcdefgh toKen=abcdefgh",
    f"{'a' * 23} {'a' * 24} {HEX_KEY.upper()} secret\t= abcdefgh",
    "filler " * 100_000 + f"passwd={RANDOM_KEY}",
]


def pattern_spans(text: str | None) -> list[str]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def detect_secret_kinds(spark, texts: list[str]) -> list[list[str]]:
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    return [
        kinds
        for _, kinds in sorted(
            collect_tuples(secrets_df.select("doc_id", "secrets.kind"))
        )
    ]


def test_secret_scan_matches_reference_regexes(spark, medium_dir, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in read_table_rows(medium_dir, "documents", "text")
    ]
    write_table(tmp_path / "documents.parquet", TEXTS_SCHEMA, enumerate(texts))
    report_df = queries.secret_scan(spark, str(tmp_path))
    assert explain_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(report_df)
    expected = []
    for doc_id, spans in enumerate(map(pattern_spans, texts)):
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_rows_equal(report_df.drop("spans"), expected)
    for doc_id, spans in collect_tuples(report_df.select("doc_id", "spans")):
        assert [
            span for span in spans.split(",") if span and "random" not in span
        ] == pattern_spans(texts[doc_id])
        assert doc_id < len(EDGE_CASE_TEXTS) or "random" not in spans


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'é token = "{HEX_KEY}"', f"{'0' * 24}apikey=abcdef", "token=short"]
    write_table(tmp_path / "documents.parquet", TEXTS_SCHEMA, enumerate(texts))
    spans = ["assign:2:51,hex:11:51", "hex:0:25,assign:24:37", ""]
    expected = [
        (doc_id, hashlib.sha256(doc_spans.encode()).hexdigest())
        for doc_id, doc_spans in enumerate(spans)
    ]
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)).select("doc_id", "base_sha256"),
        expected,
    )


def test_detects_random_strings_without_keywords(spark):
    rng = random.Random(1)
    letters_and_digits = string.ascii_letters + string.digits
    alphabets = (
        letters_and_digits,
        letters_and_digits + "+/",
        letters_and_digits + "-_",
        letters_and_digits.lower(),
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected_kinds = detect_secret_kinds(spark, [f"see {key} for more" for key in keys])
    assert detected_kinds.count(["random"]) >= 0.97 * len(keys)


def test_detects_long_single_case_random_strings(spark):
    rng = random.Random(3)
    alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 60)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected_kinds = detect_secret_kinds(spark, [f"see {key} for more" for key in keys])
    assert detected_kinds.count(["random"]) >= 0.97 * len(keys)


def test_redacts_single_case_keys_with_prefixes_or_suffixes(spark):
    rng = random.Random(4)
    alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    templates = (
        "key_{}",
        "{}7",
        "{}==",
        "sk-live-{}-2",
        "production/configuration/authentication/credentials/{}",
    )
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(10)
    ]
    cases = [(key, template.format(key)) for key in keys for template in templates]
    redacted = collect_tuples(
        redact_secrets(
            documents(
                spark, [(i, f"see {text} now") for i, (_, text) in enumerate(cases)]
            )
        )
    )
    assert (
        len(redacted) == len(cases)
        and [text for i, text in redacted if cases[i][0] in text] == []
    )
    non_secrets = [
        "die_donaudampfschifffahrtsgesellschaft_2",
        "seq_ACGTTGCAAGCTTAGCCGATACGTTAGC",
        f"sha256-{keys[0]}=",
    ]
    assert detect_secret_kinds(spark, non_secrets) == [[]] * len(non_secrets)


def test_ignores_digests_identifiers_and_long_words(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        HEX_KEY.upper(),
        f"integrity sha384-{RANDOM_KEY}{RANDOM_KEY}==",
        f"ETag: {RANDOM_KEY}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "4868701055796358 2024-01-31T120000Z",
        "getElementsByTagName XMLHttpRequestEventTarget max_retry_count_v2 src/main/java/org/example",
        "Donaudampfschifffahrtsgesellschaft ENPFTZSCHCHTZKEITPFTZ",
        "donaudampfschifffahrtsgesellschaft konstantynopolitanczykowianeczka ACGTTGCAAGCTTAGCCGATACGTTAGC",
        f"{string.ascii_lowercase} {string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/",
    ]
    assert detect_secret_kinds(spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_changes_only_the_secrets(spark):
    rows = [
        (1, f'é token = "{HEX_KEY}" then {RANDOM_KEY}.'),
        (2, None),
        (None, ""),
        (4, "clean"),
        (4, "clean"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "secrets")
    redacted_df = redact_secrets(df)
    assert redacted_df.columns == df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, 'é token = "[REDACTED]" then [REDACTED].'), *rows[1:]],
    )
    assert_rows_equal(find_secrets(redacted_df).select("secrets"), [([],)] * len(rows))


def test_scans_very_long_strings_in_linear_time(spark):
    blob = "".join(
        random.Random(2).choices(string.ascii_letters + string.digits, k=300_000)
    )
    texts = [blob, "z" * 300_000, "Abc" * 100_000 + "1x2y", "ab_" * 100_000 + "a1b2c3d"]
    detected_kinds = detect_secret_kinds(spark, texts)
    assert detected_kinds[:2] == [["random"], []] and len(detected_kinds) == len(texts)


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
