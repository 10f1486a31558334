"""Detect and redact credentials using a tokenizer's compression ratio.

A byte-pair vocabulary encodes prose and code at three or four characters per token, and random
strings at fewer than two. Every long contiguous string is tokenized, unless it is a known type of
digest or identifier, and flagged as ``random`` if its ratio is low. Three fixed patterns detect
recognizable formats: ``assign`` (a value assigned to a password, secret, token or API key), ``access``
(a cloud access key id) and ``hex`` (a long lower-case hexadecimal string).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from cinetally.llm.vocabulary import read_ranks

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_LENGTH = 16
MAX_CHARS_PER_TOKEN = 2.0
PLACEHOLDER = "[REDACTED]"

# (kind, regex, minimum secret length). The regex's capture group is the secret.
_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

# Strings that compress poorly but are not credentials.
_HEX = "[0-9A-Fa-f]"
_NAME_PART = r"(?:(?:[A-Z]+|[A-Z]?[a-z]+)(?:[A-Z][a-z]{2,})*[0-9]*|[0-9]+[a-z]{0,2})"
_DIGESTS_AND_IDENTIFIERS = (
    *(
        f"(?:0x)?{_HEX}{{{digits}}}" for digits in (32, 40, 56, 64, 96, 128)
    ),  # MD5, SHA-1 and SHA-2
    r"(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*",  # Subresource Integrity hashes
    rf"{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}",  # UUIDs
    r"0[0-9A-HJKMNP-TV-Z]{25}",  # ULIDs
    r"[0-9TZ+/_-]+",  # numbers, dates and times
)
_ALLOWLIST_PATTERN = re.compile("|".join(_DIGESTS_AND_IDENTIFIERS))
# Words, code identifiers and paths.
_IDENTIFIER_PATTERN = re.compile(
    rf"[+/_-]*{_NAME_PART}(?:[+/_-]+{_NAME_PART})*[+/_=-]*"
)
_DIGEST_LABEL = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|checksum|commit|digest|etag|uuid)\W{1,4}$"
)
_LABEL_LOOKBEHIND_CHARS = 16
# Identifies encoding alphabets (e.g. Base64) that appear as literals in source code.
_ALPHABET = "abcdefgh"
# Letter runs that still need the tokenizer check: words are rarely this long, and elongated words
# and gene sequences have too few distinct letters.
_LONG_LETTER_RUN = re.compile(r"[a-z]{24,}|[A-Z]{24,}")
_MIN_DISTINCT_LETTERS = 10

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a piece, so long strings are tokenized in chunks.
_CHUNK_LENGTH = 512

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chars_per_token": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A 0-based, end-exclusive span in code points. For ``assign``, ``match_start`` points to the preceding keyword."""

    kind: str
    start: int
    end: int
    chars_per_token: float
    match_start: int


class _Scanner:
    def __init__(
        self, ranks: dict[bytes, int], min_length: int, max_chars_per_token: float
    ):
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token
        self._candidate = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._patterns = [
            (kind, re.compile(pattern, re.ASCII), min_chars)
            for kind, pattern, min_chars in _PATTERNS
        ]

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        findings: list[list[Secret]] = [[] for _ in range(len(texts))]
        for kind, pattern, min_chars in self._patterns:
            for row, match in _iter_matches(pattern, texts):
                if len(match[1]) >= min_chars:
                    findings[row].append(
                        Secret(
                            kind,
                            *match.span(1),
                            self._chars_per_token(match[1]),
                            match.start(),
                        )
                    )
        seen_spans = {
            (row, secret.start, secret.end)
            for row, secrets in enumerate(findings)
            for secret in secrets
        }
        for row, match in _iter_matches(self._candidate, texts):
            if (row, *match.span()) in seen_spans or _is_false_positive(match):
                continue
            if (ratio := self._chars_per_token(match[0])) <= self._max_chars_per_token:
                findings[row].append(
                    Secret("random", *match.span(), ratio, match.start())
                )
                continue
            # Words around a key can raise the ratio of the whole string, so also check letter runs individually.
            for run in _find_random_letter_runs(match):
                ratio = self._chars_per_token(run[0])
                if (
                    ratio <= self._max_chars_per_token
                    and (row, *run.span()) not in seen_spans
                ):
                    findings[row].append(
                        Secret("random", *run.span(), ratio, run.start())
                    )
        return [
            sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))
            for secrets in findings
        ]

    def _chars_per_token(self, text: str) -> float:
        chunks = (
            text[start : start + _CHUNK_LENGTH]
            for start in range(0, len(text), _CHUNK_LENGTH)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def _iter_matches(
    pattern: re.Pattern, texts: pa.Array
) -> Iterator[tuple[int, re.Match]]:
    # Prefilter with Arrow's regex engine, which finds the matching texts many times faster than ``re``.
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern.pattern)
    ).to_pylist():
        for match in pattern.finditer(_decode_utf8(texts[row])):
            yield row, match


def _decode_utf8(text: pa.Scalar) -> str:
    return str(text.as_buffer(), "utf-8", "replace")


def _is_false_positive(match: re.Match) -> bool:
    value, start = match[0], match.start()
    if _ALPHABET in value.lower() or _DIGEST_LABEL.search(
        match.string, start - _LABEL_LOOKBEHIND_CHARS, start
    ):
        return True
    return bool(
        _ALLOWLIST_PATTERN.fullmatch(value)
        or (
            not any(_find_random_letter_runs(match))
            and _IDENTIFIER_PATTERN.fullmatch(value)
        )
    )


def _find_random_letter_runs(match: re.Match) -> Iterator[re.Match]:
    return (
        run
        for run in _LONG_LETTER_RUN.finditer(match.string, *match.span())
        if len(set(run[0])) >= _MIN_DISTINCT_LETTERS
    )


def _scan_column(
    documents: DataFrame,
    format_results: Callable[[pa.Array, list[list[Secret]]], list],
    return_type: pa.DataType,
    rank_file: str | None,
    *scanner_args: float,
) -> Column:
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @arrow_udf(from_arrow_type(return_type))
    def scan_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(ranks.value, *scanner_args)
        for texts in batches:
            yield pa.array(format_results(texts, scanner.scan(texts)), return_type)

    return scan_secrets("text")


def find_secrets(
    documents: DataFrame,
    rank_file: str | None = None,
    min_length: int = MIN_LENGTH,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a ``secrets`` column listing every ``Secret`` in ``text``, sorted by start and then in ``KINDS`` order.

    Spans of the same kind never overlap; spans of different kinds may. A span is not reported as
    ``random`` if a fixed pattern matched it exactly. All rows are preserved, including duplicates. Null
    or empty texts have no secrets. An existing ``secrets`` column is replaced. Does not shuffle.
    """
    spans = _scan_column(
        documents,
        lambda _, findings: findings,
        pa.list_(_SPAN_TYPE),
        rank_file,
        min_length,
        max_chars_per_token,
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    rank_file: str | None = None,
    min_length: int = MIN_LENGTH,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array, findings: list[list[Secret]]) -> list[str | None]:
        return [
            (
                placeholder.join(_iter_non_secret_segments(_decode_utf8(text), secrets))
                if secrets
                else None
            )
            for text, secrets in zip(texts, findings)
        ]

    redacted = _scan_column(
        documents, redact_batch, pa.string(), rank_file, min_length, max_chars_per_token
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def _iter_non_secret_segments(text: str, secrets: list[Secret]) -> Iterator[str]:
    offset = 0
    for secret in secrets:
        if secret.start >= offset:
            yield text[offset : secret.start]
        offset = max(offset, secret.end)
    yield text[offset:]
