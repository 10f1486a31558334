"""Word tokenization, as Spark expressions and as vectorized array operations within a task.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

from cinetally.llm.arrays import mix64, counts_to_offsets, expand_runs

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of words. Null yields an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def whitespace_word_count(text: Column | str) -> Column:
    """Count the tokens delimited by ASCII whitespace. Null yields 0."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


class TokenizedTexts:
    """A batch of texts, tokenized and hashed without allocating a Python object per word.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at index
    ``firsts[t]``. ``raw`` is ``data`` before byte translation. Nulls are treated as empty strings.
    """

    def __init__(self, texts: pa.Array, translation: bytes = NORMALIZATION_TABLE):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.raw = b" ".join([b"", *self.texts, b" " * 8])
        self.data = self.raw.translate(translation)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.firsts = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in self.texts])
        )
        self.counts = np.diff(self.firsts)
        self.hashes = self._hash_words()

    def phrase(self, start: int, end: int) -> bytes:
        """Join the words in the range ``[start, end)`` with single spaces."""
        return b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())

    def _hash_words(self) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_indices] + 8
        ends = self.ends[long_word_indices]
        word_index, chunk_index = expand_runs((ends - starts + 7) // 8)
        tail_hashes = hash_chunks(
            starts[word_index] + 8 * chunk_index, ends[word_index]
        ) + chunk_index.astype(np.uint64)
        np.add.at(hashes, long_word_indices[word_index], mix64(tail_hashes))
        return hashes


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``size`` words."""
    count = max(len(word_hashes) - size + 1, 0)
    rolling_hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + count]
    return mix64(rolling_hashes)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. A text shorter than one shingle gets a single hash."""
    words = TokenizedTexts(texts)
    shingles = shingle_hashes(words.hashes, shingle_size)
    sets = []
    for text, start, count in zip(
        words.texts, words.firsts.tolist(), words.counts.tolist()
    ):
        if count >= shingle_size:
            sorted_hashes = np.sort(shingles[start : start + count - shingle_size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            full_text = words.phrase(start, start + count) if count else text
            sets.append(np.array([xxhash.xxh3_64_intdigest(full_text)], np.uint64))
    return sets
