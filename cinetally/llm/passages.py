"""Split texts into passages and extract a language-independent feature vector for each."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cinetally.llm.arrays import mix64, counts_to_offsets, expand_runs
from cinetally.llm.words import WHITESPACE_TABLE, TokenizedTexts, shingle_hashes

_BYTE_CLASSES = (
    *(bytes([byte]) for byte in string.punctuation.encode()),
    b" ",
    b"\n",
    string.digits.encode(),
    string.ascii_uppercase.encode(),
    b"aeiou",
    string.ascii_lowercase.encode(),
    bytes(range(0x80, 0x100)),
    bytes(range(0x80)),
)
_CLASS_OF_BYTE = bytes(
    next(i for i, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_NUM_SCALAR_FEATURES = 5
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + _NUM_SCALAR_FEATURES


class PassageBags(NamedTuple):
    """A batch of texts with one ``features`` row per passage. Text ``t`` spans ``sizes[t]`` consecutive rows."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        text_idx, offset = expand_runs(self.sizes[indices])
        return PassageBags(
            self.features[counts_to_offsets(self.sizes)[indices][text_idx] + offset],
            self.sizes[indices],
        )


def extract_passage_features(texts: pa.Array, passage_words: int) -> PassageBags:
    """Split each full text evenly into passages of at most ``passage_words`` words and extract their features.

    The features are histograms of character classes, word lengths and hashed words, repetition rates within
    the passage and across its text, and passage and text length. A text with no words has no passages.
    """
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    sizes = -(-words.counts // passage_words)
    num_passages = int(sizes.sum())
    if not num_passages:
        return PassageBags(np.empty((0, NUM_FEATURES), np.float32), sizes)
    text_ids, offset = expand_runs(sizes)
    first_word = (
        words.firsts[text_ids] + offset * words.counts[text_ids] // sizes[text_ids]
    )
    word_counts = np.diff(first_word, append=len(words.starts))
    passage_ids = np.repeat(np.arange(num_passages), word_counts)

    def word_fraction(flagged_passage_ids: np.ndarray) -> np.ndarray:
        return np.bincount(flagged_passage_ids, minlength=num_passages) / word_counts

    # Salt each word hash with its text index so that texts in the same batch do not affect each other.
    salted = words.hashes + mix64(text_ids.astype(np.uint64))[passage_ids]
    same_text = text_ids[passage_ids[2:]] == text_ids[passage_ids[:-2]]
    features = (
        _byte_class_histograms(words, first_word, first_word + word_counts - 1),
        _sqrt_histograms(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            num_passages,
            _WORD_LENGTHS,
        ),
        _sqrt_histograms(
            passage_ids,
            (words.hashes % _WORD_BUCKETS).astype(np.int64),
            num_passages,
            _WORD_BUCKETS,
        ),
        word_fraction(passage_ids[1:][salted[1:] == salted[:-1]]),
        word_fraction(
            _find_repeated_hashes(
                words.hashes + mix64(passage_ids.astype(np.uint64)),
                passage_ids,
                num_passages,
            )
        ),
        word_fraction(
            _find_repeated_hashes(
                shingle_hashes(salted, 3)[same_text],
                passage_ids[2:][same_text],
                num_passages,
            )
        ),
        word_counts / passage_words,
        1 / sizes[text_ids],
    )
    return PassageBags(np.column_stack(features).astype(np.float32), sizes)


def _byte_class_histograms(
    words: TokenizedTexts, first_word: np.ndarray, last_word: np.ndarray
) -> np.ndarray:
    # Byte ranges alternate between the gaps around passages and the passages themselves.
    bounds = np.column_stack((words.starts[first_word], words.ends[last_word])).ravel()
    lengths = np.diff(bounds, prepend=0, append=len(words.raw))
    classes = np.frombuffer(words.raw.translate(_CLASS_OF_BYTE), np.uint8)
    return _sqrt_histograms(
        np.repeat(np.arange(len(lengths)), lengths),
        classes,
        len(lengths),
        len(_BYTE_CLASSES),
    )[1::2]


def _sqrt_histograms(
    row_ids: np.ndarray, bin_ids: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Compute a normalized histogram per row. The square root stabilizes variance across common and rare bins."""
    counts = np.bincount(
        row_ids * num_bins + bin_ids, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _find_repeated_hashes(
    hashes: np.ndarray, passage_ids: np.ndarray, num_passages: int
) -> np.ndarray:
    """Return the passage index of every occurrence of a hash after its first."""
    bits = num_passages.bit_length()
    sorted_keys = np.sort(hashes >> bits << bits | passage_ids.astype(np.uint64))
    duplicates = sorted_keys[1:][sorted_keys[1:] >> bits == sorted_keys[:-1] >> bits]
    return (duplicates & ((1 << bits) - 1)).astype(np.int64)
