from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm.arrays import text_slices, rebatch_by_key
from cinetally.llm.words import TokenizedTexts, whitespace_word_count, extract_words
from tests.llm.support import documents, plain_words
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Hello, WORLD_x9!",
    "École K \u0130 a b",
    "a\x00b\x0bc\x1fd",
    "x" * 5000,
]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("aAb9 _\x00é\U0001f600", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in plain_words(text)]
    assert tokenized.counts.tolist() == [len(plain_words(text)) for text in texts]
    assert [
        tokenized.phrase(i, i + 1).decode() for i in range(len(expected))
    ] == expected
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


def test_spark_tokenization_matches_python(spark):
    actual = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", extract_words("text"), whitespace_word_count("text")
    )
    expected = [
        (i, plain_words(text), len((text or "").encode().split()))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(actual, expected)


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c" * 60, "d"])
    assert [
        text for chunk in text_slices(texts, 50) for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, np.int64)})
        for keys in ([1, 2], [2, 2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3, 4],
    ]
