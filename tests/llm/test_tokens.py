from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cinetally.llm import queries
from cinetally.llm.tokens import UNKNOWN, PieceAutomaton, count_tokens, from_piece_list
from cinetally.llm.vocabulary import read_ranks
from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, explain_plan

VOCAB_STRATEGY = st.sets(
    st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=14
)


def greedy_token_count(
    word: bytes, initial_vocab: set[bytes], continuation_vocab: set[bytes]
) -> int:
    num_tokens, vocab = 0, initial_vocab
    while word:
        match_length = max(
            (end for end in range(1, len(word) + 1) if word[:end] in vocab), default=0
        )
        if not match_length:
            return UNKNOWN
        word, num_tokens, vocab = (
            word[match_length:],
            num_tokens + 1,
            continuation_vocab,
        )
    return num_tokens


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.lists(st.text("abc", max_size=12).map(str.encode), min_size=5, max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_vocab, continuation_vocab, words
):
    automaton = PieceAutomaton(initial_vocab, continuation_vocab)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, initial_vocab, continuation_vocab) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    stems = sorted({*generate_words(1, 60), *"theanroisldb", "é"})
    pieces = ["[UNK]", *stems, *(f"##{stem}" for stem in stems)]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [" ".join(generate_words(seed, 200)) + "\n été è" for seed in range(20)]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), from_piece_list(str(tmp_path / "vocab.txt"))
    )
    token_ids = [tokenizer.encode(text).ids for text in texts]
    assert_rows_equal(
        counts_df.drop("text"),
        [(i, 202, len(ids), ids.count(0)) for i, ids in enumerate(token_ids)],
    )


def test_token_counts_match_reference_for_every_document(spark, small_dir):
    vocab = read_ranks()
    initial_vocab = {token[1:] for token in vocab if token.startswith(b" ")} | {
        bytes([byte]) for byte in range(256)
    }
    expected = [
        (
            doc_id,
            len(text.split()),
            sum(
                greedy_token_count(word.encode(), initial_vocab, vocab)
                for word in text.split()
            ),
            0,
        )
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    report_df = queries.token_counts(spark, small_dir)
    assert_rows_equal(report_df, expected)
    assert explain_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(report_df)


def test_handles_edge_case_rows(spark):
    automaton = PieceAutomaton([b"a"], [b"a", b"aaa"])
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "aa b"),
        (5, "a" * 300_001),
        (6, "a"),
        (6, "a"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), automaton
    )
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (None, 2, 3, 1),
        (5, 1, 100_001, 0),
        *[(6, 1, 1, 0)] * 2,
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"), expected
    )
    assert count_tokens(documents(spark, []), automaton).collect() == []
