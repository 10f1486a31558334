"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), except that each node stores
only the number of pieces its failure link pops, rather than the pieces themselves.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cinetally.llm.arrays import counts_to_offsets, text_slices
from cinetally.llm.vocabulary import read_lines, read_ranks

UNKNOWN = -1
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# The two trie roots: one for word-initial pieces and one for continuation pieces.
_WORD_START, _BETWEEN = 0, 1
# Each distinct word in a slice is matched once, so larger slices save work.
_SLICE_BYTES = 8 * 1024 * 1024


class PieceAutomaton:
    """A byte trie of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        self._edges: dict[int, int] = {}
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_BETWEEN, piece) for piece in continuation_pieces if piece
        }
        self._failure: list[int | None] = [None] * (len(self._edges) + 2)
        self._popped = [0] * len(self._failure)
        self._link_failures(terminal_nodes)

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._edges.setdefault(node << 8 | byte, len(self._edges) + 2)
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link: where matching resumes after popping the fewest longest-match pieces."""
        children = defaultdict(list)
        for edge, child in self._edges.items():
            children[edge >> 8].append((edge & 0xFF, child))
        queue = deque((_WORD_START, _BETWEEN))
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent]:
                queue.append(child)
                if child in terminal_nodes:
                    self._failure[child], self._popped[child] = _BETWEEN, 1
                    continue
                node = self._failure[parent]
                pop_count = self._popped[parent]
                while node is not None and node << 8 | byte not in self._edges:
                    node, pop_count = (
                        self._failure[node],
                        pop_count + self._popped[node],
                    )
                if node is not None:
                    self._failure[child], self._popped[child] = (
                        self._edges[node << 8 | byte],
                        pop_count,
                    )

    def count(self, word: bytes) -> int:
        """Count the pieces in a word without backtracking, or return ``UNKNOWN`` if greedy matching fails."""
        get_child = self._edges.get
        failure_links = self._failure
        pop_counts = self._popped
        node, num_pieces = _WORD_START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, num_pieces = failure_links[node], num_pieces + pop_counts[node]
                if node is None:
                    return UNKNOWN
            node = child
        while node > _BETWEEN:
            node, num_pieces = failure_links[node], num_pieces + pop_counts[node]
            if node is None:
                return UNKNOWN
        return num_pieces


def from_rank_file(path: str | None = None) -> PieceAutomaton:
    """Build an automaton from a tiktoken vocabulary: space-prefixed tokens start a word, and the rest continue one.

    Any single byte may also start a word, so no word is unknown.
    """
    tokens = read_ranks(path)
    initial_pieces = (
        token.removeprefix(b" ")
        for token in tokens
        if token.startswith(b" ") or len(token) == 1
    )
    return PieceAutomaton(
        initial_pieces, (token for token in tokens if not token.startswith(b" "))
    )


def from_piece_list(path: str, continuation_prefix: bytes = b"##") -> PieceAutomaton:
    """Build an automaton from a file with one piece per line, where ``continuation_prefix`` marks continuations."""
    pieces = read_lines(path)
    continuation_pieces = (
        piece for piece in pieces if piece.startswith(continuation_prefix)
    )
    return PieceAutomaton(
        pieces,
        (piece.removeprefix(continuation_prefix) for piece in continuation_pieces),
    )


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns computed over the full ``text``.

    Words are split on Unicode whitespace and have no length limit. A word the vocabulary cannot encode
    is unknown and counts as one token. All rows are preserved, including duplicates. Null or empty texts
    have counts of 0. Existing columns with the same names are replaced. Does not shuffle.
    """

    @arrow_udf(", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS))
    def count_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count(texts[chunk], automaton)
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
        )

    counts = count_pieces(make_valid_utf8("text"))
    return documents.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def _count(texts: pa.Array, automaton: PieceAutomaton) -> pa.StructArray:
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    piece_counts = np.fromiter(
        map(automaton.count, words.dictionary.cast(pa.large_binary()).to_pylist()),
        np.int32,
    )
    piece_counts = piece_counts[words.indices.to_numpy()]
    offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
    word_stats = (
        piece_counts != 0,
        np.where(piece_counts == UNKNOWN, 1, piece_counts),
        piece_counts == UNKNOWN,
    )
    return pa.StructArray.from_arrays(
        [np.diff(counts_to_offsets(values)[offsets]) for values in word_stats],
        COUNT_COLUMNS,
    )
