"""Linear-time greedy WordPiece token counting, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in
which a mismatch follows a failure link to the state reached after popping the longest matching
tokens. Only the number of popped tokens is stored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from tiffin.llm.words import make_text_udf

_WORD_START, _INSIDE_WORD, _NO_MATCH = 0, 1, -1
_COUNT_FIELDS = ("n_words", "n_tokens", "n_unknown")
# Each distinct word is matched once per chunk, so large chunks are more efficient.
_CHUNK_BYTES = 16 << 20


class WordPieceAutomaton:
    """Counts the pieces in a word using greedy longest-match-first tokenization."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        """Build the automaton from the word-initial and continuation pieces of a vocabulary."""
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_states |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure = [_NO_MATCH] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link_failures(terminal_states)

    @classmethod
    def from_file(cls, path: str | Path) -> WordPieceAutomaton:
        """Load a SentencePiece ``.model``, or one piece per line with ``##`` marking continuations.

        The file is read on the driver; executors do not need access to it.
        """
        if Path(path).suffix != ".model":
            pieces = Path(path).read_text(encoding="utf-8").split("\n")
            continuation_pieces = [
                piece[2:] for piece in pieces if piece.startswith("##")
            ]
            return cls(
                [piece for piece in pieces if not piece.startswith("##")],
                continuation_pieces,
            )
        return cls(*load_sentencepiece_vocab(path))

    def _insert(self, state: int, piece: str) -> int:
        for character in piece:
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _link_failures(self, terminal_states: set[int]) -> None:
        """Compute failure links breadth-first, since each link points to a shallower state."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self._failure[state], self._popped[state] = _INSIDE_WORD, 1
                    continue
                target = self._failure[parent]
                pop_count = self._popped[parent]
                while target != _NO_MATCH and character not in self._edges[target]:
                    target, pop_count = (
                        self._failure[target],
                        pop_count + self._popped[target],
                    )
                if target != _NO_MATCH:
                    self._failure[state] = self._edges[target][character]
                    self._popped[state] = pop_count

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot consume it all."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        state, piece_count = _WORD_START, 0
        for character in word:
            while character not in edges[state]:
                state, piece_count = (
                    failure_links[state],
                    piece_count + pop_counts[state],
                )
                if state == _NO_MATCH:
                    return 0
            state = edges[state][character]
        while state > _INSIDE_WORD:
            state, piece_count = failure_links[state], piece_count + pop_counts[state]
        return 0 if state == _NO_MATCH else piece_count


def load_sentencepiece_vocab(path: str | Path) -> tuple[list[str], list[str]]:
    """Load a SentencePiece model's initial and continuation pieces, excluding special pieces.

    Pieces with the word boundary marker can only start a word. As in SentencePiece, the others can
    appear at any position.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    pieces = [model.id_to_piece(piece_id) for piece_id in regular_ids]
    continuation_pieces = [piece for piece in pieces if not piece.startswith("▁")]
    return [piece.removeprefix("▁") for piece in pieces], continuation_pieces


def token_counts(text: Column | str, automaton: WordPieceAutomaton) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text.

    A word that cannot be tokenized with the vocabulary counts as one unknown token. Words and texts
    may be of any length. All counts are zero for a null or empty text.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        piece_counts = np.fromiter(
            map(automaton.count, encoded.dictionary.to_numpy(False)), np.int64
        )
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        is_unknown = is_word & (piece_counts == 0)
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        word_ids = encoded.indices.to_numpy()
        totals = [
            np.bincount(text_indices, weights[word_ids], len(texts)).astype(np.int64)
            for weights in (is_word, piece_counts + is_unknown, is_unknown)
        ]
        return pa.StructArray.from_arrays(totals, _COUNT_FIELDS)

    return_type = ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)
    return make_text_udf(count_tokens, return_type, _CHUNK_BYTES)(text)
