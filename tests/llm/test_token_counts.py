"""Test the WordPiece automaton against a naive greedy longest-match implementation."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpus import create_docs_df, with_conflicting_columns, split_words
from tests.support import assert_same_rows
from tiffin.llm.frames import read_table
from tiffin.llm.queries import VOCABULARY_FILE, document_tokens
from tiffin.llm.token_counts import (
    WordPieceAutomaton,
    load_sentencepiece_vocab,
    token_counts,
)

PIECES_STRATEGY = st.sets(st.text("abé", max_size=4), max_size=25)


def reference_token_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    num_tokens = 0
    while word:
        vocab = continuation_pieces if num_tokens else initial_pieces
        match_length = max(
            (n for n in range(1, len(word) + 1) if word[:n] in vocab), default=0
        )
        if not match_length:
            return 0
        word, num_tokens = word[match_length:], num_tokens + 1
    return num_tokens


@settings(max_examples=500, deadline=None)
@given(PIECES_STRATEGY, PIECES_STRATEGY, st.lists(st.text("abé", max_size=12)))
def test_token_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        reference_token_count(w, initial_pieces, continuation_pieces) for w in words
    ]


def test_counts_tokens_in_edge_case_texts(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabc\n##a\n##b\n##bb\n", encoding="utf-8")
    counts_col = token_counts(
        "text", WordPieceAutomaton.from_file(tmp_path / "vocab.txt")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, " abbb\tabx abc "),
        (4, "a" * 10**6),
        (2, ""),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    assert_same_rows(
        docs.select("doc_id", counts_col),
        [(doc_id, (0, 0, 0)) for doc_id in (1, 2, 2, 3)]
        + [(None, (3, 5, 1)), (4, (1, 10**6, 0))],
    )
    assert docs.limit(0).select(counts_col).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_document_tokens_matches_wordpiece_tokenizer(spark, small_tables):
    initial_pieces, continuation_pieces = load_sentencepiece_vocab(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    # Words never contain ASCII whitespace, so it can mark the unknown token and continuation pieces.
    vocab = dict.fromkeys(
        [
            "\n",
            *filter(None, initial_pieces),
            *(f" {piece}" for piece in continuation_pieces),
        ]
    )
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocab)},
        unk_token="\n",
        continuing_subword_prefix=" ",
        max_input_chars_per_word=10**6,
    )
    expected = []
    for doc in read_table(spark, small_tables, "documents").collect():
        token_ids = [
            token.id
            for word in split_words(doc.text)
            for token in tokenizer.tokenize(word)
        ]
        expected.append(
            (doc.doc_id, len(split_words(doc.text)), len(token_ids), token_ids.count(0))
        )
    assert_same_rows(document_tokens(spark, small_tables), expected)
