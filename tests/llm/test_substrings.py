"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    reference_substring_dedup,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows
from tiffin.llm.queries import repeated_passages
from tiffin.llm.recompression import find_anchor_symbols
from tiffin.llm.substrings import remove_duplicate_spans, deduplicate_substrings
from tiffin.llm.words import TokenizedBatch

SMALL_VOCAB_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "ç"]), max_size=120
).map(" ".join)


@given(st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = TokenizedBatch(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    assert words.without(np.zeros(len(words), bool)).to_pylist() == [
        text or "" for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(SMALL_VOCAB_TEXT_STRATEGY, min_size=1, max_size=4),
    SMALL_VOCAB_TEXT_STRATEGY,
    st.sampled_from([1, 2, 5, 13, 30]),
)
def test_identical_windows_get_same_anchor_in_any_context(
    contexts, shared_text, window
):
    anchor_by_ngram, passage_by_symbol = {}, {}
    for batch in (
        contexts,
        [f"{text} {shared_text} {text}" for text in contexts],
        [shared_text],
    ):
        words = [word for text in batch for word in split_words(text)]
        num_windows = 0
        symbols = find_anchor_symbols(TokenizedBatch(pa.array(batch)), window, 8)
        for symbol_id, checksum, start, count in zip(*symbols):
            if checksum:
                passage = words[start : start + count + window - 1]
                assert passage_by_symbol.setdefault(symbol_id, passage) == passage
                continue
            num_windows += count
            for pos in range(start, start + count):
                assert (
                    anchor_by_ngram.setdefault(
                        tuple(words[pos : pos + window]), symbol_id
                    )
                    == symbol_id
                )
        assert num_windows == sum(
            max(len(split_words(text)) - window + 1, 0) for text in batch
        )


def generate_overlapping_docs(seed: int) -> list[tuple]:
    """Generate documents from shared passages, repeated words and periodic text, plus edge cases."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words) for num_words in (5, 12, 13, 14, 30, 200, 700)
    ]
    passages += ["la " * 12, "la " * 40, "tic tac " * 30]

    def sample_fragment() -> str:
        words = split_words(rng.choice(passages))
        return rng.choice([" ", "\n", " \t"]).join(
            words[rng.choice([0, 0, 1, len(words) // 2]) :]
        )

    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([sample_fragment(), generate_text(rng, 9)])
                for _ in range(rng.randint(1, 5))
            ),
        )
        for doc_id in rng.sample(range(-50, 500), 150)
    ]
    long_text = generate_text(rng, 200_000)
    unique_text = generate_text(rng, 20)
    rows += [
        (600, long_text),
        (601, f"x {long_text}"),
        (602, None),
        (603, ""),
        (604, " \n "),
        rows[0],
    ]
    rows += [
        (605, f"{unique_text} {unique_text}"),
        (605, f"{passages[5]} {unique_text}"),
        (None, passages[5]),
    ]
    return rows + [(doc_id, passages[6]) for doc_id in range(700, 780)]


@pytest.mark.parametrize("window, long_symbol", [(13, 64), (50, 1)])
def test_removed_spans_match_brute_force(spark, window, long_symbol):
    rows = generate_overlapping_docs(window)
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduped_rows = remove_duplicate_spans(docs, window, long_symbol).collect()
    assert_same_rows(
        [
            (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
            for row in deduped_rows
        ],
        [
            (
                doc_id,
                remaining_words,
                len(split_words(text)),
                len(split_words(text)) - len(remaining_words),
            )
            for (doc_id, text), remaining_words in zip(
                rows, reference_substring_dedup(rows, window)
            )
        ],
    )
    assert all(
        sum(span.words for span in row.removed) == row.n_removed for row in deduped_rows
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, " a b\nc "), (2, "x\n\na b c\ty  z"), (3, "a b c"), (4, None), (5, "")]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduped_df = deduplicate_substrings(docs, window=3)
    extra_values = tuple(docs.columns[2:])
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df,
        [row + extra_values for row in (rows[0], (2, "x\n\ny  z"), *rows[3:])],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(create_docs_df(spark, [])).isEmpty()


def test_repeated_passages_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        repeated_passages(spark, small_tables), "words_after_cuts", small_tables
    )
