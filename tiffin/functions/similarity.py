"""Hash signatures used as equi-join keys for typo-tolerant fuzzy matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    flatten,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from tiffin.functions.binding import bind_once

# Lowercase Latin and Cyrillic letters with diacritics, and their corresponding base letters.
_ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
]
_BASE_LETTERS = [
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
]


def normalize_words(text: Column) -> Column:
    """Tokenise text into distinct lowercase, unaccented words plus one token for all its numbers.

    Numbers keep their order and duplicates, so "house 4, flat 12" differs from "house 12, flat 4".
    """
    folded = translate(lower(text), "".join(_ACCENTED_LETTERS), "".join(_BASE_LETTERS))
    words = regexp_extract_all(regexp_replace(folded, r"\p{M}", ""), lit(r"\p{L}+"), 0)
    numbers = array_join(regexp_extract_all(text, lit(r"\p{N}+"), 0), " ")
    return array_remove(array_append(array_distinct(words), numbers), "")


def words_signature(words: Column) -> Column:
    """Compute an order-independent hash of an array of distinct words."""
    return aggregate(
        words, lit(0).cast("bigint"), lambda acc, word: acc.bitwiseXOR(xxhash64(word))
    )


def typo_signatures(words: Column, min_letters: int = 4) -> Column:
    """Generate signatures that overlap for arrays of distinct words differing by at most one typo.

    A typo is an insertion, deletion, substitution or adjacent transposition in a word of at least
    ``min_letters`` letters; numbers and initials must match exactly. The signatures cover the
    original words and every single-letter deletion. Each deletion signature is derived from the
    base signature by replacing one word's hash.
    """
    eligible_word_pattern = rf"\A\p{{L}}{{{min_letters},}}\z"

    def get_deletion_deltas(word: Column) -> Column:
        positions = when(
            word.rlike(eligible_word_pattern), sequence(lit(1), length(word))
        )
        return transform(
            coalesce(positions, array()),
            lambda pos: xxhash64(overlay(word, lit(""), pos, 1)).bitwiseXOR(
                xxhash64(word)
            ),
        )

    deltas = array_append(flatten(transform(words, get_deletion_deltas)), lit(0))
    return bind_once(
        words_signature(words),
        lambda base_signature: transform(
            deltas, lambda delta: base_signature.bitwiseXOR(delta)
        ),
    )
