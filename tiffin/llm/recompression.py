"""Recompression of word sequences (Jeż, "Recompression", 2016) for a batch of texts.

Each round replaces every run of equal symbols, and then every left-right symbol pair, with one new
symbol. A symbol's id is a hash of what it replaces, and its side (left or right) comes from a hash
of its id and the round. All tasks therefore assign the same ids without a shared dictionary, and
identical passages compress to the same symbols except near their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tiffin.llm.arrays import GOLDEN_GAMMA, run_start_mask, hash_pairs, mix64
from tiffin.llm.words import TokenizedBatch

# Odd bases for two independent polynomial hashes of a word sequence.
_HASH_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642D)


class CompressionLevel(NamedTuple):
    """The symbols of all texts after one compression step. Positions are batch-wide word offsets.

    A symbol with id ``name`` covers the words in ``[start, end)``. It is produced wherever the
    words in ``[context_start, context_end)`` occur, regardless of the surrounding text.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray
    opens_text: np.ndarray
    is_new: np.ndarray


class WindowSpans(NamedTuple):
    """Spans keyed by ``name``, each covering ``windows`` consecutive windows from ``start``."""

    name: np.ndarray
    checksum: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(is_group_start)
    return first, np.append(first, len(is_group_start))[1:] - 1


def _merge_symbols(
    level: CompressionLevel,
    ids: np.ndarray,
    group_bounds: tuple[np.ndarray, np.ndarray],
    context_bounds: tuple[np.ndarray, np.ndarray],
) -> CompressionLevel:
    """Merge each group into one symbol.

    ``context_bounds`` indexes the outermost symbols that determined each group's boundaries.
    """
    (first, last), (leftmost, rightmost) = group_bounds, context_bounds
    return CompressionLevel(
        ids,
        level.start[first],
        level.end[last],
        np.append(level.context_start, -1)[leftmost],
        np.append(level.context_end, level.end[-1] + 1)[rightmost],
        level.opens_text[first],
        last > first,
    )


def _compress_runs(level: CompressionLevel) -> CompressionLevel:
    first, last = _group_bounds(run_start_mask(level.name) | level.opens_text)
    ids = level.name[first]
    runs = np.flatnonzero(last > first)
    ids[runs] = hash_pairs(ids[runs], (last[runs] - first[runs]).astype(np.uint64))
    return _merge_symbols(level, ids, (first, last), (first - 1, last + 1))


def _compress_pairs(level: CompressionLevel, round_idx: int) -> CompressionLevel:
    is_left = mix64(level.name + np.uint64(round_idx)).view(np.int64) < 0
    is_group_start = is_left | level.opens_text
    is_group_start[1:] |= ~is_left[:-1]
    first, last = _group_bounds(is_group_start)
    ids = level.name[first]
    pairs = np.flatnonzero(last > first)
    ids[pairs] = hash_pairs(ids[pairs], level.name[last[pairs]])
    return _merge_symbols(
        level, ids, (first, last), (first - ~is_left[first], last + is_left[last])
    )


def recompress(
    tokens: np.ndarray, is_text_start: np.ndarray
) -> Iterator[CompressionLevel]:
    """Yield each compression level above the word level until every text is a single symbol.

    Each round reduces the symbol count by about a quarter.
    """
    positions = np.arange(len(tokens))
    level = CompressionLevel(
        tokens,
        positions,
        positions + 1,
        positions,
        positions + 1,
        is_text_start,
        is_text_start,
    )
    for round_idx in count():
        if level.opens_text.all():
            return
        yield (level := _compress_runs(level))
        yield (level := _compress_pairs(level, round_idx))


class PolynomialHash:
    """A polynomial rolling hash that hashes any span of words in constant time."""

    def __init__(self, tokens: np.ndarray, base_idx: int) -> None:
        base = _HASH_BASES[base_idx]
        powers = np.cumprod(np.full(len(tokens), base, np.uint64))
        terms = mix64(tokens ^ np.uint64(base)) * powers
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._inverses = np.cumprod(
            np.full(len(tokens), pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _select_minimizers(
    batch: TokenizedBatch,
    ranks: np.ndarray,
    hasher: PolynomialHash,
    window: int,
    seed_size: int,
) -> WindowSpans:
    """Select the top-ranked span of ``seed_size`` words in each window, rightmost on ties."""
    positions = np.arange(len(batch))
    starts = np.flatnonzero(positions + window <= batch.bounds[1:][batch.owners])
    candidates = ranks << 32 | positions
    window_max = candidates.copy()
    for shift in range(1, window - seed_size + 1):
        np.maximum(window_max[:-shift], candidates[shift:], out=window_max[:-shift])
    seed_starts = window_max[starts] & 0xFFFFFFFF
    hashes = hasher.of(seed_starts, seed_starts + seed_size)
    first, last = _group_bounds(
        run_start_mask(hashes) | run_start_mask(batch.owners[starts])
    )
    return WindowSpans(
        hashes[first], np.zeros(len(first), np.uint64), starts[first], last - first + 1
    )


def find_anchor_symbols(
    batch: TokenizedBatch, window: int, min_symbol_words: int
) -> WindowSpans:
    """Find the anchors used to detect duplicate windows: long symbols and seeds.

    A long symbol covers at least ``min_symbol_words`` words and has a non-zero checksum. Texts that
    share a long symbol share every window inside it.

    A window's seed is its highest-level symbol whose context fits in half a window. The seed is
    keyed by a hash of that context and has checksum zero. Selection depends only on the window's
    words, so identical windows have identical seeds. Adjacent windows usually share a seed.
    """
    tokens = batch.hashes()
    seed_size = max(window // 2, 1)
    hasher = PolynomialHash(tokens, 0)
    ranks = (tokens * GOLDEN_GAMMA >> 44).astype(np.int64)
    anchors = []
    for height, level in enumerate(recompress(tokens, run_start_mask(batch.owners)), 1):
        new_indices = np.flatnonzero(level.is_new)
        ids, start, end, context_start, context_end = (
            field[new_indices] for field in level[:5]
        )
        fits_seed = (context_end - context_start <= seed_size) & (context_start >= 0)
        rank = height << 20 | (ids[fits_seed] >> 44).astype(np.int64)
        np.maximum.at(ranks, context_start[fits_seed], rank)
        is_long = end - start >= max(min_symbol_words, window)
        start, end = start[is_long], end[is_long]
        anchors.append(
            WindowSpans(
                ids[is_long], hasher.of(start, end) | 1, start, end - start - window + 1
            )
        )
    anchors.append(_select_minimizers(batch, ranks, hasher, window, seed_size))
    return WindowSpans(*map(np.concatenate, zip(*anchors)))


def hash_windows(batch: TokenizedBatch, starts: np.ndarray, window: int) -> WindowSpans:
    """Compute a 128-bit content hash for the window at each offset in ``starts``."""
    tokens = batch.hashes()
    hashes, checksums = (
        PolynomialHash(tokens, i).of(starts, starts + window) for i in (0, 1)
    )
    return WindowSpans(hashes, checksums, starts, np.ones(len(starts), np.int64))
