"""Array helpers for working on a whole batch of texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix64(first * GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes: its group and its place in it."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them; the first does."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def chunk_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that cost at most ``limit`` before their last member."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(costs)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])
