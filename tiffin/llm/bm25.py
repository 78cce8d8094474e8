"""A BM25 index that evaluates batches of threshold queries with block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Here all
posting lists share the same block boundaries and the threshold is fixed, so evaluation can be
vectorized across a batch of queries. The long posting lists of common terms are never scanned in
full: they are only probed at candidate blocks selected by rarer terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from tiffin.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    chunk_by_cost,
    sorted_unique,
    expand_group_indices,
)

# Maximum number of block-max scores held in memory at once.
_WORK_LIMIT = 1 << 18
# Allows for floating-point error caused by summation order.
_TOLERANCE = 1e-9
# Fraction of the threshold an entry may score from terms too common to select candidate blocks.
_COMMON_TERM_RATIO = 0.4

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grouped_cumsum(
    values: np.ndarray, groups: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the inclusive cumulative sum per group, ordered by rank. Group ids start at 0."""
    order = np.lexsort((ranks, groups))
    totals = np.bincount(groups, values)
    cumulative = np.empty(len(values))
    cumulative[order] = np.cumsum(values[order])
    return cumulative - (np.cumsum(totals) - totals)[groups]


class _RunIndex:
    """Maps each key to the ids of its runs, restricted to the runs selected by ``mask``."""

    def __init__(self, mask: np.ndarray, keys: np.ndarray, key_count: int) -> None:
        self._runs = np.flatnonzero(mask)[np.argsort(keys[mask], kind="stable")]
        self.lengths = np.bincount(keys[mask], minlength=key_count)
        self._starts = sizes_to_offsets(self.lengths)

    def under(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the runs for ``keys``, as parallel arrays of index into ``keys`` and run id."""
        key_indices, offsets = expand_group_indices(self.lengths[keys])
        return key_indices, self._runs[self._starts[keys][key_indices] + offsets]


class Bm25Index:
    """An inverted index over entries that are non-empty sequences of word hashes.

    A query is a set of words. Scores are normalized by the entry's BM25 score against itself, so
    one ``threshold`` suits entries of any length, and a query with all of their words scores 1.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 4,
    ) -> None:
        self._size = len(entries)
        self._block_size = block_size
        self._threshold = threshold - _TOLERANCE
        self._block_count = -(-len(entries) // block_size)
        lengths = np.array([len(entry) for entry in entries])
        terms, vocabulary = pd.factorize(np.concatenate(entries))
        self._vocabulary = pd.Index(vocabulary)
        # Encode postings as term * size + entry, so all posting lists fit in one sorted array.
        postings = terms * self._size + expand_group_indices(lengths)[0]
        self._postings, term_freq = np.unique(postings, return_counts=True)
        term_ids, entry_ids = np.divmod(self._postings, self._size)
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((self._size - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = k1 * (1 - b + b * lengths / lengths.mean())
        weights = (
            idf[term_ids] * term_freq * (k1 + 1) / (term_freq + length_norm[entry_ids])
        )
        self._impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        self._slots = entry_ids % block_size
        # A run is the slice of one term's posting list that falls within one block.
        run_starts = np.flatnonzero(
            run_start_mask(term_ids) | run_start_mask(entry_ids // block_size)
        )
        self._run_bounds = np.append(run_starts, len(term_ids))
        self._run_terms = term_ids[run_starts]
        self._run_blocks = entry_ids[run_starts] // block_size
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)
        # A run is non-essential ("following") if its term is among the most common in each entry.
        cumulative_impacts = _grouped_cumsum(
            self._impacts, entry_ids, -doc_freq[term_ids]
        )
        is_following = np.logical_and.reduceat(
            cumulative_impacts < _COMMON_TERM_RATIO * threshold, run_starts
        )
        self._leading = _RunIndex(~is_following, self._run_terms, len(vocabulary))
        self._following = _RunIndex(is_following, self._run_blocks, self._block_count)
        following_scores = np.bincount(
            entry_ids,
            self._impacts * np.repeat(is_following, np.diff(self._run_bounds)),
        )
        self._following_maxima = np.maximum.reduceat(
            following_scores, np.arange(0, self._size, block_size)
        )

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(word_hashes)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Iterator[Hits]:
        """Yield every ``(query, entry, score)`` that meets the threshold, in batches of arrays.

        ``queries`` and ``terms`` are parallel arrays of query ids and term ids.
        """
        pairs = sorted_unique((queries << 32 | terms)[terms >= 0])
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        is_query_start = run_start_mask(queries)
        query_starts = np.flatnonzero(is_query_start)
        query_indices = np.cumsum(is_query_start) - 1
        costs = (
            np.add.reduceat(self._leading.lengths[terms], query_starts)
            + self._block_count
        )
        bounds = np.append(query_starts, len(pairs))
        for chunk in chunk_by_cost(costs, _WORK_LIMIT):
            pair_slice = slice(bounds[chunk.start], bounds[chunk.stop])
            cells, runs = self._live_runs(
                query_indices[pair_slice] - chunk.start, terms[pair_slice]
            )
            for hit_cells, slots, scores in self._wand(cells, runs):
                query_offsets, blocks = np.divmod(hit_cells, self._block_count)
                yield queries[
                    query_starts[chunk][query_offsets]
                ], blocks * self._block_size + slots, scores

    def _live_runs(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) cells that survive block-max pruning, and their runs."""
        pair_indices, runs = self._leading.under(terms)
        cells = (queries * self._block_count)[pair_indices] + self._run_blocks[runs]
        leading_bounds = np.bincount(
            cells, self._run_maxima[runs], (queries[-1] + 1) * self._block_count
        )
        upper_bounds = (
            leading_bounds.reshape(-1, self._block_count) + self._following_maxima
        )
        is_live = (upper_bounds >= self._threshold).ravel()
        live_indices = np.flatnonzero(is_live[cells])
        live_cells = np.flatnonzero(is_live)
        cell_indices, following_runs = self._following.under(
            live_cells % self._block_count
        )
        query_keys = queries << 32 | terms
        probe_keys = (
            live_cells[cell_indices] // self._block_count << 32
            | self._run_terms[following_runs]
        )
        found = (
            query_keys.take(np.searchsorted(query_keys, probe_keys), mode="clip")
            == probe_keys
        )
        return np.append(
            cells[live_indices], live_cells[cell_indices[found]]
        ), np.append(runs[live_indices], following_runs[found])

    def _wand(self, cells: np.ndarray, runs: np.ndarray) -> Iterator[Hits]:
        """Run WAND with one cursor per run, scoring only pivot entries.

        The pivot is the first entry at which the cumulative upper bound of the cursors meets the
        threshold. No earlier entry can qualify, so lagging cursors skip ahead to it.
        """
        unique_cells, cell_indices = np.unique(cells, return_inverse=True)
        cursors = self._run_bounds[runs]
        block_size = self._block_size
        threshold = self._threshold
        while len(cursors):
            slots = cell_indices * block_size + self._slots[cursors]
            maxima = np.bincount(
                slots, self._run_maxima[runs], len(unique_cells) * block_size
            )
            pivots = (maxima.reshape(-1, block_size).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            has_pivot = pivots[cell_indices] < block_size
            cell_indices = cell_indices[has_pivot]
            runs = runs[has_pivot]
            cursors = cursors[has_pivot]
            pivot_postings = (
                self._postings[cursors] - self._slots[cursors] + pivots[cell_indices]
            )
            before_pivot = self._postings[cursors] < pivot_postings
            cursors[before_pivot] = np.searchsorted(
                self._postings, pivot_postings[before_pivot]
            )
            on_pivot = self._postings.take(cursors, mode="clip") == pivot_postings
            scores = np.bincount(
                cell_indices[on_pivot],
                self._impacts[cursors[on_pivot]],
                len(unique_cells),
            )
            is_hit = scores >= threshold
            yield unique_cells[is_hit], pivots[is_hit], scores[is_hit]
            cursors += on_pivot
            is_active = cursors < self._run_bounds[runs + 1]
            cell_indices = cell_indices[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
