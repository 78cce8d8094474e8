"""Word tokenization as Spark expressions and as vectorized operations on batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)

from tiffin.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    range_coverage_mask,
    chunk_by_cost,
    mix64,
    expand_group_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Lookup tables of the UTF-8 bytes that belong to a word, one for each tokenization mode.
NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_WHITESPACE_OR_PUNCTUATION = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)

# Process texts in chunks of this size so that a task's arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 20
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(coalesce(text, lit("")), WHITESPACE_PATTERN, " "))


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first column must be the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunk_slices = chunk_texts(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in chunk_slices
            ]
        )

    return arrow_udf(apply, return_type)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and the texts' byte offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedBatch:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` contains
    the words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: np.ndarray = NOT_WHITESPACE
    ) -> None:
        self.data, self.offsets = concat_text_bytes(texts)
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_indices, block_indices = expand_group_indices(block_counts)
        remaining_bytes = lengths[word_indices] - 8 * block_indices
        blocks = sliding_uint64_view(self.data)[
            self.ends[word_indices] - remaining_bytes
        ]
        blocks &= _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        block_hashes = mix64(
            mix64(blocks) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )
        return np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1])

    def without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        separator_positions = self.offsets[1:] - 1
        next_starts = np.append(self.starts, len(self.data))[1:]
        removal_ends = np.minimum(next_starts, separator_positions[self.owners])
        keep_mask = ~range_coverage_mask(
            len(self.data), self.starts[is_removed], removal_ends[is_removed]
        )
        keep_mask[separator_positions] = False
        offsets = sizes_to_offsets(
            np.add.reduceat(keep_mask, self.offsets[:-1], dtype=np.int64)
        )
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
            self.data[keep_mask]
        )
        return pa.StringArray.from_buffers(len(self.counts), *buffers)
