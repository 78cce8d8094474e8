"""Cross-document substring deduplication: remove spans that occur in an earlier document.

Texts are recompressed so that identical spans map to identical symbols (see ``recompression``).
Spark then finds the symbols shared across documents. A shared long symbol confirms a duplicate
directly. A shared seed only yields candidate windows, which are then compared individually. All
other windows, the bulk of a corpus, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, inline, struct, when

from tiffin.llm.arrays import sizes_to_offsets, run_start_mask, range_coverage_mask
from tiffin.llm.frames import run_phase
from tiffin.llm.recompression import WindowSpans, hash_windows, find_anchor_symbols
from tiffin.llm.words import TokenizedBatch, make_text_udf, chunk_texts
from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize

# ``variant`` is a hash of the text that distinguishes rows with the same id.
_ROW_KEY_COLUMNS = ["doc_id", "variant"]
_SYMBOL_KEY_COLUMNS = ["name", "checksum"]
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, variant int, name bigint, checksum bigint, start int, windows int"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start int, words int>>"


def _row_key() -> list[Column]:
    return [col("doc_id").cast("bigint"), F.hash("text").alias("variant")]


def _covered_word_mask(
    words: TokenizedBatch, spans: pa.Array, trailing_words: int = 0
) -> np.ndarray:
    """Return a mask of the window starts in ``spans``, each span extended by ``trailing_words``."""
    flat_spans = spans.flatten()
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = words.bounds[text_indices] + flat_spans.field("start").to_numpy()
    return range_coverage_mask(
        len(words),
        starts,
        starts + flat_spans.field("windows").to_numpy() + trailing_words,
    )


def _extract_occurrences(
    texts: DataFrame,
    find_spans: Callable[[TokenizedBatch, pa.RecordBatch], WindowSpans],
) -> DataFrame:
    """Apply ``find_spans`` to the texts and return one row per span."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_texts(batch["text"])
        ):
            words = TokenizedBatch(chunk["text"])
            spans = find_spans(words, chunk)
            text_indices = words.owners[spans.start]
            yield pa.record_batch(
                {
                    **{
                        column: chunk[column].take(text_indices)
                        for column in _ROW_KEY_COLUMNS
                    },
                    "name": spans.name.view(np.int64),
                    "checksum": spans.checksum.view(np.int64),
                    "start": (spans.start - words.bounds[text_indices]).astype(
                        np.int32
                    ),
                    "windows": spans.windows.astype(np.int32),
                }
            )

    return texts.mapInArrow(extract_spans, _OCCURRENCE_SCHEMA)


def _filter_shared_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences of symbols shared across documents, flagging ``is_later`` after the first."""
    materialized = materialize(occurrences)
    doc_id_ranges = materialized.groupBy(*_SYMBOL_KEY_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    # Materialize the few shared symbols to free the aggregation's shuffle before the join shuffles.
    shared_symbols = materialize(
        doc_id_ranges.filter("first_id < last_id").drop("last_id")
    )
    matched = lookup(
        materialized, shared_symbols.hint("shuffle_hash"), _SYMBOL_KEY_COLUMNS
    )
    return matched.selectExpr(
        *_ROW_KEY_COLUMNS,
        "checksum",
        "doc_id > first_id AS is_later",
        "struct(start, windows) AS span",
    )


def _find_candidate_windows(
    texts: DataFrame, window: int, long_symbol_length: int
) -> DataFrame:
    """Return each document's confirmed duplicates (``proven``) and candidates (``suspected``)."""
    symbols = _extract_occurrences(
        texts, lambda words, _: find_anchor_symbols(words, window, long_symbol_length)
    )
    is_seed = col("checksum") == 0
    candidates = _filter_shared_occurrences(symbols).filter(is_seed | col("is_later"))
    return candidates.groupBy(*_ROW_KEY_COLUMNS).agg(
        collect_set(when(~is_seed, col("span"))).alias("proven"),
        collect_set(when(is_seed, col("span"))).alias("suspected"),
    )


def _find_duplicate_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each document's windows that also occur in an earlier document, as ``repeats``."""

    def hash_unconfirmed_windows(
        words: TokenizedBatch, chunk: pa.RecordBatch
    ) -> WindowSpans:
        # Confirmed duplicates are not needed as match targets either: an earlier document has them.
        is_candidate, is_confirmed = (
            _covered_word_mask(words, chunk[name]) for name in ("suspected", "proven")
        )
        return hash_windows(words, np.flatnonzero(is_candidate & ~is_confirmed), window)

    windows = _extract_occurrences(
        texts.join(candidates.hint("shuffle_hash"), _ROW_KEY_COLUMNS),
        hash_unconfirmed_windows,
    )
    confirmed = (
        _filter_shared_occurrences(windows)
        .filter("is_later")
        .select(*_ROW_KEY_COLUMNS, "span")
    )
    spans = confirmed.unionByName(
        candidates.select(*_ROW_KEY_COLUMNS, explode("proven").alias("span"))
    )
    return spans.groupBy(*_ROW_KEY_COLUMNS).agg(collect_set("span").alias("repeats"))


def _remove_windows(
    texts: pa.Array, duplicate_spans: pa.Array, window: int
) -> pa.Array:
    words = TokenizedBatch(texts)
    is_removed = _covered_word_mask(words, duplicate_spans, window - 1)
    run_starts = np.flatnonzero(
        run_start_mask(is_removed) | run_start_mask(words.owners)
    )
    lengths = np.diff(run_starts, append=len(words))[is_removed[run_starts]]
    starts = run_starts[is_removed[run_starts]]
    text_indices = words.owners[starts]
    removed_spans = pa.StructArray.from_arrays(
        [
            (starts - words.bounds[text_indices]).astype(np.int32),
            lengths.astype(np.int32),
        ],
        ["start", "words"],
    )
    span_offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    ).astype(np.int32)
    columns = {
        "text": pc.if_else(texts.is_valid(), words.without(is_removed), texts),
        "n_words": words.counts,
        "n_removed": np.bincount(words.owners[is_removed], minlength=len(texts)),
        "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _with_dedup_results(
    docs: DataFrame, window: int, long_symbol_length: int
) -> DataFrame:
    """Return each row's non-text columns as ``row`` and its deduplication result as ``cut``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    texts = docs.select(*_row_key(), "text").dropna()
    candidates = run_phase(
        spark, lambda: _find_candidate_windows(texts, window, long_symbol_length)
    )
    duplicates = run_phase(
        spark, lambda: _find_duplicate_windows(texts, candidates, window)
    )
    passthrough = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    keyed_docs = docs.select(*_row_key(), "text", passthrough.alias("row"))
    dedup_udf = make_text_udf(
        lambda text, spans: _remove_windows(text, spans, window), _DEDUP_RESULT_SCHEMA
    )
    joined = keyed_docs.join(duplicates.hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left")
    return joined.select("row", dedup_udf("text", "repeats").alias("cut"))


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, long_symbol_length: int = 64
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and ``removed``
    spans, given as zero-based word offsets and lengths. Windows are compared on the original input
    by 128-bit hash. Retained words keep their trailing whitespace. ``long_symbol_length`` is the
    minimum length of a span that is matched as a single symbol; it only affects performance.

    Null and empty texts are unchanged. Duplicates within a document, or across rows with the same
    id, are not removed. Rows with a null id are excluded from matching. A text may be of any length
    that fits in a task's memory. Other columns are ignored, and empty input gives empty output.
    """
    return _with_dedup_results(
        docs.select("doc_id", "text"), window, long_symbol_length
    ).select("row.*", "cut.*")


def deduplicate_substrings(
    docs: DataFrame, window: int = 13, long_symbol_length: int = 64
) -> DataFrame:
    """Deduplicate texts as in ``remove_duplicate_spans`` and drop rows that lose all their words.

    All other columns pass through unchanged, regardless of their names.
    """
    results = _with_dedup_results(docs, window, long_symbol_length)
    # Unpack the result with a generator so that the filter does not evaluate the UDF a second time.
    retained = results.select("row", inline(array("cut"))).filter(
        "n_removed < greatest(n_words, 1)"
    )
    return retained.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )
