"""Detect benchmark test items that have leaked into training documents.

Items are split into sections and indexed. Documents are split into passages that overlap by one
section length, so any copy of a section is fully contained in some passage. Each passage is run as
a BM25 query, and candidates are verified by the n-gram overlap of the item's question and answer
with the text in and around the passage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from tiffin.llm.arrays import expand_group_indices
from tiffin.llm.bm25 import Bm25Index
from tiffin.llm.words import (
    NOT_WHITESPACE_OR_PUNCTUATION,
    WORD_PATTERN,
    TokenizedBatch,
    make_text_udf,
)
from tiffin.storage.folders import materialize

_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAKS_SCHEMA = (
    f"array<struct<item_id bigint, {', '.join(f'{name} double' for name in _METRICS)}>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), **dict.fromkeys(_METRICS, pa.float64())}
)

Phrase = tuple[int, ...]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A section is retrieved when its normalized BM25 score is at least ``min_score``. Overlap is the
    fraction of words covered by n-grams of length ``phrase_words`` that also occur in the document.
    An item has leaked if its question and answer overlaps both reach ``min_overlap``, or if its
    question overlap reaches ``min_question_overlap`` and covers at least ``min_question_words``
    words.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_question_words: int = 13
    phrase_words: int = 3
    section_words: int = 64
    passage_words: int = 192

    def __post_init__(self) -> None:
        if not (
            0.001 <= self.min_score <= 1 and 0 < self.section_words < self.passage_words
        ):
            raise ValueError(
                "Scores are from 0.001 to 1, and a passage is longer than a section"
            )

    def is_leak(
        self, question_overlap: float, answer_overlap: float, question_words: int
    ) -> bool:
        """Return whether the overlaps meet the leak thresholds."""
        return min(question_overlap, answer_overlap) >= self.min_overlap or (
            question_overlap >= self.min_question_overlap
            and round(question_overlap * question_words) >= self.min_question_words
        )


@dataclass(slots=True)
class _Match:
    """An item's best score in a text, and its n-grams found around the matching passages."""

    score: float = 0.0
    quoted: set[Phrase] = field(default_factory=set)


def _tokenize_normalized(texts: pa.Array) -> TokenizedBatch:
    """Tokenize into lowercase alphanumeric words, so matching ignores case and punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]+", " ")
    return TokenizedBatch(pc.utf8_lower(cleaned), NOT_WHITESPACE_OR_PUNCTUATION)


def _hash_words_per_text(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = _tokenize_normalized(texts.combine_chunks())
    return np.split(words.hashes(), words.bounds[1:])[:-1]


def _iter_ngrams(words: np.ndarray, n: int) -> Iterator[Phrase]:
    word_list = words.tolist()
    return zip(*(word_list[offset:] for offset in range(n)))


def _overlap_ratio(
    words: np.ndarray, matched_ngrams: set[Phrase], ngram_size: int
) -> float:
    """Return the fraction of ``words`` covered by ``matched_ngrams``, or 1.0 for no words."""
    n = min(ngram_size, len(words))
    if not n:
        return 1.0
    if not matched_ngrams:
        return 0.0
    starts = (
        start
        for start, ngram in enumerate(_iter_ngrams(words, n))
        if ngram in matched_ngrams
    )
    return len({start + offset for start in starts for offset in range(n)}) / len(words)


class _LeakDetector:
    """Retrieves candidate items from a BM25 index and verifies them by n-gram overlap."""

    def __init__(self, items: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        questions = _hash_words_per_text(items["question"])
        answers = _hash_words_per_text(items["answer"])
        self._words = [np.concatenate(parts) for parts in zip(questions, answers)]
        self._question_lengths = [len(question) for question in questions]
        self._phrase_lengths = {
            min(rules.phrase_words, len(part)) for part in questions + answers
        }
        sections, self._section_places = [], []
        for item_index, words in enumerate(self._words):
            if section_count := math.ceil(len(words) / rules.section_words):
                for positions in np.array_split(np.arange(len(words)), section_count):
                    sections.append(words[positions])
                    self._section_places.append((item_index, int(positions[0])))
        self._index = Bm25Index(sections, rules.min_score) if sections else None

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items found in each text."""
        leaks_per_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_index, item_index), match in self._matches(
            _tokenize_normalized(texts)
        ).items():
            words = self._words[item_index]
            question_length = self._question_lengths[item_index]
            parts = words[:question_length], words[question_length:]
            overlaps = [
                _overlap_ratio(part, match.quoted, self._rules.phrase_words)
                for part in parts
            ]
            if self._rules.is_leak(*overlaps, question_length):
                leaks_per_text[text_index].append(
                    (self._ids[item_index], round(match.score, 9), *overlaps)
                )
        return pa.array(leaks_per_text, pa.list_(_LEAK_ARROW_TYPE))

    def _matches(self, words: TokenizedBatch) -> dict[tuple[int, int], _Match]:
        """Return matches keyed by (text, item) index, computing each passage's n-grams once."""
        hashes = words.hashes()
        matches = defaultdict(_Match)
        for (text_index, start), hits in self._retrieve(words, hashes).items():
            text_hashes = hashes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            passage_ngrams = set(
                self._phrases_near(text_hashes, start, self._rules.section_words)
            )
            for section, score in hits:
                item_index, section_start = self._section_places[section]
                item_ngrams = self._phrases_near(
                    self._words[item_index], section_start, self._rules.passage_words
                )
                match = matches[text_index, item_index]
                match.score = max(match.score, score)
                match.quoted |= passage_ngrams.intersection(item_ngrams)
        return matches

    def _phrases_near(
        self, words: np.ndarray, start: int, margin: int
    ) -> Iterator[Phrase]:
        """Return the n-grams of the passage at ``start``, extended by ``margin`` on each side."""
        window = words[
            max(start - margin, 0) : start + self._rules.passage_words + margin
        ]
        return chain.from_iterable(
            _iter_ngrams(window, n) for n in self._phrase_lengths
        )

    def _retrieve(
        self, words: TokenizedBatch, hashes: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return each passage's ``(section, score)`` hits, keyed by text index and word offset."""
        rules, hits = self._rules, defaultdict(list)
        if self._index is None:
            return hits
        stride = rules.passage_words - rules.section_words
        text_indices, steps = expand_group_indices(
            np.maximum(words.counts - rules.section_words - 1, 0) // stride + 1
        )
        starts = steps * stride
        passages, offsets = expand_group_indices(
            np.minimum(words.counts[text_indices] - starts, rules.passage_words)
        )
        terms = self._index.terms_of(hashes)[
            (words.bounds[text_indices] + starts)[passages] + offsets
        ]
        passage_keys = list(zip(text_indices.tolist(), starts.tolist()))
        for batch in self._index.search(passages, terms):
            for passage, section, score in zip(*(column.tolist() for column in batch)):
                hits[passage_keys[passage]].append((section, score))
        return hits


def as_completion_items(
    benchmark_df: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Convert ``(item_id, text)`` rows to items; the last ``answer_fraction`` of words is the answer."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    tokenized_df = benchmark_df.select("item_id", words.alias("words"))
    question_length = ceil(size("words") * (1 - answer_fraction)).cast("int")
    return tokenized_df.select(
        "item_id",
        array_join(F.slice("words", 1, question_length), " ").alias("question"),
        array_join(F.slice("words", question_length + 1, size("words")), " ").alias(
            "answer"
        ),
    )


def _with_leaks(
    docs_df: DataFrame, items: DataFrame, rules: LeakRules, max_index_bytes: int
) -> DataFrame:
    """Return each row of ``docs_df`` as a ``row`` struct alongside its ``leaks``."""
    items = items.select(col("item_id").cast("bigint"), "question", "answer").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", *items.columns)))
    ).first()[0]
    shard_count = math.ceil((total_bytes or 1) / max_index_bytes)
    result_df = docs_df.select(
        struct("*").alias("row"), array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for shard in range(shard_count):
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), shard_count) == shard
        ).toArrow()
        detector = _LeakDetector(
            shard_items.sort_by([(name, "ascending") for name in items.columns]), rules
        )
        shard_leaks = make_text_udf(detector.leaks, _LEAKS_SCHEMA)("row.text")
        # Materialize the previous pass to release its index before the next is sent to executors.
        result_df = (materialize(result_df) if shard else result_df).withColumn(
            "leaks", concat("leaks", shard_leaks)
        )
    return result_df


def find_leaks(
    docs_df: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_bytes: int = 16 << 20,
) -> DataFrame:
    """Search every passage of ``(doc_id, text)`` rows for ``(item_id, question, answer)`` items.

    Returns each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` with their scores and
    overlaps, sorted by item id. Case and punctuation are ignored. Documents are not shuffled: the
    index is sent to the executors, with one pass for every ``max_index_bytes`` of items.

    Null and empty texts are never flagged, nor is any text if there are no items. An item without
    an answer is matched on its question alone, and one without words matches nothing. Items are
    deduplicated, but duplicate documents are preserved. Texts and items may be of any length, ids
    may be null, and other columns are ignored.
    """
    leaks_df = _with_leaks(
        docs_df.select("doc_id", "text"), items, rules, max_index_bytes
    )
    return leaks_df.selectExpr(
        "row.doc_id AS doc_id",
        "size(leaks) > 0 AS contaminated",
        "sort_array(leaks) AS leaks",
    )


def drop_contaminated_docs(
    docs_df: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns regardless of name."""
    return (
        _with_leaks(docs_df, items, rules, max_index_bytes)
        .filter("size(leaks) = 0")
        .select("row.*")
    )
