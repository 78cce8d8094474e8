"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key variant cut repeats leaks label draw entry queue size turns part node root digest "
    "fingerprint component_id copy host shape is_bad score odd.name"
).split()

_SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "sch ung ei ber ver lich ö zt".split(),
    "cc": "да но ли ку ре ма ст жи".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(product(merged, [merged]))
    return {node: min(component) for node, component in components.items()}


def reference_substring_dedup(rows: list[tuple], window: int) -> list[list[str]]:
    """Return the words of each ``(doc_id, text)`` after removing windows seen under a lower ID."""
    min_doc_id_by_ngram: dict[tuple, int] = {}
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    deduped_docs = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_docs.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduped_docs
