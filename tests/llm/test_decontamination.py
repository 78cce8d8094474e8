"""Test BM25 retrieval against brute-force scoring, and leak detection on synthetic documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, create_docs_df, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from tiffin.llm.bm25 import Bm25Index
from tiffin.llm.decontamination import (
    as_completion_items,
    find_leaks,
    drop_contaminated_docs,
)
from tiffin.llm.queries import benchmark_leaks

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
TERM_LISTS_STRATEGY = st.lists(
    st.lists(st.integers(0, 15), min_size=1, max_size=12), min_size=1, max_size=30
)


def reference_bm25_score(
    query: list[int], entry: list[int], entries: list[list[int]]
) -> float:
    mean_length = sum(map(len, entries)) / len(entries)
    weights = {}
    for term, term_freq in Counter(entry).items():
        doc_freq = sum(term in other for other in entries)
        idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        weights[term] = (
            idf
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
        )
    return sum(weight for term, weight in weights.items() if term in query) / sum(
        weights.values()
    )


@settings(max_examples=200, deadline=None)
@given(
    TERM_LISTS_STRATEGY,
    TERM_LISTS_STRATEGY,
    st.sampled_from([0.05, 0.5, 0.8, 1.0]),
    st.sampled_from([1, 3, 8]),
)
def test_pruned_search_finds_all_entries_above_threshold(
    entries, queries, threshold, block_size
):
    hashed_entries = [np.array(entry, np.uint64) for entry in entries]
    index = Bm25Index(hashed_entries, threshold, block_size=block_size)
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    terms = index.terms_of(np.concatenate(queries).astype(np.uint64))
    hits = sorted(
        hit for batch in index.search(query_ids, terms) for hit in zip(*batch)
    )
    expected = [
        (query_id, entry_id, pytest.approx(score))
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
        if (score := reference_bm25_score(query, entry, entries)) >= threshold - 1e-9
    ]
    assert hits == expected


def test_common_term_is_scored_without_scanning_its_posting_list():
    entries = [[0, *range(n, n + 3)] for n in range(1, 3000, 3)]
    query = entries[500][:3]
    threshold = reference_bm25_score(query, entries[500], entries)
    assert reference_bm25_score(query[1:], entries[500], entries) < threshold - 1e-6
    index = Bm25Index([np.array(entry, np.uint64) for entry in entries], threshold)
    terms = index.terms_of(np.array(query, np.uint64))
    hits = [
        hit for batch in index.search(np.zeros(3, int), terms) for hit in zip(*batch)
    ]
    assert hits == [(0, 500, pytest.approx(threshold))]
    assert index._leading.lengths[terms].tolist() == [0, 1, 1]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 5000])
def test_detects_injected_items_without_false_positives(spark, max_index_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng, 30, "bb"), generate_text(rng, 6, "bb"))
        for n in range(20)
    ]
    items += [
        (20, generate_text(rng, 500), "yes"),
        (21, "what follows the seventh moon", "zorblat"),
    ]
    items += [
        (22, generate_text(rng, 20), None),
        (23, None, None),
        (24, "", "?"),
        items[0],
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited_words = item_texts[2].split()
    edited_words[10] = edited_words[20] = "changed"
    injected_leaks = {
        **{
            f"{generate_text(rng, offset)} {item_texts[0]} {generate_text(rng, 300 - offset)}": [
                0
            ]
            for offset in range(0, 301, 7)
        },
        f"“{item_texts[1].upper().replace(' ', '—, ')}”": [1],
        " ".join(edited_words): [2],
        f"{generate_text(rng, 200_000)} {item_texts[4]} {generate_text(rng, 500)} {item_texts[3]}": [
            3,
            4,
        ],
        items[5][1]: [5],
        **{item_texts[n]: [n] for n in (20, 21, 22)},
    }
    clean_texts = [
        None,
        "",
        items[6][2],
        items[21][1],
        " ".join(sorted(item_texts[7].split())),
    ]
    expected = {
        **injected_leaks,
        **dict.fromkeys([*clean_texts, generate_text(rng, 3000, "bb")], []),
    }
    leaks_df = find_leaks(
        create_docs_df(spark, enumerate(expected)),
        with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA)),
        max_index_bytes=max_index_bytes,
    )
    assert_same_rows(
        leaks_df.select("doc_id", "contaminated", "leaks.item_id"),
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in enumerate(expected.values())
        ],
    )


def test_preserves_clean_rows_without_shuffle(spark):
    benchmark = [(None, "one two three four five six seven eight"), (2, None), (3, "")]
    items_df = as_completion_items(
        spark.createDataFrame(benchmark, "item_id bigint, text string")
    )
    clean_rows = [(1, "other words"), (1, "other words"), (None, None)]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*clean_rows, (2, f"So: {benchmark[0][1]}!")])
    )
    clean_df = drop_contaminated_docs(docs, items_df)
    assert clean_df.dtypes == docs.dtypes and "Exchange" not in get_executed_plan(
        clean_df
    )
    assert_same_rows(clean_df, [row + tuple(docs.columns[2:]) for row in clean_rows])
    assert drop_contaminated_docs(docs, items_df.limit(0)).count() == 4
    assert find_leaks(docs.limit(0), items_df).isEmpty()


def test_benchmark_leaks_matches_reference_sql(spark, medium_tables):
    leaks_df = benchmark_leaks(spark, medium_tables).selectExpr(
        "doc_id", "explode(leaks.item_id) AS item_id"
    )
    assert_matches_sql(leaks_df, "quoted_items", medium_tables)
