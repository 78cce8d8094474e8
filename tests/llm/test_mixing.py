"""Test source mixing against a sequential implementation of weighted fair queuing."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import assert_matches_sql, assert_same_rows, settings
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.queries import source_mix

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def test_mix_matches_weighted_fair_queue(spark):
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["B"] * 60 + ["a"] * 2 + ["é"] * 90 + [None] * 30
    rows = [(n, source, "w " * rng.randint(1, 20)) for n, source in enumerate(sources)]
    docs = spark.createDataFrame(
        [*rows, (900, "hot", None), (901, "B", " ")], DOCS_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix_plan = plan_mix(docs, assign_cyclic_weights(docs), seed=5)
    doc_stats = mix_plan.account().collect()
    source_sizes = {row.source: row.source_size for row in doc_stats}
    targets = {row.source: row.target for row in doc_stats}
    # Weights: B=1, a=2, hot=3, é=1, null=2. Sources a and null hit the three-epoch cap.
    words_per_weight = (
        sum(source_sizes.values()) - 3 * source_sizes["a"] - 3 * source_sizes[None]
    ) / 5
    capped_targets = {source: 3 * source_sizes[source] for source in ("a", None)}
    assert targets == pytest.approx(
        {
            "B": words_per_weight,
            "hot": 3 * words_per_weight,
            "é": words_per_weight,
            **capped_targets,
        }
    )

    candidates_df = docs.filter("doc_id < 900").selectExpr(
        "*", "explode(array(0, 1, 2)) AS epoch"
    )
    candidates_df = candidates_df.selectExpr(
        "epoch", "xxhash64(5, epoch, source, doc_id)", *docs.columns
    )
    cumulative_words, queue = Counter(), []
    for epoch, _, doc_id, source, text in sorted(candidates_df.collect()):
        cumulative_words[source] += len(split_words(text))
        sort_key = (
            cumulative_words[source] / targets[source],
            source is not None,
            source or "",
            doc_id,
        )
        queue.append((*sort_key, epoch, len(split_words(text))))
    position = 0
    expected = []
    sampled_words = Counter()
    for *_, doc_id, epoch, num_words in sorted(queue):
        if position + num_words > sum(source_sizes.values()):
            break
        expected.append((doc_id, epoch, position))
        position += num_words
        sampled_words[doc_id] += num_words
    mix_df = mix_plan.arrange(docs).select("doc_id", "epoch", "position")
    assert list(map(tuple, mix_df.collect())) == expected
    assert all(row.taken == sampled_words[row.doc_id] for row in doc_stats)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 100_000),
        (2, "b", "w"),
        (3, "c", "w"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    weights_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None)], "source string, weight int"
    )
    mix_plan = plan_mix(docs, weights_df, budget_share=5, max_epochs=2)
    assert_same_rows(
        mix_plan.account().select("doc_id", "size", "taken"),
        [(1, 4, 8), (None, 100_000, 200_000), (2, 1, 0), (3, 1, 0)],
    )
    mix_df = mix_plan.arrange(docs.selectExpr("*", "'old' AS epoch"))
    assert (
        mix_df.columns == [*docs.columns, "epoch", "position"] and mix_df.count() == 6
    )


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs)).account().isEmpty()


def test_source_mix_is_within_one_document_of_each_target(spark, medium_tables):
    mix_df = source_mix(spark, medium_tables)
    targets_df = mix_df.selectExpr(
        "doc_id", "size", "source_size", "round(target, 3) AS target"
    )
    assert_matches_sql(targets_df, "source_targets", medium_tables)
    deviations_df = spark.sql(
        "SELECT abs(sum(taken) - max(target)) / max(size) FROM {mix} GROUP BY source",
        mix=mix_df,
    )
    assert max(deviation for deviation, in deviations_df.collect()) < 1
