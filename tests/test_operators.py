"""Test operators against brute-force results, on both uniform and skewed keys."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_same_rows, settings
from tiffin.functions.keys import surrogate_id
from tiffin.functions.times import OPEN_END
from tiffin.operators.as_of import SHORT_HISTORY, join_as_of, join_by_threshold
from tiffin.operators.diff import diff_by_key, table_diff
from tiffin.operators.graph import build_edges_by_token, with_clusters
from tiffin.operators.history import merge_unchanged_versions, merge_versions
from tiffin.operators.ordered import (
    SMALL_GROUP_ROWS,
    exact_summary,
    with_preceding_aggregate,
)
from tiffin.operators.paging import keyset_batches, assign_next_ids, offset_pages
from tiffin.operators.rules import apply_defaults, not_negative, not_null, violations

KEY_SIZES = pytest.mark.parametrize(
    "size", [30, 3 * SMALL_GROUP_ROWS], ids=["even", "hot"]
)


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


@pytest.fixture(autouse=True, scope="module")
def many_slices(spark):
    """Disable AQE partition coalescing so the small test tables keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@KEY_SIZES
@pytest.mark.parametrize("aggregate", [sum, min, max])
def test_running_aggregate_covers_exactly_the_preceding_rows(spark, size, aggregate):
    rng = random.Random(1)
    keys = ["hot"] * size + [rng.choice(["a", "z", None]) for _ in range(size // 2)]
    rows = [
        (key, n, rng.choice([None, rng.randint(-999, 999)]))
        for n, key in enumerate(keys)
    ]
    preceding, expected = defaultdict(list), []
    for key, index, value in rows:
        expected.append(
            (key, index, value, aggregate(preceding[key]) if preceding[key] else None)
        )
        preceding[key] += [] if value is None else [value]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )
    result_df = with_preceding_aggregate(
        df, ["key"], ["n"], aggregate.__name__, col("value"), "so_far"
    )
    assert_same_rows(result_df, expected)


@KEY_SIZES
def test_exact_summary_returns_lower_median(spark, size):
    rng = random.Random(2)
    values = {
        "hot": [rng.randrange(size * 2) for _ in range(size)],
        "one": [4],
        "two": [9, 1],
    }
    df = spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "key string, v long"
    )
    expected = [
        (k, len(v), sum(v), max(v), sorted(v)[(len(v) - 1) // 2])
        for k, v in values.items()
    ]
    assert_same_rows(exact_summary(df, ["key"], "v"), expected)


@KEY_SIZES
def test_consecutive_unchanged_versions_merge_into_contiguous_intervals(spark, size):
    rng = random.Random(3)
    versions = [
        ("k", timestamp_at_minute(n), rng.choice(["a", "a", "a", "b", None]))
        for n in range(size)
    ]
    runs = [list(run) for _, run in groupby(versions, key=lambda version: version[2])]
    end_times = [run[0][1] for run in runs[1:]] + [OPEN_END]
    df = spark.createDataFrame(
        versions, "key string, active_from timestamp_ntz, v string"
    )
    assert_same_rows(
        merge_unchanged_versions(df, ["key"], ["v"]).select(
            "v", "active_from", "active_to", "versions_merged"
        ),
        [(run[0][2], run[0][1], end, len(run)) for run, end in zip(runs, end_times)],
    )


@pytest.mark.parametrize("length", [3, SHORT_HISTORY + 50], ids=["short", "long"])
def test_as_of_join_matches_active_version_or_falls_back_to_latest(spark, length):
    versions = [
        ("hot", timestamp_at_minute(10 * n), f"v{n}") for n in range(length)
    ] + [("one", timestamp_at_minute(5), "w")]
    minutes = [-1, 0, 5, 9, 10, 10**8, *range(0, 2000, 3), *[20] * 2 * SMALL_GROUP_ROWS]
    rows = [("hot", timestamp_at_minute(n)) for n in minutes] + [
        ("hot", None),
        (None, timestamp_at_minute(0)),
    ]
    rows += [
        (key, timestamp_at_minute(n)) for key in ("one", "unknown") for n in (4, 5, 6)
    ]

    def resolve_version(key, ts):
        history = [version[1:] for version in versions if version[0] == key and ts]
        return max(
            [version for version in history if version[0] <= ts] or history,
            default=(None, None),
        )

    joined_df = join_as_of(
        spark.createDataFrame(rows, "key string, t timestamp_ntz"),
        spark.createDataFrame(
            versions, "key string, active_from timestamp_ntz, name string"
        ),
        "key",
        "t",
    )
    assert_same_rows(joined_df, [(*row, *resolve_version(*row)) for row in rows])


@pytest.mark.parametrize("length", [0, 3, SHORT_HISTORY + 50])
def test_threshold_join_matches_highest_threshold_at_or_below_value(spark, length):
    thresholds_df = spark.range(length).selectExpr("id * 10 AS threshold", "id AS step")
    values = [None, -1, 0, 9, 10, 25, 10**6]
    df = spark.createDataFrame([(value,) for value in values], "v long")
    expected = [
        (v, min(v // 10, length - 1) if length and v is not None and v >= 0 else None)
        for v in values
    ]
    assert_same_rows(join_by_threshold(df, "v", thresholds_df, "threshold"), expected)


VERSIONS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("ab"), st.integers(0, 4)), min_size=1, max_size=8
)


@examples(max_examples=6, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(VERSIONS_STRATEGY, min_size=2, max_size=3))
def test_merged_history_is_independent_of_batching(spark, batches):
    schema = "key string, active_from timestamp_ntz, revision int"
    history, latest_revisions = [], {}
    for batch_index, batch in enumerate(batches):
        changes = [
            (key, timestamp_at_minute(t), (t * 7 + batch_index * 3) % 5)
            for key, t in batch
        ]
        existing_df = spark.createDataFrame(
            history, f"{schema}, active_to timestamp_ntz"
        )
        merged_df = merge_versions(
            existing_df, spark.createDataFrame(changes, schema), ["key"], "revision"
        )
        history = [
            row for row in history if row.key not in dict(batch)
        ] + merged_df.collect()
        for key, start, revision in changes:
            latest_revisions[key, start] = max(
                revision, latest_revisions.get((key, start), 0)
            )
    expected = [
        (key, start, latest_revisions[key, start], end)
        for key in "ab"
        for start, end in pairwise(
            [*sorted(s for k, s in latest_revisions if k == key), OPEN_END]
        )
    ]
    assert_same_rows(history, expected)


def test_offset_and_keyset_pagination_cover_each_row_once(spark):
    ids = sorted(random.Random(4).sample(range(-(2**40), 2**40), 1030))
    df = spark.createDataFrame([(row_id,) for row_id in reversed(ids)], "id long")
    expected_pages = [(row_id, n - n % 50, n % 50) for n, row_id in enumerate(ids)]
    assert_same_rows(offset_pages(df, ["id"], 50), expected_pages)
    assert_same_rows(
        keyset_batches(df, "id", 500),
        [
            (1, ids[0], ids[499], 500, None),
            (2, ids[500], ids[999], 500, ids[499]),
            (3, ids[1000], ids[-1], 30, ids[999]),
        ],
    )


def test_new_keys_get_next_sequential_ids(spark):
    existing_df = spark.createDataFrame([("m", 1), ("n", 2)], "key string, id long")
    incoming_df = spark.createDataFrame(
        [(key,) for key in ["z", "m", "a", "z", "M"]], "key string"
    )
    assert_same_rows(
        assign_next_ids(existing_df, incoming_df, "key"), [("M", 3), ("a", 4), ("z", 5)]
    )


def test_surrogate_ids_avoid_concatenation_collisions(spark):
    df = spark.createDataFrame(
        [("a:1:b", ""), ("a", "b:0:"), ("ab", ""), ("a", "b")], ["x", "y"]
    )
    assert df.select(surrogate_id("x", "y")).distinct().count() == 4


def test_clustering_handles_long_chains_and_large_components(spark):
    chain = random.Random(6).sample(range(300), 300)
    tokens = [
        (node, token) for token, edge in enumerate(pairwise(chain)) for node in edge
    ]
    tokens += [(node, -1) for node in range(1000, 3000)] + [(5000, -2), (5000, -2)]
    tokens_df = spark.createDataFrame(tokens, "who int, token int")
    clusters_df = with_clusters(
        tokens_df.select("who").distinct(),
        "who",
        build_edges_by_token(tokens_df, "who", "token"),
    )
    expected = [(node, 0, 300) for node in chain] + [
        (node, 1000, 2000) for node in range(1000, 3000)
    ]
    assert_same_rows(clusters_df, [*expected, (5000, 5000, 1)])


def test_diffs_are_null_safe_and_count_duplicates(spark):
    actual_df = spark.createDataFrame(
        [(1, None), (2, "b"), (2, "b"), (2, "b")], "k int, v string"
    )
    expected_df = spark.createDataFrame(
        [(1, None), (2, "b"), (3, None)], "k int, v string"
    )
    assert_same_rows(
        table_diff(actual_df, expected_df),
        [("actual", 2, "b"), ("actual", 2, "b"), ("expected", 3, None)],
    )
    updated_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None)], "k int, v string"
    )
    assert_same_rows(
        diff_by_key(expected_df, updated_df, ["k"]).select("k", "change"),
        [(1, "unchanged"), (2, "updated"), (3, "deleted"), (4, "inserted")],
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, -5), (3, 5)], "id int, tip int")
    filled_df = apply_defaults(df, {"tip": 0, "fee": 0})
    rules = [
        not_null("null_value", "tip", "fee"),
        not_negative("negative", "tip", "fee"),
    ]
    assert_same_rows(
        violations(filled_df, rules),
        [(1, None, 0, "null_value"), (2, -5, 0, "negative")],
    )
    assert violations(filled_df, []).isEmpty()
