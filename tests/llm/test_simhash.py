"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    reference_component_ids,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan
from tiffin.llm import simhash
from tiffin.llm.queries import simhash_classes
from tiffin.llm.simhash import (
    cluster_fingerprints,
    cluster_near_duplicates,
    deduplicate_by_simhash,
)
from tiffin.storage.folders import materialize


def plain_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_component_ids(fingerprints, edges)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_simhash_classes_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É two",
        "é two",
        "a b c",
        "a\tb  c d",
        generate_text(rng, 30_000),
    ]
    for original in (generate_text(rng, 600) for _ in range(8)):
        texts += [
            original,
            original.upper(),
            *(f"{original} {generate_text(rng, n)}" for n in range(6)),
        ]
    docs = with_conflicting_columns(create_docs_df(spark, enumerate(texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    cluster_ids = reference_clusters(fingerprints, 2)
    assert len(set(cluster_ids.values())) < len(set(fingerprints.values()))
    assert_same_rows(
        simhash_classes(spark, str(tmp_path)),
        [
            (doc_id, f"{fingerprint:016x}", cluster_ids[doc_id])
            for doc_id, fingerprint in fingerprints.items()
        ],
    )


@pytest.mark.parametrize("distance, crowd", [(2, 1000), (2, 3), (3, 3), (1, 0)])
def test_clusters_are_exact_regardless_of_bucket_skew(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(400):
        bits = rng.sample(
            rng.choice([range(64), range(32), range(56, 64)]), rng.randint(0, 5)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    cluster_ids = reference_clusters(dict(enumerate(fingerprints)), distance)
    assert_same_rows(
        cluster_fingerprints(fingerprints_df, distance, crowd),
        list(
            {
                (signed(bits), cluster_ids[doc_id])
                for doc_id, bits in enumerate(fingerprints)
            }
        ),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected_rows = [
        (1, "a b c"),
        (3, None),
        (5, "d e f"),
        (5, "g h i"),
        (None, "j k l"),
    ]
    duplicate_rows = [(1, "a b c"), (2, "A  b C"), (None, "a b c"), (4, "")]
    docs = with_conflicting_columns(
        create_docs_df(spark, duplicate_rows + expected_rows)
    )
    deduped_df = deduplicate_by_simhash(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df, [row + tuple(docs.columns[2:]) for row in expected_rows]
    )


def test_sorts_only_for_duplicate_rows_and_applies_group_limit_before_shuffle(spark):
    distinct_rows = [(1, "a b c"), (2, "a b c"), (3, "d e f")]
    assert "Sort" not in get_executed_plan(
        deduplicate_by_simhash(create_docs_df(spark, distinct_rows))
    )
    deduped_df = deduplicate_by_simhash(
        create_docs_df(spark, distinct_rows + [(3, "d e f")] * 5000)
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(deduped_df))
    assert_same_rows(deduped_df, [(1, "a b c"), (3, "d e f")])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_exploded_fingerprints_are_not_broadcast_even_for_small_files(spark):
    nodes_df = materialize(spark.range(20).selectExpr("id AS node"))
    for edges_df in (
        simhash._build_variant_edges(nodes_df, nodes_df, 2),
        simhash._build_midpoint_edges(nodes_df, 2),
    ):
        assert "Broadcast" not in get_executed_plan(edges_df)


def test_joins_docs_to_clusters_without_broadcast(spark):
    docs = create_docs_df(spark, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
    assert "Broadcast" not in get_executed_plan(cluster_near_duplicates(docs))
