"""Near-duplicate detection using SimHash (Charikar, 2002) and a join on deletion variants.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` bands, at least one
band differs by at most one bit. Each band is indexed once per bit with that bit masked out, so such
fingerprints share a variant. An equi-join finds candidate pairs, whose distance is then verified.
"""

from __future__ import annotations

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from tiffin.llm.frames import run_phase, with_component_ids
from tiffin.llm.words import make_text_udf
from tiffin.operators.dedupe import first_per_key
from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize

_SEED = 42


def _simhash(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits)).tobytes()


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle`` words forms one shingle. Null texts and texts without words hash to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        packed = b"".join(_simhash(text, shingle) for text in encoded)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return make_text_udf(hash_batch, "bigint")(text)


def _build_bitmasks(bit_sets: list[set[int]]) -> Column:
    """Build an array literal with one bitmask per set of bit positions."""
    masks = [sum(1 << bit for bit in bits) for bits in bit_sets]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_bands(max_distance: int) -> list[set[int]]:
    n_bands = max_distance // 2 + 1
    return [
        set(range(*bounds))
        for bounds in pairwise(64 * i // n_bands for i in range(n_bands + 1))
    ]


def _explode_signatures(nodes: DataFrame, bit_sets: list[set[int]]) -> DataFrame:
    """Emit one row per fingerprint and bit set, with the set index ``slot`` and masked ``bits``."""
    exploded = nodes.select(
        "*", posexplode(_build_bitmasks(bit_sets)).alias("slot", "mask")
    )
    return exploded.withColumn("bits", expr("node & mask")).drop("mask")


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast either side.

    Spark estimates sizes from the source files. That accounts for neither the explosion of each
    fingerprint into dozens of rows nor the high compression ratio of duplicate fingerprints.
    """
    return df.hint("merge")


def _find_hot_bucket_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return fingerprints in any band bucket with over ``max_bucket_size`` distinct members."""
    bands = _explode_signatures(nodes, _split_bands(max_distance))
    hot_buckets = (
        bands.groupBy("slot", "bits").count().filter(col("count") > max_bucket_size)
    )
    return (
        lookup(bands, hot_buckets, ["slot", "bits"], "semi").select("node").distinct()
    )


def _build_variant_edges(
    probes: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Build edges from each of ``probes`` to the fingerprints within ``max_distance`` bits."""
    variants = [
        band - {bit} for band in _split_bands(max_distance) for bit in sorted(band)
    ]
    index = _force_shuffle_join(
        _explode_signatures(nodes, variants).withColumnRenamed("node", "root")
    )
    # Slot i masks out bit i. Identical bands match in every slot, so only the first is needed.
    first_slots = ", ".join(str(min(band)) for band in _split_bands(max_distance))
    join_condition = (
        f"bit_count(node ^ root) BETWEEN 1 AND {max_distance} "
        f"AND (getbit(node ^ root, slot) = 1 OR slot IN ({first_slots}))"
    )
    matches = lookup(
        _explode_signatures(probes, variants),
        index,
        ["slot", "bits"],
        condition=join_condition,
    )
    return matches.select("node", "root")


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints without pairwise comparisons, even in dense buckets.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that
    distance of both, rounded down for one (inner radius) and up for the other (outer radius). All
    neighbors of a midpoint are therefore linked to one root within its inner radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flips = [
        set(bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(64), n)
    ]
    midpoints = nodes.select(
        "node", explode(_build_bitmasks(flips)).alias("flip")
    ).selectExpr(
        "node",
        "node ^ flip AS midpoint",
        f"bit_count(flip) <= {inner_radius} AS is_inner",
    )
    roots = (
        midpoints.filter("is_inner")
        .groupBy("midpoint")
        .agg(F.min("node").alias("root"))
    )
    matches = lookup(
        midpoints, _force_shuffle_join(roots), "midpoint", condition="node <> root"
    )
    return matches.select("node", "root")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Assign a ``component_id`` to each distinct ``fingerprint`` in ``(doc_id, fingerprint)`` rows.

    Fingerprints within ``max_distance`` bits are connected, and each connected component is labeled
    with its minimum ``doc_id``. Duplicate fingerprints form one node. The variant join would be
    quadratic in band buckets larger than ``max_bucket_size``, so those fingerprints are connected
    through midpoints instead, with the same result.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be from 0 to 4 bits")

    def compute_components() -> DataFrame:
        by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
        deduped = materialize(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
        nodes = deduped.select("node")
        hot_nodes = materialize(
            _find_hot_bucket_fingerprints(nodes, max_distance, max_bucket_size)
        )
        edges = _build_variant_edges(
            nodes.join(hot_nodes, "node", "anti"), nodes, max_distance
        )
        edges = edges.unionByName(_build_midpoint_edges(hot_nodes, max_distance))
        return with_component_ids(deduped, edges).selectExpr(
            "node AS fingerprint", "component_id"
        )

    return run_phase(fingerprints.sparkSession, compute_components)


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Texts are never truncated. Null texts and texts without words have fingerprint zero and are
    clustered normally. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the cluster is null. Extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint"))
    )
    clusters = cluster_fingerprints(fingerprints, max_distance)
    return lookup(fingerprints, _force_shuffle_join(clusters), "fingerprint")


def deduplicate_by_simhash(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, as defined by ``cluster_near_duplicates``.

    Rows with the same id and text are reduced to one. All columns pass through unchanged,
    regardless of their names.
    """
    key = concat_ws(":", "doc_id", xxhash64("text")).alias("key")
    fingerprints = docs.select(
        key, "doc_id", fingerprint("text", shingle).alias("fingerprint")
    )
    fingerprints = _force_shuffle_join(materialize(fingerprints))
    clustered = lookup(
        fingerprints, cluster_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    canonical_keys = materialize(
        clustered.filter("doc_id <=> component_id").groupBy("key").count()
    )
    rows = docs.select(key, struct("*").alias("row"))
    unique_keys = canonical_keys.filter("count = 1")
    duplicate_keys = canonical_keys.filter("count > 1")
    deduped = rows.join(unique_keys.hint("shuffle_hash"), "key", "semi")
    if not duplicate_keys.isEmpty():
        # Only rows with duplicate keys are sorted, and each task emits at most one row per key.
        duplicates = lookup(rows, duplicate_keys.select("key"), "key", "semi")
        tiebreakers = [to_json(col("row").dropFields("text"))]
        deduped = deduped.unionByName(first_per_key(duplicates, ["key"], tiebreakers))
    return deduped.select("row.*")
