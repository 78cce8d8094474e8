"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from tiffin.operators.graph import connected_components
from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize, scratch_path, scratch_space

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_LABELS = 2000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def run_phase(
    spark: SparkSession, build: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of ``build``, then clean up its shuffle files and scratch tables.

    This limits a job's peak disk usage to that of its largest phase, rather than the sum of all
    phases. The result is written to the new directory ``path``, or to scratch space by default.
    """
    path = path or scratch_path(spark)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_space(spark):
            return materialize(build(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)


def collect_balanced_sample(
    examples_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect the full texts and labels of a stratified sample of ``(text, label)`` rows.

    The sample has at most ``max_rows`` distinct rows and about ``max_bytes`` of text, split evenly
    across labels. Rows with nulls are dropped. Sampling hashes the text, so it is deterministic.
    """
    valid_df = examples_df.select("text", "label").dropna()
    label_stats_df = valid_df.groupBy("label").agg(
        count("*"), F.sum(octet_length("text") + 1)
    )
    label_stats = label_stats_df.limit(_MAX_LABELS + 1).collect()
    if len(label_stats) > _MAX_LABELS:
        raise ValueError(f"A classifier takes at most {_MAX_LABELS} different labels")
    if not label_stats:
        return pa.array([], pa.string()), []
    labels = [label for label, _, _ in label_stats]
    rates = [
        min(max_rows / row_count, max_bytes / byte_count) / len(label_stats)
        for _, row_count, byte_count in label_stats
    ]
    rate = map_from_arrays(lit(labels), lit(rates))[col("label")]
    hashed_df = valid_df.withColumn("draw", (xxhash64("text") / 2.0**64 + 0.5) / rate)
    sample = (
        hashed_df.filter("draw <= 1")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes_df`` has ``(node, first_id)`` rows, and ``edges_df`` has ``(node, root)`` endpoints.
    """
    roots_df = nodes_df.join(connected_components(edges_df), "node", "left")
    roots_df = roots_df.withColumn("root", coalesce("root", "node"))
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(roots_df, component_ids_df, "root").drop("root")
