"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

``SOURCE`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous
stage's full output and is checkpointed under ``spark.checkpoint.dir`` before the next one starts.
Extra columns pass through every stage, and empty input produces an empty mix.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tiffin.llm.decontamination import as_completion_items, drop_contaminated_docs
from tiffin.llm.frames import read_table, run_phase
from tiffin.llm.language import fit_language_model
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.simhash import deduplicate_by_simhash
from tiffin.llm.substrings import deduplicate_substrings
from tiffin.session import build_session
from tiffin.storage.folders import scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the corpus and drop the documents it rejects.

    Text that is null, empty or has no letters is dropped. A null ``lang`` only excludes a row from
    training. If no row has a label, all rows are kept. Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    return docs.filter(~model.identify("text").rejected) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are reduced to a single row.
    """
    return deduplicate_by_simhash(docs, shingle=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in a document with a lower ID and recompute ``n_chars``.

    A document is dropped if all its words are removed. Rows with null or empty text, or with a
    null ID, are kept.
    """
    return deduplicate_substrings(docs, window=13).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated_docs(
        docs, as_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with cyclic weights 1, 2, 3, sampling each document up to three times.

    Adds ``epoch`` and ``position`` columns. A null source is treated as its own source. Null and
    empty texts are dropped.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).arrange(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the mix.

    Each stage's intermediate tables and shuffle files are released once its result is written. If
    ``output`` is given, the last stage writes directly to that new directory, with files in mix
    order.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (_, stage) in enumerate(STAGES, 1):
        output_path = output if stage_number == len(STAGES) else None
        docs = run_phase(spark, partial(stage, spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        run(spark, args.source, args.output)


if __name__ == "__main__":
    main()
