"""Predefined jobs that each apply one corpus operator to a full table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2

from tiffin.llm.decontamination import as_completion_items, find_leaks
from tiffin.llm.embeddings import find_near_duplicate_vectors
from tiffin.llm.frames import read_table
from tiffin.llm.language import fit_language_model
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.quality import fit_quality_model
from tiffin.llm.simhash import cluster_near_duplicates
from tiffin.llm.substrings import remove_duplicate_spans
from tiffin.llm.token_counts import WordPieceAutomaton, token_counts
from tiffin.llm.urls import UrlRule, classify_urls, looks_like_junk
from tiffin.llm.words import normalize_whitespace

URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
VOCABULARY_FILE = "piece_bpe_32k.model"


def _is_holdout(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the fold held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_holdout(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document for benchmark contamination and report the matching item."""
    items = as_completion_items(read_table(spark, folder, "benchmark"))
    return find_leaks(read_table(spark, folder, "documents"), items)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document and hash each remaining text."""
    deduped = remove_duplicate_spans(read_table(spark, folder, "documents"))
    digest = sha2(normalize_whitespace("text"), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template's junk rate."""
    return classify_urls(
        read_table(spark, folder, "pages"), looks_like_junk("html"), URL_RULES
    )


def document_tokens(
    spark: SparkSession, folder: str, vocab_path: str | None = None
) -> DataFrame:
    """Count WordPiece tokens per document, using a ``$TOKENIZER_DIR`` vocabulary by default."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts = token_counts("text", WordPieceAutomaton.from_file(path))
    doc_counts = read_table(spark, folder, "documents").select(
        "doc_id", counts.alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and report the words sampled per document."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).account()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_holdout(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within Hamming distance 2."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))
