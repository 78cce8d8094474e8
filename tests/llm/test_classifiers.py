"""Test the quality and language classifiers by their accuracy on held-out text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    LANGUAGES,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
)
from tiffin.llm.frames import collect_balanced_sample, read_table
from tiffin.llm.language import fit_language_model
from tiffin.llm.quality import fit_linear_svm, fit_quality_model
from tiffin.llm.queries import document_languages, quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("string(id) AS text", "int(id < 300) AS label")
    texts, labels = collect_balanced_sample(df, 200, 10**6)
    assert len(texts) <= 200 and min(Counter(labels).values()) > 70
    assert (texts, labels) == collect_balanced_sample(df.repartition(3), 200, 10**6)
    assert sum(map(len, collect_balanced_sample(df, 10**5, 1000)[0].to_pylist())) < 1200


def test_coordinate_descent_finds_maximum_margin():
    features = [(np.array([0]), np.array([value])) for value in (-3.0, -0.5, 0.5, 2.0)]
    weights, bias = fit_linear_svm(features, np.array([-1, -1, 1, 1]), 100, 500, 1e-9)
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-6)


def test_quality_model_has_high_recall_on_held_out_docs(spark, medium_tables):
    scored_df = quality_scores(spark, medium_tables).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    recalls = (
        labelled_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(0)
    # Simulate low-quality text by inserting symbols between words.
    rows = [
        (n, generate_text(rng, 40).replace(" ", " " if n % 2 else "### "))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (1, 0),
        (60, 1),
        (61, None),
        (None, 1),
    ]
    long_text = generate_text(rng, 200_000)
    rows += [
        (60, None),
        (61, ""),
        (62, long_text),
        (63, long_text.replace(" ", "### ")),
        (None, "x"),
        rows[2],
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    model = fit_quality_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[60] == scores[61] and scores[63] < 0.5 < scores[62]


def test_quality_model_handles_empty_labels_and_input(spark):
    docs = create_docs_df(spark, [(1, "some text")])
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert docs.select(model.score("text")).first()[0] == 0.5
    assert docs.limit(0).select(model.score("text")).collect() == []


def test_language_id_is_accurate_on_held_out_docs(spark, medium_tables):
    predictions_df = document_languages(spark, medium_tables).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    accuracy, confidence, rejection_rate = joined_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    ).first()
    assert (
        accuracy >= 0.98 and abs(confidence - accuracy) < 0.03 and rejection_rate < 0.02
    )


def test_rejects_low_confidence_unknown_language_and_non_alphabetic_text(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 60, language), language) for language in LANGUAGES * 30]
    rows += [
        (None, "aa"),
        ("", "aa"),
        ("123", "bb"),
        (generate_text(rng, 9), None),
        rows[0],
    ]
    train_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    model = fit_language_model(train_df)
    texts = [generate_text(rng, 12, language).upper() for language in LANGUAGES]
    texts += [f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 200_000, 'bb')}"]
    texts += ["ελληνικά γράμματα που δεν έμαθε ποτέ ka lo", "q", None, "", "12 € …"]
    test_df = create_docs_df(spark, enumerate(texts)).coalesce(1)
    predictions = [row[0] for row in test_df.select(model.identify("text")).collect()]
    assert [prediction.lang for prediction in predictions[:4]] == [*LANGUAGES, "bb"]
    assert [prediction.rejected for prediction in predictions] == [False] * 4 + [
        True
    ] * 5
    assert all(prediction.lang in LANGUAGES for prediction in predictions[4:6])
    assert [prediction[:2] for prediction in predictions[6:]] == [("und", 0.0)] * 3


def test_language_id_returns_undetermined_without_training_data(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    docs = create_docs_df(spark, [(1, "some text")])
    assert tuple(docs.select(model.identify("text")).first()[0]) == ("und", 0.0, True)
    assert docs.limit(0).select(model.identify("text")).collect() == []
