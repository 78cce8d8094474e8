"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import LANGUAGES, generate_text, with_conflicting_columns
from tiffin.storage.folders import list_folder, materialize, scratch_path, scratch_space

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 40)
    shared_passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 80)
    spark.createDataFrame([(0, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    texts = {n: generate_text(rng, 100, LANGUAGES[n % 3]) for n in range(60)}
    texts[0] += f"\n{shared_passage}"
    texts |= {
        60: None,
        63: "",
        66: "1234 !!",
        69: texts[3].upper(),
        72: f"{shared_passage}\n{unique_text}",
    }
    texts |= {
        75: f"{generate_text(rng, 50)} {benchmark_text}",
        78: generate_text(rng, 50_000),
    }
    rows = [
        (
            n,
            text,
            LANGUAGES[n % 3] if n < 50 else None,
            ["web", None][n % 2],
            len(text or ""),
        )
        for n, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1], DOCS_SCHEMA)
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [(60, 63, 66), (69,), (), (75,)], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        if name == "substring_dedup":
            texts[72] = unique_text
        assert docs.dtypes == input_df.dtypes
        assert dict(docs.select("doc_id", "text").collect()) == texts
    assert docs.filter("n_chars = length(text)").count() == len(texts)
    mix_rows = (
        mix_stage(spark, docs, str(tmp_path))
        .select("doc_id", "epoch", "source")
        .collect()
    )
    assert len(set(mix_rows)) == len(mix_rows) and {row.source for row in mix_rows} == {
        "web",
        None,
    }
    assert {row.doc_id for row in mix_rows} <= texts.keys()


def test_writes_mix_once_in_order_and_cleans_up_intermediate_tables(
    spark, small_tables, tmp_path
):
    with scratch_space(spark):
        mix_df = corpus_pipeline.run(spark, small_tables, str(tmp_path / "mix"))
        checkpoints = list(list_folder(spark, scratch_path(spark).rpartition("/")[0]))
    assert len(checkpoints) == len(corpus_pipeline.STAGES) - 1
    files = sorted((tmp_path / "mix").glob("*.parquet"))
    positions = [
        pos for file in files for pos in pq.read_table(file)["position"].to_pylist()
    ]
    assert positions == sorted(set(positions))
    assert mix_df.count() == len(positions) > 0


def test_language_filter_keeps_all_docs_in_unlabelled_corpus(spark, tmp_path):
    rng = random.Random(0)
    docs = spark.createDataFrame(
        [(n, generate_text(rng, 50), None, "web", 0) for n in range(5)], DOCS_SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 5


def test_empty_input_returns_empty_mix(spark, tmp_path):
    for name, schema in (("documents", DOCS_SCHEMA), ("benchmark", BENCHMARK_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
