"""Test that loads avoid unnecessary shuffles and writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.sample_data import APRIL, FEBRUARY, Sources
from tests.support import assert_same_rows, list_data_files, get_executed_plan, settings
from tiffin.operators import dedupe
from tiffin.plans import schema
from tiffin.plans.detail import run_detail, sources_of
from tiffin.plans.detail_jobs import sales_fact_corrections
from tiffin.plans.staging import STAGING_BY_SOURCE, run_staging, stage_rows
from tiffin.plans.warehouse import Warehouse
from tiffin.quality.audit import report_violations
from tiffin.sources.feeds import DELIVERIES, ORDERS, read_feeds
from tiffin.storage.tables import SINGLE_PARTITION, Table, TableSpec, by_month
from tiffin.streaming.runner import StreamJob, publish_and_process

NOTES = TableSpec("notes", "id bigint, day date, text string", ("id",), by_month("day"))


def create_notes_df(spark, start: int, end: int, text: str = "old") -> DataFrame:
    return spark.range(start, end).selectExpr(
        "id", "DATE '2024-01-05' AS day", f"'{text}' AS text"
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each hash-partitioned shuffle in the plan of ``df``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: hashpartitioning", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def recorded_shuffles(spark, broadcast_up_to: str = "-1") -> Iterator[list[set[str]]]:
    """Record ``get_shuffle_columns`` for every DataFrame written to Parquet inside the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}
    with pytest.MonkeyPatch.context() as patch, settings(spark, broadcast_conf):
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


def filter_shuffles_with_columns(
    shuffles: list[set[str]], *columns: str
) -> list[set[str]]:
    return [
        shuffle_columns
        for shuffle_columns in shuffles
        if shuffle_columns.issuperset(columns)
    ]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    notes_table = Table(spark, str(tmp_path), NOTES)
    notes_table.upsert(create_notes_df(spark, 0, 5000))
    return notes_table


def test_append_to_monthly_partition_uses_zstd_and_avoids_shuffle(spark, table):
    with recorded_shuffles(spark) as shuffles:
        table.append(create_notes_df(spark, 5000, 5010))
    assert not shuffles
    chunks = (
        pq.read_metadata(file).row_group(0).column(0)
        for file in list_data_files(table.location)
    )
    assert {chunk.compression for chunk in chunks} == {"ZSTD"}


@pytest.mark.parametrize("method", ["upsert", "merge"])
def test_writing_mostly_new_keys_does_not_shuffle_text_column(spark, table, method):
    batch_df = create_notes_df(spark, 4999, 30_000, "new")
    scope_args = [batch_df.select("id")] if method == "merge" else []
    with recorded_shuffles(spark, broadcast_up_to="4k") as shuffles:
        getattr(table, method)(batch_df, *scope_args)
    assert shuffles and not filter_shuffles_with_columns(shuffles, "text")
    assert_same_rows(
        table.read().groupBy("text").count(), [("old", 4999), ("new", 25_001)]
    )


@pytest.fixture(scope="module")
def two_orders(tmp_path_factory) -> str:
    """Source tables with a paid and delivered order in January and another in April."""
    sources = Sources().parties().order().delivery().transaction()
    sources.order("new", order_date=APRIL, update_ts=APRIL, fetched_at=APRIL)
    sources.delivery("new", APRIL, delivery_ts=APRIL).transaction("new", event_ts=APRIL)
    return sources.write(tmp_path_factory.mktemp("two_orders"))


@pytest.mark.parametrize("limit", [1, 2], ids=["many", "few"])
def test_dedupe_keeps_first_row_per_key_regardless_of_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(dedupe, "FEW_REPEATS", limit)
    rows = [("a", 2), ("a", 1), ("a", 1), ("b", 5), (None, 4), (None, 3), ("", 6)]
    df = spark.createDataFrame(rows, "key string, value int")
    assert_same_rows(
        dedupe.first_of_few_repeats(df, ["key"], ["value"]),
        [("a", 1), ("b", 5), (None, 3), ("", 6)],
    )


def test_sales_corrections_shuffle_only_for_comparison(spark, two_orders):
    corrections_df = sales_fact_corrections(spark, two_orders)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(get_shuffle_columns(corrections_df)) == 2
    assert_same_rows(corrections_df, [("new", "p", "inserted", None, None, 1, 100)])


def test_stream_stages_unique_deliveries_without_shuffling_payload(spark, two_orders):
    def stage_batch(load, batch) -> None:
        stage_rows(load.warehouse, DELIVERIES, batch[DELIVERIES], load.number)

    job = StreamJob((DELIVERIES,), stage_batch)
    warehouse = Warehouse.at(spark, None)
    with recorded_shuffles(spark) as shuffles:
        publish_and_process(job, warehouse, read_feeds(spark, two_orders, job.sources))
    assert shuffles and not filter_shuffles_with_columns(shuffles, "object_value")
    staged_df = warehouse[schema.STG_DELIVERIES].read()
    assert_same_rows(staged_df.select("object_id"), [("d-o",), ("d-new",)])


def test_fetching_mostly_missing_keys_avoids_shuffle(spark, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        fetched_df = table.fetch(spark.range(4999, 30_000))
        assert not get_shuffle_columns(fetched_df)
    assert_same_rows(fetched_df.select("id", "text"), [(4999, "old")])


def test_audit_distinguishes_tables_without_shuffling_owner_column(
    spark, tmp_path, table
):
    parents = {"note_id": NOTES}
    spec = TableSpec(
        "tags", "id bigint, note_id bigint", ("id",), SINGLE_PARTITION, parents=parents
    )
    Table(spark, str(tmp_path), spec).append(
        spark.createDataFrame([(1, 1), (-1, -1)], spec.schema)
    )
    with recorded_shuffles(spark) as shuffles:
        violations_df = report_violations(spark, str(tmp_path), [spec, NOTES])
    assert shuffles and not filter_shuffles_with_columns(shuffles, "owner")
    assert_same_rows(violations_df, [("tags", "orphan:note_id", '{"id":-1}')])


def test_order_staging_sorts_by_hash_and_does_not_shuffle_json(spark, tmp_path):
    sources = (
        Sources().order(update_ts=APRIL).order().order("other", update_ts=FEBRUARY)
    )
    feed_df = ORDERS.read(spark, sources.write(tmp_path))
    warehouse = Warehouse.at(spark, None)
    assert re.search(
        r"\bhash\(order_id", get_executed_plan(STAGING_BY_SOURCE[ORDERS].shape(feed_df))
    )
    with recorded_shuffles(spark) as shuffles:
        stage_rows(warehouse, ORDERS, feed_df, 1)
    assert len(shuffles) == 1 and not filter_shuffles_with_columns(
        shuffles, "object_value"
    )
    staged_df = warehouse[schema.STG_ORDERS].read().select("object_id", "update_ts")
    assert_same_rows(staged_df, [("o", APRIL), ("other", FEBRUARY)])


def test_parsed_batch_keeps_selected_fields_but_validates_all(spark, tmp_path):
    feed_df = DELIVERIES.read(
        spark, Sources().delivery("a").delivery("b", rate=9).write(tmp_path)
    )
    parsed_df = DELIVERIES.parsed_once(feed_df, ["order_id"])
    assert_same_rows(DELIVERIES.sound(parsed_df).drop(*feed_df.columns), [("a",)])
    assert [row.reasons for row in DELIVERIES.unsound(parsed_df).collect()] == [
        ["rate:out_of_range"]
    ]


def test_delivery_batch_loads_only_downstream_tables(spark, tmp_path, caplog):
    source_dir = (
        Sources()
        .parties()
        .order()
        .delivery()
        .delivery("o", APRIL, rate=2)
        .write(tmp_path)
    )
    warehouse = Warehouse.at(spark, None)
    facts = [schema.FCT_ORDER_DELIVERY]
    feeds = read_feeds(spark, source_dir, sources_of(facts))
    run_staging(warehouse, feeds, FEBRUARY)
    run_detail(warehouse, facts)
    run_staging(warehouse, feeds)
    caplog.clear()
    with caplog.at_level("INFO", "tiffin.plans.detail"):
        run_detail(warehouse, [schema.DM_DELIVERIES])
        run_detail(warehouse, facts)
    assert caplog.messages == [
        "Load 2 is in dm_deliveries",
        "Load 2 is in fct_order_delivery",
    ]
    assert {
        cursor.load_no for cursor in warehouse.cursors(schema.DETAIL).read().values()
    } == {2}
    assert_same_rows(warehouse[facts[0]].read().select("order_key", "rate"), [("o", 2)])
