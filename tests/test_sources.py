"""Test the source readers without external services. All URLs and credentials are dummy values."""

from __future__ import annotations

import io
import json
import subprocess
import sys
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.sample_data import APRIL, FEBRUARY, JANUARY
from tests.support import assert_same_rows, list_data_files, get_executed_plan
from tiffin.sources.document_store import Collection, pull_documents, undated_documents
from tiffin.sources.documents import changed_order_headers, export_lines, read_export
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    OUTBOX,
    RESTAURANTS,
    USERS,
)
from tiffin.sources.increments import read_increment
from tiffin.sources.settings import connectors_from_json
from tiffin.storage.cursors import Cursor
from tiffin.storage.tables import Table


def make_page_fetcher(records: list[dict], max_page_size: int = 50):
    """Build a fake API fetcher that returns at most ``max_page_size`` records per page."""

    def fetch(params) -> str:
        if None in params.values():
            raise ValueError("a null parameter was sent")
        start = params.get("from", "")
        end = params.get("to", "z")
        matches = [
            record
            for record in records
            if start <= record.get("delivery_ts", "") < end
            and params.get("restaurant_id") in (None, record.get("restaurant"))
        ]
        return json.dumps(
            matches[params["offset"] :][: min(params["limit"], max_page_size)]
        )

    return fetch


@pytest.mark.parametrize(
    "source", [ORDERS, RESTAURANTS, USERS], ids=lambda source: source.name
)
def test_export_round_trips(spark, messy_tables, tmp_path, source):
    source_df = source.read(spark, messy_tables)
    export_lines(source, source_df).select("line").write.text(str(tmp_path / "export"))
    documents_df, corrupt_df = read_export(spark, source, str(tmp_path / "export"))
    assert_same_rows(documents_df, source_df.drop("fetched_at"))
    assert corrupt_df.isEmpty()


def test_read_export_parses_extended_json_and_zoned_timestamps(spark, tmp_path):
    document = {
        "_id": {"$oid": "65a1"},
        "name": 'The {"$oid": "x"} Diner',
        "menu": [{"_id": {"$oid": "65b2"}, "price": {"$numberDecimal": "12345678.90"}}],
        "update_ts": {"$date": "2024-01-10T12:00:00Z"},
    }
    (tmp_path / "menus.json").write_text(json.dumps(document))
    documents_df, _ = read_export(spark, RESTAURANTS, str(tmp_path / "menus.json"))
    expected_menu = [("65b2", None, None, Decimal("12345678.90"))]
    assert_same_rows(
        documents_df, [(None, "65a1", document["name"], expected_menu, JANUARY)]
    )


def test_corrupt_export_lines_are_quarantined_with_raw_text(spark, tmp_path):
    corrupt = ['{"_id": "cut", "update_ts": "2024-03-01T00:00:00"', "not json"]
    valid = [
        '{"_id": "at the cursor", "update_ts": "2024-02-20T12:00:00"}',
        '{"_id": "new", "update_ts": "2024-02-20T12:00:00.000001", "order_items": [null]}',
    ]
    (tmp_path / "orders.json").write_text("\n".join([*valid, "", *corrupt]))
    headers_df = changed_order_headers(
        spark, str(tmp_path / "orders.json"), FEBRUARY, str(tmp_path / "bad")
    )
    assert_same_rows(
        headers_df.select("order_id", "restaurant_id", "item_count"), [("new", None, 1)]
    )
    assert {
        row.line for row in spark.read.parquet(str(tmp_path / "bad")).collect()
    } == set(corrupt)


def test_incremental_read_pushes_down_filter_and_keeps_cursor_when_empty(
    spark, small_tables
):
    outbox_df = OUTBOX.read(spark, small_tables)
    full_batch = read_increment(OUTBOX, outbox_df, Cursor())
    assert full_batch.row_count == outbox_df.count()
    last_batch = read_increment(
        OUTBOX, outbox_df, Cursor(1, full_batch.last_position - 1)
    )
    assert last_batch.row_count == 1 and "GreaterThan(id," in get_executed_plan(
        last_batch.rows
    )
    empty_batch = read_increment(OUTBOX, outbox_df, Cursor(1, full_batch.last_position))
    assert (empty_batch.rows.count(), empty_batch.last_position) == (
        0,
        full_batch.last_position,
    )


def test_pull_documents_pushes_down_time_filter_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "out")
    users = Collection("u", USERS, "parquet", {"path": f"{tmp_path}/u"})

    def append_and_pull(*documents: tuple):
        new_df = spark.createDataFrame(documents, "_id string, update_ts timestamp_ntz")
        new_df.write.mode("append").parquet(users.options["path"])
        return pull_documents(spark, root, [users]).select("object_id", "cursor_after")

    initial_df = append_and_pull(("a", JANUARY), ("b", JANUARY), ("undated", None))
    assert_same_rows(initial_df, [("a", JANUARY), ("b", JANUARY)])
    assert_same_rows(append_and_pull(("c", APRIL)), [("c", APRIL)])
    files_before = list_data_files(root)
    assert append_and_pull().isEmpty() and list_data_files(root) == files_before
    assert Table(spark, root, undated_documents("u")).read().count() == 1
    assert "GreaterThan(update_ts," in get_executed_plan(
        users.changed_after(spark, JANUARY)
    )


def test_connector_settings_resolve_secrets_from_environment(monkeypatch):
    monkeypatch.setenv("SAMPLE_SECRET", "made-up")
    settings = {
        "bonuses": {
            "database": {
                "url": "jdbc:sample",
                "properties": {"password": "$SAMPLE_SECRET"},
            },
            "sources": {"bonus_outbox": "outbox"},
        },
        "orders": {
            "connector": "store",
            "overlap_hours": 2,
            "sources": {"user_feed": "users"},
        },
        "deliveries": {
            "headers": {"Key": "$SAMPLE_SECRET"},
            "start": "2024-01-01",
            "sources": {
                "delivery_feed": "https://api.invalid/d",
                "courier_feed": "https://api.invalid/c",
            },
        },
    }
    outbox, users, deliveries, couriers = connectors = connectors_from_json(
        json.dumps(settings)
    )
    assert (
        outbox.database.properties["password"]
        == couriers.fetch.headers["Key"]
        == "made-up"
    )
    assert (users.overlap, deliveries.start) == (
        timedelta(hours=2),
        datetime(2024, 1, 1),
    )
    assert "made-up" not in repr(connectors)
