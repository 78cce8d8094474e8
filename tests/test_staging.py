from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.sample_data import APRIL, DECEMBER, FEBRUARY, Sources
from tests.support import assert_same_rows, list_data_files, connect_duckdb
from tiffin.equivalent_sql import load_equivalent_sql
from tiffin.plans import schema, staging_jobs
from tiffin.plans.staging import InvalidBatchError, run_staging, write_staging
from tiffin.plans.warehouse import Warehouse, warehouse_init
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    OUTBOX,
    RESTAURANTS,
    USERS,
    read_feeds,
)
from tiffin.sources.rejects import rejected_rows


def as_json_value(value: object) -> object:
    if isinstance(value, dict):
        return [(key, as_json_value(value[key])) for key in sorted(value)]
    if isinstance(value, list):
        return [as_json_value(entry) for entry in value]
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else value
    )


@pytest.mark.parametrize(
    ("job", "source", "sound_rows", "key"),
    [
        (staging_jobs.stg_orders_load, ORDERS, "sound_orders", "order_id"),
        (
            staging_jobs.stg_restaurants_load,
            RESTAURANTS,
            "sound_restaurants",
            "restaurant_id",
        ),
        (staging_jobs.stg_users_load, USERS, "sound_users", "user_id"),
    ],
    ids=["orders", "restaurants", "users"],
)
def test_staged_json_matches_latest_document(
    spark, messy_tables, job, source, sound_rows, key
):
    connection = connect_duckdb(messy_tables)
    valid_rows = connection.sql(load_equivalent_sql(sound_rows)).order("update_ts, seq")
    column_to_field = {key: "_id", "order_date": "date", "order_user": "user"}
    field_names = [column_to_field.get(name, name) for name in source.schema.names[2:]]
    expected = {}
    for seq, _, *values in valid_rows.fetchall():
        document = dict(zip(field_names, values))
        expected[document["_id"]] = (
            as_json_value(document),
            document["update_ts"],
            seq,
        )

    staged_rows = job(spark, messy_tables).collect()
    assert len(staged_rows) == len(expected) > 0
    for object_id, payload, *metadata in staged_rows:
        document = json.loads(payload, object_pairs_hook=list, parse_float=Decimal)
        assert (document, *metadata) == expected[object_id]
        assert "\\u" not in payload


def test_upsert_preserves_ids_and_skips_write_without_new_data(spark, tmp_path):
    sources = Sources().order(final_status="OPEN").courier()
    sources.order(update_ts=APRIL, fetched_at=APRIL).courier(
        name="Renamed", fetched_at=APRIL
    )
    sources.order(final_status="COOKING", update_ts=DECEMBER, fetched_at=APRIL)
    feeds = read_feeds(spark, sources.write(tmp_path / "in"), [ORDERS, COURIERS])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    snapshots = []
    for cutoff in (FEBRUARY, None):
        run_staging(warehouse, feeds, cutoff)
        tables = (warehouse[spec] for spec in (schema.STG_ORDERS, schema.STG_COURIERS))
        snapshots.append([row for table in tables for row in table.read().collect()])
    order, courier = snapshots[1]
    assert [row.id for row in snapshots[0]] == [order.id, courier.id]
    assert "CLOSED" in order.object_value and "Renamed" in courier.object_value
    assert warehouse.cursors(schema.STAGING).read()[COURIERS.name].last_position is None

    files_before = list_data_files(warehouse.root)
    assert run_staging(warehouse, feeds) == {}
    assert list_data_files(warehouse.root) == files_before


def test_failure_before_cursor_commit_does_not_duplicate_rows_or_rejects(
    spark, tmp_path
):
    sources = (
        Sources()
        .event("a", APRIL)
        .event("b", None)
        .event("c")
        .event(None)
        .event("d", APRIL)
    )
    feeds = read_feeds(spark, sources.write(tmp_path / "in"), [OUTBOX])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert run_staging(warehouse, feeds, FEBRUARY)[OUTBOX].rows_read == 2
    write_staging(warehouse, feeds)
    assert run_staging(warehouse, feeds)[OUTBOX].rows_read == 3
    staged_df = warehouse[schema.STG_EVENTS].read()
    assert_same_rows(
        staged_df.select("event_type", "load_no"), [("a", 2), ("c", 1), ("d", 2)]
    )
    rejected_df = warehouse[rejected_rows(OUTBOX)].read().select("reasons", "load_no")
    assert_same_rows(rejected_df, [(["no_event_type"], 1), (["no_event_ts"], 2)])


def test_restaging_events_prunes_other_month_partitions(spark, tmp_path):
    sources = Sources().event("old", DECEMBER).event("new", APRIL)
    feeds = read_feeds(spark, sources.write(tmp_path / "in"), [OUTBOX])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    table = warehouse[schema.STG_EVENTS]
    run_staging(warehouse, feeds, FEBRUARY)
    (old_file,) = (tmp_path / "out" / schema.STG_EVENTS.path).rglob("*.parquet")
    # Corrupt the file so that any read of the old month's partition fails.
    old_file.write_bytes(b"not a Parquet file")
    write_staging(warehouse, feeds)
    run_staging(warehouse, feeds)
    assert_same_rows(
        table.read(table.partitions_on([APRIL])).select("event_type"), [("new",)]
    )


def test_courier_is_staged_once_regardless_of_list_position(spark, tmp_path):
    sources = (
        Sources()
        .courier("a", fetched_at=APRIL)
        .courier("b")
        .courier("c", fetched_at=APRIL)
    )
    feeds = read_feeds(spark, sources.courier("d").write(tmp_path / "in"), [COURIERS])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for cutoff in (FEBRUARY, None):
        assert run_staging(warehouse, feeds, cutoff)[COURIERS].rows_read == 2
    journal_df = warehouse[schema.COURIER_JOURNAL].read().select("object_id", "load_no")
    assert_same_rows(journal_df, [("a", 2), ("b", 1), ("c", 2), ("d", 1)])


def test_strict_mode_fails_entire_batch_on_invalid_row(spark, tmp_path):
    input_dir = Sources().delivery("a").delivery("b", rate=6).write(tmp_path / "in")
    warehouse = Warehouse(spark, str(tmp_path / "out"), strict=True)
    with pytest.raises(InvalidBatchError, match="rate:out_of_range"):
        run_staging(warehouse, read_feeds(spark, input_dir, [DELIVERIES]))
    assert not list_data_files(tmp_path / "out/stg")


def test_staging_can_run_for_single_source_system(spark, small_tables):
    report_df = staging_jobs.staging_layer_run(
        spark, small_tables, systems=["deliveries"]
    )
    assert_same_rows(
        report_df.select("source_table"), [("courier_feed",), ("delivery_feed",)]
    )


def test_reinitializing_warehouse_preserves_existing_rows(spark, messy_tables):
    report_rows = warehouse_init(spark, messy_tables).collect()
    row_counts = {(row.layer, row.table_name): row.row_count for row in report_rows}
    assert len(row_counts) == 22
    assert {name: count for name, count in row_counts.items() if count} == {
        ("stg", "bonussystem_ranks"): 3
    }
