from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, list_data_files
from tiffin.operators.rules import not_negative
from tiffin.quality.audit import report_violations
from tiffin.storage.cursors import Cursor, CursorStore
from tiffin.storage.folders import list_folder, materialize, scratch_space
from tiffin.storage.tables import SINGLE_PARTITION, Table, TableSpec, by_month

JAN, FEB, MAR = (date(2024, month, 5) for month in (1, 2, 3))

AMOUNTS = TableSpec(
    "amounts",
    "id int, day date, revision int, amount int",
    key=("id",),
    partitioning=by_month("day"),
    version=("revision",),
    checks=(not_negative("negative_amount", "amount"),),
    defaults={"amount": 0},
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, AMOUNTS.columns)


@pytest.fixture
def table(spark, tmp_path, rows):
    amounts_table = Table(spark, str(tmp_path), AMOUNTS)
    amounts_table.upsert(
        rows((1, JAN, 5, 10), (2, FEB, 5, 20), (3, FEB, 5, 30), (3, MAR, 4, 0))
    )
    return amounts_table


def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(table, rows):
    january_files = list_data_files(f"{table.location}/period=202401")
    table.upsert(
        rows((1, MAR, 4, 11), (2, MAR, 6, 21), (2, FEB, 1, 0), (4, FEB, 1, 40))
    )
    assert_same_rows(
        table.read(),
        [(1, JAN, 5, 10), (2, MAR, 6, 21), (3, FEB, 5, 30), (4, FEB, 1, 40)],
    )
    assert (
        january_files
        and list_data_files(f"{table.location}/period=202401") == january_files
    )


@pytest.mark.parametrize(
    ("version", "amounts"), [(("revision",), [10, 20, 31]), ((), [11, 21, 31])]
)
def test_single_partition_upsert_follows_version_rules(
    spark, tmp_path, rows, version, amounts
):
    table = Table(
        spark,
        str(tmp_path),
        replace(AMOUNTS, partitioning=SINGLE_PARTITION, version=version),
    )
    table.upsert(
        rows((0, JAN, 5, 0), (1, JAN, 5, 10), (2, JAN, 5, 20), (3, JAN, 5, 30))
    )
    table.upsert(
        rows((1, JAN, 4, 11), (2, JAN, 5, 21), (3, JAN, 6, 31), (4, JAN, 1, 40))
    )
    assert_same_rows(
        table.read().select("id", "amount"), list(enumerate([0, *amounts, 40]))
    )


def test_repeated_or_empty_upsert_writes_no_files(table, rows):
    files_before = list_data_files(table.location)
    table.upsert(rows((1, JAN, 5, 10)))
    table.upsert(rows())
    assert list_data_files(table.location) == files_before


def test_inserting_new_keys_does_not_rewrite_existing_files(table, rows):
    files_before = list_data_files(table.location)
    table.upsert(rows((4, JAN, 1, 40)))
    table.insert_new(rows((4, FEB, 9, 41), (5, FEB, 1, 50)).drop("amount"))
    assert files_before < list_data_files(table.location)
    assert_same_rows(table.read().filter("id > 3"), [(4, JAN, 1, 40), (5, FEB, 1, 0)])


def test_partition_is_cleared_when_last_row_is_removed(table, rows):
    table.upsert(rows((1, FEB, 6, 10)))
    assert table.read([202401]).isEmpty()
    table.merge(rows(), scope=rows((0, FEB, 0, 0)).select("day"))
    assert table.read().isEmpty()


def test_merge_deletes_only_within_scope(table, rows):
    table.merge(rows((3, FEB, 0, 31)), scope=rows((0, FEB, 0, 0)).select("day"))
    assert_same_rows(table.read(), [(1, JAN, 5, 10), (3, FEB, 0, 31)])
    table.merge(table.read().filter("id = 3"), scope=None)
    assert_same_rows(table.read(), [(3, FEB, 0, 31)])


def test_strict_table_rejects_batch_with_one_invalid_row(spark, tmp_path, table, rows):
    files_before = list_data_files(table.location)
    strict_table = Table(spark, str(tmp_path), AMOUNTS, strict=True)
    with pytest.raises(Exception, match="amounts breaks: negative_amount"):
        strict_table.upsert(rows((1, FEB, 6, 11), (9, FEB, 1, -1)))
    assert list_data_files(table.location) == files_before


def test_append_ignores_uncommitted_files_from_killed_job(table, rows):
    stale_dir = Path(
        table.location, "_temporary/0/task_202401010000_0001_m_000000/period=202403"
    )
    stale_dir.mkdir(parents=True)
    shutil.copy(min(list_data_files(f"{table.location}/period=202401")), stale_dir)
    table.append(rows((4, MAR, 1, 40)))
    assert_same_rows(table.read([202403]), [(4, MAR, 1, 40)])


def test_create_exposes_schema_to_plain_parquet_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), AMOUNTS)
    table.create()
    assert spark.read.parquet(table.location).drop("period").schema == AMOUNTS.schema
    table.upsert(rows((1, JAN, 1, 1)))
    table.create()
    assert_same_rows(spark.read.parquet(table.location), [(1, JAN, 1, 1, 202401)])


def test_daily_table_rewrites_and_fetches_only_matching_partitions(
    spark, tmp_path, rows
):
    Table(spark, str(tmp_path), AMOUNTS).create(daily=True)
    table = Table(spark, str(tmp_path), AMOUNTS)
    table.create()
    table.upsert(rows((1, JAN, 1, 10), (2, date(2024, 1, 6), 1, 20)))
    jan_5_files = list_data_files(f"{table.location}/period_day=20240105")
    table.upsert(rows((2, date(2024, 1, 7), 2, 21)))
    assert jan_5_files and jan_5_files < list_data_files(table.location)
    fetched = table.fetch(rows((2, JAN, 0, 0)).select("id"))
    assert_same_rows(fetched.select("id", "amount"), [(2, 21)])
    assert {Path(uri).parent.name for uri in fetched.inputFiles()} == {
        "period_day=20240107"
    }


def test_audit_reports_null_range_duplicate_and_orphan_violations(
    spark, tmp_path, table
):
    notes_spec = TableSpec(
        "notes",
        "id int, name string, amount_id int",
        key=("name",),
        partitioning=SINGLE_PARTITION,
        checks=(not_negative("negative_id", "id"),),
        parents={"amount_id": AMOUNTS},
    )
    notes_table = Table(spark, str(tmp_path), notes_spec)
    note_rows = [(1, "a", 1), (1, "b", None), (-2, "c", 1), (3, "a", 77)]
    notes_table.append(spark.createDataFrame(note_rows, notes_spec.columns))
    assert_same_rows(
        report_violations(spark, str(tmp_path), [notes_spec, AMOUNTS]),
        [
            ("notes", "null_value", '{"name":"b"}'),
            ("notes", "negative_id", '{"name":"c"}'),
            ("notes", "orphan:amount_id", '{"name":"a"}'),
            ("notes", "duplicate_key", '{"name":"a"}'),
            ("notes", "duplicate_id", '{"id":1}'),
        ],
    )
    notes_table.merge(
        spark.createDataFrame(note_rows[:1], notes_spec.columns), scope=None
    )
    assert report_violations(spark, str(tmp_path), [notes_spec]).isEmpty()


def test_cursors_are_saved_independently(spark, tmp_path):
    cursor_a = Cursor(1, -(2**40), datetime(2024, 3, 10, 2, 30, 0, 1))
    CursorStore(spark, str(tmp_path), "stg").save({"a": cursor_a, "b": Cursor(1, 0)})
    CursorStore(spark, str(tmp_path), "stg").save({"b": Cursor(2)})
    saved = CursorStore(spark, str(tmp_path), "stg").read()
    assert (saved["a"], saved["b"], saved["never run"]) == (
        cursor_a,
        Cursor(2),
        Cursor(),
    )


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_list_folder_returns_visible_names_verbatim(spark, tmp_path):
    visible_names = ["day=1", "name=a b, c%20d", "two\nlines"]
    for name in (*visible_names, "_temporary", ".hidden"):
        (tmp_path / name).mkdir()
    assert sorted(list_folder(spark, str(tmp_path))) == visible_names
    assert not list(list_folder(spark, str(tmp_path / "day=1")))
    assert not list(list_folder(spark, str(tmp_path / "missing")))
