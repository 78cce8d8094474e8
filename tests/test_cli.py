from __future__ import annotations

import json

import pytest

from tests.sample_data import APRIL, Sources
from tests.support import list_data_files
from tests.test_sources import make_page_fetcher
from tiffin import cli
from tiffin.jobs import JOBS
from tiffin.sources import settings as source_settings
from tiffin.sources.feeds import DELIVERIES, ORDERS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args: object) -> str:
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def source(spark, tmp_path) -> str:
    return (
        Sources()
        .parties()
        .order()
        .delivery(tip_sum=10)
        .transaction()
        .write(tmp_path / "in")
    )


def test_strict_audit_fails_on_negative_reward(spark, run, tmp_path):
    source = (
        Sources()
        .parties()
        .order()
        .transaction(lines=[("p", 90, 0)])
        .write(tmp_path / "in")
    )
    assert "|-15.00|" in run("settlement", "--source", source, "--output", tmp_path)
    with pytest.raises(SystemExit, match="1 violations"):
        run("audit", "--warehouse", tmp_path, "--strict")


def test_job_writes_result_to_parquet(run, source, tmp_path):
    assert "|u|u|1|" in run(
        "job", "user_identity_clusters", "--source", source, "--output", tmp_path
    )
    assert list(tmp_path.glob("results/user_identity_clusters/*/*.parquet"))


def test_job_accepts_and_validates_parameters(run, source, tmp_path):
    job_args = (
        "job",
        "restaurant_demand_forecast",
        "--source",
        source,
        "--output",
        tmp_path,
    )
    output = run(*job_args, "--set", "first_day=2025-06-01", "--set", "horizon=2")
    assert output.count("|r|2025-06-0") == 2
    with pytest.raises(SystemExit, match="first_day"):
        run(*job_args, "--set", "last_day=2025-06-01")


def test_backfill_updates_ledger_and_incremental_load_resumes(
    run, tmp_path, monkeypatch
):
    sources = (
        Sources()
        .parties()
        .order()
        .delivery(tip_sum=10)
        .order("missed")
        .order("elsewhere")
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert "|209.50|" in run(
        "run", "--source", sources.write(tmp_path / "in"), *warehouse_args
    )

    api_data = (
        Sources()
        .delivery(tip_sum=20)
        .delivery("missed", tip_sum=100)
        .delivery("elsewhere")
    )
    records = [
        {**json.loads(row["payload"]), "restaurant": restaurant}
        for row, restaurant in zip(api_data.rows[DELIVERIES], "rrx")
    ]
    monkeypatch.setattr(
        source_settings, "HttpPages", lambda *_: make_page_fetcher(records)
    )
    api_config = {
        "start": "2024-01-01",
        "sources": {"delivery_feed": "https://api.invalid"},
    }
    (tmp_path / "api.json").write_text(json.dumps({"deliveries": api_config}))
    backfill_args = (
        "backfill",
        *warehouse_args,
        "--settings",
        tmp_path / "api.json",
        "--to",
        "2024-01-12",
    )
    assert "|2|200.00|314.00|" in run(*backfill_args, "--restaurant", "r")
    files_before = list_data_files(tmp_path / "warehouse")
    assert "0deliveries" in run(*backfill_args, "--restaurant", "r")
    assert list_data_files(tmp_path / "warehouse") == files_before

    updated_source = sources.delivery("missed", APRIL, tip_sum=0).write(
        tmp_path / "later"
    )
    assert "|2|200.00|219.00|" in run(
        "run", "--source", updated_source, *warehouse_args
    )


def test_stream_processes_available_files(spark, run, source, tmp_path):
    ORDERS.read(spark, source).write.parquet(
        f"{tmp_path}/inbox/order_feed.parquet/load_no=1"
    )
    path_args = ("--source", tmp_path / "inbox", "--output", tmp_path)
    run("stream", "orders", *path_args, "--batch-bytes", 9999)
    assert spark.read.parquet(f"{tmp_path}/state/orders").first().order_key == "o"


def test_jobs_command_lists_all_jobs(run):
    assert [line.split(":")[0] for line in run("jobs").splitlines()] == list(JOBS)
