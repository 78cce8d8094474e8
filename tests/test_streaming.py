"""Test that streaming results match batch results despite out-of-order data and batch replays."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.sample_data import JANUARY, Sources
from tests.support import assert_same_rows
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.feeds import COURIERS, ORDERS, OUTBOX, USERS, read_feeds
from tiffin.sources.rejects import rejected_rows
from tiffin.streaming import bonuses, deliveries, marts, orders
from tiffin.streaming.runner import StreamJob, publish_and_process, start


def run_roughly(spark, job: StreamJob, folder: str) -> Warehouse:
    """Run two out-of-order batches, failing the second after its merge to force a replay."""

    def apply_and_fail(load, batch) -> None:
        job.apply(load, batch)
        raise RuntimeError("stopped before the batch was committed")

    warehouse = Warehouse.at(spark, None)
    feeds = read_feeds(spark, folder, job.sources)
    first_batch, second_batch = (
        {
            source: df.filter(f"pmod(hash({source.position}), 2) = {bucket}")
            for source, df in feeds.items()
        }
        for bucket in (0, 1)
    )
    publish_and_process(job, warehouse, first_batch)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        publish_and_process(
            StreamJob(job.sources, apply_and_fail), warehouse, second_batch
        )
    publish_and_process(job, warehouse, {})
    return warehouse


@pytest.fixture(scope="module")
def stores(spark, messy_tables) -> dict[str, Warehouse]:
    jobs = {
        "product_history": orders.MENUS_JOB,
        "unfinished_orders": orders.ALERTS_JOB,
        "bonus_totals": bonuses.BONUS_TOTALS_JOB,
        "member_state": bonuses.MEMBERS_JOB,
        "matched_deliveries": deliveries.MATCH_JOB,
        "hourly_deliveries": deliveries.HOURLY_JOB,
        "courier_ledger": marts.ledger_job(),
        "settlement_report": marts.settlement_job(),
    }
    tasks = (partial(run_roughly, spark, job, messy_tables) for job in jobs.values())
    return dict(zip(jobs, run_concurrently(spark, tasks)))


def test_replayed_batch_does_not_duplicate_rejected_rows(spark, stores, messy_tables):
    rejected_df = (
        stores["unfinished_orders"][rejected_rows(ORDERS)].read().drop("load_no")
    )
    assert_same_rows(rejected_df, ORDERS.unsound(ORDERS.read(spark, messy_tables)))


def test_duplicate_event_loses_tiebreak_when_original_arrives_late(spark, tmp_path):
    sources = Sources()
    for balance in (10, 20, 10):
        sources.event("user_balance", user_id=1, balance=balance)
    outbox_df = OUTBOX.read(spark, sources.write(tmp_path))
    original_id = sources.rows[OUTBOX][0]["id"]
    warehouse = Warehouse.at(spark, None)
    for predicate, balance in [
        (f"id > {original_id}", 10),
        (f"id = {original_id}", 20),
    ]:
        publish_and_process(
            bonuses.MEMBERS_JOB, warehouse, {OUTBOX: outbox_df.filter(predicate)}
        )
        assert_same_rows(
            warehouse[bonuses.MEMBER_STATE].read(), [(1, balance, JANUARY, None, None)]
        )
