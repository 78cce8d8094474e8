"""Test the payout and settlement marts against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.sample_data import APRIL, FEBRUARY, Sources
from tests.support import assert_same_rows, list_data_files
from tiffin.functions.money import PayoutTier
from tiffin.marts.ledger import courier_ledger, courier_ledger_per_order
from tiffin.marts.settlement import settlement_report, settlement_report_monthly
from tiffin.marts.terms import Terms


def add_courier_month(
    sources: Sources,
    courier_id: str,
    ratings: list[int],
    price: object,
    tip: object = 0,
):
    sources.courier(courier_id)
    for index, rating in enumerate(ratings):
        order_id = f"{courier_id}/{index}"
        sources.order(order_id, [("p", price, 1)])
        sources.delivery(order_id, courier_id=courier_id, rate=rating, tip_sum=tip)


RATINGS = {
    "3.9": [3] + [4] * 9,
    "4.0": [4] * 10,
    "4.5": [4, 5] * 5,
    "4.9": [4] + [5] * 9,
}


@pytest.fixture(scope="module")
def payout_tables(spark, tmp_path_factory) -> str:
    sources = Sources().parties()
    for avg_rating, ratings in RATINGS.items():
        add_courier_month(sources, f"busy {avg_rating}", ratings, 1000)
        add_courier_month(sources, f"quiet {avg_rating}", ratings, 100)
    add_courier_month(sources, "almost", [4] * 21 + [5] * 179, 50)
    add_courier_month(sources, "tipped", [5, 5], 1000, tip=50)
    add_courier_month(sources, "rounded", [5], "3000.04", tip="0.11")
    sources.order("late", order_date=datetime(2024, 1, 31, 23, 50))
    sources.delivery("late", delivery_ts=datetime(2024, 2, 1, 0, 20))
    return sources.write(tmp_path_factory.mktemp("payouts"))


@pytest.fixture(scope="module")
def ledger(spark, payout_tables) -> dict:
    return {
        row.courier_id: row for row in courier_ledger(spark, payout_tables).collect()
    }


def test_tier_rating_thresholds_are_inclusive(ledger):
    assert [ledger[f"busy {rating}"].courier_order_sum for rating in RATINGS] == [
        500,
        700,
        800,
        1000,
    ]


def test_each_tier_applies_its_monthly_minimum(ledger):
    assert [ledger[f"quiet {rating}"].courier_order_sum for rating in RATINGS] == [
        100,
        150,
        175,
        200,
    ]


def test_tier_selection_uses_unrounded_rating(ledger):
    assert (ledger["almost"].rate_avg, ledger["almost"].courier_order_sum) == (
        Decimal("4.90"),
        800,
    )


def test_reward_is_rounded_only_after_summing(ledger):
    # 300.004 and 0.1045 each round down, but their sum rounds up.
    assert ledger["rounded"].courier_reward_sum == Decimal("300.11")


def test_settlement_month_uses_order_date(ledger):
    assert ledger["c"].settlement_month == 1


def test_minimum_payout_can_apply_per_order(spark, payout_tables, ledger):
    per_order = (
        courier_ledger_per_order(spark, payout_tables)
        .filter("courier_id = 'tipped'")
        .first()
    )
    assert (
        ledger["tipped"].courier_order_sum,
        ledger["tipped"].courier_reward_sum,
    ) == (200, 295)
    assert (per_order.courier_order_sum, per_order.courier_reward_sum) == (400, 495)


def test_payout_terms_are_configurable(spark, payout_tables):
    terms = Terms.from_json("""{"fee_share": 0.1, "tip_share": 1,
            "tiers": [{"from_rating": 0, "share": 0.125, "minimum": 1}]}""")
    row = (
        courier_ledger(spark, payout_tables, terms=terms)
        .filter("courier_id = 'tipped'")
        .first()
    )
    assert (row.order_processing_fee, row.courier_reward_sum) == (200, 350)


def test_payout_terms_reject_floats_and_incomplete_tier_coverage():
    with pytest.raises(TypeError):
        Terms(fee_share=0.25)
    with pytest.raises(ValueError):
        Terms(tiers=(PayoutTier(Decimal(4), Decimal("0.1"), Decimal(0)),))


def test_ledger_is_idempotent_and_merges_incremental_feeds(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    history = Sources().parties().order("a").delivery("a")
    history.order("b", order_date=FEBRUARY).delivery("b")
    input_dir = history.write(tmp_path / "history")
    initial_rows = courier_ledger(spark, input_dir, output_dir).collect()
    files_before = list_data_files(f"{output_dir}/cdm")
    assert_same_rows(courier_ledger(spark, input_dir, output_dir), initial_rows)
    assert list_data_files(f"{output_dir}/cdm") == files_before

    updates = (
        Sources().parties().order("b", order_date=FEBRUARY, final_status="CANCELLED")
    )
    updates.delivery("b").order("c", order_date=APRIL).delivery("c")
    merged_df = courier_ledger(spark, updates.write(tmp_path / "recent"), output_dir)
    assert sorted(row.settlement_month for row in initial_rows) == [1, 2]
    assert_same_rows(merged_df.select("settlement_month"), [(1,), (4,)])


def test_partial_load_preserves_other_couriers_and_restaurants(spark, tmp_path):
    first = Sources().parties().order().delivery().transaction()
    second = Sources().parties().courier("c2").restaurant("r2", {"q": 5})
    second.order("b", [("q", 5, 1)]).delivery("b", courier_id="c2").transaction(
        "b", [("q", 0, 0)]
    )
    input_dirs = first.write(tmp_path / "first"), second.write(tmp_path / "second")
    for job, expected_ids in [
        (courier_ledger, ["c", "c2"]),
        (settlement_report, ["r", "r2"]),
    ]:
        for input_dir in input_dirs:
            merged_df = job(spark, input_dir, str(tmp_path / "out"))
        assert sorted(row[0] for row in merged_df.collect()) == expected_ids


def test_settlement_deduplicates_and_rejects_incomplete_records(spark, tmp_path):
    sources = Sources().parties().order().order().transaction().transaction()
    sources.order("no price", [("p", None, 1)]).restaurant("x", name=None).user(
        "x", name=None
    )
    input_dir = sources.write(tmp_path / "in")
    output_dir = tmp_path / "out"
    assert_same_rows(
        settlement_report_monthly(spark, input_dir),
        [("r", "Place r", 2024, 1, 1, 100, 0, 5, 25, 75)],
    )
    for _ in range(2):
        assert settlement_report(spark, input_dir, str(output_dir)).count() == 1
    reasons_by_feed = {
        path.name: [row.reasons for row in spark.read.parquet(str(path)).collect()]
        for path in (output_dir / "rejected").glob("*_feed")
    }
    assert reasons_by_feed == {
        "order_feed": [["item_incomplete"]],
        "restaurant_feed": [["no_name"]],
        "user_feed": [["no_name"]],
    }


def test_settlement_attributes_sales_to_product_owner_and_flags_negative_rewards(
    spark, tmp_path
):
    sources = Sources().parties().restaurant("other", {"q": 50})
    sources.order(items=[("p", 100, 1), ("p", 80, 1), ("q", 50, 2), ("unlisted", 9, 1)])
    sources.transaction(
        lines=[("p", 1, 0), ("p", 2, 0), ("q", 90, 0), ("unlisted", 0, 0)]
    )
    report_df = settlement_report(
        spark, sources.write(tmp_path / "in"), str(tmp_path / "out")
    )
    settlement_date = date(2024, 1, 10)
    assert_same_rows(
        report_df,
        [
            ("r", "Place r", settlement_date, 1, 180, 3, 0, 45, 132),
            ("other", "Place other", settlement_date, 1, 100, 90, 0, 25, -15),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quality/violations")).select(
            "rule", "row_key"
        ),
        [
            (
                "negative_reward",
                '{"restaurant_id":"other","settlement_date":"2024-01-10"}',
            )
        ],
    )
