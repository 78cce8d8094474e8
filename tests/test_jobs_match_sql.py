"""Test every job that has a plain SQL equivalent against DuckDB."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import assert_matches_sql, run_ahead
from tiffin.jobs import JOBS
from tiffin.operators import as_of, ordered
from tiffin.session import run_concurrently

SQL_NAME_BY_JOB = {
    "courier_ledger": "courier_ledger",
    "courier_ledger_per_order": "courier_ledger_per_order",
    "settlement_report": "settlement_report",
    "settlement_report_monthly": "monthly_settlement",
    "staging_layer_run": "staging_report",
    "stg_bonus_ranks_load": "sound_ranks",
    "stg_bonus_users_load": "sound_members",
    "stg_bonus_events_load": "sound_outbox",
    "stg_couriers_load": "staged_couriers",
    "stg_deliveries_load": "staged_deliveries",
    "stg_delivery_restaurants_load": "staged_delivery_restaurants",
    "staged_order_shred": "order_item_rows",
    "detail_layer_run": "detail_table_sizes",
    "dm_users_load": "current_users",
    "dm_restaurants_load": "restaurant_history",
    "dm_products_load": "product_history",
    "dm_timestamps_load": "time_dimension",
    "dm_couriers_load": "listed_couriers",
    "dm_orders_load": "order_dimension",
    "dm_deliveries_load": "delivery_dimension",
    "fct_product_sales_load": "sales_facts",
    "fct_order_delivery_load": "delivery_facts",
    "held_row_counts": "held_row_counts",
    "order_upsert_outcomes": "upsert_outcomes",
    "order_surrogate_keys": "order_numbers",
    "order_month_rewrite": "order_month_changes",
    "delivery_hold_and_retry": "delivery_releases",
    "late_version_restatement": "restated_orders",
    "outbox_increment_read": "outbox_increment",
    "outbox_keyset_batches": "outbox_batches",
    "order_offset_pages": "order_pages",
    "cursor_progress_audit": "cursor_progress",
    "outbox_route_by_type": "event_routes",
    "outbox_dedupe_content": "distinct_outbox_rows",
    "bonus_lines_unnest": "typed_bonus_lines",
    "validate_order_documents": "order_rejections",
    "validate_reference_documents": "user_and_restaurant_rejections",
    "validate_delivery_records": "delivery_problems",
    "rejection_rates": "rejection_rates",
    "delivery_strict_load": "strict_poll_verdicts",
    "delivery_apply_defaults": "defaulted_tips",
    "payload_key_profile": "payload_keys",
    "check_unique_keys": "repeated_keys",
    "check_references": "missing_parents",
    "settlement_rule_violations": "settlement_violations",
    "restaurant_cross_source_dedupe": "merged_restaurants",
    "order_amount_reconciliation": "amount_findings",
    "bonus_balance_audit": "balance_differences",
    "bonus_grant_audit": "wrong_grants",
    "unsettled_sales": "unsettled_sales",
    "catalog_as_of": "past_catalog",
    "item_price_audit": "price_findings",
    "menu_change_log": "menu_changes",
    "product_history_compaction": "product_spells",
    "courier_roster_changes": "roster_changes",
    "user_rank_history": "rank_spells",
    "bonus_balance_month_end": "month_end_balances",
    "user_rank_from_payments": "earned_ranks",
    "user_loyalty_profile": "loyalty_profiles",
    "top_products_by_restaurant": "top_products",
    "order_status_durations": "status_durations",
    "user_cohort_retention": "cohort_retention",
    "user_identity_clusters": "login_clusters",
    "stream_orders_upsert": "latest_order_states",
    "stream_product_history": "product_history",
    "stream_unfinished_orders": "unfinished_orders",
    "stream_bonus_totals": "bonus_totals",
    "stream_member_state": "member_state",
    "stream_order_delivery_match": "matched_deliveries",
    "stream_delivery_hourly": "hourly_deliveries",
    "stream_courier_ledger": "courier_ledger",
    "stream_settlement_report": "settlement_report",
}

MARTS = ["courier_ledger", "courier_ledger_per_order", "settlement_report_monthly"]

# Jobs with a separate code path for skewed keys (very many rows or versions per key).
SPLITTING_JOBS = [
    "settlement_report_monthly",
    "item_price_audit",
    "menu_change_log",
    "product_history_compaction",
    "order_status_durations",
    "order_upsert_outcomes",
    "user_rank_from_payments",
    "user_rank_history",
]


def compare(spark, folder: str, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, folder), SQL_NAME_BY_JOB[name], folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_tables):
    with run_ahead(request, partial(compare, spark, messy_tables)) as futures:
        yield futures


def test_jobs_match_sql_when_skew_handling_is_forced(spark, messy_tables, monkeypatch):
    monkeypatch.setattr(ordered, "_has_hot_key", lambda df, key: True)
    monkeypatch.setattr(as_of, "SHORT_HISTORY", 0)
    run_concurrently(
        spark, [partial(compare, spark, messy_tables, name) for name in SPLITTING_JOBS]
    )
