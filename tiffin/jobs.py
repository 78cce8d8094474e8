"""Registry of built-in jobs by name. Each takes a SparkSession and the source table folder."""

from __future__ import annotations

from tiffin.analytics import catalog, couriers, identity, loyalty, sales
from tiffin.marts import export, ledger, margin, settlement
from tiffin.plans import (
    detail_export,
    detail_jobs,
    late_data,
    order_tables,
    outbox,
    runs,
    staging_jobs,
    warehouse,
)
from tiffin.prediction import delivery_time, demand, ratings
from tiffin.quality import comparison, constraints, reconciliation, validation
from tiffin.sources import reading
from tiffin.streaming import bonuses, deliveries, marts, orders

JOBS = {
    job.__name__: job
    for job in (
        # Marts built in a single pass from the source tables
        ledger.courier_ledger,
        ledger.courier_ledger_per_order,
        settlement.settlement_report,
        settlement.settlement_report_monthly,
        margin.restaurant_delivery_margin,
        # Staging
        warehouse.warehouse_init,
        staging_jobs.staging_layer_run,
        staging_jobs.stg_bonus_ranks_load,
        staging_jobs.stg_bonus_users_load,
        staging_jobs.stg_bonus_events_load,
        staging_jobs.stg_orders_load,
        staging_jobs.stg_restaurants_load,
        staging_jobs.stg_users_load,
        staging_jobs.stg_couriers_load,
        staging_jobs.stg_deliveries_load,
        staging_jobs.stg_delivery_restaurants_load,
        staging_jobs.staged_order_shred,
        # Dimensions and facts
        detail_jobs.detail_layer_run,
        detail_jobs.dm_users_load,
        detail_jobs.dm_restaurants_load,
        detail_jobs.dm_products_load,
        detail_jobs.dm_timestamps_load,
        detail_jobs.dm_couriers_load,
        detail_jobs.dm_orders_load,
        detail_jobs.dm_deliveries_load,
        detail_jobs.fct_product_sales_load,
        detail_jobs.fct_order_delivery_load,
        detail_jobs.held_row_counts,
        # End-to-end runs and incremental maintenance
        runs.warehouse_full_build,
        runs.warehouse_incremental_run,
        runs.courier_ledger_refresh,
        runs.settlement_report_refresh,
        detail_jobs.sales_fact_corrections,
        order_tables.order_upsert_outcomes,
        order_tables.order_surrogate_keys,
        order_tables.order_month_rewrite,
        late_data.delivery_hold_and_retry,
        late_data.late_version_restatement,
        # Ingestion and export
        reading.outbox_increment_read,
        reading.outbox_keyset_batches,
        reading.order_offset_pages,
        reading.cursor_progress_audit,
        outbox.outbox_route_by_type,
        outbox.outbox_dedupe_content,
        outbox.bonus_lines_unnest,
        export.order_wide_export,
        export.mart_database_export,
        detail_export.detail_database_export,
        # Data quality
        validation.validate_order_documents,
        validation.validate_reference_documents,
        validation.validate_delivery_records,
        validation.rejection_rates,
        validation.delivery_strict_load,
        validation.delivery_apply_defaults,
        validation.payload_key_profile,
        constraints.check_unique_keys,
        constraints.check_references,
        constraints.settlement_rule_violations,
        constraints.restaurant_cross_source_dedupe,
        comparison.settlement_table_diff,
        reconciliation.order_amount_reconciliation,
        reconciliation.bonus_balance_audit,
        reconciliation.bonus_grant_audit,
        reconciliation.unsettled_sales,
        # Reports
        catalog.catalog_as_of,
        catalog.item_price_audit,
        catalog.menu_change_log,
        catalog.product_history_compaction,
        couriers.courier_roster_changes,
        couriers.courier_payout_adjustments,
        couriers.courier_payout_anomalies,
        couriers.approx_delivery_time_quantiles,
        loyalty.user_rank_history,
        loyalty.bonus_balance_month_end,
        loyalty.user_rank_from_payments,
        loyalty.user_loyalty_profile,
        sales.top_products_by_restaurant,
        sales.order_status_durations,
        sales.user_cohort_retention,
        sales.approx_restaurant_customers,
        identity.user_identity_clusters,
        identity.user_fuzzy_match,
        identity.customer_cross_system_match,
        # Models
        ratings.courier_rating_adjusted,
        ratings.low_rating_model,
        delivery_time.delivery_time_model,
        demand.restaurant_demand_forecast,
        # Streams
        orders.stream_orders_upsert,
        orders.stream_product_history,
        orders.stream_unfinished_orders,
        bonuses.stream_bonus_totals,
        bonuses.stream_member_state,
        deliveries.stream_order_delivery_match,
        deliveries.stream_delivery_hourly,
        marts.stream_courier_ledger,
        marts.stream_settlement_report,
    )
}
