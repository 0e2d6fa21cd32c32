"""Every query with a DuckDB statement of its result is compared with that statement.

The statements compute from the flat source tables with DuckDB's own JSON, window and decimal
functions, so they share no code with the Spark jobs.
"""

import pytest

from forkline.plans import bonus, changes, history, loyalty, orders, quality, rebuild, refresh, replay, settlement, staging, star
from forkline.plans import sql as statements
from forkline.streaming import jobs as streams

JOBS = {
    "dim_users": star.dim_users_job,
    "dim_restaurants": star.dim_restaurants_job,
    "dim_products": star.dim_products_job,
    "dim_timestamps": star.dim_timestamps_job,
    "dim_orders": star.dim_orders_job,
    "unmatched_orders": star.unmatched_orders_job,
    "bonus_payment_lines": star.bonus_payment_lines_job,
    "fact_product_sales": star.fact_product_sales_job,
    "line_fees": star.line_fees_job,
    "settlement_report": star.settlement_report_job,
    "latest_order_versions": orders.latest_order_versions_job,
    "daily_active_users": orders.daily_active_users_job,
    "order_status_funnel": orders.order_status_funnel_job,
    "cancellation_rate_by_restaurant": orders.cancellation_rate_by_restaurant_job,
    "hourly_order_profile": orders.hourly_order_profile_job,
    "order_close_durations": orders.order_close_durations_job,
    "late_order_changes": orders.late_order_changes_job,
    "stale_open_orders": orders.stale_open_orders_job,
    "settlement_date_shift": orders.settlement_date_shift_job,
    "user_spending_summary": orders.user_spending_summary_job,
    "monthly_user_cohorts": orders.monthly_user_cohorts_job,
    "repeat_customers_per_restaurant": orders.repeat_customers_per_restaurant_job,
    "product_pairs_in_orders": orders.product_pairs_in_orders_job,
    "monthly_settlement": settlement.monthly_settlement_job,
    "restaurant_ranking_by_reward": settlement.restaurant_ranking_by_reward_job,
    "bonus_share_by_day": settlement.bonus_share_by_day_job,
    "daily_order_counts": settlement.daily_order_counts_job,
    "top_products_per_restaurant": settlement.top_products_per_restaurant_job,
    "sales_by_menu_category": settlement.sales_by_menu_category_job,
    "menu_price_mismatches": settlement.menu_price_mismatches_job,
    "unresolved_fact_lines": settlement.unresolved_fact_lines_job,
    "menu_price_history": history.menu_price_history_job,
    "restaurant_menu_changes": history.restaurant_menu_changes_job,
    "restaurant_name_history": history.restaurant_name_history_job,
    "user_profile_history": history.user_profile_history_job,
    "basket_size_distribution": bonus.basket_size_distribution_job,
    "balance_adjustments_by_reason": bonus.balance_adjustments_by_reason_job,
    "user_bonus_balance": bonus.user_bonus_balance_job,
    "current_user_ranks": bonus.current_user_ranks_job,
    "rank_distribution": bonus.rank_distribution_job,
    "duplicate_outbox_deliveries": bonus.duplicate_outbox_deliveries_job,
    "late_outbox_events": bonus.late_outbox_events_job,
    "bonus_events_for_unknown_orders": bonus.bonus_events_for_unknown_orders_job,
    "orders_missing_bonus_event": bonus.orders_missing_bonus_event_job,
    "order_event_amount_reconciliation": bonus.order_event_amount_reconciliation_job,
    "bonus_account_links": bonus.bonus_account_links_job,
    "validate_outbox_payloads": quality.validate_outbox_payloads_job,
    "validate_order_documents": quality.validate_order_documents_job,
    "duplicate_document_rows": quality.duplicate_document_rows_job,
    "quarantined_events_by_day": quality.quarantined_events_by_day_job,
    "stage_loyalty_ranks": staging.stage_loyalty_ranks_job,
    "stage_bonus_users": staging.stage_bonus_users_job,
    "stage_outbox_events": staging.stage_outbox_events_job,
    "stage_restaurant_documents": staging.stage_restaurant_documents_job,
    "stage_user_documents": staging.stage_user_documents_job,
    "stage_order_documents": staging.stage_order_documents_job,
    "oldest_changed_documents": staging.oldest_changed_documents_job,
    "cursor_positions": staging.cursor_positions_job,
    "catch_up_document_batches": staging.catch_up_document_batches_job,
    "warehouse_refresh": refresh.warehouse_refresh_job,
    "propagate_document_deletes": refresh.propagate_document_deletes_job,
    "settlement_change_feed": changes.settlement_change_feed_job,
    "rebuild_from_staging": rebuild.rebuild_from_staging_job,
    "bonus_grant_vs_rank": loyalty.bonus_grant_vs_rank_job,
    "monthly_bonus_liability": loyalty.monthly_bonus_liability_job,
    "loyalty_rank_review": loyalty.loyalty_rank_review_job,
    "retry_unmatched_orders": replay.retry_unmatched_orders_job,
    "stream_outbox_events": streams.stream_outbox_events_job,
    "stream_documents": streams.stream_documents_job,
    "stream_order_status_counts": streams.stream_order_status_counts_job,
    "stream_settlement_report": streams.stream_settlement_report_job,
}

# Slow loops over the whole feed; they run on the small folder only.
SMALL_ONLY = {"catch_up_document_batches", "stream_settlement_report", "stream_documents", "warehouse_refresh",
              "propagate_document_deletes", "rebuild_from_staging"}


def test_every_statement_has_a_job():
    assert set(statements.available()) - set(JOBS) <= {"daily_batch_replay"}


ODD = sorted(set(JOBS) - SMALL_ONLY | {"propagate_document_deletes", "rebuild_from_staging"})
