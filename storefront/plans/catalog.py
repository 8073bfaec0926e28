"""Catalogue of the ready-to-run queries by name.

Every entry is a function ``(spark, source_dir) -> DataFrame``; the command
line runner (``python -m storefront``) and the test suite look queries up
here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.plans import jobs

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # scalar functions and filters
    "parse_event_time": jobs.parse_event_time_job,
    "day_key": jobs.day_key_job,
    "month_key": jobs.month_key_job,
    "event_type_flags": jobs.event_type_flags_job,
    "filter_purchases": jobs.filter_purchases_job,
    "filter_known_dimension": jobs.filter_known_dimension_job,
    "union_monthly_logs": jobs.union_monthly_logs_job,
    # aggregates
    "event_counts_daily": jobs.event_counts_daily,
    "event_counts_monthly": jobs.event_counts_monthly,
    "event_counts_total": jobs.event_counts_total,
    "user_event_counts_daily": jobs.user_event_counts_daily,
    "user_event_counts_monthly": jobs.user_event_counts_monthly,
    "user_event_counts_total": jobs.user_event_counts_total,
    "combined_delivery_counts_daily": jobs.combined_delivery_counts_daily,
    "dimension_null_counts": jobs.dimension_null_counts,
    "turnover_daily": jobs.turnover_daily,
    "turnover_monthly": jobs.turnover_monthly,
    "turnover_total": jobs.turnover_total,
    "user_spending_daily": jobs.user_spending_daily,
    "user_spending_monthly": jobs.user_spending_monthly,
    "user_spending_total": jobs.user_spending_total,
    "purchase_counts_monthly": jobs.purchase_counts_monthly,
    "purchase_counts_total": jobs.purchase_counts_total,
    # leaderboards and top-k
    "top_user_events_daily": jobs.top_user_events_daily,
    "top_user_events_monthly": jobs.top_user_events_monthly,
    "top_spender_daily": jobs.top_spender_daily,
    "top_spender_monthly": jobs.top_spender_monthly,
    "top_products_monthly": jobs.top_products_monthly,
    "top_brands_monthly": jobs.top_brands_monthly,
    "top_categories_monthly": jobs.top_categories_monthly,
    "most_active_users": jobs.most_active_users,
    "top_spenders_overall": jobs.top_spenders_overall,
    "top_products_overall": jobs.top_products_overall,
    "top_brands_overall": jobs.top_brands_overall,
    "top_categories_overall": jobs.top_categories_overall,
    "approx_top_products_overall": jobs.approx_top_products_overall,
    "approx_most_active_users": jobs.approx_most_active_users,
    "always_top_products": jobs.always_top_products,
    "product_rank_pivot": jobs.product_rank_pivot,
    # follow-up analyses
    "metric_series": jobs.metric_series,
    "event_type_share": jobs.event_type_share,
    "leader_win_counts": jobs.leader_win_counts,
    "record_holders": jobs.record_holders,
    "user_best_matches": jobs.user_best_matches,
    "user_leader_rows": jobs.user_leader_rows,
    "peak_periods": jobs.peak_periods,
    "daily_change": jobs.daily_change,
    "user_activity_rate": jobs.user_activity_rate,
    "daily_overview": jobs.daily_overview,
    "monthly_overview": jobs.monthly_overview,
    "user_overview": jobs.user_overview,
    "session_funnel_daily": jobs.session_funnel_daily,
    "brand_turnover_monthly": jobs.brand_turnover_monthly,
    "late_delivery_impact_daily": jobs.late_delivery_impact_daily,
    "resent_rows_daily": jobs.resent_rows_daily,
    "late_delivery_merge": jobs.late_delivery_merge,
    "abandoned_carts": jobs.abandoned_carts,
    "session_paths_daily": jobs.session_paths_daily,
    "product_catalogue": jobs.product_catalogue,
    "also_bought_products": jobs.also_bought_products,
    "product_recommendations": jobs.product_recommendations,
    "cart_to_purchase_time": jobs.cart_to_purchase_time,
    "user_busiest_minute": jobs.user_busiest_minute,
    "delivered_files_report_run": jobs.delivered_files_report_run,
    "hourly_event_profile": jobs.hourly_event_profile,
    "category_level_purchases_monthly": jobs.category_level_purchases_monthly,
    "user_retention_monthly": jobs.user_retention_monthly,
    "price_drift_monthly": jobs.price_drift_monthly,
    "weekday_deviation_daily": jobs.weekday_deviation_daily,
    "live_session_results": jobs.live_session_results,
    "monthly_log_store": jobs.monthly_log_store,
    "product_buyers_by_range": jobs.product_buyers_by_range,
    "reports_without_suspects": jobs.reports_without_suspects,
    "notebook_findings": jobs.notebook_findings,
    # histograms
    "count_histogram_edges": jobs.count_histogram_edges,
    "daily_event_histogram": jobs.daily_event_histogram,
    "daily_turnover_histogram": jobs.daily_turnover_histogram,
    "histogram_rebin": jobs.histogram_rebin,
    # storage
    "write_report": jobs.write_report_job,
    "write_histogram": jobs.write_histogram_job,
    "cached_sql_view": jobs.cached_sql_view,
    # CSV deliveries
    "scan_csv_log": jobs.scan_csv_log,
    "csv_header_validation": jobs.csv_header_validation,
    # report suites
    "store_report_run": jobs.store_report_run,
    "event_report_suite": jobs.event_report_suite,
    "purchase_report_suite": jobs.purchase_report_suite,
    # streaming
    "streaming_event_counts_daily": jobs.streaming_event_counts_daily,
    "streaming_turnover_daily": jobs.streaming_turnover_daily,
    "streaming_user_spending_daily": jobs.streaming_user_spending_daily,
    "streaming_purchase_counts_monthly": jobs.streaming_purchase_counts_monthly,
}
