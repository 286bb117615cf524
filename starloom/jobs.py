"""The catalogue of runnable jobs: name -> function of (spark, source_dir).

``python -m starloom <job> <source_dir>`` runs one job and prints its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import audits, baskets, bronze, customers, daily_loads, estimates, exports, finance, incremental, layers, models, pipeline, sales

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "silver_customers": layers.silver_customers_table,
    "silver_products": layers.silver_products_table,
    "silver_dates": layers.silver_dates_table,
    "silver_orders": layers.silver_orders_table,
    "silver_order_items": layers.silver_order_items_table,
    "silver_payments": layers.silver_payments_table,
    "gold_dim_customers": layers.gold_dim_customers_table,
    "gold_dim_products": layers.gold_dim_products_table,
    "gold_dim_dates": layers.gold_dim_dates_table,
    "gold_fact_orders": layers.gold_fact_orders_table,
    "gold_fact_orders_clean_drops": layers.gold_fact_orders_clean_drops_table,
    "gold_fact_orders_incremental": incremental.gold_fact_orders_incremental,
    "gold_fact_orders_backfill": incremental.gold_fact_orders_backfill,
    "gold_fact_late_catchup": incremental.gold_fact_late_catchup,
    "fact_orders_monthly_partitions": incremental.fact_orders_monthly_partitions,
    "gold_full_refresh": incremental.gold_full_refresh,
    "bronze_dimension_load": bronze.bronze_dimension_load,
    "bronze_fact_load": bronze.bronze_fact_load,
    "bronze_csv_drop_load": bronze.bronze_csv_drop_load,
    "raw_to_gold_run": pipeline.raw_to_gold_run,
    "drop_export_csv": exports.drop_export_csv,
    "silver_daily_loads": daily_loads.silver_daily_loads,
    "calendar_build": audits.calendar_build,
    "silver_key_tests": pipeline.silver_key_tests,
    "quarantine_orders": audits.quarantine_orders,
    "quarantine_order_items": audits.quarantine_order_items,
    "quarantine_payments": audits.quarantine_payments,
    "duplicate_key_report": audits.duplicate_key_report,
    "drop_quality_profile": audits.drop_quality_profile,
    "dirty_label_audit": audits.dirty_label_audit,
    "late_arrival_report": audits.late_arrival_report,
    "key_skew_profile": audits.key_skew_profile,
    "orphan_reference_report": audits.orphan_reference_report,
    "calendar_gap_report": audits.calendar_gap_report,
    "fact_grain_audit": audits.fact_grain_audit,
    "drop_survivor_counts": audits.drop_survivor_counts,
    "product_price_history": audits.product_price_history,
    "customer_change_history": audits.customer_change_history,
    "order_lines_as_of": audits.order_lines_as_of,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_running_spend": customers.customer_running_spend,
    "order_gap_stats": customers.order_gap_stats,
    "top_customers_monthly": customers.top_customers_monthly,
    "new_vs_returning_daily": customers.new_vs_returning_daily,
    "active_customers_daily": customers.active_customers_daily,
    "email_domain_counts": customers.email_domain_counts,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "rfm_scores": customers.rfm_scores,
    "join_to_first_order": customers.join_to_first_order,
    "customer_identity_resolution": customers.customer_identity_resolution,
    "customer_master": customers.customer_master,
    "order_amount_outliers": customers.order_amount_outliers,
    "basket_pair_counts": baskets.basket_pair_counts,
    "frequent_itemsets": baskets.frequent_itemsets,
    "association_rules": baskets.association_rules,
    "customer_segments_kmeans": models.customer_segments_kmeans,
    "customer_churn_model": models.customer_churn_model,
    "churn_model_evaluation": models.churn_model_evaluation,
    "product_recommendations": models.product_recommendations,
    "recommendation_hit_rate": models.recommendation_hit_rate,
    "product_demand_forecast": models.product_demand_forecast,
    "forecast_backtest": models.forecast_backtest,
    "daily_revenue": sales.daily_revenue,
    "product_sales_daily": sales.product_sales_daily,
    "category_month_over_month": sales.category_month_over_month,
    "monthly_category_rollup": sales.monthly_category_rollup,
    "top_products_by_category": sales.top_products_by_category,
    "item_price_deviation": sales.item_price_deviation,
    "revenue_by_calendar": sales.revenue_by_calendar,
    "payment_reconciliation": sales.payment_reconciliation,
    "unpaid_order_aging": sales.unpaid_order_aging,
    "order_line_reconciliation": sales.order_line_reconciliation,
    "order_size_distribution": sales.order_size_distribution,
    "payment_delay_stats": sales.payment_delay_stats,
    "rolling_7day_revenue": sales.rolling_7day_revenue,
    "payment_allocation": finance.payment_allocation,
    "revenue_restatement": finance.revenue_restatement,
    "price_change_effect": finance.price_change_effect,
    "approx_distinct_customers_daily": estimates.approx_distinct_customers_daily,
    "approx_order_amount_quantiles": estimates.approx_order_amount_quantiles,
    "approx_heavy_hitter_products": estimates.approx_heavy_hitter_products,
    "sampled_monthly_revenue": estimates.sampled_monthly_revenue,
}
