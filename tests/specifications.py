"""Map every job and report that can be expressed in SQL to its reference query."""

from tillhouse.models import elasticity
from tillhouse.rehearsals import (
    bronze,
    daily,
    erasure,
    feeds,
    gold,
    maintenance,
    repairs,
    silver,
    streams,
)
from tillhouse.reports import (
    baskets,
    churn,
    customers,
    deliveries,
    histories,
    promotions,
    reconciliation,
    revenue,
)

SPECIFICATIONS = {
    daily.daily_batch_run: daily.CONTROL_TOTALS_SQL,
    daily.daily_batch_restart: reconciliation.POSTED_MONTHLY_SALES_SQL,
    bronze.bronze_ingest: bronze.LEDGER_COUNTS_SQL,
    bronze.bronze_pointer_repair: bronze.SALES_LEDGER_SQL,
    bronze.incremental_extract: bronze.PENDING_EXTRACTS_SQL,
    silver.silver_sales_load: silver.SALES_FACT_SQL,
    silver.sales_quarantine: silver.QUARANTINE_SQL,
    deliveries.sales_net_change: deliveries.NET_CHANGE_SQL,
    silver.silver_dimensions_load: silver.DIMENSION_VERSIONS_SQL,
    gold.gold_monthly_sales: gold.MONTHLY_SALES_SQL,
    gold.gold_monthly_sales_incremental: reconciliation.POSTED_MONTHLY_SALES_SQL,
    gold.gold_customer_churn: gold.CUSTOMER_CHURN_SQL,
    gold.last_purchase_incremental: gold.LAST_PURCHASE_SQL,
    daily.executive_dashboard_refresh: daily.DASHBOARD_SQL,
    maintenance.weekly_zorder_maintenance: maintenance.SALE_LINES_SQL,
    maintenance.small_file_compaction: maintenance.DELIVERY_TOTALS_SQL,
    repairs.sales_partition_backfill: repairs.BACKFILLED_FACT_SQL,
    repairs.sales_version_restore: repairs.FACT_VERSIONS_SQL,
    repairs.scd2_late_delivery: repairs.CUSTOMER_HISTORY_SQL,
    repairs.late_rows_recovery: repairs.RECOVERED_MART_SQL,
    erasure.customer_erasure: erasure.ERASED_TABLES_SQL,
    feeds.sales_feed_enforce_schema: feeds.TYPED_FEED_SQL,
    feeds.sales_feed_upsert: feeds.MERGED_FACT_SQL,
    streams.stream_bronze_ingest: bronze.SALES_LEDGER_SQL,
    streams.stream_sales_upsert: silver.SALES_FACT_SQL,
    streams.stream_monthly_sales: gold.MONTHLY_SALES_SQL,
    streams.stream_item_history: streams.ITEM_PRICE_HISTORY_SQL,
    streams.stream_sales_item_match: streams.ITEM_MATCHES_SQL,
    streams.stream_churn_alerts: streams.ACTIVITY_SESSIONS_SQL,
    streams.stream_quality_windows: streams.REJECT_RATES_SQL,
    histories.customer_current: histories.CURRENT_CUSTOMERS_SQL,
    histories.scd2_staged_changes: histories.STAGED_CHANGES_SQL,
    histories.item_snapshot_scd2: histories.ITEM_SNAPSHOT_HISTORY_SQL,
    histories.customer_attribute_changes: histories.ATTRIBUTE_CHANGES_SQL,
    histories.sales_point_in_time: histories.POINT_IN_TIME_SQL,
    deliveries.sales_merge_metrics: deliveries.MERGE_METRICS_SQL,
    deliveries.source_column_profile: deliveries.COLUMN_PROFILE_SQL,
    deliveries.sales_duplicate_keys: deliveries.DUPLICATE_KEYS_SQL,
    deliveries.delivery_volume_anomalies: deliveries.DELIVERY_VOLUMES_SQL,
    deliveries.sales_arrival_lag: deliveries.ARRIVAL_LAG_SQL,
    deliveries.sales_price_outliers: deliveries.PRICE_OUTLIERS_SQL,
    reconciliation.layer_reconciliation: reconciliation.RECONCILIATION_SQL,
    reconciliation.monthly_sales_overcount: reconciliation.OVERCOUNT_SQL,
    reconciliation.category_restatement: reconciliation.RESTATEMENT_SQL,
    reconciliation.late_dimension_keys: reconciliation.LATE_KEYS_SQL,
    reconciliation.monthly_sales_as_booked: reconciliation.POSTED_MONTHLY_SALES_SQL,
    reconciliation.calendar_audit: reconciliation.CALENDAR_FAULTS_SQL,
    revenue.monthly_returns: revenue.RETURNS_SQL,
    revenue.revenue_bridge: revenue.REVENUE_BRIDGE_SQL,
    revenue.sales_rollup: revenue.ROLLUP_SQL,
    revenue.monthly_sales_growth: revenue.GROWTH_SQL,
    revenue.daily_revenue_rolling: revenue.ROLLING_REVENUE_SQL,
    revenue.store_monthly_metrics: revenue.STORE_METRICS_SQL,
    revenue.top_items_by_category: revenue.TOP_ITEMS_SQL,
    revenue.item_abc_classes: revenue.ABC_CLASSES_SQL,
    promotions.promotion_performance: promotions.PROMOTIONS_SQL,
    churn.churn_mart_backfill: churn.HISTORICAL_CHURN_SQL,
    churn.churn_status_changes: churn.STATUS_CHANGES_SQL,
    churn.churn_episodes: churn.CHURN_EPISODES_SQL,
    churn.churn_lost_revenue: churn.LOST_REVENUE_SQL,
    churn.repurchase_survival: churn.SURVIVAL_SQL,
    churn.customer_flows: churn.CUSTOMER_FLOWS_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    customers.customer_rfm: customers.RFM_SCORES_SQL,
    baskets.item_pair_affinity: baskets.PAIR_AFFINITY_SQL,
    baskets.frequent_item_sets: baskets.FREQUENT_ITEMSETS_SQL,
    elasticity.price_elasticity: elasticity.ELASTICITY_SQL,
}
