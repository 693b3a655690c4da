"""Each query equals its DuckDB reference SQL on the small tables and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from oracle import assert_same
from strata.plans import bronze, customers, delivery, full_load, gold, historical_star, history, load_history, quality, refresh, reports, retention, silver, silver_delivery, star_delivery
from strata.streaming import jobs as streams

CASES = [
    (silver.silver_customers_job, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_products_job, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_sales_job, silver.SILVER_SALES_SQL),
    (silver.silver_demographics_job, silver.SILVER_DEMOGRAPHICS_SQL),
    (silver.silver_locations_job, silver.SILVER_LOCATIONS_SQL),
    (silver.silver_categories_job, silver.SILVER_CATEGORIES_SQL),
    (gold.dim_customers_job, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products_job, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales_job, gold.FACT_SALES_SQL),
    (bronze.load_bronze_job, bronze.LOAD_BRONZE_SQL),
    (bronze.bronze_rejects_job, bronze.BRONZE_REJECTS_SQL),
    (load_history.load_history_job, load_history.LOAD_HISTORY_SQL),
    (refresh.load_silver_job, refresh.LOAD_SILVER_SQL),
    (refresh.publish_gold_job, refresh.PUBLISH_GOLD_SQL),
    (refresh.warehouse_refresh_job, refresh.WAREHOUSE_REFRESH_SQL),
    (refresh.gold_validation_job, refresh.GOLD_VALIDATION_SQL),
    (refresh.export_fact_by_year_job, refresh.EXPORT_FACT_BY_YEAR_SQL),
    (star_delivery.add_delivery_to_star_job, star_delivery.STAR_DELIVERY_SQL),
    (silver_delivery.apply_delivery_to_silver_job, silver_delivery.SILVER_DELIVERY_SQL),
    (full_load.delivery_to_gold_job, full_load.DELIVERY_TO_GOLD_SQL),
    (historical_star.historical_star_job, historical_star.HISTORICAL_STAR_SQL),
    (retention.table_version_job, retention.TABLE_VERSIONS_SQL),
    (customers.customer_order_summary_job, customers.CUSTOMER_ORDER_SUMMARY_SQL),
    (customers.top_customers_job, customers.TOP_CUSTOMERS_SQL),
    (customers.customer_rfm_scores_job, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.customer_cohort_retention_job, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.new_vs_returning_monthly_job, customers.NEW_VS_RETURNING_MONTHLY_SQL),
    (customers.customer_purchase_intervals_job, customers.CUSTOMER_PURCHASE_INTERVALS_SQL),
    (customers.customer_revenue_pareto_job, customers.CUSTOMER_REVENUE_PARETO_SQL),
    (customers.sales_by_age_band_gender_job, customers.SALES_BY_AGE_BAND_GENDER_SQL),
    (customers.customers_without_orders_job, customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (customers.customer_geography_summary_job, customers.CUSTOMER_GEOGRAPHY_SUMMARY_SQL),
    (reports.sales_by_month_category_country_job, reports.SALES_BY_MONTH_CATEGORY_COUNTRY_SQL),
    (reports.monthly_sales_trend_job, reports.MONTHLY_SALES_TREND_SQL),
    (reports.yearly_category_growth_job, reports.YEARLY_CATEGORY_GROWTH_SQL),
    (reports.top_products_per_category_job, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.category_revenue_share_job, reports.CATEGORY_REVENUE_SHARE_SQL),
    (reports.order_summary_job, reports.ORDER_SUMMARY_SQL),
    (reports.basket_size_distribution_job, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.shipping_lead_times_job, reports.SHIPPING_LEAD_TIMES_SQL),
    (reports.daily_sales_rolling_7d_job, reports.DAILY_SALES_ROLLING_7D_SQL),
    (reports.order_backlog_daily_job, reports.ORDER_BACKLOG_DAILY_SQL),
    (reports.product_pair_affinity_job, reports.PRODUCT_PAIR_AFFINITY_SQL),
    (reports.price_outliers_job, reports.PRICE_OUTLIERS_SQL),
    (reports.sales_by_country_year_job, reports.SALES_BY_COUNTRY_YEAR_SQL),
    (reports.approx_top_products_job, reports.APPROX_TOP_PRODUCTS_SQL),
    (quality.customer_duplicate_report_job, quality.CUSTOMER_DUPLICATE_REPORT_SQL),
    (quality.customer_key_match_report_job, quality.CUSTOMER_KEY_MATCH_REPORT_SQL),
    (quality.erp_orphan_keys_job, quality.ERP_ORPHAN_KEYS_SQL),
    (quality.erp_key_conflicts_job, quality.ERP_KEY_CONFLICTS_SQL),
    (quality.sales_orphan_lines_job, quality.SALES_ORPHAN_LINES_SQL),
    (quality.sales_date_anomalies_job, quality.SALES_DATE_ANOMALIES_SQL),
    (quality.sales_repair_summary_job, quality.SALES_REPAIR_SUMMARY_SQL),
    (quality.product_interval_anomalies_job, quality.PRODUCT_INTERVAL_ANOMALIES_SQL),
    (quality.column_profile_job, quality.COLUMN_PROFILE_SQL),
    (quality.unknown_codes_job, quality.UNKNOWN_CODES_SQL),
    (history.products_as_of_job, history.PRODUCTS_AS_OF_SQL),
    (history.sales_with_product_version_job, history.SALES_WITH_PRODUCT_VERSION_SQL),
    (history.product_sales_summary_job, history.PRODUCT_SALES_SUMMARY_SQL),
    (history.product_cost_history_job, history.PRODUCT_COST_HISTORY_SQL),
    (history.unsold_products_job, history.UNSOLD_PRODUCTS_SQL),
    (history.customer_history_scd2_job, history.CUSTOMER_HISTORY_SCD2_SQL),
    (history.monthly_margin_by_category_job, history.MONTHLY_MARGIN_BY_CATEGORY_SQL),
    (delivery.merge_customer_delivery_job, delivery.MERGE_CUSTOMER_DELIVERY_SQL),
    (delivery.merge_sales_delivery_job, delivery.MERGE_SALES_DELIVERY_SQL),
    (delivery.incremental_customer_load_job, delivery.INCREMENTAL_CUSTOMER_LOAD_SQL),
    (streams.stream_delivery_ingest_job, streams.STREAM_DELIVERY_INGEST_SQL),
    (streams.stream_daily_sales_totals_job, streams.STREAM_DAILY_SALES_TOTALS_SQL),
    (streams.stream_customer_latest_job, streams.STREAM_CUSTOMER_LATEST_SQL),
    (streams.stream_sales_dedup_job, streams.STREAM_SALES_DEDUP_SQL),
    (streams.stream_order_totals_job, streams.STREAM_ORDER_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tiny_dir, odd_dir, folder, job, sql):
    source = tiny_dir if folder == "tiny" else odd_dir
    assert_same(job(spark, source), source, sql)
