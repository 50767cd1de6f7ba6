"""Each job against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from varejo import jobs
from varejo.operators import (assortment, baskets, customers, enrich, indicators, quality, sales,
                              sketches)
from varejo.plans import reports, upserts
from varejo.sources import feeds
from varejo.streaming import sales_stream
from varejo.testing import diff, duckdb_rows, spark_rows

CASES = [
    (jobs.basket_size_distribution, assortment.BASKET_SIZE_DISTRIBUTION_SQL),
    (jobs.product_abc_classes, assortment.PRODUCT_ABC_CLASSES_SQL),
    (jobs.customer_churn_flags, customers.CUSTOMER_CHURN_FLAGS_SQL),
    (jobs.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.enrich_sales, enrich.ENRICH_SALES_SQL),
    (jobs.receipt_key_repair, enrich.RECEIPT_KEY_REPAIR_SQL),
    (jobs.receipt_key_violations, enrich.RECEIPT_KEY_VIOLATIONS_SQL),
    (jobs.unresolved_customers, enrich.UNRESOLVED_CUSTOMERS_SQL),
    (jobs.unresolved_products, enrich.UNRESOLVED_PRODUCTS_SQL),
    (jobs.best_selling_products, indicators.BEST_SELLING_PRODUCTS_SQL),
    (jobs.most_active_customers, indicators.MOST_ACTIVE_CUSTOMERS_SQL),
    (jobs.receipts_per_day, indicators.RECEIPTS_PER_DAY_SQL),
    (jobs.distinct_products_per_day, indicators.DISTINCT_PRODUCTS_PER_DAY_SQL),
    (jobs.most_discounted_products, indicators.MOST_DISCOUNTED_PRODUCTS_SQL),
    (jobs.top20_customers, indicators.TOP20_CUSTOMERS_SQL),
    (jobs.top_customer_lines, indicators.TOP_CUSTOMER_LINES_SQL),
    (jobs.top_customers_best_weekday, indicators.TOP_CUSTOMERS_BEST_WEEKDAY_SQL),
    (jobs.customer_weekday_profile, indicators.CUSTOMER_WEEKDAY_PROFILE_SQL),
    (jobs.customer_best_weekday_all, indicators.CUSTOMER_BEST_WEEKDAY_ALL_SQL),
    (jobs.sales_per_year_month, sales.SALES_PER_YEAR_MONTH_SQL),
    (jobs.daily_revenue, sales.DAILY_REVENUE_SQL),
    (jobs.monthly_store_revenue, sales.MONTHLY_STORE_REVENUE_SQL),
    (jobs.receipt_totals, sales.RECEIPT_TOTALS_SQL),
    (jobs.average_ticket_by_store_month, sales.AVERAGE_TICKET_BY_STORE_MONTH_SQL),
    (jobs.category_sales, sales.CATEGORY_SALES_SQL),
    (jobs.weekday_sales_profile, sales.WEEKDAY_SALES_PROFILE_SQL),
    (jobs.store_day_over_day, sales.STORE_DAY_OVER_DAY_SQL),
    (jobs.cumulative_monthly_revenue, sales.CUMULATIVE_MONTHLY_REVENUE_SQL),
    (jobs.customer_type_sex_mix, sales.CUSTOMER_TYPE_SEX_MIX_SQL),
    (jobs.late_arrival_report, sales.LATE_ARRIVAL_REPORT_SQL),
    (jobs.top_products_per_store, sales.TOP_PRODUCTS_PER_STORE_SQL),
    (jobs.top_products_per_month, sales.TOP_PRODUCTS_PER_MONTH_SQL),
    (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (jobs.customer_interpurchase_gaps, customers.CUSTOMER_INTERPURCHASE_GAPS_SQL),
    (jobs.new_vs_returning_customers, customers.NEW_VS_RETURNING_CUSTOMERS_SQL),
    (jobs.invalid_sale_dates, quality.INVALID_SALE_DATES_SQL),
    (jobs.amount_consistency_check, quality.AMOUNT_CONSISTENCY_CHECK_SQL),
    (jobs.duplicate_sale_lines, quality.DUPLICATE_SALE_LINES_SQL),
    (jobs.dimension_key_duplicates, quality.DIMENSION_KEY_DUPLICATES_SQL),
    (jobs.enrichment_fanout, quality.ENRICHMENT_FANOUT_SQL),
    (jobs.sale_master_mismatch, quality.SALE_MASTER_MISMATCH_SQL),
    (jobs.barcode_conflicts, quality.BARCODE_CONFLICTS_SQL),
    (jobs.product_category_list, quality.PRODUCT_CATEGORY_LIST_SQL),
    (jobs.discrepancy_export, reports.DISCREPANCY_EXPORT_SQL),
    (jobs.monthly_parquet_export, reports.MONTHLY_PARQUET_EXPORT_SQL),
    (jobs.month_partition_reload, reports.MONTH_PARTITION_RELOAD_SQL),
    (jobs.customer_collection_refresh, reports.CUSTOMER_COLLECTION_REFRESH_SQL),
    (jobs.receipt_upsert_merge, upserts.RECEIPT_UPSERT_MERGE_SQL),
    (jobs.stream_enrich_sales, sales_stream.STREAM_ENRICH_SALES_SQL),
    (jobs.stream_receipts_per_day, sales_stream.STREAM_RECEIPTS_PER_DAY_SQL),
    (jobs.stream_store_running_totals, sales_stream.STREAM_STORE_RUNNING_TOTALS_SQL),
    (jobs.frequent_product_pairs, baskets.FREQUENT_PRODUCT_PAIRS_SQL),
    (jobs.heavy_hitter_products, sketches.HEAVY_HITTER_PRODUCTS_SQL),
    (jobs.store_key_repair_rate, quality.STORE_KEY_REPAIR_RATE_SQL),
    (jobs.return_lines_report, quality.RETURN_LINES_REPORT_SQL),
    (jobs.customer_master_quality, quality.CUSTOMER_MASTER_QUALITY_SQL),
    (jobs.product_master_quality, quality.PRODUCT_MASTER_QUALITY_SQL),
    (jobs.delivery_arrival_lag, feeds.DELIVERY_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd, job, sql):
    df = job(spark, odd)
    cols, expected = duckdb_rows(sql, odd)
    assert df.columns == cols
    gap = diff(spark_rows(df), expected)
    assert not gap, gap


@pytest.mark.parametrize("job,sql", CASES[:15], ids=[c[0].__name__ for c in CASES[:15]])
def test_core_jobs_on_smallest_tables(spark, small, job, sql):
    gap = diff(spark_rows(job(spark, small)), duckdb_rows(sql, small)[1])
    assert not gap, gap
