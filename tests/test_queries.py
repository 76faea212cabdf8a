"""Compare every exact-result query with DuckDB on sample tables that include edge-case rows."""

import inspect

import pytest

from lakeferry.cases import queries as cases
from lakeferry.cases import sql as cases_sql
from lakeferry.customers import queries as customers
from lakeferry.customers import sql as customers_sql
from lakeferry.dimensions import queries as dimensions
from lakeferry.dimensions import sql as dimensions_sql
from lakeferry.examples import shaping, transforms
from lakeferry.organisation import queries as organisation
from lakeferry.organisation import sql as organisation_sql
from lakeferry.plans.sandbox import SANDBOX_SETTINGS, embedded_warehouse
from lakeferry.products import queries as products
from lakeferry.products import sql as products_sql
from lakeferry.sales import queries as sales
from lakeferry.sales import sql as sales_sql
from lakeferry.streaming import queries as streaming
from lakeferry.streaming import sql as streaming_sql
from lakeferry.trips import queries as trips
from lakeferry.trips import sql as trips_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    dimensions.dim_customer_load: dimensions_sql.CUSTOMER_DIMENSION,
    dimensions.dim_employee_load: dimensions_sql.EMPLOYEE_DIMENSION,
    dimensions.dim_account_load: dimensions_sql.ACCOUNT_DIMENSION,
    dimensions.dim_product_load: dimensions_sql.PRODUCT_DIMENSION,
    dimensions.dimension_refresh: dimensions_sql.DIMENSION_SIZES,
    dimensions.dimension_length_violations: dimensions_sql.OVERLONG_VALUES,
    dimensions.product_schema_conformance: dimensions_sql.CONFORMING_PRODUCTS,
    sales.monthly_sales_lake: sales_sql.LAKE_TOTALS_OF_MONTH,
    sales.monthly_sales_backfill: sales_sql.LAKE_TOTALS_OF_ALL_FILES,
    sales.monthly_sales_warehouse: sales_sql.WAREHOUSE_TOTALS_OF_MONTH,
    sales.month_end_warehouse_run: sales_sql.MONTH_END_TABLE_SIZES,
    sales.warehouse_fact_export: sales_sql.EXPORTED_MONTHS,
    sales.late_sales_merge: sales_sql.ORDER_MONTH_TOTALS,
    sales.sales_fact_upsert: sales_sql.CURRENT_ORDER_LINES,
    sales.sales_fact_validation: sales_sql.QUARANTINED_SALES,
    sales.lake_warehouse_reconciliation: sales_sql.RECONCILED_TOTALS,
    sales.sales_month_completeness: sales_sql.MONTH_COMPLETENESS,
    sales.sales_star_mart: sales_sql.WIDE_SALES,
    sales.sales_preview: sales_sql.FIRST_SALES,
    sales.sql_over_named_tables: sales_sql.GRADUATE_SALES,
    sales.sales_demographic_cube: sales_sql.DEMOGRAPHIC_CUBE,
    sales.top_customers_per_month: sales_sql.TOP_CUSTOMERS,
    sales.territory_sales_per_seller: sales_sql.SALES_PER_SELLER,
    customers.dim_customer_upsert: customers_sql.CURRENT_CUSTOMERS,
    customers.dim_customer_history: customers_sql.CUSTOMER_VERSIONS,
    customers.customer_column_profile: customers_sql.COLUMN_PROFILE,
    customers.customer_monthly_trend: customers_sql.MONTHLY_TREND,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_rfm_scores: customers_sql.RFM_SCORES,
    customers.customer_duplicate_clusters: customers_sql.CONTACT_CLUSTERS,
    products.product_version_audit: products_sql.VERSION_FINDINGS,
    products.product_margin_as_of: products_sql.MONTHLY_MARGINS,
    products.product_basket_pairs: products_sql.BASKET_PAIRS,
    organisation.employee_monthly_headcount: organisation_sql.MONTHLY_HEADCOUNT,
    organisation.employee_reporting_lines: organisation_sql.REPORTING_LINES,
    organisation.employee_org_rollup: organisation_sql.ORG_ROLLUP,
    organisation.account_hierarchy_closure: organisation_sql.ACCOUNT_BRIDGE,
    cases.api_page_fetch: cases_sql.FETCHED_PAGES,
    cases.case_api_landing: cases_sql.LANDED_RECORDS,
    cases.api_to_curated_cases: cases_sql.CURATED_LATEST_PAGES,
    cases.case_records_curation: cases_sql.CURATED_DUMPS,
    cases.case_status_upsert: cases_sql.CURRENT_ENTRIES,
    cases.case_partition_refresh: cases_sql.REFRESHED_DAYS,
    cases.case_api_daily_health: cases_sql.API_HEALTH,
    cases.case_json_field_census: cases_sql.FIELD_CENSUS,
    cases.case_default_audit: cases_sql.DEFAULT_AUDIT,
    cases.case_date_order_repair: cases_sql.REPAIRED_DATES,
    cases.case_feed_reconciliation: cases_sql.FEED_DIFFERENCES,
    cases.case_daily_state_series: cases_sql.DAILY_SERIES,
    cases.case_outcomes_by_age: cases_sql.OUTCOMES_BY_AGE,
    cases.case_transmission_generations: cases_sql.TRANSMISSION_GENERATIONS,
    trips.taxi_trip_cleaning: trips_sql.CLEAN_TRIPS,
    trips.trip_csv_ingest: trips_sql.INGESTED_TRIPS,
    trips.trip_typed_load: trips_sql.TYPED_TRIPS,
    trips.trip_stage_counts: trips_sql.STAGE_COUNTS,
    trips.trip_summary_statistics: trips_sql.SUMMARY_STATISTICS,
    trips.trip_zone_hour_demand: trips_sql.ZONE_HOUR_DEMAND,
    trips.trip_route_matrix: trips_sql.ROUTE_MATRIX,
    trips.trip_fare_outliers: trips_sql.FARE_OUTLIERS,
    trips.trip_peak_concurrency: trips_sql.PEAK_CONCURRENCY,
    streaming.stream_monthly_sales: streaming_sql.QUALIFYING_MONTHLY_SALES,
    streaming.stream_sales_dedup: streaming_sql.DISTINCT_DELIVERIES,
    streaming.stream_salary_band_totals: streaming_sql.SALARY_BAND_TOTALS,
    streaming.stream_case_curation: streaming_sql.CURATED_DUMP_RECORDS,
    streaming.stream_case_status_changes: streaming_sql.STATUS_CHANGES,
    streaming.stream_trip_zone_windows: streaming_sql.ZONE_WINDOWS,
    streaming.live_case_feed_polling: streaming_sql.PAGE_VERSIONS,
    transforms.customer_dimension: dimensions_sql.CUSTOMER_DIMENSION,
    transforms.employee_dimension: dimensions_sql.EMPLOYEE_DIMENSION,
    transforms.account_dimension: dimensions_sql.ACCOUNT_DIMENSION,
    transforms.product_dimension: dimensions_sql.PRODUCT_DIMENSION,
    transforms.curated_records: cases_sql.CURATED_DUMPS,
    transforms.answered_records: cases_sql.LANDED_RECORDS,
    transforms.usable_trips: trips_sql.CLEAN_TRIPS,
}

SKEW_HANDLING_QUERIES = (
    sales.sales_star_mart,
    shaping.sales_with_email,
    customers.dim_customer_history,
    products.product_version_audit,
    products.product_margin_as_of,
    cases.case_date_order_repair,
    trips.trip_csv_ingest,
    trips.trip_fare_outliers,
    streaming.stream_case_status_changes,
)

WAREHOUSE_QUERIES = (
    dimensions.dim_customer_load,
    dimensions.dim_employee_load,
    dimensions.dim_account_load,
    dimensions.dim_product_load,
    dimensions.dimension_refresh,
    sales.monthly_sales_warehouse,
    sales.month_end_warehouse_run,
    sales.warehouse_fact_export,
)


@pytest.fixture(autouse=True)
def compiled_as_in_production(configure):
    configure("spark.sql.codegen.wholeStage", True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_tables, query):
    assert_matches_sql(query(spark, small_tables), small_tables, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", WAREHOUSE_QUERIES)
def test_query_matches_reference_sql_over_jdbc(spark, small_tables, configure, query):
    configure(f"{SANDBOX_SETTINGS}.url", embedded_warehouse(spark).url)
    assert_matches_sql(query(spark, small_tables), small_tables, REFERENCE_SQL[query])
