"""Every job with reference SQL gives the same rows as DuckDB does.

Run on the smallest sample and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import sample
from tests.oracle import assert_same, duck, rows_of
from tillstar.operators import quality_sql, rentals_sql, star_sql
from tillstar.plans import jobs
from tillstar.streaming import order_intake

CASES = [
    (jobs.top_films_per_category, rentals_sql.TOP_FILMS_PER_CATEGORY_SQL),
    (jobs.rental_stream_top_films, rentals_sql.TOP_FILMS_PER_CATEGORY_SQL),
    (jobs.films_above_category_average, rentals_sql.FILMS_ABOVE_CATEGORY_AVERAGE_SQL),
    (jobs.average_customer_spend, rentals_sql.AVERAGE_CUSTOMER_SPEND_SQL),
    (jobs.above_average_spenders, rentals_sql.ABOVE_AVERAGE_SPENDERS_SQL),
    (jobs.lapsed_renters, rentals_sql.LAPSED_RENTERS_SQL),
    (jobs.rental_stats, rentals_sql.RENTAL_STATS_SQL),
    (jobs.lapsed_renters_all_quarters, rentals_sql.LAPSED_RENTERS_ALL_QUARTERS_SQL),
    (jobs.current_order_headers, star_sql.CURRENT_ORDER_HEADERS_SQL),
    (jobs.unique_order_lines, star_sql.UNIQUE_ORDER_LINES_SQL),
    (jobs.extract_customers, star_sql.EXTRACT_CUSTOMERS_SQL),
    (jobs.extract_products, star_sql.EXTRACT_PRODUCTS_SQL),
    (jobs.extract_territories, star_sql.EXTRACT_TERRITORIES_SQL),
    (jobs.extract_order_details, star_sql.EXTRACT_ORDER_DETAILS_SQL),
    (jobs.extract_order_headers, star_sql.EXTRACT_ORDER_HEADERS_SQL),
    (jobs.first_orders, star_sql.FIRST_ORDERS_SQL),
    (jobs.order_date_bounds, star_sql.ORDER_DATE_BOUNDS_SQL),
    (jobs.date_spine, star_sql.DATE_SPINE_SQL),
    (jobs.dim_date, star_sql.DIM_DATE_SQL),
    (jobs.dim_territory, star_sql.DIM_TERRITORY_SQL),
    (jobs.dim_product, star_sql.DIM_PRODUCT_SQL),
    (jobs.dim_customer, star_sql.DIM_CUSTOMER_SQL),
    (jobs.customer_surrogate_keys, star_sql.CUSTOMER_SURROGATE_KEYS_SQL),
    (jobs.rejected_fact_rows, star_sql.REJECTED_FACT_ROWS_SQL),
    (jobs.fact_sales, star_sql.FACT_SALES_SQL),
    (jobs.order_stream_fact_sales, star_sql.FACT_SALES_SQL),
    (jobs.order_sequence, star_sql.ORDER_SEQUENCE_SQL),
    (jobs.fact_orders, star_sql.FACT_ORDERS_SQL),
    (jobs.market_basket, star_sql.MARKET_BASKET_SQL),
    (jobs.product_margin, star_sql.PRODUCT_MARGIN_SQL),
    (jobs.cohort_sizes, star_sql.COHORT_SIZES_SQL),
    (jobs.cohort_retention, star_sql.COHORT_RETENTION_SQL),
    (jobs.customer_recurrence, star_sql.CUSTOMER_RECURRENCE_SQL),
    (jobs.recurrence_summary, star_sql.RECURRENCE_SUMMARY_SQL),
    (jobs.revenue_share, star_sql.REVENUE_SHARE_SQL),
    (jobs.margin_volatility, star_sql.MARGIN_VOLATILITY_SQL),
    (jobs.top_product_pairs, star_sql.TOP_PRODUCT_PAIRS_SQL),
    (jobs.top_cohorts, star_sql.TOP_COHORTS_SQL),
    (jobs.top_cohort_curves, star_sql.TOP_COHORT_CURVES_SQL),
    (jobs.warehouse_counts, star_sql.WAREHOUSE_COUNTS_SQL),
    (jobs.customer_lifetime_value, star_sql.CUSTOMER_LIFETIME_VALUE_SQL),
    (jobs.pair_association_rules, star_sql.PAIR_ASSOCIATION_RULES_SQL),
    (jobs.duplicate_keys, quality_sql.DUPLICATE_KEYS_SQL),
    (jobs.orphan_rows, quality_sql.ORPHAN_ROWS_SQL),
    (jobs.film_check_violations, quality_sql.FILM_CHECK_VIOLATIONS_SQL),
    (jobs.apply_line_defaults, quality_sql.APPLY_LINE_DEFAULTS_SQL),
    (jobs.typed_source_scan, quality_sql.TYPED_SOURCE_SCAN_SQL),
    (jobs.validate_order_lines, quality_sql.VALIDATE_ORDER_LINES_SQL),
    (jobs.conform_order_headers, quality_sql.CONFORM_ORDER_HEADERS_SQL),
    (jobs.order_feed_ingest, quality_sql.ORDER_FEED_INGEST_SQL),
    (jobs.daily_order_intake_stream, order_intake.DAILY_ORDER_INTAKE_SQL),
    (jobs.customer_load, star_sql.DIM_CUSTOMER_SQL),
    (jobs.build_warehouse, star_sql.BUILD_WAREHOUSE_SQL),
    (jobs.sales_load, star_sql.SALES_LOAD_SQL),
    (jobs.aggregate_refresh, star_sql.AGGREGATE_REFRESH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = sample(scale)
    assert_same(rows_of(job(spark, folder)), duck(sql, folder))
