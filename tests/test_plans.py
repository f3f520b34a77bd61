"""Physical plans stay distributed and JVM-side."""

from __future__ import annotations

import re

import pytest

from tests.conftest import sample
from tillstar.plans import jobs

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")

LAZY_JOBS = [
    jobs.top_films_per_category,
    jobs.films_above_category_average,
    jobs.above_average_spenders,
    jobs.lapsed_renters,
    jobs.lapsed_renters_all_quarters,
    jobs.rental_stats,
    jobs.extract_order_details,
    jobs.fact_sales,
    jobs.fact_orders,
    jobs.market_basket,
    jobs.product_margin,
    jobs.cohort_retention,
    jobs.customer_recurrence,
    jobs.margin_volatility,
    jobs.top_product_pairs,
    jobs.top_cohort_curves,
    jobs.duplicate_keys,
    jobs.orphan_rows,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_or_row_python(spark, job):
    plan = job(spark, sample("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.lapsed_renters(spark, sample("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "rental.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(rental_date), GreaterThanOrEqual(rental_date" in scan
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp_ntz,customer_id:bigint>" in scan
