"""Basket mining against brute force, sketches and the model jobs."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.operators import approx, mining, models
from tillstar.schemas import FACT_SALES_SCHEMA


def _facts(spark, baskets):
    rows = []
    detail = 0
    for order, items in baskets.items():
        for p in items:
            detail += 1
            rows.append((order, detail, 20230101, 1, p, 1, 1, Decimal(0), Decimal(0), Decimal(0),
                         Decimal(1), Decimal(0), Decimal(0), Decimal(detail % 7), False))
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


def _baskets(seed=11, n=300):
    rng = random.Random(seed)
    # made-up baskets: a few popular products, some repeated within an order
    return {o: [rng.choice([1, 1, 2, 3, 4, 5, 6, rng.randint(7, 30)]) for _ in range(rng.randint(1, 6))]
            for o in range(1, n + 1)}


def test_frequent_itemsets_match_brute_force(spark):
    baskets = _baskets()
    got = {tuple(r.itemset): r.order_count for r in mining.frequent_itemsets(_facts(spark, baskets), 0.05).collect()}
    sets = [set(b) for b in baskets.values()]
    want = {}
    items = sorted(set().union(*sets))
    for k in range(1, 7):
        for combo in itertools.combinations(items, k):
            c = sum(1 for s in sets if set(combo) <= s)
            if c >= 0.05 * len(sets):
                want[combo] = c
    assert got == want


def test_pair_rules_and_approximate_pairs(spark):
    baskets = _baskets(seed=3, n=400)
    facts = _facts(spark, baskets)
    exact = {(r.product_key_a, r.product_key_b): r.co_occurrences for r in
             mining.pair_counts(mining.baskets(facts)).collect()}
    n = len(baskets)
    est = {(r.product_key_a, r.product_key_b): r for r in mining.approx_market_basket(facts).collect()}
    for pair, count in exact.items():
        if count >= 0.002 * n:
            assert pair in est and est[pair].est_co_occurrences == pytest.approx(count, rel=0.05)
        if count < 0.001 * n:
            assert pair not in est
    rules = mining.pair_association_rules(facts, 5).collect()
    assert len(rules) == 2 * sum(1 for c in exact.values() if c >= 5)


def test_margin_percentiles_within_rank_error(spark):
    facts = _facts(spark, {o: [1] for o in range(1, 501)})
    out = approx.approx_margin_percentiles(facts).first()
    values = sorted(Decimal(d % 7) for d in range(1, 501))
    n = len(values)
    for p, got in ((0.5, out.p50), (0.9, out.p90)):
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert any(abs(i - p * n) <= 0.01 * n + 1 for i in ranks)


def test_forecast_follows_a_planted_trend(spark):
    # made-up history: product 1 sells 2, 4, 6, ... with a missing month of 0
    rows = [(1, 2022 + (m // 12), m % 12 + 1, 2 * (m + 1)) for m in range(10) if m != 4]
    rows.append((2, 2022, 10, 3))
    pm = spark.createDataFrame(rows, "product_key long, year int, month int, total_qty long")
    out = {r.product_key: r for r in models.product_demand_forecast(pm).collect()}
    assert out[1].forecast_month == "2022-11" and out[1].months_observed == 10
    assert out[1].months_with_sales == 9
    assert out[2].trend_forecast_qty == pytest.approx(3.0)


def test_repeat_model_learns_a_planted_signal(spark):
    rng = random.Random(1)
    orders, sales = [], []
    # made-up customers: big first orders come back within the year
    for c in range(1, 801):
        big = rng.random() < 0.5
        total = Decimal(rng.randint(500, 900) if big else rng.randint(10, 100))
        orders.append((c * 10, 20210105 + (c % 20), c, 1, Decimal(0), Decimal(0), Decimal(0), total, 1, 1, True, False, 0))
        if big:
            orders.append((c * 10 + 1, 20210605, c, 1, Decimal(0), Decimal(0), Decimal(0), total, 1, 2, False, True, 5))
    orders.append((999999, 20231231, 1, 1, Decimal(0), Decimal(0), Decimal(0), Decimal(1), 1, 3, False, True, 35))
    from tillstar.schemas import FACT_ORDERS_SCHEMA

    fo = spark.createDataFrame(orders, FACT_ORDERS_SCHEMA)
    fs = spark.createDataFrame(sales, FACT_SALES_SCHEMA)
    out = models.repeat_customer_model(fo, fs)
    assert out.first().holdout_auc > 0.9
    assert out.filter((F.col("repeat_probability") < 0) | (F.col("repeat_probability") > 1)).count() == 0


def test_segments_scores_in_range(spark):
    from tillstar.schemas import FACT_ORDERS_SCHEMA

    rows = [(i, 20230101 + (i % 28), i % 37, 1, Decimal(0), Decimal(0), Decimal(0), Decimal(i), 1, 1, True, False, 0)
            for i in range(1, 400)]
    out = models.customer_segments(spark.createDataFrame(rows, FACT_ORDERS_SCHEMA))
    bad = out.filter(~F.col("recency_score").between(1, 5) | ~F.col("monetary_score").between(1, 5))
    assert out.count() == 37 and bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_active_customers_within_five_percent(spark, scale):
    from tillstar.plans import jobs

    exact = {(r.cohort_key, r.period_number): r for r in jobs.cohort_retention(spark, sample(scale)).collect()}
    approx_rows = jobs.approx_cohort_active_customers(spark, sample(scale)).collect()
    assert {(r.cohort_key, r.period_number) for r in approx_rows} == set(exact)
    for r in approx_rows:
        want = exact[(r.cohort_key, r.period_number)]
        assert r.approx_customer_count == pytest.approx(want.customer_count, rel=0.05)
        assert r.approx_retention_rate == pytest.approx(want.customer_count / want.initial_customers, rel=0.05)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_pairs_on_the_samples(spark, scale):
    from tillstar.plans import jobs

    folder = sample(scale)
    exact = {(r.product_key_a, r.product_key_b): r for r in jobs.market_basket(spark, folder).collect()}
    n = jobs.fact_sales(spark, folder).select("sales_order_id").distinct().count()
    est = {(r.product_key_a, r.product_key_b): r for r in jobs.approx_market_basket(spark, folder).collect()}
    for pair, row in exact.items():
        if row.co_occurrences >= 0.002 * n:
            assert pair in est
        if row.co_occurrences < 0.001 * n:
            assert pair not in est
    for pair, row in est.items():
        assert row.est_co_occurrences == pytest.approx(exact[pair].co_occurrences, rel=0.05)
        assert row.est_support == pytest.approx(float(exact[pair].support), rel=0.05, abs=5e-7)


def _percentile(values, p):
    """Smallest value v with at least p of the values <= v."""
    ordered = sorted(values)
    n = len(ordered)
    for v in ordered:
        if sum(1 for x in ordered if x <= v) >= p * n:
            return v
    return ordered[-1]


def test_segment_scores_match_brute_force(spark):
    from tillstar.plans import jobs

    folder = sample("sf0.001")
    out = jobs.customer_segments(spark, folder).collect()
    cuts_r = [_percentile([r.recency_days for r in out], p) for p in (0.2, 0.4, 0.6, 0.8)]
    cuts_f = [_percentile([r.frequency for r in out], p) for p in (0.2, 0.4, 0.6, 0.8)]
    for r in out:
        assert r.recency_score == 5 - sum(1 for c in cuts_r if r.recency_days > c)
        assert r.frequency_score == 1 + sum(1 for c in cuts_f if r.frequency > c)


def test_forecast_matches_least_squares_on_a_sample(spark):
    import numpy as np

    from tillstar.plans import jobs

    folder = sample("sf0.001")
    pm = jobs.product_margin(spark, folder).collect()
    last = max(r.year * 12 + r.month - 1 for r in pm)
    series = {}
    for r in pm:
        series.setdefault(r.product_key, {})[r.year * 12 + r.month - 1] = float(r.total_qty)
    out = {r.product_key: r for r in jobs.product_demand_forecast(spark, folder).collect()}
    for key, months in series.items():
        first = min(months)
        y = np.array([months.get(m, 0.0) for m in range(first, last + 1)])
        if len(y) >= 2:
            slope, intercept = np.polyfit(np.arange(len(y)), y, 1)
        else:
            slope, intercept = 0.0, y[0]
        want = max(intercept + slope * len(y), 0.0)
        assert out[key].trend_forecast_qty == pytest.approx(round(want, 2), abs=0.011)
        assert out[key].monthly_trend == pytest.approx(round(slope, 4), abs=1e-4 + 1e-9)
