"""Waiting times and margin shifts against plain calculations. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest

from tests.conftest import sample
from tillstar.operators.trends import cheapest_runs, margin_change_points, time_to_second_order
from tillstar.plans import jobs


def test_waiting_curves(spark):
    rng = random.Random(8)
    orders, customers, waited = [], [], defaultdict(list)
    for key in range(200):
        cohort = None if key % 17 == 0 else f"2023-0{1 + key % 3}"
        customers.append((key, cohort))
        first = date(2023, 1, 1) + timedelta(rng.randint(0, 80))
        days = [first] + [first + timedelta(rng.choice([0, 3, 3, 40, 90]))] * rng.choice([0, 1]) * 1
        days += [days[-1] + timedelta(5)] * (len(days) == 2)
        orders += [(key, int(f"{day:%Y%m%d}"), i) for i, day in enumerate(days, 1)]
        waited[cohort].append(days)
    last = max(day for of in waited.values() for days in of for day in days)
    expected = {}
    for cohort, of in waited.items():
        times = [((days[1] if len(days) > 1 else last) - days[0]).days for days in of]
        waiting, spread = 1.0, 0.0
        for day in sorted({0} | {t for t, days in zip(times, of) if len(days) > 1}):
            at_risk = sum(t >= day for t in times)
            again = sum(t == day and len(days) > 1 for t, days in zip(times, of))
            waiting *= 1 - again / at_risk
            spread += again / (at_risk * (at_risk - again)) if at_risk > again else 0
            error = 1.96 * math.sqrt(spread)
            if cohort:
                expected[cohort, day] = (at_risk, again, waiting, max(0, waiting * (1 - error)), min(1, waiting * (1 + error)))
    found = time_to_second_order(
        spark.createDataFrame(orders, "customer_key long, date_key int, customer_order_number int"),
        spark.createDataFrame(customers, "customer_key long, cohort_key string"),
    ).collect()
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row[2:]) == pytest.approx(expected[row["cohort_key"], row["day"]])


def cost(values, begins):
    """The cost of a cut, from the definition."""
    runs = [values[a:b] for a, b in zip(begins, [*begins[1:], len(values)])]
    if any(len(run) < 3 for run in runs) and len(runs) > 1:
        return None
    step = median(abs(a - b) for a, b in zip(values, values[1:]))
    return sum(abs(v - median(run)) for run in runs for v in run) + 10 * step * (len(runs) - 1)


def test_cheapest_runs_match_all_cuts():
    rng = random.Random(4)
    for _ in range(150):
        values = [rng.choice([0, 0, 1, 30, 31]) + (50 if i > 5 else 0) for i in range(rng.randint(2, 11))]
        cuts = [[0, *cut] for k in range(4) for cut in combinations(range(1, len(values)), k)]
        priced = [(price, len(cut), cut) for cut in cuts if (price := cost(values, cut)) is not None]
        assert cheapest_runs(values) == min(priced)[2]


def test_planted_shifts(spark):
    rows = []
    for month in range(24):
        noise = Decimal(month % 3) / 10
        rows.append((1, 40 + noise))
        rows.append((2, (40 if month < 11 else 25) + noise))
        rows.append((3, (90 if month == 12 else 40) + noise))
    rows = [(key, 2022 + i // 3 // 12, i // 3 % 12 + 1, pct) for i, (key, pct) in enumerate(rows)] + [(4, 2022, 1, Decimal(5))]
    found = margin_change_points(spark.createDataFrame(rows, "product_key long, year int, month int, margin_pct decimal(19,4)"))
    runs = sorted(tuple(row)[:5] for row in found.collect())
    assert runs == [
        (1, 1, "2022-01", "2023-12", 24),
        (2, 1, "2022-01", "2022-11", 11),
        (2, 2, "2022-12", "2023-12", 13),
        (3, 1, "2022-01", "2023-12", 24),
        (4, 1, "2022-01", "2022-01", 1),
    ]


def test_months_of_the_sample_add_up(spark):
    folder = sample("sf0.001")
    months = sum(row["months"] for row in jobs.margin_change_points(spark, folder).collect())
    assert months == jobs.product_margin(spark, folder).count()
    assert jobs.time_to_second_order(spark, folder).where("day = 0").count() > 0
