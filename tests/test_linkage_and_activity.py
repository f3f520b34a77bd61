"""Duplicate accounts and renter activity, on rows made up for the tests."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.operators.activity import Habits, held_out_rentals, renter_activity
from tillstar.sources.typed_scan import SourceTables

ACCOUNTS = "customer_id long, first_name string, last_name string, email string, address_id int"


def test_likelihood_matches_simulated_histories():
    """Shares of simulated renters without a repeated rental, against the model's probability."""
    habits, rng, age = Habits(2.0, 4.0, 1.5, 3.0), np.random.default_rng(3), 6.0
    once = 0
    for _ in range(40_000):
        pace, leaves = rng.gamma(2.0, 1 / 4.0), rng.beta(1.5, 3.0)
        once += rng.random() < leaves or rng.exponential(1 / pace) > age
    expected = math.exp(habits.log_likelihood(np.zeros(1), np.zeros(1), np.full(1, age))[0])
    assert once / 40_000 == pytest.approx(expected, abs=0.01)


def test_silence_counts_more_against_frequent_renters(spark):
    tables = SourceTables(spark, sample("sf0.01"))
    rows = renter_activity(tables.rental, tables.renter).collect()
    assert len(rows) == tables.rental.join(tables.renter, "customer_id", "left_semi").select("customer_id").distinct().count()
    assert all(0 <= row["p_active"] <= 1 for row in rows)
    habits = Habits(1.0, 2.0, 1.0, 5.0)
    lit = spark.range(1).select(*(habits.p_active(*map(F.lit, h)) for h in ((20, 10.0, 16.0), (2, 10.0, 16.0), (20, 15.9, 16.0))))
    frequent, rare, recent = lit.first()
    assert frequent < rare < recent


def test_held_out_rentals_are_foreseen(spark):
    tables = SourceTables(spark, sample("sf0.1"))
    rows = held_out_rentals(tables.rental, tables.renter, datetime.datetime(2024, 7, 1)).collect()
    predicted, actual = (sum(row[name] for row in rows) for name in ("predicted", "actual"))
    assert predicted == pytest.approx(actual, rel=0.35)
