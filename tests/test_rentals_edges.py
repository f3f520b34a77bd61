"""Rental questions on small made-up shops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillstar.operators import rentals

RENTER = "customer_id long, first_name string, last_name string, email string"
PAYMENT = "customer_id long, amount decimal(5,2)"
RENTAL = "rental_id long, film_id long, customer_id long, rental_date timestamp_ntz"


def test_mean_spend_leaves_out_renters_who_never_paid(spark):
    renter = spark.createDataFrame([(i, "a", "b", None) for i in (1, 2, 3, 4)], RENTER)
    payment = spark.createDataFrame(
        [(1, Decimal("10")), (2, Decimal("20")), (3, Decimal("30")), (99, Decimal("999"))], PAYMENT
    )
    assert rentals.average_customer_spend(renter, payment).first()[0] == Decimal("20")
    above = rentals.above_average_spenders(renter, payment).collect()
    assert [(r.customer_id, r.total_spending) for r in above] == [(3, Decimal("30.00"))]


def test_no_payments_gives_null_mean(spark):
    renter = spark.createDataFrame([(1, "a", "b", None)], RENTER)
    payment = spark.createDataFrame([], PAYMENT)
    assert rentals.average_customer_spend(renter, payment).first()[0] is None


def test_ties_at_the_top_are_kept_and_copies_count_once(spark):
    film = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "film_id long, title string")
    fc = spark.createDataFrame(
        [(1, 10, "Drama"), (2, 10, "Drama"), (3, 10, "Drama"), (1, 11, "Comedy")],
        "film_id long, category_id long, category_name string",
    )
    ts = dt.datetime(2023, 1, 1)
    # rental 3 is sent twice; film 9 is unknown
    rows = [(1, 1, 1, ts), (2, 2, 1, ts), (3, 3, 1, ts), (3, 3, 1, ts), (4, 1, 1, ts), (5, 2, 1, ts), (6, 9, 1, ts)]
    rental = spark.createDataFrame(rows, RENTAL)
    top = rentals.top_films_per_category(film, fc, rental).collect()
    assert [(r.category_name, r.film_id, r.rental_count) for r in top] == [
        ("Comedy", 1, 2), ("Drama", 1, 2), ("Drama", 2, 2)
    ]
    above = rentals.films_above_category_average(film, fc, rental).collect()
    assert sorted((r.category_id, r.film_id) for r in above) == [(10, 1), (10, 2)]


def test_lapsed_quarter_boundaries(spark):
    renter = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)], RENTER)
    rental = spark.createDataFrame(
        [
            (1, 1, 1, dt.datetime(2023, 3, 31, 23, 59, 59)),
            (2, 1, 1, dt.datetime(2023, 4, 1, 0, 0, 0)),
            (3, 1, 2, dt.datetime(2023, 3, 31, 23, 59, 59)),
            (4, 1, 2, dt.datetime(2024, 4, 1, 0, 0, 0)),
        ],
        RENTAL,
    )
    out = rentals.lapsed_renters(renter, rental, 2023).collect()
    assert [(r.customer_id, r.q1_rentals) for r in out] == [(2, 1)]
    quarters = {(r.year, r.quarter): r for r in rentals.lapsed_renters_all_quarters(renter, rental).collect()}
    assert quarters[(2023, 1)].active_customers == 2 and quarters[(2023, 1)].lapsed_customers == 1
    assert quarters[(2023, 3)].active_customers == 0
    assert max(quarters) == (2024, 1)
