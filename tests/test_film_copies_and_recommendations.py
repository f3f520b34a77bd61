"""Copy demand against a plain sweep, and recommendations by their rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.conftest import sample
from tillstar.operators import copies, recommend
from tillstar.plans import jobs

RENTAL = (
    "rental_id long, film_id long, store_id short, inventory_id long, rental_date timestamp_ntz, "
    "return_date timestamp_ntz"
)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)


def swept(rentals) -> dict:
    """Peak, its first moment and hours with all copies out, moment by moment."""
    copies_of, counts = defaultdict(lambda: defaultdict(list)), defaultdict(int)
    latest = max(r.rental_date for r in rentals)
    for r in {r.rental_id: r for r in rentals}.values():
        copies_of[r.film_id, r.store_id][r.inventory_id].append(r)
        counts[r.film_id, r.store_id] += 1
    out = {}
    for shelf, by_copy in copies_of.items():
        spans = []
        for copy, rows in by_copy.items():
            for r in rows:
                later = [x.rental_date for x in rows if x.rental_date > r.rental_date]
                spans.append((copy, r.rental_date, r.return_date or min(later, default=dt.datetime.max)))
        moments = sorted({t for _, a, b in spans for t in (a, b) if b > a} | {latest})
        levels = [len({c for c, a, b in spans if a <= t < b}) for t in moments]
        peak = max(levels)
        hours = sum(
            (min(b, latest) - min(a, latest)).total_seconds() / 3600
            for a, b, level in zip(moments, moments[1:], levels)
            if level == len(by_copy)
        )
        out[shelf] = (counts[shelf], len(by_copy), peak, moments[levels.index(peak)] if peak else None, hours)
    return out


def by_shelf(df) -> dict:
    return {(r.film_id, r.store_id): (r.rentals, r.copies, r.peak_out, r.peak_at, r.all_out_hours) for r in df.collect()}


def test_copy_demand_on_a_small_shop(spark):
    rows = [
        (1, 1, 1, 10, at(0), at(5)),
        (2, 1, 1, 10, at(3), at(8)),  # the same copy again before it came back
        (3, 1, 1, 11, at(4), None),  # until its next rental at 30
        (4, 1, 1, 11, at(30), at(30)),  # back at once
        (4, 1, 1, 11, at(30), at(30)),  # sent twice
        (5, 2, 1, 20, at(1), at(0)),  # back before it left: never out
        (6, 3, 2, 30, at(2), None),  # never back
        (7, 1, 1, 10, at(40), at(41)),
    ]
    rental = spark.createDataFrame(rows, RENTAL)
    film = spark.createDataFrame([(1, "A"), (2, "B")], "film_id long, title string")
    got = by_shelf(copies.film_copy_demand(film, rental))
    assert got == {
        (1, 1): (5, 2, 2, at(4), 4.0),
        (2, 1): (1, 1, 0, None, 0.0),
        (3, 2): (1, 1, 1, at(2), 38.0),
    }


def test_copy_demand_of_the_sample_equals_a_plain_sweep(spark):
    got = by_shelf(jobs.film_copy_demand(spark, sample("sf0.001")))
    want = swept(spark.read.parquet(sample("sf0.001") + "/rental.parquet").collect())
    assert got.keys() == want.keys()
    for shelf, row in want.items():
        assert got[shelf][:4] == row[:4]
        assert got[shelf][4] == pytest.approx(row[4])


def test_every_renter_gets_new_films_in_order(spark):
    when = dt.datetime(2024, 1, 1)
    # Two made-up tastes: even renters rent films 1-20, odd ones films 21-40.
    rows = [
        (renter * 100 + i, 1 + (renter % 2) * 20 + (renter * 3 + i * 7) % 20, renter, when + dt.timedelta(days=i))
        for renter in range(1, 61)
        for i in range(9)
    ]
    rows += [(90_000 + i, i, 61, when) for i in range(1, 39)]  # has rented nearly all
    rental = spark.createDataFrame(rows, "rental_id long, film_id long, customer_id long, rental_date timestamp_ntz")
    film = spark.createDataFrame([(i, f"F{i}") for i in range(1, 43)], "film_id long, title string")
    renter = spark.createDataFrame([(i,) for i in range(1, 64)], "customer_id long")
    lists = defaultdict(list)
    for r in recommend.film_recommendations(film, renter, rental).orderBy("customer_id", "rank").collect():
        lists[r.customer_id].append(r)
    rented = defaultdict(set)
    for _, f, c, _ in rows:
        rented[c].add(f)
    assert set(lists) == set(range(1, 62))
    for c, films in lists.items():
        ids = [r.film_id for r in films]
        assert [r.rank for r in films] == list(range(1, len(films) + 1))
        assert len(set(ids)) == len(ids) == min(10, 42 - len(rented[c])) and not set(ids) & rented[c]
        assert all(a.score >= b.score for a, b in zip(films, films[1:]))
    own = [(r.film_id > 20) == (c % 2 == 1) for c, films in lists.items() if c < 61 for r in films]
    assert sum(own) > 0.8 * len(own)
    rates = recommend.recommendation_hit_rates(film, renter, rental).first()
    assert rates.renters == 61 and rates.hit_rate > rates.popular_hit_rate


def test_lists_are_the_same_however_the_rentals_are_dealt(spark, monkeypatch):
    """Against a plain count of films that share renters, in one task and in many."""
    when = dt.datetime(2024, 1, 1)
    pairs = {(c, 1 + (c * c + i * i * 3 + c * i) % 23) for c in range(1, 41) for i in range(2 + c % 7)} | {(c, 1) for c in range(1, 31)}
    rentals = spark.createDataFrame(
        [(n, f, c, when) for n, (c, f) in enumerate(sorted(pairs))], "rental_id long, film_id long, customer_id long, rental_date timestamp_ntz"
    )
    film = spark.createDataFrame([(i,) for i in range(1, 26)], "film_id long")
    renters, films = defaultdict(set), defaultdict(set)
    for c, f in pairs:
        renters[f].add(c)
        films[c].add(f)
    want = {}
    for c, own in films.items():
        score = {}
        for f in set(range(1, 26)) - own:
            share = len(renters[f]) / 40
            beyond = [max(len(renters[f] & renters[o]) - len(renters[o]) * share, 0) / (len(renters[o]) + 10) for o in own]
            score[f] = share + sum(beyond) / len(own)
        want[c] = sorted(score.values(), reverse=True)[:5], score
    # One film has more renters than a task takes, and some renters more films than a block.
    for per_task, block in ((100_000, 1_000), (12, 3)):
        monkeypatch.setattr(recommend, "RENTALS_PER_TASK", per_task)
        monkeypatch.setattr(recommend, "BLOCK", block)
        got = defaultdict(list)
        for r in recommend._recommend(film, rentals, 5, [10.0]).orderBy("customer_id", "rank").collect():
            got[r.customer_id].append(r)
        assert got.keys() == want.keys()
        for c, rows in got.items():
            best, score = want[c]
            assert [r.score for r in rows] == pytest.approx(best)
            assert [score[r.film_id] for r in rows] == pytest.approx(best)


def test_many_rentals_are_dealt_to_many_tasks(spark, monkeypatch, capsys):
    """The lists that rentals bring are bounded in each task, whatever the session's settings."""
    when = dt.datetime(2024, 1, 1)
    rows = [(c * 10 + i, 1 + (c + i * i) % 30, c, when) for c in range(1, 101) for i in range(5)]
    rentals = spark.createDataFrame(rows, "rental_id long, film_id long, customer_id long, rental_date timestamp_ntz")
    film = spark.createDataFrame([(i,) for i in range(1, 31)], "film_id long")
    monkeypatch.setattr(recommend, "RENTALS_PER_TASK", 20)
    recommend._recommend(film, rentals, 5, [10.0]).explain()
    tasks = len({(c, f) for _, f, c, _ in rows}) // 20 + 1
    assert re.search(rf"hashpartitioning\(customer_id#\d+L, {tasks}\)", capsys.readouterr().out)


def test_a_renter_may_span_batches():
    """Each own film is one row with its neighbours, wherever the batches end."""
    # Renter 1 has films 1 and 3 of four, renter 2 has film 2; own film 0 brings the most popular ones.
    rows = pa.RecordBatch.from_pylist(
        [
            {"customer_id": c, "own": own, "own_renters": n, "places": places, "both": both, "renters": renters}
            for c, own, n, places, both, renters in [
                (1, 1, 4, [2, 4], [3, 1], [3, 1]),
                (1, 0, 0, [1, 2, 3], [0, 0, 0], [4, 3, 2]),
                (1, 3, 2, [4], [1], [1]),
                (2, 2, 3, [1], [3], [4]),
                (2, 0, 0, [1, 2], [0, 0], [4, 3]),
            ]
        ]
    )
    for size in (1, 2, 3, 5):
        batches = [rows.slice(at, size) for at in range(0, 5, size)]
        found = pa.Table.from_batches(recommend._best_new(5, 2, [1.0])(iter(batches))).to_pylist()
        assert [(r["customer_id"], r["rank"], r["place"]) for r in found] == [(1, 1, 2), (1, 2, 4), (2, 1, 1)]
        # Of 5 renters 3 have film 2; of the 4 with film 1 it is 3, where 2.4 were to be expected.
        assert [r["score"] for r in found] == pytest.approx([0.6 + 0.6 / 5 / 2, 0.2 + (0.2 / 5 + 0.6 / 3) / 2, 0.8 + 0.6 / 4])


def test_no_rentals_give_no_recommendations(spark):
    rental = spark.createDataFrame([], "rental_id long, film_id long, customer_id long, rental_date timestamp_ntz")
    film = spark.createDataFrame([(1, "A")], "film_id long, title string")
    renter = spark.createDataFrame([(1,)], "customer_id long")
    assert recommend.film_recommendations(film, renter, rental).count() == 0
