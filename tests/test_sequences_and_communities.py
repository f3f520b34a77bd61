"""Purchase sequences and product communities against plain searches. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import sample
from tillstar.operators.communities import modularity, product_communities
from tillstar.operators.sequences import product_sequences
from tillstar.plans import jobs


def followed_by(orders):
    """All sequences that a customer with these orders, in order, follows."""
    found = {()}
    for products in orders:
        found |= {(*sequence, product) for sequence in found for product in products}
    return found


@pytest.mark.parametrize("products_a_block", [64, 2])
def test_sequences_match_plain_search(spark, monkeypatch, products_a_block):
    monkeypatch.setattr("tillstar.operators.sequences.PRODUCTS_A_BLOCK", products_a_block)
    rng = random.Random(3)
    lines, orders, counts, order_id = [], [], Counter(), 0
    for customer in range(40):
        history = [{rng.choice([1, 1, 2, 3, 4, 5]) for _ in range(rng.randint(1, 3))} for _ in range(rng.randint(1, 7))]
        counts.update(followed_by(history))
        for number, products in enumerate(history, 1):
            order_id += 1
            orders.append((order_id, number))
            lines += [(order_id, customer, product) for product in products] + [(order_id, customer, min(products))]
    found = product_sequences(
        spark.createDataFrame(lines, "sales_order_id long, customer_key long, product_key long"),
        spark.createDataFrame(orders, "sales_order_id long, customer_order_number int"),
        min_support=0.1,
    ).collect()
    places = Decimal("0.000001")
    expected = {
        sequence: (len(sequence), n, (Decimal(n) / 40).quantize(places, ROUND_HALF_UP))
        for sequence, n in counts.items()
        if len(sequence) > 1 and n >= 4
    }
    assert max(map(len, expected)) > 3
    assert len(found) == len(expected)
    assert {tuple(row["sequence"]): tuple(row)[1:] for row in found} == expected


def plain_search(weights):
    """Modularity after moving one product at a time until none gains."""
    keys = sorted({key for pair in weights for key in pair})
    near = {key: {} for key in keys}
    for (a, b), weight in weights.items():
        near[a][b] = near[b][a] = weight
    total = {key: sum(near[key].values()) for key in keys}
    t, home, moved = sum(total.values()), {key: key for key in keys}, True
    size = dict(total)

    def gain(key, community):
        inside = sum(weight for other, weight in near[key].items() if home[other] == community)
        return inside * t - total[key] * (size[community] - total[key] * (home[key] == community))

    while moved:
        moved = False
        for key in keys:
            best = max(sorted({home[other] for other in near[key]}), key=lambda c: gain(key, c))
            if gain(key, best) > gain(key, home[key]):
                size[home[key]] -= total[key]
                size[best] += total[key]
                home[key], moved = best, True
    inside = sum(2 * weight for (a, b), weight in weights.items() if home[a] == home[b])
    return inside / t - sum((k / t) ** 2 for k in size.values())


def pair_table(spark, weights):
    rows = [(a, b, weight) for (a, b), weight in weights.items()]
    return spark.createDataFrame(rows, "product_key_a long, product_key_b long, co_occurrences long")


def test_planted_groups_are_found_again(spark):
    rng = random.Random(5)
    weights = {
        (a, b): rng.randint(20, 30) if a % 3 == b % 3 else rng.randint(1, 4) for a in range(1, 25) for b in range(a + 1, 25)
    }
    pairs = pair_table(spark, weights)
    found = product_communities(pairs)
    rows = sorted(map(tuple, found.collect()))
    for key, community, inside, total in rows:
        assert community == (key % 3 or 3)
        links = {a + b - key: w for (a, b), w in weights.items() if key in (a, b)}
        assert total == sum(links.values())
        assert inside == sum(w for other, w in links.items() if other % 3 == key % 3)
    assert modularity(found) == pytest.approx(plain_search(weights))
    assert sorted(map(tuple, product_communities(pairs.repartition(5)).collect())) == rows


def test_no_pairs_no_communities(spark):
    assert product_communities(pair_table(spark, {})).collect() == []


def test_communities_of_the_sample(spark):
    folder = sample("sf0.01")
    weights = {(row[0], row[1]): row[2] for row in jobs.market_basket(spark, folder).collect()}
    found = jobs.product_communities(spark, folder)
    assert found.count() == len({key for pair in weights for key in pair})
    assert modularity(found) >= 0.8 * plain_search(weights)
