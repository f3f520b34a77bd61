"""Skew-safe numbering, keyed upserts and the versioned store."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators import dimensions as dims
from tillstar.operators.numbering import sequence_numbers
from tillstar.plans.store import TableStore


def _brute(df, order, group):
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("seq", F.row_number().over(w))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbers_match_row_number_with_a_hot_group(spark, parts):
    rng = random.Random(5)
    # made-up orders: customer 7 holds about a third of them
    rows = [(i, 7 if rng.random() < 0.35 else rng.randint(1, 40), rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "order_id long, customer long, day int")
    got = sequence_numbers(df, ["day", "order_id"], ["customer"], num_partitions=parts)
    want = _brute(df, ["day", "order_id"], ["customer"])
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(3).sample(range(10**6), 500)], "k long")
    got = sorted((r.k, r.seq) for r in sequence_numbers(df, ["k"], num_partitions=6).collect())
    assert [s for _, s in got] == list(range(1, 501))


def test_numbers_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert sequence_numbers(df, ["k"]).count() == 0


SCHEMA = "customer_id long, name string"


def test_upsert_keeps_keys_and_numbers_new_members(spark):
    prior = spark.createDataFrame([(5, -1, "old"), (1, 10, "x"), (2, 20, "y")], "customer_key long, customer_id long, name string")
    batch = spark.createDataFrame([(10, None), (30, "new"), (25, "newer")], SCHEMA)
    out = {r.customer_id: r for r in dims.upsert_keyed(prior, batch, "customer_id", "customer_key").collect()}
    assert out[10].customer_key == 1 and out[10].name is None
    assert out[-1].name == "old" and out[20].customer_key == 2
    assert (out[25].customer_key, out[30].customer_key) == (6, 7)
    again = dims.upsert_keyed(
        spark.createDataFrame(list(map(tuple, out.values())), "customer_key long, customer_id long, name string"),
        batch, "customer_id", "customer_key",
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_upsert_rejects_repeated_batch_keys(spark):
    prior = spark.createDataFrame([(1, 10, "x")], "customer_key long, customer_id long, name string")
    batch = spark.createDataFrame([(10, "a"), (10, "b")], SCHEMA)
    with pytest.raises(dims.DuplicateKeyError):
        dims.upsert_keyed(prior, batch, "customer_id", "customer_key")


def test_full_refresh_and_failed_write(spark, workdir):
    store = TableStore(spark, workdir)
    first = spark.createDataFrame([(1,), (2,)], "id long")
    assert store.full_refresh("t", first)
    assert not store.full_refresh("t", first.limit(0))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    assert store.full_refresh("t", spark.createDataFrame([(3,)], "id long"))
    assert [r.id for r in store.read("t").collect()] == [3]
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.publish({"u": spark.createDataFrame([(9,)], "id long"), "t": broken})
    fresh = TableStore(spark, workdir)
    assert [r.id for r in fresh.read("t").collect()] == [3]
    assert not fresh.exists("u")


def test_group_refresh_publishes_together(spark, workdir):
    store = TableStore(spark, workdir)
    store.refresh_group({"a": spark.range(2), "b": spark.range(0)})
    fresh = TableStore(spark, workdir)
    assert fresh.read("a").count() == 2 and fresh.read("b").count() == 0


def _copy_without_orders(spark, src, dest):
    """The sample's tables, with empty order header and line extracts."""
    import os

    from tillstar.schemas import SOURCE_SCHEMAS
    from tillstar.sources.typed_scan import read_table

    for name in SOURCE_SCHEMAS:
        df = read_table(spark, src, name)
        if name in ("sales_order_header", "sales_order_detail"):
            df = df.limit(0)
        df.write.parquet(os.path.join(dest, f"{name}.parquet"))


def test_warehouse_without_orders_and_rerun(spark, workdir):
    import os

    from tests.conftest import sample
    from tillstar.plans import warehouse
    from tillstar.sources.typed_scan import SourceTables

    src = os.path.join(workdir, "src")
    _copy_without_orders(spark, sample("sf0.001"), src)
    store = TableStore(spark, os.path.join(workdir, "wh"))
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(SourceTables(spark, src), store).collect()}
    assert counts["dim_date"] == 0 and counts["fact_sales"] == 0 and counts["cohort_retention"] == 0
    assert counts["dim_customer"] > 0 and counts["dim_product"] > 0


def test_sales_load_needs_customer_dimension(spark, workdir):
    from tests.conftest import sample
    from tillstar.plans import warehouse
    from tillstar.sources.typed_scan import SourceTables

    with pytest.raises(warehouse.MissingDimension):
        warehouse.sales_load(SourceTables(spark, sample("sf0.001")), TableStore(spark, workdir))


def test_rerun_keeps_keys_and_rows(spark, workdir):
    from tests.conftest import sample
    from tillstar.plans import warehouse
    from tillstar.sources.typed_scan import SourceTables

    tables = SourceTables(spark, sample("sf0.001"))
    store = TableStore(spark, workdir)
    warehouse.build_warehouse(tables, store)
    first = {n: sorted(map(tuple, store.read(n).collect())) for n in warehouse.WAREHOUSE_TABLES}
    warehouse.build_warehouse(tables, store)
    again = TableStore(spark, workdir)
    for name in warehouse.WAREHOUSE_TABLES:
        assert sorted(map(tuple, again.read(name).collect())) == first[name], name
