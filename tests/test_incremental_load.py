"""A warehouse brought up to date equals one that is built anew."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.plans import increment, warehouse
from tillstar.plans.jobs import FIRST_LOAD, SECOND_LOAD
from tillstar.plans.store import TableStore
from tillstar.sources.typed_scan import SourceTables


def contents(store, name):
    df = store.read(name)
    columns = sorted(c for c in df.columns if c != increment.LOADED_AT)
    return sorted(map(repr, map(tuple, df.select(*columns).collect())))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_two_loads_equal_a_rebuild(spark, workdir, scale, monkeypatch):
    tables = SourceTables(spark, sample(scale))
    rebuilt, store = TableStore(spark, f"{workdir}/rebuilt"), TableStore(spark, f"{workdir}/grown")
    warehouse.build_warehouse(tables, rebuilt)

    assert increment.load_new_orders(tables, store, FIRST_LOAD, before=FIRST_LOAD)
    first = {row[0] for row in store.read("fact_orders").select("sales_order_id").collect()}
    before = store.current()

    # A load that breaks off leaves all tables as they were.
    with monkeypatch.context() as broken:
        broken.setattr(increment.agg, "product_margin", lambda rows: rows.select(F.raise_error(F.lit("stop")).alias("product_key")))
        with pytest.raises(Exception, match="(?s).*"):
            increment.load_new_orders(tables, store, SECOND_LOAD)
    assert store.current(refresh=True) == before

    assert increment.load_new_orders(tables, store, SECOND_LOAD)
    for name in warehouse.WAREHOUSE_TABLES:
        assert contents(store, name) == contents(rebuilt, name), name

    times = {row["sales_order_id"]: row[increment.LOADED_AT] for row in store.read("fact_orders").collect()}
    assert len(set(times.values())) == 2
    assert times == {order: FIRST_LOAD if order in first else SECOND_LOAD for order in times}
    counted = {(r["table_name"], r[increment.LOADED_AT]): r["stored_rows"] for r in increment.load_times(store).collect()}
    assert {time for name, time in counted if name not in ("fact_sales", "fact_orders")} == {SECOND_LOAD}
    assert counted["fact_orders", FIRST_LOAD] == len(first & times.keys())

    # Nothing new has arrived: nothing changes, whenever the load runs.
    after = store.current()
    assert not increment.load_new_orders(tables, store, datetime.datetime(2026, 1, 1))
    assert store.current(refresh=True) == after


def test_a_first_load_does_not_look_for_touched_rows(spark, workdir, monkeypatch):
    tables, store = SourceTables(spark, sample("sf0.001")), TableStore(spark, f"{workdir}/first")
    plans, product_margin = [], increment.agg.product_margin

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return product_margin(rows)

    monkeypatch.setattr(increment.agg, "product_margin", seen)
    assert increment.load_new_orders(tables, store, FIRST_LOAD, before=FIRST_LOAD)
    assert increment.load_new_orders(tables, store, SECOND_LOAD)
    assert ["Join" in plan for plan in plans] == [False, True]
