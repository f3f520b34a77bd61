"""Brings a stored warehouse up to date from the order rows that arrived since.

The store keeps how far the two order feeds were read and, as one part for each
load, the header versions and lines taken from them. New rows name the orders
they touch, these their customers, and both the groups of the aggregates. Only
those are computed again; all other stored rows are copied as they are. The
result is that of a full rebuild.

Everything a load changes is published by one commit, so a failed load leaves
the tables of the one before. A first load is one that finds nothing stored.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import aggregates as agg
from tillstar.operators import dimensions as dims
from tillstar.operators import extracts as ext
from tillstar.operators import facts
from tillstar.plans.store import TableStore
from tillstar.plans.warehouse import keyed_dimension, stored_or_empty
from tillstar.schemas import FACT_ORDERS_SCHEMA, FACT_SALES_SCHEMA
from tillstar.session import ensure_checkpoint_dir, stored
from tillstar.sources.feeds import latest_per_key
from tillstar.sources.typed_scan import SourceTables

#: Tables whose rows carry the time of their load.
TIMED = ("fact_sales", "fact_orders", "market_basket", "product_margin", "cohort_retention", "customer_recurrence")
LOADED_AT = "etl_loaded_at"


def _month() -> F.Column:
    """Year and month of a fact row, as ``yyyymm``."""
    return F.floor(F.col("date_key") / 100)


def _time(value: datetime.datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _parts(store: TableStore, name: str, schema: DataFrame) -> DataFrame:
    """All that earlier loads took from a feed; ``schema`` shows its columns."""
    parts = [store.read(part) for part in sorted(store.current()) if part.startswith(f"{name}@")]
    rows = schema.limit(0)
    for part in parts:
        rows = rows.unionByName(part)
    return rows


def _stamped(rows: DataFrame, prior: DataFrame, key: str, loaded_at: datetime.datetime) -> DataFrame:
    """``rows`` with the load time of the ``prior`` row of the same ``key``, or the new one."""
    times = prior.select(key, LOADED_AT)
    return rows.join(times, key, "left").withColumn(LOADED_AT, F.coalesce(LOADED_AT, _time(loaded_at)))


def _replaced(prior: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """``prior`` with the rows of all ``touched`` keys replaced by ``fresh``."""
    return prior.join(touched, touched.columns, "left_anti").select(*fresh.columns).unionByName(fresh)


def _refreshed(
    store: TableStore, name: str, fresh: DataFrame, touched: DataFrame, loaded_at: datetime.datetime
) -> DataFrame:
    """An aggregate with its ``touched`` groups replaced; every row carries this load's time."""
    prior = store.read_or_none(name)
    rows = fresh if prior is None else _replaced(prior.drop(LOADED_AT), fresh, touched)
    return rows.withColumn(LOADED_AT, _time(loaded_at))


def load_new_orders(
    tables: SourceTables,
    store: TableStore,
    loaded_at: datetime.datetime,
    before: datetime.datetime | None = None,
) -> bool:
    """Load the order rows that arrived since the last load, up to ``before``.

    Returns whether there was anything new; if not, nothing stored changes.
    Rows that the last load had already read are recognised and have no effect,
    so a load may be repeated. Facts of orders without new rows keep the costs
    and keys they were loaded with.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    progress = store.read("feed_progress").first() if store.exists("feed_progress") else None

    def arrived(feed: DataFrame) -> DataFrame:
        feed = feed if progress is None else feed.where(F.col("modified_date") >= F.lit(progress["read_to"]))
        return feed if before is None else feed.where(F.col("modified_date") < _time(before))

    version = "modified_date"
    incoming = latest_per_key(arrived(tables.sales_order_header), "sales_order_id", version, [*ext.HEADER_COLUMNS, version])
    known = _parts(store, "order_headers", incoming)
    seen = known.groupBy("sales_order_id").agg(F.max(version).alias("seen"))
    newer = incoming.join(seen, "sales_order_id", "left").where(F.col("seen").isNull() | (F.col(version) > F.col("seen")))
    newer = stored(newer.select(*incoming.columns), "new-headers")
    detail = arrived(tables.sales_order_detail)
    known_lines = _parts(store, "order_lines", ext.distinct_lines(detail))
    new_lines = ext.distinct_lines(detail).join(known_lines, "sales_order_detail_id", "left_anti")
    new_lines = stored(new_lines.select(*known_lines.columns), "new-lines")
    if progress is not None and newer.isEmpty() and new_lines.isEmpty():
        return False

    # What the new rows touch: orders, and the customers that have or had them.
    orders = stored(newer.select("sales_order_id").unionByName(new_lines.select("sales_order_id")).distinct(), "new-orders")

    def touched_only(df: DataFrame, touched: DataFrame = orders) -> DataFrame:
        """Rows of the touched keys; a first load touches all."""
        key = touched.columns[0]
        return df.where(F.col(key).isNotNull()) if progress is None else df.join(touched, key, "left_semi")

    versions = known.unionByName(newer)
    customers = stored(touched_only(versions).select("customer_id").distinct(), "touched-customers")
    headers = newer if progress is None else stored(latest_per_key(versions, "sales_order_id", version), "headers")
    theirs = touched_only(headers, customers)
    theirs = theirs if progress is None else stored(theirs, "touched-headers")
    lines = known_lines.unionByName(new_lines)
    first_orders = ext.first_orders_from(theirs)

    stored_customers = store.read_or_none("dim_customer")
    stored_orders, stored_sales = (
        store.read(name) if store.exists(name) else stored_or_empty(store, name, schema).withColumn(LOADED_AT, _time(loaded_at))
        for name, schema in (("fact_orders", FACT_ORDERS_SCHEMA), ("fact_sales", FACT_SALES_SCHEMA))
    )

    def dim_customer(written: dict) -> DataFrame:
        firsts = first_orders
        if stored_customers is not None:
            others = stored_customers.join(customers, "customer_id", "left_anti").select("customer_id", "first_order_date")
            firsts = firsts.unionByName(others.where("first_order_date IS NOT NULL"))
        extract = ext.extract_customers(tables.sales_customer, tables.person, tables.sales_territory)
        return keyed_dimension(store, "dim_customer", dims.customer_attributes(extract, firsts), "customer_id", "customer_key")

    def fact_orders(written: dict) -> DataFrame:
        loadable = ext.headers_from(theirs, lines.join(theirs, "sales_order_id", "left_semi"))
        resolved = facts.resolve_keys(loadable, written["dim_customer"], written["dim_territory"])
        fresh = facts.fact_orders(resolved, facts.order_sequence(resolved), first_orders)
        fresh = _stamped(fresh, stored_orders, "sales_order_id", loaded_at)
        return _replaced(stored_orders, fresh, theirs.select("sales_order_id"))

    def fact_sales(written: dict) -> DataFrame:
        details = ext.details_from(touched_only(theirs), touched_only(lines), tables.product, tables.product_subcategory)
        # The order fact holds the keys of every order that could be loaded.
        fresh = facts.fact_sales(facts.resolve_line_keys(details, written["fact_orders"], written["dim_product"]))
        return _replaced(stored_sales, _stamped(fresh, touched_only(stored_sales), "sales_order_detail_id", loaded_at), orders)

    def both(written: dict, name: str, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fact rows of the touched orders as they were and as they are now."""
        return touched_only(prior), touched_only(written[name])

    def market_basket(written: dict) -> DataFrame:
        was, now = (agg.pair_counts(agg.baskets(df)) for df in both(written, "fact_sales", stored_sales))
        pairs = now.unionByName(was.withColumn("co_occurrences", -F.col("co_occurrences")))
        if store.exists("market_basket"):
            pairs = pairs.unionByName(store.read("market_basket").select(*pairs.columns))
        keys = ["product_key_a", "product_key_b"]
        counts = pairs.groupBy(*keys).agg(F.sum("co_occurrences").alias("co_occurrences")).where("co_occurrences > 0")
        return agg.with_support(counts, agg.basket_count(written["fact_sales"])).withColumn(LOADED_AT, _time(loaded_at))

    def product_margin(written: dict) -> DataFrame:
        was, now = both(written, "fact_sales", stored_sales)
        months = was.select("product_key", _month().alias("_month")).unionByName(now.select("product_key", _month().alias("_month"))).distinct()
        rows = written["fact_sales"]
        if progress is not None:
            rows = rows.withColumn("_month", _month()).join(months, ["product_key", "_month"], "left_semi")
        year, month = (F.floor(F.col("_month") / 100).cast("int"), F.pmod("_month", F.lit(100)).cast("int"))
        touched = months.select("product_key", year.alias("year"), month.alias("month"))
        return _refreshed(store, "product_margin", agg.product_margin(rows), touched, loaded_at)

    def cohort_retention(written: dict) -> DataFrame:
        members = written["dim_customer"]
        either = members if stored_customers is None else members.unionByName(stored_customers)
        touched = either.join(customers, "customer_id", "left_semi").select("cohort_key").where("cohort_key IS NOT NULL").distinct()
        rows = agg.cohort_retention(
            written["fact_orders"], written["fact_sales"], members.join(touched, "cohort_key", "left_semi")
        )
        return _refreshed(store, "cohort_retention", rows, touched, loaded_at)

    def customer_recurrence(written: dict) -> DataFrame:
        was, now = both(written, "fact_orders", stored_orders)
        quarter = [
            F.floor(F.col("date_key") / 10000).cast("int").alias("year"),
            F.ceil(F.pmod(_month(), F.lit(100)) / 3).cast("int").alias("quarter"),
        ]
        touched = was.select(*quarter).unionByName(now.select(*quarter)).distinct()
        rows = written["fact_orders"].select("*", *quarter).join(touched, ["year", "quarter"], "left_semi").drop("year", "quarter")
        return _refreshed(store, "customer_recurrence", agg.customer_recurrence(rows), touched, loaded_at)

    read_to = F.greatest(*(df.agg(F.max(version)).scalar() for df in map(arrived, (tables.sales_order_header, tables.sales_order_detail))))
    load = f"{len(store.current()):06d}"
    products = dims.product_attributes(ext.extract_products(tables.product, tables.product_subcategory))
    store.publish(
        {
            "dim_territory": keyed_dimension(
                store, "dim_territory", ext.extract_territories(tables.sales_territory), "territory_id", "territory_key"
            ),
            "dim_product": keyed_dimension(store, "dim_product", products, "product_id", "product_key"),
            "dim_customer": dim_customer,
            "dim_date": dims.dim_date(dims.date_spine(ext.bounds_from(headers))),
            "fact_orders": fact_orders,
            "fact_sales": fact_sales,
            "market_basket": market_basket,
            "product_margin": product_margin,
            "cohort_retention": cohort_retention,
            "customer_recurrence": customer_recurrence,
            f"order_headers@{load}": newer,
            f"order_lines@{load}": new_lines,
            "feed_progress": spark.range(1).select((read_to if before is None else _time(before)).alias("read_to")),
        }
    )
    return True


def load_times(store: TableStore) -> DataFrame:
    """``table_name``, ``etl_loaded_at`` and the ``stored_rows`` that date from then."""
    counts = None
    for name in TIMED:
        rows = store.read(name).groupBy(LOADED_AT).agg(F.count(F.lit(1)).alias("stored_rows"))
        rows = rows.select(F.lit(name).alias("table_name"), LOADED_AT, "stored_rows")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts
