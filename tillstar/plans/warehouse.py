"""Warehouse loads that store tables: customer load, sales load, full build.

The order follows the dependency graph of the star: the customer dimension
first (its cohorts come from completed orders), then calendar, territory and
product dimensions, both facts against the *stored* dimension keys, the
basket and margin aggregates from the stored sales fact, and finally the
cohort and recurrence aggregates from both stored facts. Facts are written
once and read back, which also cuts the lineage of the aggregates.

Dimensions are upserted (stored keys survive reruns), facts are replaced
unless the new batch is empty, and aggregate groups are published all or
none through :class:`tillstar.plans.store.TableStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators import aggregates as agg
from tillstar.operators import dimensions as dims
from tillstar.operators import reports as rep
from tillstar.plans.star import Star
from tillstar.plans.store import TableStore
from tillstar.schemas import FACT_ORDERS_SCHEMA, FACT_SALES_SCHEMA
from tillstar.sources.typed_scan import SourceTables

WAREHOUSE_TABLES = (
    "dim_customer",
    "dim_date",
    "dim_territory",
    "dim_product",
    "fact_sales",
    "fact_orders",
    "market_basket",
    "product_margin",
    "cohort_retention",
    "customer_recurrence",
)


class MissingDimension(RuntimeError):
    """A load needs a dimension that has not been stored yet."""


def keyed_dimension(store: TableStore, name: str, batch: DataFrame, natural: str, key: str) -> DataFrame:
    """``batch`` upserted into the stored dimension ``name``, whose keys stay."""
    prior = store.read_or_none(name)
    if prior is None:
        return dims.assign_keys(batch, natural, key)
    return dims.upsert_keyed(prior, batch, natural, key)


def _replace_by_key(store: TableStore, name: str, batch: DataFrame, natural: str) -> DataFrame:
    prior = store.read_or_none(name)
    if prior is None:
        return batch
    dims.check_unique(batch, natural)
    return prior.join(batch.select(natural), natural, "left_anti").unionByName(batch)


def stored_or_empty(store: TableStore, name: str, schema) -> DataFrame:
    """A stored table, or an empty one where none is stored yet."""
    df = store.read_or_none(name)
    return df if df is not None else store.spark.createDataFrame([], schema)


def counts(store: TableStore, names) -> DataFrame:
    """``table_name, row_count`` of stored tables."""
    return rep.warehouse_counts({n: store.read(n) for n in names})


def _source_star(tables: SourceTables, star: Star | None) -> Star:
    return star if star is not None else Star(tables, materialize=False)


def load_customer_dimension(tables: SourceTables, store: TableStore, star: Star | None = None) -> None:
    """Upsert the customer dimension (first load numbers in id order)."""
    batch = _source_star(tables, star).customer_attributes
    store.publish({"dim_customer": keyed_dimension(store, "dim_customer", batch, "customer_id", "customer_key")})


def refresh_customer_aggregates(store: TableStore) -> None:
    """Recompute cohort retention and quarterly recurrence from stored facts."""
    orders = stored_or_empty(store, "fact_orders", FACT_ORDERS_SCHEMA)
    lines = stored_or_empty(store, "fact_sales", FACT_SALES_SCHEMA)
    customers = store.read("dim_customer")
    store.refresh_group(
        {
            "cohort_retention": agg.cohort_retention(orders, lines, customers),
            "customer_recurrence": agg.customer_recurrence(orders),
        }
    )


def customer_load(tables: SourceTables, store: TableStore, star: Star | None = None) -> DataFrame:
    """Upsert the customer dimension, then refresh the customer aggregates."""
    load_customer_dimension(tables, store, star)
    refresh_customer_aggregates(store)
    return store.read("dim_customer")


def sales_load(tables: SourceTables, store: TableStore, star: Star | None = None) -> DataFrame:
    """Dimensions, facts, rejects and the basket and margin aggregates."""
    if not store.exists("dim_customer"):
        raise MissingDimension("sales_load needs the stored customer dimension; run customer_load")
    first = _source_star(tables, star)
    store.publish(
        {
            "dim_date": _replace_by_key(store, "dim_date", first.dim_date, "date_key"),
            "dim_territory": keyed_dimension(
                store, "dim_territory", first.territories, "territory_id", "territory_key"
            ),
            "dim_product": keyed_dimension(
                store, "dim_product", first.product_attributes, "product_id", "product_key"
            ),
        }
    )
    stored = {n: store.read(n) for n in ("dim_customer", "dim_territory", "dim_product")}
    keyed = first.with_stored_dims(stored)
    store.full_refresh("fact_sales", keyed.fact_sales)
    store.full_refresh("fact_orders", keyed.fact_orders)
    store.publish({"rejected_fact_rows": keyed.rejected_fact_rows})
    lines = store.read("fact_sales")
    store.refresh_group(
        {"market_basket": agg.market_basket(lines), "product_margin": agg.product_margin(lines)}
    )
    return counts(
        store,
        (
            "dim_date",
            "dim_territory",
            "dim_product",
            "fact_sales",
            "fact_orders",
            "market_basket",
            "product_margin",
            "rejected_fact_rows",
        ),
    )


def build_warehouse(tables: SourceTables, store: TableStore) -> DataFrame:
    """All ten warehouse tables; rerunning keeps every surrogate key."""
    star = Star(tables, materialize=False)
    load_customer_dimension(tables, store, star)
    sales_load(tables, store, star)
    refresh_customer_aggregates(store)
    return counts(store, WAREHOUSE_TABLES)


COUNTED_TABLES = ("dim_customer", "dim_product", "fact_sales", "fact_orders", "market_basket", "cohort_retention")


def reports_over(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight warehouse reports over stored tables, each a small plan of its own.

    Aggregate rows without a product dimension row, cohort, period or customer
    type can't be reported on; only the table counts include them.
    """
    products = tables["dim_product"]
    keys = products.select("product_key")
    recurrence = tables["customer_recurrence"].where("customer_type IS NOT NULL")
    retention = tables["cohort_retention"].where("cohort_key IS NOT NULL AND period_number IS NOT NULL")
    margins = tables["product_margin"].join(keys, "product_key", "left_semi")
    pairs = tables["market_basket"]
    for side in ("product_key_a", "product_key_b"):
        pairs = pairs.join(keys.withColumnRenamed("product_key", side), side, "left_semi")
    summary = rep.recurrence_summary(recurrence)
    top = rep.top_cohorts(retention)
    return {
        "recurrence_summary": summary,
        "revenue_share": rep.revenue_share(summary),
        "margin_volatility": rep.margin_volatility(margins, products),
        "top_product_pairs": rep.top_product_pairs(pairs, products),
        "top_cohorts": top,
        "top_cohort_curves": rep.top_cohort_curves(retention, top),
        "customer_lifetime_value": rep.customer_lifetime_value(retention),
        "warehouse_counts": rep.warehouse_counts({name: tables[name] for name in COUNTED_TABLES}),
    }


def reports(store: TableStore) -> dict[str, DataFrame]:
    """The warehouse reports, read from the tables of a store."""
    aggregates = ("product_margin", "customer_recurrence")
    return reports_over({name: store.read(name) for name in (*COUNTED_TABLES, *aggregates)})
