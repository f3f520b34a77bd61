"""The star schema as one lazily built object graph.

``Star(tables)`` exposes every extract, dimension, fact and aggregate of a
first load as a property. Each is built once per instance and reused by the
properties that depend on it, so a report that needs both facts plans the
shared extracts once. No warehouse table is stored here (that is
:mod:`tillstar.plans.warehouse`); intermediates read by several consumers
are checkpointed to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillstar.operators import aggregates as agg
from tillstar.operators import dimensions as dims
from tillstar.operators import extracts as ext
from tillstar.operators import facts
from tillstar.operators import reports as rep
from tillstar.schemas import COMPLETED_STATUS
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.typed_scan import SourceTables


class Star:
    """First-load warehouse tables derived from one set of source tables."""

    def __init__(
        self,
        tables: SourceTables,
        status: int = COMPLETED_STATUS,
        fiscal_start_month: int = 7,
        stored_dims: dict[str, DataFrame] | None = None,
        materialize: bool = True,
        resolve_once: bool = False,
    ):
        """``stored_dims`` supplies already stored dimensions (by table name)
        whose keys the facts must use instead of first-load keys;
        ``materialize`` checkpoints the facts once they are built, which pays
        where several aggregates read them; ``resolve_once`` does so with the
        lines and orders before them, for loads that store facts and rejects."""
        self.materialize = materialize
        self.resolve_once = resolve_once
        self.t = tables
        self.status = status
        self.fiscal_start_month = fiscal_start_month
        self._stored = dict(stored_dims or {})

    _SOURCE_SIDE = (
        "customers",
        "products",
        "territories",
        "current_headers",
        "lines",
        "order_details",
        "order_headers",
        "first_orders",
        "order_date_bounds",
        "date_spine",
        "dim_date",
        "product_attributes",
        "customer_attributes",
    )

    def with_stored_dims(self, stored_dims: dict[str, DataFrame]) -> Star:
        """A star whose facts use ``stored_dims`` keys, sharing every extract
        already built here (the header collapse is not repeated)."""
        other = Star(self.t, self.status, self.fiscal_start_month, stored_dims, self.materialize, resolve_once=True)
        for name in self._SOURCE_SIDE:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    # extracts
    @cached_property
    def customers(self) -> DataFrame:
        return ext.extract_customers(self.t.sales_customer, self.t.person, self.t.sales_territory)

    @cached_property
    def products(self) -> DataFrame:
        return ext.extract_products(self.t.product, self.t.product_subcategory)

    @cached_property
    def territories(self) -> DataFrame:
        return ext.extract_territories(self.t.sales_territory)

    @cached_property
    def current_headers(self) -> DataFrame:
        """The header feed collapsed once and checkpointed: first orders, the
        calendar bounds and both fact extracts read it, and re-running the
        collapse would shuffle and sort the header feed once per reader."""
        return self._checkpointed(ext.current_headers(self.t.sales_order_header))

    @cached_property
    def lines(self) -> DataFrame:
        return ext.distinct_lines(self.t.sales_order_detail)

    @cached_property
    def order_details(self) -> DataFrame:
        return ext.details_from(
            self.current_headers, self.lines, self.t.product, self.t.product_subcategory, self.status
        )

    @cached_property
    def order_headers(self) -> DataFrame:
        return ext.headers_from(self.current_headers, self.lines, self.status)

    @cached_property
    def first_orders(self) -> DataFrame:
        return ext.first_orders_from(self.current_headers, self.status)

    @cached_property
    def order_date_bounds(self) -> DataFrame:
        return ext.bounds_from(self.current_headers)

    # dimensions
    @cached_property
    def date_spine(self) -> DataFrame:
        return dims.date_spine(self.order_date_bounds)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.date_spine, self.fiscal_start_month)

    @cached_property
    def dim_territory(self) -> DataFrame:
        if "dim_territory" in self._stored:
            return self._stored["dim_territory"]
        return dims.dim_territory(self.territories)

    @cached_property
    def product_attributes(self) -> DataFrame:
        return dims.product_attributes(self.products)

    @cached_property
    def dim_product(self) -> DataFrame:
        if "dim_product" in self._stored:
            return self._stored["dim_product"]
        return dims.assign_keys(self.product_attributes, "product_id", "product_key")

    @cached_property
    def customer_attributes(self) -> DataFrame:
        return dims.customer_attributes(self.customers, self.first_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" in self._stored:
            return self._stored["dim_customer"]
        return dims.assign_keys(self.customer_attributes, "customer_id", "customer_key")

    # facts
    @cached_property
    def resolved_lines(self) -> DataFrame:
        details = self.order_details.select(*facts.DETAIL_COLUMNS)
        lines = facts.resolve_line_keys(details, self.resolved_orders, self.dim_product)
        return self._checkpointed(lines) if self.resolve_once else lines

    @cached_property
    def resolved_orders(self) -> DataFrame:
        orders = facts.resolve_keys(self.order_headers, self.dim_customer, self.dim_territory)
        return self._checkpointed(orders) if self.resolve_once else orders

    @cached_property
    def rejected_fact_rows(self) -> DataFrame:
        return facts.rejected_rows(self.resolved_lines, self.resolved_orders)

    def _checkpointed(self, df: DataFrame) -> DataFrame:
        """Reliable checkpoint: written once, read by every consumer."""
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    def _materialized(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and read it back.

        Every aggregate and report reads the facts several times (both sides
        of the basket self join, scalar subqueries for totals); materialising
        them once keeps those reads from re-running the extract pipeline.
        """
        return self._checkpointed(df) if self.materialize else df

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._materialized(facts.fact_sales(self.resolved_lines))

    @cached_property
    def order_sequence(self) -> DataFrame:
        return facts.order_sequence(self.resolved_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._materialized(
            facts.fact_orders(self.resolved_orders, self.order_sequence, self.first_orders)
        )

    # aggregates
    @cached_property
    def market_basket(self) -> DataFrame:
        return agg.market_basket(self.fact_sales)

    @cached_property
    def product_margin(self) -> DataFrame:
        return agg.product_margin(self.fact_sales)

    @cached_property
    def cohort_sizes(self) -> DataFrame:
        return agg.cohort_sizes(self.dim_customer)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return agg.cohort_retention(self.fact_orders, self.fact_sales, self.dim_customer)

    @cached_property
    def customer_recurrence(self) -> DataFrame:
        return agg.customer_recurrence(self.fact_orders)

    # reports
    @cached_property
    def recurrence_summary(self) -> DataFrame:
        return rep.recurrence_summary(self.customer_recurrence)

    @cached_property
    def revenue_share(self) -> DataFrame:
        return rep.revenue_share(self.recurrence_summary)

    @cached_property
    def margin_volatility(self) -> DataFrame:
        return rep.margin_volatility(self.product_margin, self.dim_product)

    @cached_property
    def top_product_pairs(self) -> DataFrame:
        return rep.top_product_pairs(self.market_basket, self.dim_product)

    @cached_property
    def top_cohorts(self) -> DataFrame:
        return rep.top_cohorts(self.cohort_retention)

    @cached_property
    def top_cohort_curves(self) -> DataFrame:
        return rep.top_cohort_curves(self.cohort_retention, self.top_cohorts)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return rep.customer_lifetime_value(self.cohort_retention)

    def warehouse_counts(self) -> DataFrame:
        return rep.warehouse_counts(
            {
                "dim_customer": self.dim_customer,
                "dim_product": self.dim_product,
                "fact_sales": self.fact_sales,
                "fact_orders": self.fact_orders,
                "market_basket": self.market_basket,
                "cohort_retention": self.cohort_retention,
            }
        )
