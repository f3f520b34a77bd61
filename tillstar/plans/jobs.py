"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw extracts as ``<table>.parquet``.
Each function reads the tables it needs under their declared schemas and
returns a lazy DataFrame (jobs that store tables run their writes first and
return what they stored). Storage goes under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import approx, audit, communities, copies, fiscal, mining, models, quality, recommend, rentals
from tillstar.operators import dimensions as dims
from tillstar.operators import reports, sequences, trends
from tillstar.plans import increment
from tillstar.plans import ingest
from tillstar.plans import warehouse
from tillstar.plans.star import Star
from tillstar.plans.store import TableStore
from tillstar.sources import feeds, text_dump
from tillstar.session import fresh_dir
from tillstar.sources.stored_tables import stored_tables
from tillstar.sources.typed_scan import SourceTables, read_table, table_path
from tillstar.streaming import order_fact, order_intake, rental_top_films
from tillstar.streaming.common import read_table_feed, run_to_end


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- rentals


def top_films_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-rented film per category, ties kept."""
    t = _src(spark, source_dir)
    return rentals.top_films_per_category(t.film, t.film_category, t.rental)


def films_above_category_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films rented more than the mean film of their category."""
    t = _src(spark, source_dir)
    return rentals.films_above_category_average(t.film, t.film_category, t.rental)


def average_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean payment total over renters who paid."""
    t = _src(spark, source_dir)
    return rentals.average_customer_spend(t.renter, t.payment)


def above_average_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renters whose payment total is above the mean."""
    t = _src(spark, source_dir)
    return rentals.above_average_spenders(t.renter, t.payment)


def lapsed_renters(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Renters with a rental in the first quarter of ``year`` and none in the second."""
    t = _src(spark, source_dir)
    return rentals.lapsed_renters(t.renter, t.rental, year)


def lapsed_renters_all_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renters active in each quarter and absent the next."""
    t = _src(spark, source_dir)
    return rentals.lapsed_renters_all_quarters(t.renter, t.rental)


def rental_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the rental shop."""
    t = _src(spark, source_dir)
    return rentals.rental_stats(t.film, t.renter, t.rental, t.payment, t.film_category)


def film_copy_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most copies of a film out at once in each store, and how long all were out."""
    t = _src(spark, source_dir)
    return copies.film_copy_demand(t.film, t.rental)


def film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten films for every renter that they have not rented."""
    t = _src(spark, source_dir)
    return recommend.film_recommendations(t.film, t.renter, t.rental)


def recommendation_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the recommendations, and popular films, hold a renter's next film."""
    t = _src(spark, source_dir)
    return recommend.recommendation_hit_rates(t.film, t.renter, t.rental)


# ------------------------------------------------------------- warehouse


def _star(spark: SparkSession, source_dir: str, materialize: bool = True) -> Star:
    return Star(_src(spark, source_dir), materialize=materialize)


#: Jobs that read each fact once, and so leave it lazy for Catalyst to prune.
_READ_ONCE = {"fact_sales", "fact_orders", "product_margin", "margin_volatility", "customer_recurrence", "recurrence_summary", "revenue_share"}


def _star_job(attr: str, doc: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(_star(spark, source_dir, attr not in _READ_ONCE), attr)

    job.__name__ = attr
    job.__doc__ = doc
    return job


def current_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every order header."""
    return feeds.current_order_headers(_src(spark, source_dir).sales_order_header)


def unique_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without re-sent copies."""
    return feeds.unique_order_lines(_src(spark, source_dir).sales_order_detail)


def customer_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense customer keys in customer id order."""
    customers = _src(spark, source_dir).sales_customer.select("customer_id")
    return dims.assign_keys(customers, "customer_id", "customer_key").select(
        "customer_id", "customer_key"
    )


extract_customers = _star_job("customers", "Every customer with person names, territory and a trimmed full name.")
extract_products = _star_job("products", "Products with their subcategory and category, uncategorised ones kept.")
extract_territories = _star_job("territories", "Territories as id, name, country code and region group.")
extract_order_details = _star_job("order_details", "Lines of completed orders with header and product attributes.")
extract_order_headers = _star_job("order_headers", "Completed orders with their amounts and line count.")
first_orders = _star_job("first_orders", "Each customer's earliest completed order date.")
order_date_bounds = _star_job("order_date_bounds", "First and last order date over current headers.")
date_spine = _star_job("date_spine", "One row per day, padded by a whole year on each side.")
dim_date = _star_job("dim_date", "Calendar dimension with day keys, names, weeks and fiscal year.")
dim_territory = _star_job("dim_territory", "Territory dimension with surrogate keys.")
dim_product = _star_job("dim_product", "Product dimension with price band and category flags.")
dim_customer = _star_job("dim_customer", "Customer dimension with acquisition cohort.")
rejected_fact_rows = _star_job("rejected_fact_rows", "Lines and orders whose customer, product or territory lookup failed.")
fact_sales = _star_job("fact_sales", "Line-grain sales fact with exact amounts and margin.")
order_sequence = _star_job("order_sequence", "Each loaded order's position among its customer's orders.")
fact_orders = _star_job("fact_orders", "Order-grain fact with order number and months since the first order.")
market_basket = _star_job("market_basket", "Orders holding each product pair, with support.")
product_margin = _star_job("product_margin", "Monthly quantity, revenue, cost and margin per product.")
cohort_sizes = _star_job("cohort_sizes", "Customers per monthly acquisition cohort.")
cohort_retention = _star_job("cohort_retention", "Activity, retention and revenue per cohort and month offset.")
customer_recurrence = _star_job("customer_recurrence", "One-time versus recurring customers per calendar quarter.")
recurrence_summary = _star_job("recurrence_summary", "One-time versus recurring totals over all quarters.")
revenue_share = _star_job("revenue_share", "Each customer type's share of all revenue.")
margin_volatility = _star_job("margin_volatility", "The 20 products with the most volatile monthly margin.")
top_product_pairs = _star_job("top_product_pairs", "The ten most frequently co-bought product pairs.")
top_cohorts = _star_job("top_cohorts", "The three cohorts with the largest total margin.")
top_cohort_curves = _star_job("top_cohort_curves", "Retention curves of the top cohorts with a band.")
customer_lifetime_value = _star_job("customer_lifetime_value", "Lifetime value per cohort.")


def warehouse_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the main warehouse tables."""
    return _star(spark, source_dir).warehouse_counts()


def fiscal_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin and growth per fiscal quarter, region and category, with subtotals."""
    star = _star(spark, source_dir)
    return fiscal.fiscal_sales_summary(star.fact_sales, star.dim_date, star.dim_territory, star.dim_product)


def time_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort, the share of customers still to order again after so many days."""
    star = _star(spark, source_dir)
    return trends.time_to_second_order(star.fact_orders, star.dim_customer)


def margin_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of months in which a product's margin was steady."""
    return trends.margin_change_points(_star(spark, source_dir, False).product_margin)


# -------------------------------------------------- tables of an earlier load


def warehouse_reports_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight warehouse reports over stored tables, in one long table."""
    return reports.long_form(warehouse.reports_over(stored_tables(spark, source_dir)))


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the stored tables that break the warehouse's declared schema."""
    return audit.warehouse_audit(stored_tables(spark, source_dir))


def product_price_upsert(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = ("list_price", "standard_cost", "price_range"),
    loaded_at: datetime.datetime = datetime.datetime(2025, 1, 1),
) -> DataFrame:
    """The stored product dimension with current prices; its other columns stay."""
    stored = stored_tables(spark, source_dir)["dim_product"]
    batch = _star(spark, source_dir).product_attributes
    return dims.upsert_columns(stored, batch, "product_id", "product_key", columns, loaded_at)


# ------------------------------------------------------------ stored loads


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, label))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all ten warehouse tables into a new store; returns row counts."""
    return warehouse.build_warehouse(_src(spark, source_dir), _store(spark, "warehouse"))


def customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer load into a new store; returns the stored customer dimension."""
    return warehouse.customer_load(_src(spark, source_dir), _store(spark, "warehouse"))


def sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, then the sales load, into a new store; row counts."""
    tables, store = _src(spark, source_dir), _store(spark, "warehouse")
    warehouse.load_customer_dimension(tables, store)
    return warehouse.sales_load(tables, store)


def aggregate_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both facts, then publish the four aggregates as one group."""
    tables, store = _src(spark, source_dir), _store(spark, "warehouse")
    warehouse.load_customer_dimension(tables, store)
    warehouse.sales_load(tables, store)
    warehouse.refresh_customer_aggregates(store)
    return warehouse.counts(
        store, ("market_basket", "product_margin", "cohort_retention", "customer_recurrence")
    )


#: When the order rows were cut off for the first of two loads, and when the second one ran.
FIRST_LOAD, SECOND_LOAD = datetime.datetime(2024, 7, 1), datetime.datetime(2025, 7, 1)


def _loaded_twice(spark: SparkSession, source_dir: str) -> TableStore:
    """A new store with the rows up to the first load, then brought up to date."""
    tables, store = _src(spark, source_dir), _store(spark, "warehouse")
    increment.load_new_orders(tables, store, FIRST_LOAD, before=FIRST_LOAD)
    increment.load_new_orders(tables, store, SECOND_LOAD)
    return store


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then only the order rows that arrived later; the order fact."""
    return _loaded_twice(spark, source_dir).read("fact_orders")


def warehouse_load_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of the facts and aggregates date from which of two loads."""
    return increment.load_times(_loaded_twice(spark, source_dir))


# --------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/log", f"{base}/checkpoint"


def rental_stream_top_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the rental extract to its end; top films per category."""
    t = _src(spark, source_dir)
    log, checkpoint = _stream_dirs(spark, "rental-stream")
    feed = read_table_feed(spark, source_dir, "rental")
    run_to_end(rental_top_films.start(feed, log, checkpoint))
    return rental_top_films.result(spark, log, t.film, t.film_category)


def order_stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both order feeds to their end; the maintained sales fact."""
    t = _src(spark, source_dir)
    star = Star(t)
    log, checkpoint = _stream_dirs(spark, "order-stream")
    query = order_fact.start(
        read_table_feed(spark, source_dir, "sales_order_header"),
        read_table_feed(spark, source_dir, "sales_order_detail"),
        t.product,
        t.product_subcategory,
        star.dim_customer,
        star.dim_territory,
        star.dim_product,
        log,
        checkpoint,
    )
    run_to_end(query)
    return order_fact.result(spark, log)


def daily_order_intake_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the header feed to its end; daily intake per territory."""
    log, checkpoint = _stream_dirs(spark, "intake-stream")
    feed = read_table_feed(spark, source_dir, "sales_order_header")
    run_to_end(order_intake.start(feed, log, checkpoint))
    return order_intake.result(spark, log)


# ----------------------------------------------------------------- quality


def typed_source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order header extract under its declared schema, every row kept."""
    return read_table(spark, source_dir, "sales_order_header")


def _quarantined(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    """Store checked rows once, the rejected ones also apart; returns the stored rows."""
    store = _store(spark, "quarantine")
    store.publish(
        {
            f"checked_{name}": checked,
            f"rejected_{name}": lambda written: written[f"checked_{name}"].filter(~F.col("is_valid")),
        }
    )
    return store.read(f"checked_{name}")


def validate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule check of every extracted line; rejected lines are quarantined."""
    lines = _star(spark, source_dir).order_details
    checked = quality.split_by_rules(lines, quality.order_line_rules(lines))
    checked = _quarantined(spark, "order_lines", checked)
    return checked.select("sales_order_id", "sales_order_detail_id", "is_valid", "reasons")


def source_db_extract(spark: SparkSession, source_dir: str, query: str = text_dump.ORDERS_WITH_LINES) -> DataFrame:
    """Run an extract query on the order database, read from its text dump."""
    dump = spark.read.parquet(table_path(source_dir, "source_dump"))
    return text_dump.extract(dump, query, text_dump.ORDER_TABLES, _store(spark, "database"))


def conform_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema check of every current header; rejected ones are quarantined."""
    # As stored: a value of another type is a finding here, not a failure.
    checked = ingest.check_headers(spark.read.parquet(table_path(source_dir, "sales_order_header")))
    return _quarantined(spark, "order_headers", checked).select("sales_order_id", "is_valid", "reasons")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the keys the raw tables declare unique."""
    t = _src(spark, source_dir)
    return quality.duplicate_keys(
        {
            "sales_order_header": (t.sales_order_header, ["sales_order_id"]),
            "sales_order_detail": (t.sales_order_detail, ["sales_order_detail_id"]),
            "product": (t.product, ["product_number"]),
            "rental": (t.rental, ["rental_id"]),
            "film_category": (t.film_category, ["film_id", "category_id"]),
        }
    )


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """References whose parent row is missing, per declared foreign key."""
    t = _src(spark, source_dir)
    return quality.orphan_rows(
        [
            ("sales_customer.person_id", t.sales_customer, "person_id", t.person, "business_entity_id"),
            ("sales_customer.territory_id", t.sales_customer, "territory_id", t.sales_territory, "territory_id"),
            ("sales_order_header.territory_id", t.sales_order_header, "territory_id", t.sales_territory, "territory_id"),
            ("product.product_subcategory_id", t.product, "product_subcategory_id", t.product_subcategory, "product_subcategory_id"),
            ("sales_order_header.customer_id", t.sales_order_header, "customer_id", t.sales_customer, "customer_id"),
            ("sales_order_detail.sales_order_id", t.sales_order_detail, "sales_order_id", t.sales_order_header, "sales_order_id"),
            ("sales_order_detail.product_id", t.sales_order_detail, "product_id", t.product, "product_id"),
            ("film_category.film_id", t.film_category, "film_id", t.film, "film_id"),
            ("rental.film_id", t.rental, "film_id", t.film, "film_id"),
            ("rental.customer_id", t.rental, "customer_id", t.renter, "customer_id"),
            ("payment.customer_id", t.payment, "customer_id", t.renter, "customer_id"),
            ("payment.rental_id", t.payment, "rental_id", t.rental, "rental_id"),
        ]
    )


def film_check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films breaking the rating list or the special-features rule."""
    return quality.film_check_violations(_src(spark, source_dir).film)


def apply_line_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines completed with defaults and the line total."""
    loaded_at = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    lines = read_table(spark, source_dir, "sales_order_detail", optional={*quality.LINE_DEFAULTS, "modified_date"})
    return quality.apply_line_defaults(lines, loaded_at)


def order_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and quarantine both order feeds into a new store; row counts."""
    return ingest.order_feed_ingest(spark, source_dir, _store(spark, "staging"))


# Reports over stored tables that only need the header feed: orders and
# revenue per fiscal quarter for one order status.
FISCAL_INTAKE_SQL = """
SELECT d.fiscal_year, d.fiscal_quarter,
       count(*) AS orders,
       sum(h.total_due) AS revenue
FROM staged_order_header h
JOIN dim_date d ON d.date_key = year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date)
WHERE h.status = :status
GROUP BY d.fiscal_year, d.fiscal_quarter
ORDER BY d.fiscal_year, d.fiscal_quarter
"""


def warehouse_sql(spark: SparkSession, source_dir: str, status: int = 5) -> DataFrame:
    """Store the calendar and staged headers, then run a parameterised report."""
    store = _store(spark, "warehouse")
    header = feeds.current_order_headers(_src(spark, source_dir).sales_order_header)
    store.publish(
        {
            "dim_date": _star(spark, source_dir).dim_date,
            "staged_order_header": header,
        }
    )
    return store.sql(FISCAL_INTAKE_SQL, {"status": status})


# ---------------------------------------------------- mining, sketches, models


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets in at least ``min_support`` of the orders."""
    return mining.frequent_itemsets(_star(spark, source_dir).fact_sales, min_support)


def pair_association_rules(spark: SparkSession, source_dir: str, min_count: int = 5) -> DataFrame:
    """Directed pair rules with confidence and lift."""
    return mining.pair_association_rules(_star(spark, source_dir).fact_sales, min_count)


def product_sequences(spark: SparkSession, source_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products bought one after another by at least ``min_support`` of the customers."""
    star = _star(spark, source_dir)
    return sequences.product_sequences(star.fact_sales, star.fact_orders, min_support)


def product_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of products bought together more often than chance."""
    return communities.product_communities(_star(spark, source_dir, False).market_basket)


def approx_market_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent product pairs, expanding only frequent products."""
    return mining.approx_market_basket(_star(spark, source_dir).fact_sales)


def approx_cohort_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated active customers per cohort and month offset."""
    star = _star(spark, source_dir)
    return approx.approx_cohort_active_customers(star.fact_orders, star.dim_customer)


def approx_margin_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line margin per product."""
    return approx.approx_margin_percentiles(_star(spark, source_dir, False).fact_sales)


def repeat_customer_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a customer orders again within a year."""
    star = _star(spark, source_dir)
    return models.repeat_customer_model(star.fact_orders, star.fact_sales)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores with a segment name."""
    return models.customer_segments(_star(spark, source_dir).fact_orders)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's quantity per product."""
    return models.product_demand_forecast(_star(spark, source_dir, False).product_margin)
