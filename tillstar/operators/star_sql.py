"""Reference SQL (DuckDB dialect) for the extracts, dimensions, facts and
aggregates of a first warehouse load.

The statements share one chain of common table expressions built from the
raw tables. Money is carried as integers in units of 10^-4 or 10^-8 and
rounded by hand (half away from zero, or half to even where the warehouse
uses it), so the results are exact; surrogate keys are ``row_number`` in
natural-key order and per-group maxima are joins, not the Spark rewrites.
"""


def _round_div(num: str, den: str, half_even: bool = False) -> str:
    """Integer ``num / den`` (den > 0) rounded half away from zero or to even."""
    q = f"(abs({num}) // ({den}))"
    r = f"(abs({num}) - {q} * ({den}))"
    if half_even:
        bump = f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    else:
        bump = f"(CASE WHEN 2 * {r} >= ({den}) THEN 1 ELSE 0 END)"
    return f"(sign({num}) * ({q} + {bump}))"


def _dec(units: str, places: int, dtype: str) -> str:
    """Integer ``units`` of 10^-places as a decimal of type ``dtype``."""
    step = f"CAST(1e-{places} AS DECIMAL({places + 1},{places}))" if places else "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {step} AS {dtype})"


BASE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS rn
    FROM sales_order_header) WHERE rn = 1),
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id) AS rn
    FROM sales_order_detail) WHERE rn = 1),
x_customers AS (
  SELECT c.customer_id, c.account_number, c.territory_id, p.first_name, p.last_name,
         trim(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, ''), ' ') AS full_name,
         t.name AS territory_name, t."group" AS region_group, t.country_region_code AS country_code
  FROM sales_customer c
  LEFT JOIN person p ON p.business_entity_id = c.person_id
  LEFT JOIN sales_territory t ON t.territory_id = c.territory_id),
x_products AS (
  SELECT p.product_id, p.product_number, p.name AS product_name, p.color, p.size,
         p.list_price, p.standard_cost, p.product_subcategory_id AS subcategory_id,
         s.name AS subcategory_name, s.product_category_id AS category_id, s.category_name
  FROM product p LEFT JOIN product_subcategory s
    ON s.product_subcategory_id = p.product_subcategory_id),
x_territories AS (
  SELECT territory_id, name AS territory_name, country_region_code AS country_code,
         "group" AS region_group FROM sales_territory),
x_details AS (
  SELECT l.sales_order_id, l.sales_order_detail_id, h.order_date, h.customer_id, h.territory_id,
         h.online_order_flag AS is_online, l.product_id, CAST(l.order_qty AS INTEGER) AS order_qty,
         l.unit_price, l.unit_price_discount, p.standard_cost, p.list_price,
         p.subcategory_id, p.subcategory_name, p.category_id, p.category_name
  FROM lines l
  JOIN cur h ON h.sales_order_id = l.sales_order_id AND h.status = 5
  JOIN x_products p ON p.product_id = l.product_id),
x_headers AS (
  SELECT h.sales_order_id, h.order_date, h.customer_id, h.territory_id,
         h.online_order_flag AS is_online, h.sub_total, h.tax_amt, h.freight, h.total_due,
         n.line_count
  FROM cur h JOIN (SELECT sales_order_id, count(*) AS line_count FROM lines GROUP BY 1) n
    ON n.sales_order_id = h.sales_order_id
  WHERE h.status = 5),
x_first AS (
  SELECT customer_id, CAST(min(order_date) AS DATE) AS first_order_date
  FROM cur WHERE status = 5 GROUP BY customer_id),
x_bounds AS (
  SELECT CAST(min(order_date) AS DATE) AS min_order_date,
         CAST(max(order_date) AS DATE) AS max_order_date FROM cur),
x_spine AS (
  SELECT CAST(unnest(generate_series(
           make_date(year(min_order_date) - 1, 1, 1),
           make_date(year(max_order_date) + 1, 12, 31), INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM x_bounds WHERE min_order_date IS NOT NULL),
d_date AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
         full_date,
         CAST(year(full_date) AS INTEGER) AS year,
         CAST(quarter(full_date) AS INTEGER) AS quarter,
         CAST(month(full_date) AS INTEGER) AS month,
         strftime(full_date, '%B') AS month_name,
         strftime(full_date, '%A') AS day_name,
         CAST(strftime(full_date, '%W') AS INTEGER) AS week_of_year,
         CAST(day(full_date) AS INTEGER) AS day_of_month,
         CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
         dayofweek(full_date) IN (0, 6) AS is_weekend,
         CAST(year(full_date) + CASE WHEN month(full_date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         CAST(((month(full_date) + 5) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter
  FROM x_spine),
d_territory AS (
  SELECT CAST(row_number() OVER (ORDER BY territory_id) AS BIGINT) AS territory_key, *
  FROM x_territories),
d_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
         product_id, product_number, product_name, color, size, list_price, standard_cost,
         subcategory_id, subcategory_name, category_id,
         coalesce(category_name, '') AS category_name,
         CASE WHEN coalesce(list_price, 0) < 100 THEN 'Low'
              WHEN coalesce(list_price, 0) < 1000 THEN 'Mid' ELSE 'High' END AS price_range,
         coalesce(category_name, '') = 'Bikes' AS is_bike,
         coalesce(category_name, '') = 'Accessories' AS is_accessory
  FROM x_products),
d_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS customer_key, c.*,
         f.first_order_date,
         CAST(year(f.first_order_date) AS INTEGER) AS cohort_year,
         CAST(month(f.first_order_date) AS INTEGER) AS cohort_month,
         strftime(f.first_order_date, '%Y-%m') AS cohort_key
  FROM x_customers c LEFT JOIN x_first f ON f.customer_id = c.customer_id),
amounts AS (
  SELECT d.*, dc.customer_key, dp.product_key, dt.territory_key,
         CAST(year(d.order_date) * 10000 + month(d.order_date) * 100 + day(d.order_date) AS INTEGER) AS date_key,
         CAST(d.order_qty AS HUGEINT) * CAST(d.unit_price * 10000 AS HUGEINT)
           * CAST((1 - d.unit_price_discount) * 10000 AS HUGEINT) AS l8,
         CAST(d.order_qty AS HUGEINT) * CAST(d.standard_cost * 10000 AS HUGEINT) * 10000 AS c8
  FROM x_details d
  JOIN d_customer dc ON dc.customer_id = d.customer_id
  JOIN d_product dp ON dp.product_id = d.product_id
  JOIN d_territory dt ON dt.territory_id = d.territory_id),
f_sales AS (
  SELECT sales_order_id, sales_order_detail_id, date_key, customer_key, product_key, territory_key,
         order_qty, unit_price, unit_price_discount, standard_cost,
         """ + _dec(_round_div("l8", "10000"), 4, "DECIMAL(19,4)") + """ AS line_total,
         """ + _dec(_round_div("c8", "10000"), 4, "DECIMAL(19,4)") + """ AS cost_total,
         """ + _dec(_round_div("l8 - c8", "10000"), 4, "DECIMAL(19,4)") + """ AS gross_margin,
         CASE WHEN l8 > 0 THEN """ + _dec(_round_div("(l8 - c8) * 1000000", "l8", True), 4, "DECIMAL(19,4)") + """
              ELSE CAST(0 AS DECIMAL(19,4)) END AS gross_margin_pct,
         coalesce(is_online, false) AS is_online
  FROM amounts),
o_resolved AS (
  SELECT h.*, dc.customer_key, dt.territory_key
  FROM x_headers h
  JOIN d_customer dc ON dc.customer_id = h.customer_id
  JOIN d_territory dt ON dt.territory_id = h.territory_id),
o_sequence AS (
  SELECT sales_order_id, customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, sales_order_id) AS INTEGER)
           AS customer_order_number
  FROM o_resolved),
f_orders AS (
  SELECT o.sales_order_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         o.customer_key, o.territory_key, o.sub_total, o.tax_amt, o.freight, o.total_due, o.line_count,
         s.customer_order_number,
         s.customer_order_number = 1 AS is_first_order,
         s.customer_order_number > 1 AS is_recurring,
         CAST(12 * (year(o.order_date) - year(f.first_order_date))
              + month(o.order_date) - month(f.first_order_date) AS INTEGER) AS months_since_first
  FROM o_resolved o JOIN o_sequence s ON s.sales_order_id = o.sales_order_id
  LEFT JOIN x_first f ON f.customer_id = o.customer_id),
n_baskets AS (SELECT count(DISTINCT sales_order_id) AS n FROM f_sales),
items AS (SELECT DISTINCT sales_order_id, product_key FROM f_sales),
a_basket AS (
  SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
         count(DISTINCT a.sales_order_id) AS co_occurrences
  FROM items a JOIN items b ON a.sales_order_id = b.sales_order_id AND a.product_key < b.product_key
  GROUP BY 1, 2),
market_basket AS (
  SELECT product_key_a, product_key_b, co_occurrences,
         """ + _dec(_round_div("CAST(co_occurrences AS HUGEINT) * 1000000", "(SELECT n FROM n_baskets)"), 6, "DECIMAL(8,6)") + """ AS support
  FROM a_basket),
pm_sums AS (
  SELECT f.product_key, d.year, d.month,
         CAST(sum(f.order_qty) AS BIGINT) AS total_qty,
         sum(f.line_total) AS total_revenue, sum(f.cost_total) AS total_cost,
         sum(f.gross_margin) AS total_margin
  FROM f_sales f JOIN d_date d ON d.date_key = f.date_key
  GROUP BY 1, 2, 3),
product_margin AS (
  SELECT product_key, year, month, total_qty,
         CAST(total_revenue AS DECIMAL(19,4)) AS total_revenue,
         CAST(total_cost AS DECIMAL(19,4)) AS total_cost,
         CAST(total_margin AS DECIMAL(19,4)) AS total_margin,
         CASE WHEN total_revenue > 0 THEN
           """ + _dec(_round_div("CAST(total_margin * 10000 AS HUGEINT) * 1000000", "CAST(total_revenue * 10000 AS HUGEINT)"), 4, "DECIMAL(19,4)") + """
         ELSE CAST(0 AS DECIMAL(19,4)) END AS margin_pct
  FROM pm_sums),
cohort_sizes AS (
  SELECT cohort_key, any_value(cohort_year) AS cohort_year, any_value(cohort_month) AS cohort_month,
         count(*) AS initial_customers
  FROM d_customer WHERE cohort_key IS NOT NULL GROUP BY cohort_key),
order_lines AS (
  SELECT sales_order_id, count(*) AS n_lines, sum(gross_margin) AS margin FROM f_sales GROUP BY 1),
cr_orders AS (
  SELECT o.*, c.cohort_key, c.cohort_year, c.cohort_month, l.n_lines, l.margin
  FROM f_orders o JOIN d_customer c ON c.customer_key = o.customer_key
  LEFT JOIN order_lines l ON l.sales_order_id = o.sales_order_id
  WHERE c.cohort_key IS NOT NULL AND o.months_since_first IS NOT NULL),
cr_groups AS (
  SELECT cohort_key, any_value(cohort_year) AS cohort_year, any_value(cohort_month) AS cohort_month,
         months_since_first AS period_number,
         min(printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100)) AS active_period_key,
         count(DISTINCT customer_key) AS customer_count,
         sum(CAST(total_due * 10000 AS HUGEINT) * greatest(coalesce(n_lines, 1), 1)) AS rev4,
         sum(margin) AS total_margin,
         sum(CAST(total_due * 10000 AS HUGEINT)) AS orev4
  FROM cr_orders GROUP BY cohort_key, months_since_first),
cohort_retention AS (
  SELECT g.cohort_key, g.cohort_year, g.cohort_month, CAST(g.period_number AS INTEGER) AS period_number,
         g.active_period_key, g.customer_count, s.initial_customers,
         """ + _dec(_round_div("CAST(g.customer_count AS HUGEINT) * 10000", "s.initial_customers"), 4, "DECIMAL(8,4)") + """ AS retention_rate,
         """ + _dec("g.rev4", 4, "DECIMAL(19,4)") + """ AS total_revenue,
         CAST(g.total_margin AS DECIMAL(19,4)) AS total_margin,
         """ + _dec(_round_div("g.rev4", "g.customer_count"), 4, "DECIMAL(19,4)") + """ AS avg_revenue_per_customer,
         """ + _dec("g.orev4", 4, "DECIMAL(19,4)") + """ AS order_revenue,
         """ + _dec(_round_div("g.orev4", "g.customer_count"), 4, "DECIMAL(19,4)") + """ AS order_revenue_per_customer
  FROM cr_groups g JOIN cohort_sizes s ON s.cohort_key = g.cohort_key),
rc_customer AS (
  SELECT f.customer_key, d.year, d.quarter, count(DISTINCT f.sales_order_id) AS n,
         sum(CAST(f.total_due * 10000 AS HUGEINT)) AS r4
  FROM f_orders f JOIN d_date d ON d.date_key = f.date_key GROUP BY 1, 2, 3),
rc_type AS (
  SELECT year, quarter, CASE WHEN n > 1 THEN 'Recurring' ELSE 'One-Time' END AS customer_type,
         count(*) AS customer_count, count(*) AS order_count,
         CAST(sum(n) AS BIGINT) AS actual_order_count, sum(r4) AS r4
  FROM rc_customer GROUP BY 1, 2, 3),
rc_quarter AS (SELECT year, quarter, sum(r4) AS q4 FROM rc_type GROUP BY 1, 2),
customer_recurrence AS (
  SELECT t.year, t.quarter, t.customer_type, t.customer_count, t.order_count, t.actual_order_count,
         """ + _dec("t.r4", 4, "DECIMAL(19,4)") + """ AS total_revenue,
         CASE WHEN q.q4 = 0 THEN NULL ELSE
           """ + _dec(_round_div("t.r4 * 1000000", "q.q4"), 4, "DECIMAL(8,4)") + """ END AS revenue_pct
  FROM rc_type t JOIN rc_quarter q ON q.year = t.year AND q.quarter = t.quarter),
recurrence_summary AS (
  SELECT customer_type,
         CAST(sum(customer_count) AS BIGINT) AS customer_count,
         CAST(sum(order_count) AS BIGINT) AS order_count,
         CAST(sum(actual_order_count) AS BIGINT) AS actual_order_count,
         CAST(sum(total_revenue) AS DECIMAL(19,4)) AS total_revenue,
         avg(CAST(revenue_pct AS DOUBLE)) AS revenue_pct
  FROM customer_recurrence GROUP BY customer_type),
top_cohorts AS (
  SELECT CAST(row_number() OVER (ORDER BY total_margin DESC NULLS LAST, cohort_key) AS INTEGER) AS rank, *
  FROM (SELECT cohort_key, CAST(sum(total_margin) AS DECIMAL(19,4)) AS total_margin,
               CAST(sum(total_revenue) AS DECIMAL(19,4)) AS total_revenue,
               max(initial_customers) AS initial_customers
        FROM cohort_retention GROUP BY cohort_key)
  ORDER BY total_margin DESC NULLS LAST, cohort_key LIMIT 3)
"""


def _with(select: str) -> str:
    return "WITH" + BASE + select


EXTRACT_CUSTOMERS_SQL = _with("SELECT * FROM x_customers")
EXTRACT_PRODUCTS_SQL = _with("SELECT * FROM x_products")
EXTRACT_TERRITORIES_SQL = _with("SELECT * FROM x_territories")
EXTRACT_ORDER_DETAILS_SQL = _with("SELECT * FROM x_details")
EXTRACT_ORDER_HEADERS_SQL = _with("SELECT * FROM x_headers")
FIRST_ORDERS_SQL = _with("SELECT * FROM x_first")
ORDER_DATE_BOUNDS_SQL = _with("SELECT * FROM x_bounds")
CURRENT_ORDER_HEADERS_SQL = _with("SELECT * FROM cur")
UNIQUE_ORDER_LINES_SQL = _with("SELECT * FROM lines")
DATE_SPINE_SQL = _with("SELECT * FROM x_spine")
DIM_DATE_SQL = _with("SELECT * FROM d_date")
DIM_TERRITORY_SQL = _with("SELECT * FROM d_territory")
DIM_PRODUCT_SQL = _with("SELECT * FROM d_product")
DIM_CUSTOMER_SQL = _with("SELECT * FROM d_customer")
CUSTOMER_SURROGATE_KEYS_SQL = _with(
    "SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key "
    "FROM sales_customer"
)
FACT_SALES_SQL = _with("SELECT * FROM f_sales")
FACT_ORDERS_SQL = _with("SELECT * FROM f_orders")
ORDER_SEQUENCE_SQL = _with("SELECT * FROM o_sequence")
REJECTED_FACT_ROWS_SQL = _with(
    """
SELECT 'line' AS grain, d.sales_order_id, d.sales_order_detail_id,
       concat_ws(',',
         CASE WHEN d.customer_id NOT IN (SELECT customer_id FROM d_customer) THEN 'customer' END,
         CASE WHEN d.product_id NOT IN (SELECT product_id FROM d_product) THEN 'product' END,
         CASE WHEN d.territory_id IS NULL OR d.territory_id NOT IN (SELECT territory_id FROM d_territory)
              THEN 'territory' END) AS reason
FROM x_details d
WHERE d.customer_id NOT IN (SELECT customer_id FROM d_customer)
   OR d.product_id NOT IN (SELECT product_id FROM d_product)
   OR d.territory_id IS NULL OR d.territory_id NOT IN (SELECT territory_id FROM d_territory)
UNION ALL
SELECT 'order', h.sales_order_id, CAST(NULL AS BIGINT),
       concat_ws(',',
         CASE WHEN h.customer_id NOT IN (SELECT customer_id FROM d_customer) THEN 'customer' END,
         CASE WHEN h.territory_id IS NULL OR h.territory_id NOT IN (SELECT territory_id FROM d_territory)
              THEN 'territory' END)
FROM x_headers h
WHERE h.customer_id NOT IN (SELECT customer_id FROM d_customer)
   OR h.territory_id IS NULL OR h.territory_id NOT IN (SELECT territory_id FROM d_territory)
"""
)
MARKET_BASKET_SQL = _with("SELECT * FROM market_basket")
PRODUCT_MARGIN_SQL = _with("SELECT * FROM product_margin")
COHORT_SIZES_SQL = _with("SELECT * FROM cohort_sizes")
COHORT_RETENTION_SQL = _with("SELECT * FROM cohort_retention")
CUSTOMER_RECURRENCE_SQL = _with("SELECT * FROM customer_recurrence")
RECURRENCE_SUMMARY_SQL = _with(
    "SELECT * FROM recurrence_summary ORDER BY total_revenue DESC, customer_type"
)
REVENUE_SHARE_SQL = _with(
    """
SELECT customer_type, total_revenue,
       CASE WHEN (SELECT sum(total_revenue) FROM recurrence_summary) = 0 THEN 0.0
            ELSE CAST(total_revenue AS DOUBLE) * 100.0
                 / CAST((SELECT sum(total_revenue) FROM recurrence_summary) AS DOUBLE) END AS share_pct
FROM recurrence_summary
"""
)
MARGIN_VOLATILITY_SQL = _with(
    """
, stats AS (
  SELECT product_key, count(*) AS period_count,
         sum(CAST(margin_pct * 10000 AS HUGEINT)) AS s4,
         stddev_samp(CAST(margin_pct AS DOUBLE)) AS sd,
         min(margin_pct) AS mn, max(margin_pct) AS mx,
         CAST(sum(total_revenue) AS DECIMAL(19,4)) AS total_revenue
  FROM product_margin GROUP BY product_key HAVING count(*) > 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY round(sd, 8) DESC NULLS LAST, product_key) AS INTEGER) AS rank, *
  FROM stats)
SELECT r.rank, r.product_key, p.product_name, p.category_name, p.subcategory_name, p.price_range,
       r.period_count,
       """
    + _dec(_round_div("r.s4", "r.period_count * 100"), 2, "DECIMAL(19,2)")
    + """ AS avg_margin_pct,
       round(r.sd, 2) AS stddev_margin,
       CAST(round(r.mn, 2) AS DECIMAL(19,2)) AS min_margin,
       CAST(round(r.mx, 2) AS DECIMAL(19,2)) AS max_margin,
       r.total_revenue
FROM ranked r LEFT JOIN d_product p ON p.product_key = r.product_key
WHERE r.rank <= 20
ORDER BY r.rank
"""
)
TOP_PRODUCT_PAIRS_SQL = _with(
    """
SELECT CAST(t.rank AS INTEGER) AS rank, t.product_key_a, a.product_name AS product_name_a,
       a.category_name AS category_name_a, t.product_key_b, b.product_name AS product_name_b,
       b.category_name AS category_name_b, t.co_occurrences, t.support
FROM (SELECT row_number() OVER (ORDER BY co_occurrences DESC, product_key_a, product_key_b) AS rank, *
      FROM market_basket) t
LEFT JOIN d_product a ON a.product_key = t.product_key_a
LEFT JOIN d_product b ON b.product_key = t.product_key_b
WHERE t.rank <= 10 ORDER BY t.rank
"""
)
TOP_COHORTS_SQL = _with("SELECT * FROM top_cohorts ORDER BY rank")
TOP_COHORT_CURVES_SQL = _with(
    """
SELECT cohort_key, period_number, customer_count, initial_customers, retention_rate,
       CAST(coalesce(retention_rate, 0) * 100 AS DECIMAL(12,4)) AS retention_pct,
       CASE WHEN coalesce(retention_rate, 0) * 100 >= 50 THEN 'high'
            WHEN coalesce(retention_rate, 0) * 100 >= 25 THEN 'mid' ELSE 'low' END AS band,
       total_revenue, total_margin, avg_revenue_per_customer
FROM cohort_retention WHERE cohort_key IN (SELECT cohort_key FROM top_cohorts)
ORDER BY cohort_key, period_number
"""
)
WAREHOUSE_COUNTS_SQL = _with(
    """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM d_customer
UNION ALL SELECT 'dim_product', count(*) FROM d_product
UNION ALL SELECT 'fact_sales', count(*) FROM f_sales
UNION ALL SELECT 'fact_orders', count(*) FROM f_orders
UNION ALL SELECT 'market_basket', count(*) FROM market_basket
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
"""
)
CUSTOMER_LIFETIME_VALUE_SQL = _with(
    """
SELECT cohort_key, max(initial_customers) AS initial_customers,
       CAST(sum(retention_rate) AS DECIMAL(19,4)) AS retention_sum,
       CAST(round(max(CASE WHEN period_number = 0 THEN avg_revenue_per_customer END)
                  * sum(retention_rate), 4) AS DECIMAL(19,4)) AS ltv,
       CAST(round(max(CASE WHEN period_number = 0 THEN order_revenue_per_customer END)
                  * sum(retention_rate), 4) AS DECIMAL(19,4)) AS ltv_orders
FROM cohort_retention GROUP BY cohort_key
"""
)
PAIR_ASSOCIATION_RULES_SQL = _with(
    """
, item_n AS (SELECT product_key, count(*) AS n FROM items GROUP BY product_key),
directed AS (
  SELECT product_key_a AS antecedent_key, product_key_b AS consequent_key, co_occurrences
  FROM market_basket WHERE co_occurrences >= 5
  UNION ALL
  SELECT product_key_b, product_key_a, co_occurrences FROM market_basket WHERE co_occurrences >= 5)
SELECT d.antecedent_key, d.consequent_key, d.co_occurrences,
       """
    + _dec(_round_div("CAST(d.co_occurrences AS HUGEINT) * 1000000", "a.n"), 6, "DECIMAL(8,6)")
    + """ AS confidence,
       CAST(d.co_occurrences AS DOUBLE) * (SELECT n FROM n_baskets) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM directed d JOIN item_n a ON a.product_key = d.antecedent_key
JOIN item_n c ON c.product_key = d.consequent_key
"""
)

_LOADED = """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM d_customer
UNION ALL SELECT 'dim_date', count(*) FROM d_date
UNION ALL SELECT 'dim_territory', count(*) FROM d_territory
UNION ALL SELECT 'dim_product', count(*) FROM d_product
UNION ALL SELECT 'fact_sales', count(*) FROM f_sales
UNION ALL SELECT 'fact_orders', count(*) FROM f_orders
UNION ALL SELECT 'market_basket', count(*) FROM market_basket
UNION ALL SELECT 'product_margin', count(*) FROM product_margin
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'customer_recurrence', count(*) FROM customer_recurrence
"""

BUILD_WAREHOUSE_SQL = _with(_LOADED)
SALES_LOAD_SQL = _with(
    "SELECT * FROM (" + _LOADED + ") WHERE table_name NOT IN "
    "('dim_customer', 'cohort_retention', 'customer_recurrence') "
    "UNION ALL SELECT 'rejected_fact_rows', count(*) FROM (" + REJECTED_FACT_ROWS_SQL[len("WITH") + len(BASE):] + ")"
)
AGGREGATE_REFRESH_SQL = _with(
    "SELECT * FROM (" + _LOADED + ") WHERE table_name IN "
    "('market_basket', 'product_margin', 'cohort_retention', 'customer_recurrence')"
)
