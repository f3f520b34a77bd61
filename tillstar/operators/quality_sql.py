"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

DUPLICATE_KEYS_SQL = """
SELECT 'sales_order_header' AS table_name, CAST(sales_order_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM sales_order_header WHERE sales_order_id IS NOT NULL GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_order_detail', CAST(sales_order_detail_id AS VARCHAR), count(*)
FROM sales_order_detail WHERE sales_order_detail_id IS NOT NULL GROUP BY sales_order_detail_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_number, count(*)
FROM product WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
UNION ALL
SELECT 'rental', CAST(rental_id AS VARCHAR), count(*)
FROM rental WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
UNION ALL
SELECT 'film_category', CAST(film_id AS VARCHAR) || '|' || CAST(category_id AS VARCHAR), count(*)
FROM film_category WHERE film_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY film_id, category_id HAVING count(*) > 1
"""

_REFERENCES = [
    ("sales_customer.person_id", "sales_customer", "person_id", "person", "business_entity_id"),
    ("sales_customer.territory_id", "sales_customer", "territory_id", "sales_territory", "territory_id"),
    ("sales_order_header.territory_id", "sales_order_header", "territory_id", "sales_territory", "territory_id"),
    ("product.product_subcategory_id", "product", "product_subcategory_id", "product_subcategory", "product_subcategory_id"),
    ("sales_order_header.customer_id", "sales_order_header", "customer_id", "sales_customer", "customer_id"),
    ("sales_order_detail.sales_order_id", "sales_order_detail", "sales_order_id", "sales_order_header", "sales_order_id"),
    ("sales_order_detail.product_id", "sales_order_detail", "product_id", "product", "product_id"),
    ("film_category.film_id", "film_category", "film_id", "film", "film_id"),
    ("rental.film_id", "rental", "film_id", "film", "film_id"),
    ("rental.customer_id", "rental", "customer_id", "renter", "customer_id"),
    ("payment.customer_id", "payment", "customer_id", "renter", "customer_id"),
    ("payment.rental_id", "payment", "rental_id", "rental", "rental_id"),
]

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS reference, CAST(c.{col} AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM {child} c WHERE c.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})
GROUP BY c.{col}"""
    for name, child, col, parent, pcol in _REFERENCES
)

FILM_CHECK_VIOLATIONS_SQL = """
SELECT film_id, 'rating' AS rule, rating AS value FROM film
WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL
SELECT film_id, 'special_features', special_features FROM film
WHERE special_features IS NOT NULL
  AND NOT (contains(special_features, 'Trailers') OR contains(special_features, 'Commentaries')
           OR contains(special_features, 'Deleted Scenes') OR contains(special_features, 'Behind the Scenes'))
"""

APPLY_LINE_DEFAULTS_SQL = """
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id) AS rn FROM sales_order_detail)
  WHERE rn = 1),
u AS (
  SELECT *, CAST(order_qty AS HUGEINT) * CAST(unit_price * 10000 AS HUGEINT)
              * CAST((1 - unit_price_discount) * 10000 AS HUGEINT) AS l8
  FROM lines)
SELECT * EXCLUDE (l8),
  CAST(CAST(sign(l8) * ((abs(l8) + 50) // 100) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))
       AS DECIMAL(38,6)) AS line_total
FROM u
"""

TYPED_SOURCE_SCAN_SQL = "SELECT * FROM sales_order_header"

VALIDATE_ORDER_LINES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS rn
    FROM sales_order_header) WHERE rn = 1),
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id) AS rn FROM sales_order_detail)
  WHERE rn = 1),
d AS (
  SELECT l.sales_order_id, l.sales_order_detail_id, h.order_date, h.customer_id,
         h.online_order_flag AS is_online, l.product_id, l.order_qty, l.unit_price,
         l.unit_price_discount, p.standard_cost, p.list_price
  FROM lines l JOIN cur h ON h.sales_order_id = l.sales_order_id AND h.status = 5
  JOIN product p ON p.product_id = l.product_id),
r AS (
  SELECT sales_order_id, sales_order_detail_id, list_filter([
    CASE WHEN order_qty <= 0 THEN 'order_qty_not_positive' END,
    CASE WHEN unit_price < 0 THEN 'unit_price_negative' END,
    CASE WHEN standard_cost < 0 THEN 'standard_cost_negative' END,
    CASE WHEN sales_order_id IS NULL THEN 'missing_sales_order_id' END,
    CASE WHEN sales_order_detail_id IS NULL THEN 'missing_sales_order_detail_id' END,
    CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
    CASE WHEN order_qty IS NULL THEN 'missing_order_qty' END,
    CASE WHEN unit_price IS NULL THEN 'missing_unit_price' END,
    CASE WHEN unit_price_discount IS NULL THEN 'missing_unit_price_discount' END,
    CASE WHEN standard_cost IS NULL THEN 'missing_standard_cost' END,
    CASE WHEN list_price IS NULL THEN 'missing_list_price' END,
    CASE WHEN is_online IS NULL THEN 'missing_is_online' END], lambda x: x IS NOT NULL) AS reasons
  FROM d)
SELECT sales_order_id, sales_order_detail_id, len(reasons) = 0 AS is_valid, reasons FROM r
"""

_HEADER_REQUIRED = (
    "revision_number", "order_date", "due_date", "status", "online_order_flag", "customer_id",
    "sub_total", "tax_amt", "freight", "total_due", "modified_date",
)

CONFORM_ORDER_HEADERS_SQL = (
    """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS rn
    FROM sales_order_header) WHERE rn = 1),
r AS (
  SELECT sales_order_id, list_filter(["""
    + ",\n    ".join(f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in _HEADER_REQUIRED)
    + """,
    CASE WHEN length(purchase_order_number) > 25 THEN 'too_long_purchase_order_number' END,
    CASE WHEN length(account_number) > 15 THEN 'too_long_account_number' END,
    CASE WHEN length(comment) > 128 THEN 'too_long_comment' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur)
SELECT sales_order_id, len(reasons) = 0 AS is_valid, reasons FROM r
"""
)

ORDER_FEED_INGEST_SQL = (
    "WITH h AS ("
    + CONFORM_ORDER_HEADERS_SQL
    + """),
cur AS (
  SELECT sales_order_id, order_date, customer_id, online_order_flag,
         row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS version
  FROM sales_order_header),
lines AS (SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail),
l AS (
  SELECT coalesce(
           c.order_date IS NOT NULL AND c.customer_id IS NOT NULL AND c.online_order_flag IS NOT NULL
           AND p.standard_cost >= 0 AND p.list_price IS NOT NULL
           AND lines.order_qty > 0 AND lines.unit_price >= 0 AND lines.unit_price_discount IS NOT NULL, false) AS good
  FROM lines
  LEFT JOIN cur c ON c.sales_order_id = lines.sales_order_id AND c.version = 1
  LEFT JOIN product p ON p.product_id = lines.product_id)
SELECT 'sales_order_header' AS table_name,
       (SELECT count(*) FROM sales_order_header) AS rows_read,
       (SELECT count(*) FROM h WHERE is_valid) AS rows_staged,
       (SELECT count(*) FROM h WHERE NOT is_valid) AS rows_quarantined,
       (SELECT count(*) FROM sales_order_header) - (SELECT count(*) FROM h) AS rows_collapsed
UNION ALL
SELECT 'sales_order_detail',
       (SELECT count(*) FROM sales_order_detail),
       (SELECT count(*) FROM l WHERE good),
       (SELECT count(*) FROM l WHERE NOT good),
       (SELECT count(*) FROM sales_order_detail) - (SELECT count(*) FROM l)
"""
)
