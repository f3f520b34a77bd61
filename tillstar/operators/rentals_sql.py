"""Reference SQL (DuckDB dialect) for the rental questions.

Each statement restates a question in plain relational form over the raw
tables (views named after them): joins to per-group maxima, ``IN`` and
``NOT IN`` subqueries and separately computed means, so it checks the
rewritten Spark plans in :mod:`tillstar.operators.rentals` independently.
Ratios are computed on integers and rounded by hand, because DuckDB turns
decimal division into floating point.
"""

_RENTAL_COUNTS = """
rentals AS (SELECT DISTINCT rental_id, film_id, customer_id, rental_date FROM rental),
counts AS (
  SELECT r.film_id, count(*) AS rental_count
  FROM rentals r WHERE r.film_id IN (SELECT film_id FROM film)
  GROUP BY r.film_id),
pairs AS (SELECT DISTINCT film_id, category_id, category_name FROM film_category),
per_cat AS (
  SELECT p.category_id, p.category_name, c.film_id, f.title, c.rental_count
  FROM counts c JOIN film f ON f.film_id = c.film_id JOIN pairs p ON p.film_id = c.film_id)
"""

TOP_FILMS_PER_CATEGORY_SQL = (
    "WITH"
    + _RENTAL_COUNTS
    + """,
best AS (SELECT category_id, max(rental_count) AS top_count FROM per_cat GROUP BY category_id)
SELECT pc.film_id, pc.title, pc.category_id, pc.category_name, pc.rental_count
FROM per_cat pc JOIN best b ON b.category_id = pc.category_id AND b.top_count = pc.rental_count
ORDER BY pc.category_name, pc.category_id, pc.film_id
"""
)

FILMS_ABOVE_CATEGORY_AVERAGE_SQL = (
    "WITH"
    + _RENTAL_COUNTS
    + """,
mean AS (SELECT category_id, avg(rental_count) AS m, sum(rental_count) AS s, count(*) AS n
         FROM per_cat GROUP BY category_id)
SELECT pc.film_id, pc.title, pc.category_id, pc.category_name, pc.rental_count
FROM per_cat pc JOIN mean m ON m.category_id = pc.category_id
WHERE CAST(pc.rental_count AS HUGEINT) * m.n > m.s
ORDER BY pc.category_name, pc.category_id, pc.rental_count DESC, pc.film_id
"""
)

_TOTALS = """
totals AS (
  SELECT customer_id, sum(amount) AS total, sum(CAST(amount * 100 AS HUGEINT)) AS cents
  FROM payment WHERE customer_id IN (SELECT customer_id FROM renter)
  GROUP BY customer_id)
"""

AVERAGE_CUSTOMER_SPEND_SQL = (
    "WITH"
    + _TOTALS
    + """,
agg AS (SELECT sum(cents) AS s, count(*) AS n FROM totals)
SELECT CASE WHEN n = 0 THEN NULL ELSE
  CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))
  END AS average_spending
FROM agg
"""
)

ABOVE_AVERAGE_SPENDERS_SQL = (
    "WITH"
    + _TOTALS
    + """
SELECT r.customer_id, r.first_name, r.last_name, r.email, CAST(t.total AS DECIMAL(19,2)) AS total_spending
FROM totals t JOIN renter r ON r.customer_id = t.customer_id
WHERE t.cents * (SELECT count(*) FROM totals) > (SELECT sum(cents) FROM totals)
ORDER BY total_spending DESC, r.customer_id
"""
)


def lapsed_renters_sql(year: int = 2023) -> str:
    """Renters with a first-quarter rental and no second-quarter one."""
    return f"""
WITH rentals AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental),
q1 AS (SELECT customer_id, count(*) AS q1_rentals FROM rentals
       WHERE rental_date >= TIMESTAMP '{year}-01-01' AND rental_date < TIMESTAMP '{year}-04-01'
       GROUP BY customer_id)
SELECT r.customer_id, r.first_name, r.last_name, r.email, q1.q1_rentals
FROM renter r JOIN q1 ON q1.customer_id = r.customer_id
WHERE r.customer_id NOT IN (
  SELECT customer_id FROM rentals
  WHERE rental_date >= TIMESTAMP '{year}-04-01' AND rental_date < TIMESTAMP '{year}-07-01')
ORDER BY r.last_name, r.first_name, r.customer_id
"""


LAPSED_RENTERS_SQL = lapsed_renters_sql(2023)

RENTAL_STATS_SQL = """
SELECT (SELECT count(*) FROM film) AS total_films,
       (SELECT count(*) FROM renter) AS total_customers,
       (SELECT count(DISTINCT rental_id) FROM rental) AS total_rentals,
       CAST(coalesce((SELECT sum(amount) FROM payment), 0) AS DECIMAL(19,2)) AS total_revenue,
       (SELECT count(DISTINCT category_id) FROM film_category) AS total_categories
"""

LAPSED_RENTERS_ALL_QUARTERS_SQL = """
WITH rentals AS (
  SELECT DISTINCT rental_id, customer_id, rental_date FROM rental
  WHERE customer_id IN (SELECT customer_id FROM renter)),
active AS (
  SELECT DISTINCT customer_id, year(rental_date) * 4 + quarter(rental_date) - 1 AS qi FROM rentals),
bounds AS (SELECT min(qi) AS lo, max(qi) AS hi FROM active),
quarters AS (SELECT unnest(range(lo, hi)) AS qi FROM bounds WHERE hi > lo)
SELECT CAST(q.qi // 4 AS INTEGER) AS year, CAST(q.qi % 4 + 1 AS INTEGER) AS quarter,
  (SELECT count(*) FROM active a WHERE a.qi = q.qi) AS active_customers,
  (SELECT count(*) FROM active a WHERE a.qi = q.qi AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.qi = q.qi + 1)) AS lapsed_customers
FROM quarters q
ORDER BY year, quarter
"""
