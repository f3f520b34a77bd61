"""Questions over the film-rental shop.

Rentals are counted once per ``rental_id`` (the extract re-sends copies).
Every question aggregates first and joins descriptive columns afterwards, so
the wide joins see one row per film or renter, not one per rental. Per-group
maxima and means are computed with grouped aggregates joined back on the
group key instead of windows, so a category holding most films still spreads
over many tasks; comparisons with a mean are cross-multiplied (value × count
against sum) so no rounded mean is ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.exact import ratio
from tillstar.sources.feeds import unique_rentals, unique_rows

RENTAL_COLUMNS = ["film_id", "title", "category_id", "category_name", "rental_count"]


def rental_counts(rental: DataFrame) -> DataFrame:
    """``film_id, rental_count`` over distinct rentals."""
    return (
        unique_rentals(rental.select("rental_id", "film_id"))
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )


def film_rental_counts(rental: DataFrame, film: DataFrame) -> DataFrame:
    """``film_id, title, rental_count`` for films in ``film`` with a rental."""
    return titled_counts(rental_counts(rental), film)


def titled_counts(counts: DataFrame, film: DataFrame) -> DataFrame:
    """Attach titles; counts of films missing from ``film`` are dropped."""
    return counts.join(film.select("film_id", "title"), "film_id")


def film_categories(film_category: DataFrame) -> DataFrame:
    """One row per (film, category) pair."""
    pairs = film_category.select("film_id", "category_id", "category_name")
    return unique_rows(pairs, ["film_id", "category_id"])


def _category_film_counts(film: DataFrame, film_category: DataFrame, rental: DataFrame) -> DataFrame:
    return film_rental_counts(rental, film).join(film_categories(film_category), "film_id")


def top_films_per_category(
    film: DataFrame, film_category: DataFrame, rental: DataFrame
) -> DataFrame:
    """Most-rented film of each category; every film tied at the top is kept."""
    return top_films_from_counts(rental_counts(rental), film, film_category)


def top_films_from_counts(
    counts: DataFrame, film: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Top films per category from ``film_id, rental_count`` (positive counts)."""
    per_cat = titled_counts(counts, film).join(film_categories(film_category), "film_id")
    best = per_cat.groupBy("category_id").agg(F.max("rental_count").alias("_best"))
    return (
        per_cat.join(best, "category_id")
        .filter(F.col("rental_count") == F.col("_best"))
        .select(*RENTAL_COLUMNS)
        .orderBy("category_name", "category_id", "film_id")
    )


def films_above_category_average(
    film: DataFrame, film_category: DataFrame, rental: DataFrame
) -> DataFrame:
    """Films rented strictly more than the mean rented film of their category."""
    per_cat = _category_film_counts(film, film_category, rental)
    stats = per_cat.groupBy("category_id").agg(
        F.sum("rental_count").alias("_sum"), F.count(F.lit(1)).alias("_films")
    )
    return (
        per_cat.join(stats, "category_id")
        .filter(F.col("rental_count") * F.col("_films") > F.col("_sum"))
        .select(*RENTAL_COLUMNS)
        .orderBy("category_name", "category_id", F.desc("rental_count"), "film_id")
    )


def renter_totals(renter: DataFrame, payment: DataFrame) -> DataFrame:
    """``customer_id, total`` for renters in ``renter`` with a payment."""
    totals = payment.groupBy("customer_id").agg(F.sum("amount").alias("total"))
    return totals.join(renter.select("customer_id"), "customer_id", "left_semi")


def average_customer_spend(renter: DataFrame, payment: DataFrame) -> DataFrame:
    """One row: the mean renter total (renters who paid), to 6 places."""
    agg = renter_totals(renter, payment).agg(
        F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(
        ratio(F.col("_sum"), F.col("_n"), places=6, scale=2, result_type="decimal(38,6)").alias(
            "average_spending"
        )
    )


def above_average_spenders(renter: DataFrame, payment: DataFrame) -> DataFrame:
    """Renters whose total is strictly above the mean renter total."""
    totals = renter_totals(renter, payment)
    grand_sum = totals.agg(F.sum("total")).scalar()
    payers = totals.agg(F.count(F.lit(1))).scalar()
    above = totals.filter(F.col("total") * payers > grand_sum)
    return (
        above.join(renter.select("customer_id", "first_name", "last_name", "email"), "customer_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            F.col("total").cast("decimal(19,2)").alias("total_spending"),
        )
        .orderBy(F.desc("total_spending"), "customer_id")
    )


def _ts(year: int, month: int) -> F.Column:
    """Midnight of the first day of a month, without any time zone."""
    return F.make_timestamp_ntz(
        F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def lapsed_renters(renter: DataFrame, rental: DataFrame, year: int = 2023) -> DataFrame:
    """Renters with a rental in quarter 1 of ``year`` and none in quarter 2."""
    q1, q2, end = _ts(year, 1), _ts(year, 4), _ts(year, 7)
    half = rental.select("rental_id", "customer_id", "rental_date").filter(
        (F.col("rental_date") >= q1) & (F.col("rental_date") < end)
    )
    counts = (
        unique_rentals(half)
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("rental_date") < q2).alias("q1_rentals"),
            F.count_if(F.col("rental_date") >= q2).alias("_q2"),
        )
        .filter((F.col("q1_rentals") > 0) & (F.col("_q2") == 0))
    )
    return (
        counts.join(renter.select("customer_id", "first_name", "last_name", "email"), "customer_id")
        .select("customer_id", "first_name", "last_name", "email", "q1_rentals")
        .orderBy("last_name", "first_name", "customer_id")
    )


def lapsed_renters_all_quarters(renter: DataFrame, rental: DataFrame) -> DataFrame:
    """Per calendar quarter: renters active in it and, of those, absent the next."""
    rentals = unique_rentals(rental.select("rental_id", "customer_id", "rental_date")).join(
        renter.select("customer_id"), "customer_id", "left_semi"
    )
    qidx = (F.year("rental_date") * 4 + F.quarter("rental_date") - 1).alias("qi")
    active = rentals.select("customer_id", qidx).distinct()
    nxt = active.select("customer_id", (F.col("qi") - 1).alias("qi"))
    lapsed = active.join(nxt, ["customer_id", "qi"], "left_anti")
    counts = (
        active.groupBy("qi")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(lapsed.groupBy("qi").agg(F.count(F.lit(1)).alias("lapsed_customers")), "qi", "left")
    )
    bounds = active.agg(F.min("qi").alias("lo"), F.max("qi").alias("hi"))
    quarters = bounds.filter(F.col("hi") > F.col("lo")).select(
        F.explode(F.sequence("lo", F.col("hi") - 1)).alias("qi")
    )
    return (
        quarters.join(counts, "qi", "left")
        .select(
            F.floor(F.col("qi") / 4).cast("int").alias("year"),
            (F.pmod(F.col("qi"), F.lit(4)) + 1).cast("int").alias("quarter"),
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
            F.coalesce("lapsed_customers", F.lit(0)).cast("bigint").alias("lapsed_customers"),
        )
        .orderBy("year", "quarter")
    )


def rental_stats(
    film: DataFrame,
    renter: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
    film_category: DataFrame,
) -> DataFrame:
    """One row: films, renters, distinct rentals, revenue (0 if none), categories."""
    n = F.count(F.lit(1))
    spark = film.sparkSession
    return spark.range(1).select(
        film.agg(n).scalar().alias("total_films"),
        renter.agg(n).scalar().alias("total_customers"),
        unique_rentals(rental.select("rental_id")).agg(n).scalar().alias("total_rentals"),
        F.coalesce(payment.agg(F.sum("amount")).scalar(), F.lit(0))
        .cast("decimal(19,2)")
        .alias("total_revenue"),
        film_category.select("category_id").distinct().agg(n).scalar().alias("total_categories"),
    )
