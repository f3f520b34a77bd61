"""Whether a store holds enough copies of a film."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.feeds import unique_rentals

COPY = ["film_id", "store_id", "inventory_id"]
SHELF = ["film_id", "store_id"]


def _times_out(starts: DataFrame) -> DataFrame:
    """Spans ``since`` to ``until`` in which a copy is out; those of a copy don't overlap."""
    of_copy = Window.partitionBy(*COPY).orderBy("rental_date")
    never = F.expr("TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'")
    next_start = F.coalesce(F.lead("rental_date").over(of_copy), never)
    until = F.when(F.col("unreturned"), F.greatest("returned", next_start)).otherwise(F.col("returned"))
    taken = F.max("until").over(of_copy.rowsBetween(Window.unboundedPreceding, -1))
    return (
        starts.withColumn("until", until)
        .withColumn("since", F.greatest("rental_date", taken))
        .where(F.col("until") > F.col("since"))
        .select(*SHELF, "since", F.when(F.col("until") < never, F.col("until")).alias("until"))
    )


def _copies_out(times: DataFrame) -> DataFrame:
    """Copies out (``level``) from each change (``at``) to the next (``next_at``).

    The running sum is taken over whole days first and then within each day,
    so the changes of a popular film are spread over many tasks.
    """
    change = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))
    )
    changes = (
        times.select(*SHELF, F.inline(change))
        .where("at IS NOT NULL")
        .groupBy(*SHELF, "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", F.to_date("at"))
    )
    by_day = Window.partitionBy(*SHELF).orderBy("day")
    in_day = Window.partitionBy(*SHELF, "day").orderBy("at")
    days = (
        changes.groupBy(*SHELF, "day")
        .agg(F.sum("step").alias("step"), F.min("at").alias("first_at"))
        .select(
            *SHELF,
            "day",
            (F.sum("step").over(by_day) - F.col("step")).alias("before"),
            F.lead("first_at").over(by_day).alias("next_day_at"),
        )
    )
    return changes.join(days, [*SHELF, "day"]).select(
        *SHELF,
        "at",
        (F.col("before") + F.sum("step").over(in_day)).alias("level"),
        F.coalesce(F.lead("at").over(in_day), "next_day_at").alias("next_at"),
    )


def film_copy_demand(film: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: rentals, copies, most copies out at once and hours with all out.

    A copy is out from its rental up to its return. A rental without a return
    lasts until the copy is next rented, or for good. Hours count up to the
    latest rental in the table.
    """
    rentals = unique_rentals(rental.select("rental_id", *COPY, "rental_date", "return_date"))
    starts = rentals.groupBy(*COPY, "rental_date").agg(
        F.count("*").alias("rentals"),
        F.max("return_date").alias("returned"),
        F.bool_or(F.col("return_date").isNull()).alias("unreturned"),
    )
    shelves = (
        starts.groupBy(*COPY)
        .agg(F.sum("rentals").alias("rentals"))
        .groupBy(*SHELF)
        .agg(F.sum("rentals").alias("rentals"), F.count("*").alias("copies"))
    )
    latest = rental.agg(F.max("rental_date")).scalar()
    span = F.least(F.coalesce("next_at", latest), latest) - F.least("at", latest)
    levels = _copies_out(_times_out(starts)).join(shelves.select(*SHELF, "copies"), SHELF)
    peaks = levels.groupBy(*SHELF).agg(
        F.max("level").alias("peak_out"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        F.sum(F.when(F.col("level") == F.col("copies"), span)).alias("all_out"),
    )
    seconds = F.expr("CAST(CAST(all_out AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return (
        shelves.join(peaks, SHELF, "left")
        .join(film.select("film_id", "title"), "film_id", "left")
        .select(
            *SHELF,
            "title",
            "rentals",
            "copies",
            F.coalesce("peak_out", F.lit(0)).cast("bigint").alias("peak_out"),
            "peak_at",
            F.coalesce(seconds / 3600, F.lit(0.0)).alias("all_out_hours"),
        )
    )
