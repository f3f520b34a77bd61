"""How likely a renter is still a customer, from how often and how lately they rented.

Each renter rents at a pace of their own and after any rental may leave for
good. How paces and the tendency to leave vary among renters is fitted by
maximum likelihood, to counts of renters with the same history; these are few
however many renters there are.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days in one unit of time, to which histories are rounded for the fit.
UNIT = 30.0
#: Rentals from which on histories count as equally long in the fit.
MOST = 200

_lgamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass(frozen=True)
class Habits:
    """``pace`` and ``scale`` of the rental rates, ``leave`` and ``stay`` of the chance to leave."""

    pace: float
    scale: float
    leave: float
    stay: float

    def log_likelihood(self, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Of histories with so many repeated rentals, the last one at ``recency`` of ``age``."""
        r, a, b = self.pace, self.leave, self.stay
        rented = _lgamma(r + repeats) - math.lgamma(r) + r * math.log(self.scale)
        chance = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) - _lgamma(a + b + repeats + 1)
        here = math.lgamma(a) + _lgamma(b + repeats + 1) - (r + repeats) * np.log(self.scale + age)
        gone = math.lgamma(a + 1) + _lgamma(b + repeats) - (r + repeats) * np.log(self.scale + recency)
        return rented + chance + np.logaddexp(here, gone)

    def p_active(self, repeats: Column, recency: Column, age: Column) -> Column:
        """The probability that a renter with this history has not left."""
        silence = F.log((age + self.scale) / (recency + self.scale)) * (repeats + self.pace)
        # Long silences of frequent renters are cut where the result is zero anyway.
        return 1 / (1 + self.leave / (repeats + self.stay) * F.exp(F.least(silence, F.lit(700.0))))

    def expected(self, repeats: Column, recency: Column, age: Column, ahead: float) -> Column:
        """Rentals to expect in the next ``ahead`` units of time."""
        return self.p_active(repeats, recency, age) * (repeats + self.pace) / (age + self.scale) * ahead


def _lowest(of: Callable[[np.ndarray], float], start: np.ndarray, rounds: int = 400) -> np.ndarray:
    """The point where ``of`` is lowest, by the downhill simplex method."""
    points = [start, *(start + step for step in np.eye(len(start)))]
    values = [of(point) for point in points]
    for _ in range(rounds):
        order = np.argsort(values)
        points, values = [points[i] for i in order], [values[i] for i in order]
        if values[-1] - values[0] < 1e-7 * abs(values[0]):
            break
        centre = np.mean(points[:-1], axis=0)
        tries = {step: centre + step * (centre - points[-1]) for step in (1.0, 2.0, -0.5)}
        found = {1.0: of(tries[1.0])}
        if found[1.0] < values[0]:
            found[2.0] = of(tries[2.0])
        elif found[1.0] >= values[-2]:
            found[-0.5] = of(tries[-0.5])
        step = min(found, key=found.get)
        if found[step] < values[-1]:
            points[-1], values[-1] = tries[step], found[step]
        else:
            points = [points[0], *((point + points[0]) / 2 for point in points[1:])]
            values = [values[0], *map(of, points[1:])]
    return points[int(np.argmin(values))]


def histories(rental: DataFrame, renter: DataFrame, until: Column) -> DataFrame:
    """Per renter: ``rentals``, ``last_rental``, ``repeats``, and ``recency`` and ``age`` since the first one."""
    known = rental.dropDuplicates(["rental_id"]).join(renter.select("customer_id"), "customer_id", "left_semi")
    per_renter = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental")
    )

    def since(time: Column) -> Column:
        return F.timestamp_diff("SECOND", F.col("first_rental"), time) / (86_400 * UNIT)

    return per_renter.select(
        "customer_id",
        "rentals",
        "last_rental",
        (F.col("rentals") - 1).alias("repeats"),
        since(F.col("last_rental")).alias("recency"),
        since(until).alias("age"),
    )


def fit(renters: DataFrame) -> Habits:
    """The habits under which all histories together are most likely."""
    grouped = renters.groupBy(
        F.least("repeats", F.lit(MOST)).alias("repeats"), F.round("recency").alias("recency"), F.round("age").alias("age")
    ).count()
    rows = np.array([tuple(row) for row in grouped.collect()], float)
    if not len(rows):
        return Habits(1.0, 1.0, 1.0, 1.0)
    repeats, recency, age, count = rows.T

    def unlikely(logs: np.ndarray) -> float:
        if np.abs(logs).max() > 12:
            return math.inf
        return -float(Habits(*np.exp(logs)).log_likelihood(repeats, recency, age) @ count)

    return Habits(*np.exp(_lowest(unlikely, np.zeros(4))).tolist())


def renter_activity(rental: DataFrame, renter: DataFrame) -> DataFrame:
    """``customer_id``, ``rentals``, ``last_rental`` and ``p_active`` of all who ever rented.

    ``p_active`` is the probability that the renter is still a customer at the
    latest rental of all. Re-sent rentals count once, those of unknown renters not.
    """
    known = rental.join(renter.select("customer_id"), "customer_id", "left_semi")
    renters = histories(rental, renter, known.agg(F.max("rental_date")).scalar())
    active = fit(renters).p_active(F.col("repeats"), F.col("recency"), F.col("age"))
    return renters.select("customer_id", "rentals", "last_rental", active.alias("p_active"))


def held_out_rentals(rental: DataFrame, renter: DataFrame, since: datetime.datetime) -> DataFrame:
    """Rentals predicted from those before ``since`` and actual ones after it, by number of earlier rentals."""
    start = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    renters = histories(rental.where(F.col("rental_date") < start), renter, start)
    habits = fit(renters)
    later = rental.where(F.col("rental_date") >= start).dropDuplicates(["rental_id"])
    end = later.agg(F.max("rental_date")).scalar()
    ahead = F.timestamp_diff("SECOND", start, end) / (86_400 * UNIT)
    actual = later.groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))
    predicted = habits.expected(F.col("repeats"), F.col("recency"), F.col("age"), 1.0) * ahead
    return (
        renters.withColumn("predicted", predicted)
        .join(actual, "customer_id", "left")
        .groupBy(F.least("rentals", F.lit(20)).alias("rentals"))
        .agg(F.count(F.lit(1)).alias("renters"), F.sum("predicted").alias("predicted"), F.coalesce(F.sum("actual"), F.lit(0)).alias("actual"))
    )
