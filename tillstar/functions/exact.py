"""Exact decimal arithmetic for money, ratios and rounding.

Spark keeps decimal products and quotients exact only while the result fits
in 38 digits; beyond that it rounds the scale down (to as few as 6 places)
before the caller's own rounding, which can round twice. Ratios here are
computed as integer quotient and remainder on unscaled values, so half-up and
half-even rounding see the exact fraction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

D38_0 = "decimal(38,0)"


def _pow10(k: int) -> Column:
    return F.lit(10**k).cast(f"decimal({k + 1},0)")


def unscaled(c: Column, scale: int) -> Column:
    """``c * 10^scale`` as an integral decimal; ``c`` has at most ``scale`` places."""
    return (c.cast(f"decimal(38,{scale})") * _pow10(scale)).cast(D38_0)


def round_quotient(nu: Column, du: Column, half_even: bool = False) -> Column:
    """``nu / du`` rounded to an integer, exactly; NULL when ``du`` is 0.

    Ties go away from zero, or to the even neighbour with ``half_even``.
    """
    # Spark evaluates an expression anew wherever it is used, so each part is used
    # as rarely as possible: whole halves, and a tenth for anything beyond them.
    d = F.when(du != 0, du)
    twice = (nu * 2).cast(D38_0)
    rest = twice % d
    halves = ((twice - rest) / d).cast(D38_0) * F.lit(Decimal("0.5"))
    beyond = (F.signum(rest) * F.signum(du)).cast("decimal(1,0)") * F.lit(Decimal("0.1"))
    return (F.bround if half_even else F.round)(halves + beyond, 0).cast(D38_0)


def ratio(
    num: Column,
    den: Column,
    places: int,
    factor: int = 1,
    scale: int = 4,
    half_even: bool = False,
    result_type: str | None = None,
) -> Column:
    """``factor * num / den`` rounded to ``places`` decimals, exactly.

    ``num`` and ``den`` are decimals (or integers) with at most ``scale``
    places. NULL when ``den`` is 0 or either side is NULL.
    """
    nu = unscaled(num, scale) * F.lit(factor * 10**places).cast(D38_0)
    q = round_quotient(nu.cast(D38_0), unscaled(den, scale), half_even)
    step = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    return (q * step).cast(result_type or f"decimal(38,{places})")


def line_amounts(qty: Column, price: Column, discount: Column, cost: Column) -> dict[str, Column]:
    """Exact line total, cost and margin before storage rounding.

    ``total = qty * price * (1 - discount)`` and ``cost = qty * cost``, both at
    scale 8 with no intermediate rounding. Inputs have 4 places.
    """
    gross = (qty.cast("decimal(5,0)") * price.cast("decimal(19,4)")).cast("decimal(24,4)")
    keep = (F.lit(1).cast("decimal(1,0)") - discount.cast("decimal(19,4)"))
    # |1 - discount| < 10^9 covers every discount a price list can hold; the
    # product of a 24-digit and a 13-digit factor is exact at scale 8.
    total = (gross * keep.cast("decimal(13,4)")).cast("decimal(37,8)")
    cost_total = (qty.cast("decimal(5,0)") * cost.cast("decimal(19,4)")).cast("decimal(28,8)")
    return {"total": total, "cost": cost_total, "margin": total - cost_total}


def round_money(c: Column, places: int = 4, result_type: str = "decimal(19,4)") -> Column:
    """Half away from zero, as SQL ``round`` on decimals, then stored type."""
    return F.round(c, places).cast(result_type)
