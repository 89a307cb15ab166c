"""Row-level billing expressions: tier totals, the meter check, shares and codes.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.schemas import TIERS


def tier_total(tiers: list[str] | None = None) -> Column:
    """Sum of the consumption tiers; NULL when any tier is NULL."""
    cols = [F.col(t) for t in (tiers or TIERS)]
    return reduce(lambda a, b: a + b, cols)


def meter_diff() -> Column:
    """Reading difference ``new_index - old_index``; NULL when either is NULL."""
    return F.col("new_index") - F.col("old_index")


def meter_mismatch() -> Column:
    """True when the tier total differs from the reading difference; a NULL counts as a mismatch."""
    return F.coalesce(tier_total() != meter_diff(), F.lit(True))


def meter_broken() -> Column:
    """1 for an invoice failing the meter check, else 0. The coefficient plays no part."""
    return meter_mismatch().cast("int")


def status_code(c: Column) -> Column:
    """Meter status as an integer when written with digits only, else NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def share_per_month(tier: str, total: Column | None = None) -> Column:
    """Share of one tier in the invoice total, per billed month.

    NULL when the total is NULL or 0 or the invoice bills zero months, instead
    of the infinities and NaNs plain division would give.
    """
    total = tier_total() if total is None else total
    months = F.col("months_number")
    return F.when(
        (total != 0) & (months != 0), (F.col(tier) / total) / months
    )


def monthly_rate(tier: str) -> Column:
    """Consumption of a tier per billed month; NULL for zero-month invoices."""
    return F.when(F.col("months_number") != 0, F.col(tier) / F.col("months_number"))


def fuel_flag(value: str) -> Column:
    """True when ``counter_type`` is exactly ``value`` (case and spaces matter)."""
    return F.coalesce(F.col("counter_type") == F.lit(value), F.lit(False))


def fuel_code() -> Column:
    """Fuel as a model input: ELEC is 0, GAZ is 1, any other spelling is NULL."""
    return (
        F.when(F.col("counter_type") == "ELEC", F.lit(0))
        .when(F.col("counter_type") == "GAZ", F.lit(1))
        .cast("int")
    )


def is_close(a: Column, b: Column, rtol: float = 0.1, atol: float = 1e-8) -> Column:
    """``|a - b| <= atol + rtol * |b|``; two NULLs match, one NULL does not."""
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)
    return F.when(both_null, F.lit(True)).otherwise(F.coalesce(close, F.lit(False)))
