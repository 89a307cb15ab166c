"""Per-client aggregation driven by a column specification.

Every aggregate used here (count, avg, sum, max, count_distinct, mode and
bool_or) supports partial aggregation, so a client holding a large share of the
invoices is reduced map-side before the shuffle on ``client_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_mode(c: Column | str) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value in the column's own
    ordering (text compares as text, so ``'203'`` < ``'5'``); NULL when there is none."""
    return F.mode(c, deterministic=True)


def mean(c: Column | str) -> Column:
    return F.avg(c)


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-NULL values, 0 when all are NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def distinct_count(c: Column | str) -> Column:
    return F.count_distinct(c)


AGGREGATIONS: dict[str, Callable[[Column | str], Column]] = {
    "safe_mode": safe_mode,
    "mean": mean,
    "max": F.max,
    "min": F.min,
    "sum": sum_or_zero,
    "nunique": distinct_count,
}


def transactions_count() -> Column:
    """Number of rows per group, NULL columns included."""
    return F.count(F.lit(1)).alias("transactions_count")


def spec_from_rows(rows: list[tuple[str, bool, str]]) -> dict[str, dict]:
    """Turn ``(column_name, is_active, aggregation)`` rows into an aggregation spec."""
    return {
        name: {"is_active": bool(active), "aggregation": how}
        for name, active, how in rows
    }


def aggregate_by_spec(
    df: DataFrame,
    spec: Mapping[str, Mapping],
    key: str = "client_id",
    drop: list[str] | None = None,
    with_count: bool = True,
) -> DataFrame:
    """Group ``df`` by ``key`` and aggregate each active spec column under its own name.

    ``spec`` maps a column to ``{"is_active": bool, "aggregation": name or
    Column -> Column}``. Inactive entries, columns in ``drop`` and columns the
    frame does not have are skipped; ``transactions_count`` comes first and the
    aggregated columns follow the frame's column order, whatever the spec's order.
    """
    dropped = set(drop or [])
    exprs = [transactions_count()] if with_count else []
    for column in df.columns:
        entry = spec.get(column)
        if entry is None or not entry.get("is_active") or column in dropped:
            continue
        how = entry["aggregation"]
        fn = AGGREGATIONS[how] if isinstance(how, str) else how
        exprs.append(fn(F.col(column)).alias(column))
    return df.groupBy(key).agg(*exprs)
