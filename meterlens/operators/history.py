"""Per-client invoice history: neighbouring invoices, gaps and positions.

A plain window partitioned by client would send a client's whole history to
one task, and one bulk account can hold a large share of all invoices. These
operators instead work at two grains:

* rows are windowed within (client, day), which spreads a heavy client over
  the days it was billed;
* one summary row per (client, day) carries the day's boundary rows, and a
  window over those summaries links each day to the one before. Its size per
  client is bounded by the number of billing days, not by the invoice count.

Joining the two grains back on (client, day) gives every row its exact
predecessor in the client's (date, tie) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(
    df: DataFrame,
    values: list[str],
    key: str = "client_id",
    date_col: str = "invoice_date",
    tie_col: str = "invoice_id",
    newest_first: bool = False,
    prefix: str = "previous_",
) -> DataFrame:
    """Attach the ``values`` of the row just before each row in its key's order.

    The order is ``date_col`` (ascending, or descending with ``newest_first``)
    then ``tie_col`` ascending. The first row of each key gets NULLs. Adds one
    column ``prefix + value`` per value.
    """
    fields = [tie_col] + [v for v in values if v != tie_col]
    payload = F.struct(*[F.col(c).alias(c) for c in fields])
    in_day = Window.partitionBy(key, date_col).orderBy(F.col(tie_col).asc())
    rows = df.withColumn("_prev_in_day", F.lag(payload).over(in_day))

    # The last row of a day in (date, tie) order is its largest tie value, whichever
    # way dates run; the struct orders by its first field.
    days = rows.groupBy(key, date_col).agg(F.max(payload).alias("_day_last"))
    day_order = F.col(date_col).desc() if newest_first else F.col(date_col).asc()
    days = days.withColumn(
        "_prev_day_last", F.lag("_day_last").over(Window.partitionBy(key).orderBy(day_order))
    ).drop("_day_last")

    linked = rows.join(days, [key, date_col], "inner")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    return linked.withColumns({prefix + v: prev.getField(v) for v in values}).drop(
        "_prev_in_day", "_prev_day_last"
    )


def day_gaps(
    df: DataFrame, key: str = "client_id", date_col: str = "invoice_date"
) -> DataFrame:
    """Gap multiset per key at day grain, for gap statistics without per-row windows.

    Returns ``(key, days, n)``: ``n`` consecutive invoice pairs of the key are
    ``days`` apart. Invoices sharing a day give pairs 0 days apart; the first
    invoice of each day is paired with the previous billing day.
    """
    per_day = df.groupBy(key, date_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(date_col)
    per_day = per_day.withColumn("_prev_day", F.lag(date_col).over(w))
    same_day = per_day.filter(F.col("_n") > 1).select(
        key, F.lit(0).alias("days"), (F.col("_n") - 1).alias("n")
    )
    across = per_day.filter(F.col("_prev_day").isNotNull()).select(
        key, F.datediff(date_col, "_prev_day").alias("days"), F.lit(1).cast("bigint").alias("n")
    )
    return same_day.unionByName(across).groupBy(key, "days").agg(F.sum("n").alias("n"))


def positions(
    df: DataFrame, date_col: str = "invoice_date", tie_col: str = "invoice_id"
) -> DataFrame:
    """Number rows from 1 in (date, tie) order without a single-task global window.

    Rows are numbered within each day, and each day is offset by the number of
    rows on earlier days, computed from one count per day.
    """
    per_day = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        date_col, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    in_day = Window.partitionBy(date_col).orderBy(tie_col)
    numbered = df.withColumn("_rn", F.row_number().over(in_day))
    return (
        numbered.join(offsets, date_col, "inner")
        .withColumn("position", (F.col("_offset") + F.col("_rn")).cast("int"))
        .drop("_offset", "_rn")
    )
