"""Invoice cleaning: deduplication of re-deliveries and the validity filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.billing import status_code
from meterlens.functions.dates import parse_iso_date

# First invoice date the feature jobs keep.
DATE_CUTOFF = "2005-01-01"
# Longest billing period, in months, the feature jobs keep.
MAX_MONTHS = 12
# Highest valid meter status.
MAX_STATUS = 5


def unique_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count each exactly repeated row once.

    ``columns`` narrows the rows to what a job reads before deduplicating,
    so the scan prunes the rest. It must contain ``invoice_id``: copies of an
    invoice are whole-row copies, so distinct invoices stay distinct.

    Rows are exchanged before they are compared. Hardly any repeat, so comparing
    them while a file is read would hold that file's part in memory and save nothing.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.repartition(*df.columns).distinct()


def unique_dated_rows(df: DataFrame, columns: list[str], key: str = "client_id") -> DataFrame:
    """Distinct rows with a parsable ``invoice_date`` (as a date), hash-partitioned by
    (``key``, ``invoice_date``).

    One exchange serves the deduplication (copies share both columns) and every
    later window or aggregate keyed by client and day.
    """
    dated = with_parsed_date(df.select(*columns))
    return dated.repartition(key, "invoice_date").distinct()


def with_parsed_date(df: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Replace ``invoice_date`` text by a date, dropping rows it cannot parse."""
    out = df.withColumn("invoice_date", parse_iso_date(F.col("invoice_date")))
    return out if keep_invalid else out.filter(F.col("invoice_date").isNotNull())


def clean_invoices(
    invoices: DataFrame,
    cutoff: str = DATE_CUTOFF,
    inclusive: bool = True,
    max_months: int = MAX_MONTHS,
    drop_meter_number: bool = True,
) -> DataFrame:
    """Keep valid invoices: parsable date on or after ``cutoff``, digit status
    at most 5, and at most ``max_months`` billed months.

    ``invoice_date`` becomes a date and ``counter_statue`` an integer. A status
    written as text other than digits (``A``, empty text) or NULL drops the row;
    zero and negative billing periods stay.
    """
    parsed = invoices.withColumns(
        {
            "invoice_date": parse_iso_date(F.col("invoice_date")),
            "counter_statue": status_code(F.col("counter_statue")),
        }
    )
    cut = F.lit(cutoff).cast("date")
    on_time = F.col("invoice_date") >= cut if inclusive else F.col("invoice_date") > cut
    kept = parsed.filter(
        on_time
        & (F.col("counter_statue") <= MAX_STATUS)
        & (F.col("months_number") <= max_months)
    )
    if drop_meter_number and "counter_number" in kept.columns:
        kept = kept.drop("counter_number")
    return kept
