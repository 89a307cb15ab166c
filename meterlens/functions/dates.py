"""Date parsing and date arithmetic as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the spreadsheet day count used for sign-up dates (2005-01-01 is 38353).
SERIAL_EPOCH = "1899-12-30"


def parse_iso_date(c: Column) -> Column:
    """Parse text written exactly ``yyyy-MM-dd``; anything else, or an impossible day, is NULL."""
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def parse_dmy_date(c: Column) -> Column:
    """Parse text written exactly ``dd/MM/yyyy``; anything else, or an impossible day, is NULL."""
    shaped = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, "dd/MM/yyyy"))


def date_serial(d: Column) -> Column:
    """Spreadsheet day number of a date: days since 1899-12-30."""
    return F.datediff(d, F.lit(SERIAL_EPOCH).cast("date"))
