"""CSV files with a header, loaded with declared types so that no row is lost.

Fields are separated by commas and may be quoted. A quoted field can hold commas, line breaks and
doubled quotes, and keeps its white space. An empty field, quoted or not, is null. Because of the
line breaks a file is read by one task, so large tables should come as many files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Where a line that doesn't fit the header is kept whole.
UNREADABLE = "unreadable_line"
LAYOUT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": ""}


def read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text under the header's names, and ``unreadable_line`` for lines with too few or too many.

    All files under ``path`` must have the same header; one with another order fails.
    """
    names = spark.read.options(**LAYOUT, inferSchema=False).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, UNREADABLE]])
    rows = spark.read.options(**LAYOUT, enforceSchema=False, columnNameOfCorruptRecord=UNREADABLE, mode="PERMISSIVE")
    return rows.schema(schema).csv(path)


def as_declared(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of the declared type, or null if it isn't written as one."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        # Java also reads numbers with a type letter at the end, such as 1.5d.
        return F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text.try_cast(kind))
    return text.try_cast(kind)


def load_csv(
    spark: SparkSession, path: str, schema: T.StructType, dates: Mapping[str, Callable[[Column], Column]] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The readable rows with the types of ``schema``, and the others as the text they were.

    Columns are bound by name, in whatever order the file has them; a missing one is an error, and
    further ones are left out of the readable rows. ``dates`` names the columns that must hold a date, each
    with the function that reads its form. A row is unreadable if such a date is missing or can't be read,
    if any other value can't be read as its type, or if its line doesn't fit the header. Every row of
    the file is in exactly one of the two results, repeats included.
    """
    dates = dates or {}
    raw = read_text_fields(spark, path)
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    typed, bad = [], F.col(UNREADABLE).isNotNull()
    for field in schema:
        text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
        if field.name in dates:
            value = dates[field.name](text)
            bad = bad | value.isNull()
        else:
            value = as_declared(text, field.dataType)
            bad = bad | (text.isNotNull() & value.isNull())
        typed.append(value.alias(field.name))
    return raw.where(~bad).select(*typed), raw.where(bad)
