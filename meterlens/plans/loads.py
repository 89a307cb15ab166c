"""Typed loads of the raw tables: declared schemas, date parsing, and a quarantine
for rows whose date cannot be parsed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.dates import parse_dmy_date, parse_iso_date
from meterlens.schemas import TABLE_SCHEMAS
from meterlens.sources.csv_files import load_csv
from meterlens.sources.storage import output_path, write_parquet
from meterlens.sources.tables import read_csv_inferred, read_table


def typed_load(raw: DataFrame, date_col: str, parse) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into rows whose ``date_col`` parses (as a date) and the rest (as stored).

    Every input row lands in exactly one side; nothing is deduplicated, trimmed or recased.
    """
    parsed = raw.withColumn("_parsed", parse(F.col(date_col)))
    good = parsed.filter(F.col("_parsed").isNotNull()).withColumn(date_col, F.col("_parsed")).drop("_parsed")
    bad = parsed.filter(F.col("_parsed").isNull()).drop("_parsed")
    return good.select(*raw.columns), bad


def typed_invoice_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw invoices with a parsed ``invoice_date``; unparsable rows go to a quarantine table."""
    good, bad = typed_load(read_table(spark, sf_dir, "invoice_train"), "invoice_date", parse_iso_date)
    write_parquet(bad, output_path(spark, "quarantine", "invoice_train"))
    return write_parquet(good, output_path(spark, "tables", "typed_invoices"))


def typed_client_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labelled client register with a parsed ``creation_date``; unparsable rows quarantined."""
    good, bad = typed_load(read_table(spark, sf_dir, "client_train"), "creation_date", parse_dmy_date)
    write_parquet(bad, output_path(spark, "quarantine", "client_train"))
    return write_parquet(good, output_path(spark, "tables", "typed_clients"))


#: The CSV tables of a billing delivery, each with its date column and how dates are written there.
BILLING_FILES = {
    "client_train": {"creation_date": parse_dmy_date},
    "client_test": {"creation_date": parse_dmy_date},
    "invoice_train": {"invoice_date": parse_iso_date},
    "invoice_test": {"invoice_date": parse_iso_date},
}


def csv_billing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the billing tables from ``<folder>/<table>`` as CSV with declared types, and report on every column.

    Writes each table's readable rows as Parquet and the others, as text, to its quarantine. The
    report has the row counts of both, and for each column its type and exact counts of its non-null and distinct values.
    """
    reports = []
    for name, dates in BILLING_FILES.items():
        good, bad = load_csv(spark, f"{folder}/{name}", TABLE_SCHEMAS[name], dates)
        good = write_parquet(good, output_path(spark, "tables", f"loaded_{name}"))
        quarantined = write_parquet(bad, output_path(spark, "quarantine", f"loaded_{name}")).count()
        reports.append(column_report(good, name, quarantined))
    return reduce(DataFrame.unionByName, reports)


def column_report(table: DataFrame, name: str, quarantined: int) -> DataFrame:
    """One row for each column of a loaded table."""
    columns = [F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type")) for c, kind in table.dtypes]
    listed = table.agg(F.count("*").alias("loaded")).select("loaded", F.explode(F.array(*columns)).alias("c"))
    # A column without any value has no counts.
    report = listed.select("loaded", "c.*").join(value_counts(table), "column_name", "left")
    return report.select(
        F.lit(name).alias("table_name"), "column_name", "column_type", "loaded",
        F.lit(quarantined).cast("bigint").alias("quarantined"),
        *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("non_null", "distinct_values")),
    )


def value_counts(table: DataFrame) -> DataFrame:
    """Exact counts of the non-null and distinct values of each column that has any.

    Columns of the same type are counted together, as rows of a column's name and a value. Tasks then hold
    the values of one type in short rows; counting all columns at once takes a row as wide as the table for each value.
    """
    same_type: dict[str, list[str]] = {}
    for c, kind in table.dtypes:
        same_type.setdefault(kind, []).append(c)
    counts = []
    for columns in same_type.values():
        values = table.unpivot([], columns, "column_name", "value").where("value IS NOT NULL")
        repeats = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        counts.append(repeats.groupBy("column_name").agg(F.sum("n").alias("non_null"), F.count("*").alias("distinct_values")))
    return reduce(DataFrame.unionByName, counts)


def inferred_load(spark: SparkSession, clients_csv: str, invoices_csv: str) -> DataFrame:
    """Client register and its invoices read from CSV with inferred types, joined per invoice.

    Digit codes come back as numbers, as quick exploratory loads see them; the
    feature jobs use declared types instead.
    """
    clients = read_csv_inferred(spark, clients_csv)
    invoices = read_csv_inferred(spark, invoices_csv)
    return clients.join(invoices, "client_id", "left")


TYPED_INVOICE_LOAD_SQL = """
SELECT * REPLACE (CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE) AS invoice_date) FROM invoice_train
WHERE regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(invoice_date, '%Y-%m-%d') IS NOT NULL
"""

TYPED_CLIENT_LOAD_SQL = """
SELECT * REPLACE (CAST(try_strptime(creation_date, '%d/%m/%Y') AS DATE) AS creation_date) FROM client_train
WHERE regexp_full_match(creation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(creation_date, '%d/%m/%Y') IS NOT NULL
"""
