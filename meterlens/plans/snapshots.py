"""Client profiles as they were known at the end of every year.

A model that is trained on today's profile knows invoices that had not arrived when a fraud was
inspected. These snapshots count an invoice from the year of its arrival on, so a back-test sees
only what was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.operators.cleaning import clean_invoices, unique_rows
from meterlens.plans import features, oracle
from meterlens.schemas import TIERS

ARRIVAL_COLUMNS = ["invoice_id", "client_id", "invoice_date", "counter_statue", "months_number", *TIERS, "received_at"]


def utc_year(moment: Column) -> Column:
    """The UTC year of a time, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")))


def yearly_profiles(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per client and year, from its first kept invoice's arrival to the latest arrival of any invoice.

    Invoices are summed per client and year of arrival, so the running sums over a client's years
    read a few rows however many invoices it has. A year without arrivals repeats the year before.
    """
    latest = invoices.agg(F.max(utc_year(F.col("received_at")))).first()[0]
    kept = clean_invoices(unique_rows(invoices, ARRIVAL_COLUMNS)).withColumn("year", utc_year(F.col("received_at")))
    yearly = kept.where("year is not null").groupBy("client_id", "year").agg(
        F.count("*").alias("n"),
        F.max("invoice_date").alias("newest"),
        *(F.sum(t).alias(f"sum_{t}") for t in TIERS),
        *(F.count(t).alias(f"count_{t}") for t in TIERS),
    )
    by_year = Window.partitionBy("client_id").orderBy("year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("year").over(by_year) - 1, F.lit(latest))
    known = yearly.select(
        "client_id",
        F.sequence("year", until).alias("years"),
        F.sum("n").over(so_far).alias("transactions_count"),
        *(F.try_divide(F.sum(f"sum_{t}").over(so_far), F.sum(f"count_{t}").over(so_far)).alias(t) for t in TIERS),
        F.max("newest").over(so_far).alias("last_invoice_date"),
    )
    joined = known.join(clients.select("client_id", "target"), "client_id")
    return joined.select("client_id", F.explode("years").alias("snapshot_year"), "target", "transactions_count", *TIERS, "last_invoice_date")


def client_feature_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each labelled client's billing profile as known at every year's end."""
    return yearly_profiles(*features.billing_tables(spark, sf_dir))


CLIENT_FEATURE_SNAPSHOTS_SQL = f"""
WITH kept AS (SELECT *, year(received_at AT TIME ZONE 'UTC') AS y FROM ({oracle.cleaned("invoice_train")})),
years AS (
  SELECT client_id, unnest(range(min(y), (SELECT max(year(received_at AT TIME ZONE 'UTC')) FROM invoice_train) + 1)) AS snapshot_year
  FROM kept GROUP BY client_id
)
SELECT s.client_id, CAST(s.snapshot_year AS INTEGER) AS snapshot_year, c.target, count(*) AS transactions_count,
       {", ".join(f"avg(k.{t}) AS {t}" for t in TIERS)}, max(k.invoice_date) AS last_invoice_date
FROM years s JOIN client_train c ON c.client_id = s.client_id
JOIN kept k ON k.client_id = s.client_id AND k.y <= s.snapshot_year
GROUP BY s.client_id, s.snapshot_year, c.target
"""
