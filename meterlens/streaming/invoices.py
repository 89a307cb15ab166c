"""Structured Streaming jobs over the invoice feed.

The feed is a folder of Parquet files arriving in ``received_at`` order. Every
job reads it with the declared invoice schema, drops re-delivered copies by invoice
number without a time limit, so a late invoice is never lost, and keeps its output
exactly once across stops and restarts:

* the typed invoice table and the quarantine are file sinks, whose commit log
  makes each micro-batch land once;
* aggregate tables hold each micro-batch's partial sums in a folder of its own, named
  after the batch id, and readers merge them by key. A batch costs only its own rows,
  and one that is replayed after a failure replaces its folder, so nothing is counted twice.

The invoice numbers seen are kept in Spark's RocksDB state store, on disk instead of in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.functions.billing import fuel_flag, meter_mismatch, tier_total
from meterlens.functions.billing import status_code
from meterlens.functions.dates import parse_iso_date
from meterlens.schemas import INVOICE, TIERS
from meterlens.sources.storage import finished_folders

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves its own changes only, and looks no number up again just to count them.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # All partitions' stores in an executor share one limit of memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The invoice feed as a stream with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(INVOICE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(feed_dir)
    )


def without_redeliveries(feed: DataFrame) -> DataFrame:
    """Keep the first row of each invoice, however late it or its copies arrive.

    The state holds the number of every invoice seen. A query that restarts keeps the kind of
    state store that it began with.
    """
    for name, value in STATE_STORE.items():
        feed.sparkSession.conf.set(name, value)
    return feed.dropDuplicates(["invoice_id"])


def _utc_day(c: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


# ---------------------------------------------------------------- typed ingest


def start_ingest(feed: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str) -> list[StreamingQuery]:
    """Append parsed, deduplicated invoices to the typed table and every row whose
    date cannot be parsed to the quarantine (once per input row)."""
    parsed = feed.withColumn("_date", parse_iso_date(F.col("invoice_date")))
    valid = without_redeliveries(parsed.filter(F.col("_date").isNotNull())).select(
        *[F.col("_date").alias(c) if c == "invoice_date" else F.col(c) for c in INVOICE.fieldNames()]
    )
    invalid = parsed.filter(F.col("_date").isNull()).drop("_date")
    typed = (
        valid.writeStream.format("parquet").outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "typed"))
        .start()
    )
    quarantined = (
        invalid.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
        .start()
    )
    return [typed, quarantined]


# ---------------------------------------------------------------- partial sums


def _start_sums(feed: DataFrame, table_dir: str, checkpoint_dir: str, summed: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Write what ``summed`` makes of each micro-batch to the batch's own folder of the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summed(batch).write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id:012d}"))

    stream = without_redeliveries(feed).writeStream.option("checkpointLocation", checkpoint_dir)
    return stream.foreachBatch(write).start()


def _merged(spark: SparkSession, table_dir: str, keys: list[str], **merge: Callable[[str], Column]) -> DataFrame:
    """One row for each key from the partial sums of all finished batches."""
    parts = spark.read.parquet(*finished_folders(spark, os.path.join(table_dir, "batch=*")))
    return parts.groupBy(*keys).agg(*(how(name).alias(name) for name, how in merge.items()))


# ---------------------------------------------------------------- client features


def _client_sums(batch: DataFrame) -> DataFrame:
    kept = batch.withColumns(
        {"_date": parse_iso_date(F.col("invoice_date")), "_status": status_code(F.col("counter_statue"))}
    ).filter(
        (F.col("_date") >= F.lit("2005-01-01").cast("date")) & (F.col("_status") <= 5) & (F.col("months_number") <= 12)
    )
    return kept.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.coalesce(F.sum(t), F.lit(0.0)).alias(f"{t}_sum") for t in TIERS],
        F.max("_date").alias("last_invoice_date"),
        F.count_if(meter_mismatch()).alias("broken_invoices"),
        F.bool_or(fuel_flag("GAZ")).alias("counter_type_GAZ"),
        F.bool_or(fuel_flag("ELEC")).alias("counter_type_ELEC"),
    )


def start_client_features(feed: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the billing sums of each client's kept invoices current."""
    return _start_sums(feed, table_dir, checkpoint_dir, _client_sums)


def client_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row for each client with a kept invoice, from all batches so far."""
    return _merged(
        spark, table_dir, ["client_id"], invoices=F.sum, **{f"{t}_sum": F.sum for t in TIERS}, last_invoice_date=F.max,
        broken_invoices=F.sum, counter_type_GAZ=F.bool_or, counter_type_ELEC=F.bool_or,
    )


# ---------------------------------------------------------------- broken-meter alerts


def _arrivals(batch: DataFrame) -> DataFrame:
    return batch.groupBy("client_id", _utc_day(F.col("received_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(meter_mismatch()).alias("broken")
    )


def start_broken_meter_alerts(feed: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per client and arrival day (UTC), count invoices received and those failing the meter check."""
    return _start_sums(feed, table_dir, checkpoint_dir, _arrivals)


def broken_meter_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alert rows: client-days with at least one broken invoice, from all batches so far."""
    return _merged(spark, table_dir, ["client_id", "arrival_day"], received=F.sum, broken=F.sum).filter("broken > 0")


# ---------------------------------------------------------------- monthly consumption


def start_monthly_consumption(feed: DataFrame, clients: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Sum invoices and billed consumption by district and invoice month; a late invoice
    counts in its own month whenever it arrives."""
    districts = clients.select("client_id", "disrict")

    def months(batch: DataFrame) -> DataFrame:
        dated = batch.withColumn("_date", parse_iso_date(F.col("invoice_date"))).filter(F.col("_date").isNotNull())
        return dated.join(districts, "client_id").groupBy("disrict", F.trunc("_date", "month").alias("invoice_month")).agg(
            F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum(tier_total()), F.lit(0.0)).alias("billed")
        )

    return _start_sums(feed, table_dir, checkpoint_dir, months)


def monthly_consumption(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row for each district and invoice month, from all batches so far."""
    return _merged(spark, table_dir, ["disrict", "invoice_month"], invoices=F.sum, billed=F.sum)


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Process everything available in the feed, then stop the queries."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
