"""Data audits over raw invoices: meter checks, billing cadence, meters, coverage,
history views, arrival lateness and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions.billing import fuel_code, is_close, meter_diff, meter_mismatch, tier_total
from meterlens.operators.aggregates import safe_mode
from meterlens.operators.cleaning import unique_dated_rows, unique_rows, with_parsed_date
from meterlens.operators.history import day_gaps, positions, previous_row
from meterlens.plans import oracle
from meterlens.schemas import TIERS
from meterlens.sources.tables import read_table

READING_COLUMNS = ["invoice_id", "client_id", *TIERS, "old_index", "new_index"]


def _invoices(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    return unique_rows(read_table(spark, sf_dir, "invoice_train"), columns)


def _clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "client_train")


def inconsistent_fraud_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices failing the meter check, those of fraud clients, and that share in percent.

    Failures are counted per client before joining the register, so the join
    sees one row per client however many invoices a client has.
    """
    inv = _invoices(spark, sf_dir, READING_COLUMNS)
    per_client = inv.groupBy("client_id").agg(F.count_if(meter_mismatch()).alias("n"))
    joined = per_client.join(_clients(spark, sf_dir).select("client_id", "target"), "client_id", "inner")
    totals = joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("inconsistent_invoices"),
        F.coalesce(F.sum(F.when(F.col("target") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("fraud_inconsistent"),
    )
    return totals.withColumn(
        "fraud_share_pct",
        F.when(
            F.col("inconsistent_invoices") > 0,
            F.lit(100.0) * F.col("fraud_inconsistent") / F.col("inconsistent_invoices"),
        ),
    )


def _dated(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    return unique_dated_rows(read_table(spark, sf_dir, "invoice_train"), columns)


def cadence_check_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per client, whether the modal invoice gap (30-day months) is within 10% of the modal billed months."""
    inv = _dated(spark, sf_dir, ["invoice_id", "client_id", "invoice_date", "months_number"])
    gaps = day_gaps(inv)
    # Most frequent gap, ties to the smaller: the largest (count, -days) pair.
    best = F.max(F.struct(F.col("n").alias("n"), (-F.col("days")).alias("neg_days")))
    gap_mode = gaps.groupBy("client_id").agg(best.alias("_m")).select(
        "client_id", (-F.col("_m.neg_days") / F.lit(30.0)).alias("invoice_diff_mode")
    )
    months_mode = inv.groupBy("client_id").agg(safe_mode("months_number").alias("months_number_mode"))
    out = (
        _clients(spark, sf_dir)
        .select("client_id")
        .join(gap_mode, "client_id", "left")
        .join(months_mode, "client_id", "left")
    )
    return out.withColumn(
        "matches", is_close(F.col("invoice_diff_mode"), F.col("months_number_mode").cast("double"))
    )


def cadence_check_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per client, whether the rounded mean of rounded gaps equals the rounded mean billed months."""
    inv = _dated(spark, sf_dir, ["invoice_id", "client_id", "invoice_date", "months_number"])
    gaps = day_gaps(inv).withColumn("_r", F.bround(F.col("days") / F.lit(30.0), 0))
    gap_mean = gaps.groupBy("client_id").agg(
        (F.sum(F.col("_r") * F.col("n")) / F.sum("n")).alias("_g")
    )
    months_mean = inv.groupBy("client_id").agg(F.avg("months_number").alias("_m"))
    out = (
        _clients(spark, sf_dir)
        .select("client_id")
        .join(gap_mean, "client_id", "left")
        .join(months_mean, "client_id", "left")
        .select(
            "client_id",
            F.bround("_g", 0).cast("bigint").alias("invoice_mean_rounded"),
            F.bround("_m", 0).cast("bigint").alias("months_number_mean_rounded"),
        )
    )
    return out.withColumn(
        "matches",
        F.coalesce(F.col("invoice_mean_rounded") == F.col("months_number_mean_rounded"), F.lit(False)),
    )


def meters_per_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct meter numbers per client over raw invoices, before cleaning drops the column."""
    inv = read_table(spark, sf_dir, "invoice_train")
    return inv.groupBy("client_id").agg(F.count_distinct("counter_number").alias("meters"))


def multi_meter_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Honest clients whose invoices carry more than one distinct meter number."""
    meters = meters_per_client(spark, sf_dir).filter(F.col("meters") > 1)
    honest = _clients(spark, sf_dir).filter(F.col("target") == 0).select("client_id")
    return meters.join(honest, "client_id", "left_semi").select("client_id", "meters")


def key_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clients found on only one side of register and invoices; empty means full coverage."""
    clients = _clients(spark, sf_dir).select("client_id").distinct()
    invoiced = read_table(spark, sf_dir, "invoice_train").select("client_id").distinct()
    no_invoice = clients.join(invoiced, "client_id", "left_anti").withColumn(
        "issue", F.lit("client_without_invoices")
    )
    no_client = invoiced.join(clients, "client_id", "left_anti").withColumn(
        "issue", F.lit("invoice_without_client")
    )
    return no_invoice.unionByName(no_client)


def invoice_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invoice, months (of 30 days) since the client's previous invoice, raw and rounded half to even."""
    inv = _dated(spark, sf_dir, ["invoice_id", "client_id", "invoice_date"])
    linked = previous_row(inv, ["invoice_date"])
    gap = F.datediff("invoice_date", "previous_invoice_date") / F.lit(30.0)
    return linked.select(
        "invoice_id",
        "client_id",
        "invoice_date",
        gap.alias("gap_months"),
        F.bround(gap, 0).cast("int").alias("gap_months_rounded"),
    )


def previous_invoice_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each invoice with the number, date and tier-1 consumption of the client's previous invoice."""
    inv = _dated(spark, sf_dir, ["invoice_id", "client_id", "invoice_date", "consommation_level_1"])
    linked = previous_row(inv, ["invoice_id", "invoice_date", "consommation_level_1"])
    return linked.select(
        "invoice_id",
        "client_id",
        "previous_invoice_id",
        "previous_invoice_date",
        "previous_consommation_level_1",
    )


def client_timeline(spark: SparkSession, sf_dir: str, client_id: str = "trn-9999000001") -> DataFrame:
    """One client's invoice history in time order, numbered from 1."""
    cols = [
        "invoice_id", "invoice_date", "counter_type", "counter_number", *TIERS,
        "old_index", "new_index", "months_number",
    ]
    inv = read_table(spark, sf_dir, "invoice_train").filter(F.col("client_id") == client_id)
    dated = with_parsed_date(unique_rows(inv, cols))
    return positions(dated).select("position", *cols)


def top_discrepancy_invoices(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` invoices with the largest gap between tier total and reading difference.

    Spark plans the ordered limit as a per-partition top-k, so only ``k`` rows
    per partition move to the final merge.
    """
    inv = _invoices(spark, sf_dir, READING_COLUMNS)
    disc = (tier_total() - meter_diff()).alias("discrepancy")
    cand = inv.select("invoice_id", "client_id", disc).filter(
        F.col("discrepancy").isNotNull() & (F.col("discrepancy") != 0)
    )
    top = cand.orderBy(F.abs("discrepancy").desc(), F.col("invoice_id").asc()).limit(k)
    w = Window.orderBy(F.abs("discrepancy").desc(), F.col("invoice_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "invoice_id", "client_id", "discrepancy")


def invoice_meter_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invoice: tier total, reading difference and the 0/1 meter-check failure flag."""
    inv = _invoices(spark, sf_dir, READING_COLUMNS)
    return inv.select(
        "invoice_id",
        "client_id",
        tier_total().alias("consommation_total"),
        meter_diff().alias("meter_diff"),
        meter_mismatch().cast("int").alias("meter_broken"),
    )


def inconsistent_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices failing the meter check, with the size of the discrepancy."""
    inv = _invoices(spark, sf_dir, READING_COLUMNS)
    return inv.filter(meter_mismatch()).select(
        "invoice_id",
        "client_id",
        tier_total().alias("sum_levels"),
        meter_diff().alias("meter_diff"),
        (tier_total() - meter_diff()).alias("discrepancy"),
    )


def swap_where(df: DataFrame, old: list[str], new: list[str], condition) -> DataFrame:
    """On rows matching ``condition``, set each ``old[i]`` to ``new[i]`` and each
    ``new[i]`` to ``old[i]``, all from the original values in one projection."""
    swaps = {}
    for a, b in zip(old, new):
        swaps[a] = F.when(condition, F.col(b)).otherwise(F.col(a))
        swaps[b] = F.when(condition, F.col(a)).otherwise(F.col(b))
    return df.withColumns(swaps)


def repair_swapped_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exchange old and new readings stored the wrong way round (old above new)."""
    inv = _invoices(spark, sf_dir, ["invoice_id", "old_index", "new_index"])
    swapped = F.coalesce(F.col("old_index") > F.col("new_index"), F.lit(False))
    repaired = swap_where(inv.withColumn("swapped", swapped), ["old_index"], ["new_index"], F.col("swapped"))
    return repaired.select("invoice_id", "old_index", "new_index", "swapped")


def rows_with_missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices missing any tier or meter reading, with how many of the six are missing."""
    cols = [*TIERS, "old_index", "new_index"]
    inv = _invoices(spark, sf_dir, ["invoice_id", "client_id", *cols])
    missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return inv.select("invoice_id", "client_id", missing.alias("missing_columns")).filter(
        F.col("missing_columns") > 0
    )


def fuel_code_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuel type as a model input per invoice: ELEC 0, GAZ 1, other spellings NULL."""
    inv = _invoices(spark, sf_dir, ["invoice_id", "counter_type"])
    return inv.select("invoice_id", fuel_code().alias("fuel_code"))


def _utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def late_invoice_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival month (UTC), invoices received, those over 90 days late, and the worst lateness."""
    inv = with_parsed_date(_invoices(spark, sf_dir))
    arrived = inv.select(
        F.trunc(_utc_date("received_at"), "month").alias("arrival_month"),
        F.datediff(_utc_date("received_at"), F.col("invoice_date")).alias("lateness"),
    )
    return arrived.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("lateness") > 90).alias("late"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
    )


def duplicate_invoice_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice numbers delivered more than once: copies, and whether all copies agree.

    Identical rows collapse in a first aggregation over every column; a second
    one per invoice counts the copies and the distinct variants.
    """
    inv = read_table(spark, sf_dir, "invoice_train")
    variants = inv.groupBy(*inv.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("invoice_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_id.filter(F.col("copies") > 1).select(
        "invoice_id", "copies", (F.col("_variants") == 1).alias("identical")
    )


# ---------------------------------------------------------------- reference SQL

_INV = "(SELECT DISTINCT * FROM invoice_train)"
_TOTAL = oracle.tier_total()
_MISMATCH = oracle.meter_mismatch()

INCONSISTENT_FRAUD_SHARE_SQL = f"""
WITH f AS (SELECT i.*, c.target FROM {_INV} i JOIN client_train c ON c.client_id = i.client_id WHERE {_MISMATCH})
SELECT CAST(count(*) AS BIGINT) AS inconsistent_invoices,
       CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS fraud_inconsistent,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE target = 1) / count(*) END AS fraud_share_pct
FROM f
"""

_GAPS = f"""
SELECT client_id, invoice_date, months_number,
       date_diff('day', lag(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date, invoice_id), invoice_date) / 30.0 AS gap
FROM ({oracle.dated("invoice_train")})
"""

CADENCE_CHECK_MODE_SQL = f"""
WITH g AS ({_GAPS}),
{oracle.mode_cte("gm", "g", "gap")},
{oracle.mode_cte("mm", "g", "months_number")}
SELECT c.client_id, gm.gap AS invoice_diff_mode, mm.months_number AS months_number_mode,
       CASE WHEN gm.gap IS NULL AND mm.months_number IS NULL THEN TRUE
            WHEN gm.gap IS NULL OR mm.months_number IS NULL THEN FALSE
            ELSE abs(gm.gap - mm.months_number) <= 1e-8 + 0.1 * abs(mm.months_number) END AS matches
FROM client_train c LEFT JOIN gm ON gm.client_id = c.client_id LEFT JOIN mm ON mm.client_id = c.client_id
"""

CADENCE_CHECK_MEAN_SQL = f"""
WITH g AS ({_GAPS}),
a AS (SELECT client_id, avg(round_even(gap, 0)) AS gm, avg(months_number) AS mm FROM g GROUP BY client_id)
SELECT c.client_id, CAST(round_even(a.gm, 0) AS BIGINT) AS invoice_mean_rounded,
       CAST(round_even(a.mm, 0) AS BIGINT) AS months_number_mean_rounded,
       coalesce(round_even(a.gm, 0) = round_even(a.mm, 0), FALSE) AS matches
FROM client_train c LEFT JOIN a ON a.client_id = c.client_id
"""

METERS_PER_CLIENT_SQL = """
SELECT client_id, CAST(count(DISTINCT counter_number) AS BIGINT) AS meters FROM invoice_train GROUP BY client_id
"""

MULTI_METER_CLIENTS_SQL = f"""
SELECT m.client_id, m.meters FROM ({METERS_PER_CLIENT_SQL}) m JOIN client_train c ON c.client_id = m.client_id
WHERE c.target = 0 AND m.meters > 1
"""

KEY_COVERAGE_SQL = """
SELECT DISTINCT client_id, 'client_without_invoices' AS issue FROM client_train
WHERE client_id NOT IN (SELECT client_id FROM invoice_train WHERE client_id IS NOT NULL)
UNION ALL
SELECT DISTINCT client_id, 'invoice_without_client' AS issue FROM invoice_train
WHERE client_id NOT IN (SELECT client_id FROM client_train WHERE client_id IS NOT NULL)
"""

INVOICE_GAPS_SQL = f"""
WITH g AS (
  SELECT invoice_id, client_id, invoice_date,
         date_diff('day', lag(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date, invoice_id), invoice_date) / 30.0 AS gap_months
  FROM ({oracle.dated("invoice_train")}))
SELECT invoice_id, client_id, invoice_date, gap_months, CAST(round_even(gap_months, 0) AS INTEGER) AS gap_months_rounded FROM g
"""

PREVIOUS_INVOICE_VALUES_SQL = f"""
SELECT invoice_id, client_id,
       lag(invoice_id) OVER w AS previous_invoice_id,
       lag(invoice_date) OVER w AS previous_invoice_date,
       lag(consommation_level_1) OVER w AS previous_consommation_level_1
FROM ({oracle.dated("invoice_train")})
WINDOW w AS (PARTITION BY client_id ORDER BY invoice_date, invoice_id)
"""

CLIENT_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY invoice_date, invoice_id) AS INTEGER) AS position,
       invoice_id, invoice_date, counter_type, counter_number, {", ".join(TIERS)}, old_index, new_index, months_number
FROM ({oracle.dated("invoice_train")}) WHERE client_id = 'trn-9999000001'
"""

TOP_DISCREPANCY_INVOICES_SQL = f"""
WITH d AS (SELECT invoice_id, client_id, ({_TOTAL}) - (new_index - old_index) AS discrepancy FROM {_INV})
SELECT CAST(row_number() OVER (ORDER BY abs(discrepancy) DESC, invoice_id) AS INTEGER) AS rank, invoice_id, client_id, discrepancy
FROM d WHERE discrepancy IS NOT NULL AND discrepancy <> 0
ORDER BY abs(discrepancy) DESC, invoice_id LIMIT 100
"""

INVOICE_METER_CHECK_SQL = f"""
SELECT invoice_id, client_id, {_TOTAL} AS consommation_total, new_index - old_index AS meter_diff,
       CAST({_MISMATCH} AS INTEGER) AS meter_broken
FROM {_INV}
"""

INCONSISTENT_READINGS_SQL = f"""
SELECT invoice_id, client_id, {_TOTAL} AS sum_levels, new_index - old_index AS meter_diff,
       ({_TOTAL}) - (new_index - old_index) AS discrepancy
FROM {_INV} WHERE {_MISMATCH}
"""

REPAIR_SWAPPED_READINGS_SQL = f"""
SELECT invoice_id,
       CASE WHEN coalesce(old_index > new_index, FALSE) THEN new_index ELSE old_index END AS old_index,
       CASE WHEN coalesce(old_index > new_index, FALSE) THEN old_index ELSE new_index END AS new_index,
       coalesce(old_index > new_index, FALSE) AS swapped
FROM {_INV}
"""

_MISSING = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in [*TIERS, "old_index", "new_index"])
ROWS_WITH_MISSING_VALUES_SQL = f"""
SELECT invoice_id, client_id, {_MISSING} AS missing_columns FROM {_INV} WHERE {_MISSING} > 0
"""

FUEL_CODE_MAPPING_SQL = f"""
SELECT invoice_id, CAST(CASE counter_type WHEN 'ELEC' THEN 0 WHEN 'GAZ' THEN 1 END AS INTEGER) AS fuel_code FROM {_INV}
"""

LATE_INVOICE_REPORT_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, invoice_date FROM ({oracle.dated("invoice_train")}))
SELECT CAST(date_trunc('month', arrival_day) AS DATE) AS arrival_month, CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE date_diff('day', invoice_date, arrival_day) > 90) AS BIGINT) AS late,
       CAST(max(date_diff('day', invoice_date, arrival_day)) AS INTEGER) AS max_lateness_days
FROM d GROUP BY 1
"""

DUPLICATE_INVOICE_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM invoice_train GROUP BY ALL)
SELECT invoice_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY invoice_id HAVING sum(n) > 1
"""
