"""Profiles of the billing tables: segment counts, column statistics, binned
distributions and densities. Each chart of the data exploration is produced as
the table behind it.

Whole-table statistics (minimum, maximum, class sizes) come back to the driver
as one small row and are used as literals; nothing row-sized is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions.billing import tier_total
from meterlens.functions.dates import parse_dmy_date
from meterlens.operators.cleaning import unique_rows
from meterlens.operators.quantiles import exact_quantiles
from meterlens.plans import features
from meterlens.schemas import TIERS
from meterlens.sources.tables import read_table

NUMERIC_MEASURES = [
    "reading_remarque", "counter_coefficient", *TIERS, "old_index", "new_index", "months_number",
]


def _long(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs to explode into long rows."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    )


def equal_width_bin(v: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin ``0..bins-1`` of ``v`` in ``bins`` equal bins over [lo, hi]; hi goes in the last bin."""
    if lo is None or hi is None or lo == hi:
        return F.when(v.isNotNull(), F.lit(0))
    raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int")
    # least() skips NULLs, so a missing value must stay missing explicitly.
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins - 1)))


# ---------------------------------------------------------------- client register


def fraud_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fraud rate overall ('ALL') and per client category, and each category's share of all fraud."""
    clients = read_table(spark, sf_dir, "client_train")
    per = clients.rollup("client_catg").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("target") == 1).alias("fraud_clients"),
        F.grouping("client_catg").alias("_all"),
    )
    # The rollup result has one row per category plus the total: a tiny window.
    total = F.max(F.when(F.col("_all") == 1, F.col("fraud_clients"))).over(Window.partitionBy())
    per = per.withColumn("_total", total)
    return per.select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("client_catg")).alias("client_catg"),
        "clients",
        "fraud_clients",
        (F.col("fraud_clients") / F.col("clients")).alias("fraud_rate"),
        F.when(F.col("_total") > 0, F.col("fraud_clients") / F.col("_total")).alias("fraud_share"),
    )


def segment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clients per non-NULL value of category, district, region and label."""
    clients = read_table(spark, sf_dir, "client_train")
    dims = [(d, F.col(d).cast("string")) for d in ["client_catg", "disrict", "region", "target"]]
    long = clients.select(_long(dims, "dimension", "value").alias("p")).select("p.*")
    return long.filter(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("clients")
    )


def signup_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clients and fraud rate per sign-up year; invalid sign-up dates left out."""
    clients = read_table(spark, sf_dir, "client_train")
    year = F.year(parse_dmy_date(F.col("creation_date")))
    return (
        clients.select(year.alias("signup_year"), "target")
        .filter(F.col("signup_year").isNotNull())
        .groupBy("signup_year")
        .agg(F.count(F.lit(1)).alias("clients"), F.count_if(F.col("target") == 1).alias("fraud_clients"))
        .withColumn("fraud_rate", F.col("fraud_clients") / F.col("clients"))
    )


def non_null_counts_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-NULL values of each register column per (category, label) segment, in long form."""
    clients = read_table(spark, sf_dir, "client_train")
    cols = ["client_id", "disrict", "region", "creation_date"]
    wide = clients.groupBy("client_catg", "target").agg(*[F.count(c).alias(c) for c in cols])
    long = wide.select(
        "client_catg", "target", _long([(c, F.col(c)) for c in cols], "column_name", "non_null").alias("p")
    )
    return long.select("p.column_name", "client_catg", "target", "p.non_null")


# ---------------------------------------------------------------- invoice columns


def table_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invoice column: SQL type, non-NULL count and the table's row count."""
    inv = read_table(spark, sf_dir, "invoice_train")
    counts = inv.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in inv.columns])
    types = {f.name: f.dataType.simpleString() for f in inv.schema.fields}
    long = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null"))
                    for c in inv.columns
                ]
            )
        ).alias("p"),
    )
    return long.select("p.column_name", "p.data_type", "p.non_null", F.col("_rows").alias("rows"))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum per numeric measure.

    Moments come from one aggregation, and quartiles from counts of the measures'
    values in long form (see ``operators.quantiles``).
    """
    inv = read_table(spark, sf_dir, "invoice_train").select(*NUMERIC_MEASURES)
    long = inv.select(
        _long([(c, F.col(c).cast("double")) for c in NUMERIC_MEASURES], "column_name", "v").alias("p")
    ).select("p.*")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75])
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def missing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs per invoice column, per 100 present values and per 100 rows."""
    inv = read_table(spark, sf_dir, "invoice_train")
    counts = inv.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in inv.columns])
    long = counts.select("_rows", _long([(c, F.col(c)) for c in inv.columns], "column_name", "present").alias("p"))
    nulls = F.col("_rows") - F.col("p.present")
    return long.select(
        "p.column_name",
        nulls.alias("nulls"),
        F.when(F.col("p.present") > 0, F.lit(100.0) * nulls / F.col("p.present")).alias("missing_per_present"),
        F.when(F.col("_rows") > 0, F.lit(100.0) * nulls / F.col("_rows")).alias("missing_pct"),
    )


def column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per invoice column."""
    inv = read_table(spark, sf_dir, "invoice_train")
    counts = inv.agg(*[F.count_distinct(c).alias(c) for c in inv.columns])
    return counts.select(_long([(c, F.col(c)) for c in inv.columns], "column_name", "distinct_values").alias("p")).select("p.*")


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric measures over pairwise-complete rows.

    Each row is fanned out to its unordered pairs in the scan stage and one
    ``corr`` aggregate runs per pair, combined map-side; the small result is
    mirrored into ordered pairs.
    """
    inv = read_table(spark, sf_dir, "invoice_train")
    cols = NUMERIC_MEASURES
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = inv.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    # Pairwise-complete rows only; a constant column (zero deviation) or fewer than two rows
    # give NULL without ever dividing by zero.
    complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    long = long.withColumns({"x": F.when(complete, F.col("x")), "y": F.when(complete, F.col("y"))})
    stats = long.groupBy("col_a", "col_b").agg(
        F.count("x").alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    per_pair = stats.select(
        "col_a", "col_b", F.when(defined, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("corr")
    )
    same = F.struct(F.col("col_a").alias("col_a"), F.col("col_b").alias("col_b"), F.col("corr").alias("corr"))
    swapped = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), F.col("corr").alias("corr"))
    mirrored = per_pair.select(
        F.explode(
            F.when(F.col("col_a") == F.col("col_b"), F.array(same)).otherwise(F.array(same, swapped))
        ).alias("p")
    )
    return mirrored.select("p.*")


def distinct_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per distinct stored value of the invoice code columns."""
    inv = read_table(spark, sf_dir, "invoice_train")
    cols = ["tarif_type", "counter_statue", "counter_code", "counter_type"]
    long = inv.select(_long([(c, F.col(c)) for c in cols], "column_name", "value").alias("p")).select("p.*")
    return long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def label_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice counts per value and label of four code columns, zeros filled in, as long rows."""
    inv = read_table(spark, sf_dir, "invoice_train")
    cols = ["counter_code", "reading_remarque", "counter_coefficient", "counter_statue"]
    rows = unique_rows(inv, ["invoice_id", "client_id", *cols])
    long = rows.select("client_id", _long([(c, F.col(c).cast("string")) for c in cols], "column_name", "value").alias("p"))
    per_client = long.filter(F.col("p.value").isNotNull()).groupBy("client_id", "p.column_name", "p.value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    clients = read_table(spark, sf_dir, "client_train").select("client_id", "target")
    labelled = per_client.join(clients, "client_id", "inner")
    wide = labelled.groupBy("column_name", "value").agg(
        F.coalesce(F.sum(F.when(F.col("target") == 0, F.col("_n"))), F.lit(0)).alias("t0"),
        F.coalesce(F.sum(F.when(F.col("target") == 1, F.col("_n"))), F.lit(0)).alias("t1"),
    )
    return wide.select(
        "column_name",
        "value",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("target"), F.col("t0").cast("bigint").alias("invoices")),
                F.struct(F.lit(1).alias("target"), F.col("t1").cast("bigint").alias("invoices")),
            )
        ).alias("p"),
    ).select("column_name", "value", "p.target", "p.invoices")


# ---------------------------------------------------------------- distributions


def histogram(spark: SparkSession, sf_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of tier-1 consumption over all stored invoices, empty bins included."""
    inv = read_table(spark, sf_dir, "invoice_train").select(F.col("consommation_level_1").alias("v"))
    lo, hi = inv.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint")
    n_bins = 1 if lo == hi else bins
    counts = (
        inv.filter(F.col("v").isNotNull())
        .select(equal_width_bin(F.col("v"), lo, hi, n_bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    width = (hi - lo) / n_bins
    grid = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper") if lo != hi else F.lit(lo).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
    )


def _register_bounds(spark: SparkSession, sf_dir: str, rows: DataFrame, cols: list[str]) -> tuple[list, list]:
    """Minimum and maximum of ``cols`` over invoices of register clients, from one
    row per client: a heavy client is reduced before the join to the register."""
    per_client = rows.groupBy("client_id").agg(
        *[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]
    )
    clients = read_table(spark, sf_dir, "client_train").select("client_id")
    bounds = per_client.join(clients, "client_id", "left_semi").agg(
        *[F.min(f"lo_{c}") for c in cols], *[F.max(f"hi_{c}") for c in cols]
    ).first()
    return list(bounds[: len(cols)]), list(bounds[len(cols):])


def _binned_labelled_counts(spark: SparkSession, sf_dir: str, cols: list[str], bins: int) -> DataFrame:
    """Distinct invoices of register clients, binned per column and counted per
    (client, bins) before the join that attaches each client's label."""
    rows = unique_rows(read_table(spark, sf_dir, "invoice_train"), ["invoice_id", "client_id", *cols])
    lows, highs = _register_bounds(spark, sf_dir, rows, cols)
    binned = rows.select(
        "client_id", *[equal_width_bin(F.col(c), lo, hi, bins).alias(c) for c, lo, hi in zip(cols, lows, highs)]
    )
    per_client = binned.groupBy("client_id", *cols).agg(F.count(F.lit(1)).alias("_n"))
    clients = read_table(spark, sf_dir, "client_train").select("client_id", "target")
    return per_client.join(clients, "client_id", "inner")


def density_grid(spark: SparkSession, sf_dir: str, size: int = 500) -> DataFrame:
    """Row counts on a size-by-size grid of tier-3 consumption against the fraud label."""
    counts = _binned_labelled_counts(spark, sf_dir, ["consommation_level_3"], size).filter(
        F.col("consommation_level_3").isNotNull() & F.col("target").isNotNull()
    )
    y0, y1 = counts.agg(F.min("target"), F.max("target")).first()
    return (
        counts.select(
            F.col("consommation_level_3").alias("x_bin"),
            equal_width_bin(F.col("target").cast("double"), y0, y1, size).alias("y_bin"),
            "_n",
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.sum("_n").cast("bigint").alias("rows"))
    )


PAIR_COLUMNS = [*TIERS, "months_number"]


def pairwise_density(spark: SparkSession, sf_dir: str, bins: int = 20) -> DataFrame:
    """Binned joint counts of every pair of invoice measures, per fraud label."""
    cols = PAIR_COLUMNS
    binned = _binned_labelled_counts(spark, sf_dir, cols, bins)
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for i, a in enumerate(cols)
        for b in cols[i + 1:]
    ]
    long = binned.select("target", "_n", F.explode(F.array(*pairs)).alias("p")).select("target", "_n", "p.*")
    return (
        long.filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("col_a", "col_b", "target", "bin_a", "bin_b")
        .agg(F.sum("_n").cast("bigint").alias("rows"))
        .select("col_a", "col_b", "target", "bin_a", "bin_b", "rows")
    )


def class_density(spark: SparkSession, sf_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the per-client broken-meter share, per fraud label.

    Bandwidth is Scott's rule ``s * n^(-1/5)``; the grid spans three bandwidths
    beyond the data. Identical values are counted once with a weight, then each
    contributes to every grid point in a generated (not joined) grid.
    """
    clients, invoices = features.billing_tables(spark, sf_dir)
    values = features.behaviour(clients, invoices).select("target", F.col("meter_broken").alias("v")).filter(
        F.col("v").isNotNull()
    )
    stats = values.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("a"), F.max("v").alias("b")
    ).collect()
    params = {}
    for r in stats:
        if r["n"] >= 2 and r["s"] and r["s"] > 0:
            h = r["s"] * r["n"] ** (-0.2)
            lo, hi = r["a"] - 3 * h, r["b"] + 3 * h
            params[r["target"]] = (r["n"], h, lo, (hi - lo) / (points - 1))
    if not params:
        return spark.createDataFrame([], "target int, point int, x double, density double")

    def per_class(i: int) -> Column:
        expr = None
        for cls, p in params.items():
            cond = F.col("target") == F.lit(cls)
            expr = F.when(cond, F.lit(p[i])) if expr is None else expr.when(cond, F.lit(p[i]))
        return expr

    weighted = values.filter(F.col("target").isin(list(params))).groupBy("target", "v").agg(
        F.count(F.lit(1)).alias("w")
    )
    n, h, lo, step = per_class(0), per_class(1), per_class(2), per_class(3)
    grid = weighted.select(
        "target", "v", "w", n.alias("n"), h.alias("h"), lo.alias("lo"), step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("lo") + F.col("point") * F.col("step"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    return grid.groupBy("target", "point").agg(
        F.first("x").alias("x"), (F.sum(kernel) / (F.first("n") * F.first("h"))).alias("density")
    ).select(F.col("target").cast("int"), F.col("point").cast("int"), "x", "density")


# ---------------------------------------------------------------- per-client statistics


def consumption_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per client, min, max, median, sum and sample deviation of each tier's monthly rate, and the label.

    Medians are exact but never hold a whole client in one buffer, not even a bulk account.
    """
    inv = unique_rows(read_table(spark, sf_dir, "invoice_train"), ["invoice_id", "client_id", *TIERS, "months_number"])
    rates = inv.filter(F.col("months_number") != 0).select(
        "client_id", *[(F.col(t) / F.col("months_number")).alias(t) for t in TIERS]
    )
    aggs = []
    for t in TIERS:
        aggs += [
            F.min(t).alias(f"{t}_min"),
            F.max(t).alias(f"{t}_max"),
            F.coalesce(F.sum(t), F.lit(0.0)).alias(f"{t}_sum"),
            F.stddev_samp(t).alias(f"{t}_std"),
        ]
    per_client = rates.groupBy("client_id").agg(*aggs)
    long = rates.select("client_id", _long([(t, F.col(t)) for t in TIERS], "tier", "v").alias("p")).select(
        "client_id", "p.tier", "p.v"
    )
    medians = (
        exact_quantiles(long, ["client_id", "tier"], "v", [0.5])
        .groupBy("client_id")
        .pivot("tier", TIERS)
        .agg(F.first("q0"))
    )
    medians = medians.select("client_id", *[F.col(t).alias(f"{t}_median") for t in TIERS])
    clients = read_table(spark, sf_dir, "client_train").select("client_id", F.col("target").cast("double").alias("target_mean"))
    ordered = [f"{t}_{s}" for t in TIERS for s in ["min", "max", "median", "sum", "std"]]
    return per_client.join(medians, "client_id", "left").join(clients, "client_id", "inner").select(
        "client_id", *ordered, "target_mean"
    )


def tier_usage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per client, invoices whose tier N consumption is positive."""
    inv = unique_rows(read_table(spark, sf_dir, "invoice_train"), ["invoice_id", "client_id", *TIERS])
    return inv.groupBy("client_id").agg(
        *[F.count_if(F.col(t) > 0).alias(f"entries_level_{i}") for i, t in enumerate(TIERS, 1)]
    )


def approx_meter_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct meter numbers per district, from mergeable sketches.

    Each client's meters are sketched before the join to the register, and the
    sketches are unioned per district, so neither step holds exact sets.
    """
    inv = read_table(spark, sf_dir, "invoice_train").select("client_id", "counter_number")
    sketches = inv.groupBy("client_id").agg(F.hll_sketch_agg("counter_number", 14).alias("_s"))
    clients = read_table(spark, sf_dir, "client_train").select("client_id", "disrict").filter(F.col("disrict").isNotNull())
    per_district = sketches.join(clients, "client_id", "inner").groupBy("disrict").agg(
        F.hll_union_agg("_s", True).alias("_u")
    )
    return per_district.select("disrict", F.hll_sketch_estimate("_u").alias("meters_approx"))


def approx_consumption_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per client category."""
    inv = unique_rows(read_table(spark, sf_dir, "invoice_train"), ["invoice_id", "client_id", *TIERS])
    totals = inv.select("client_id", tier_total().alias("total")).filter(F.col("total").isNotNull())
    clients = read_table(spark, sf_dir, "client_train").select("client_id", "client_catg")
    q = totals.join(clients, "client_id", "inner").groupBy("client_catg").agg(
        F.percentile_approx("total", [0.5, 0.9, 0.99], 10000).alias("q")
    )
    return q.select("client_catg", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- reference SQL

_INV = "(SELECT DISTINCT * FROM invoice_train)"

FRAUD_RATE_BY_SEGMENT_SQL = """
WITH g AS (SELECT client_catg, count(*) AS clients, count(*) FILTER (WHERE target = 1) AS fraud_clients FROM client_train GROUP BY client_catg
           UNION ALL SELECT 'ALL', count(*), count(*) FILTER (WHERE target = 1) FROM client_train),
t AS (SELECT count(*) FILTER (WHERE target = 1) AS total FROM client_train)
SELECT client_catg, CAST(clients AS BIGINT) AS clients, CAST(fraud_clients AS BIGINT) AS fraud_clients,
       fraud_clients / clients AS fraud_rate,
       CASE WHEN t.total > 0 THEN fraud_clients / t.total END AS fraud_share
FROM g, t
"""

SEGMENT_COUNTS_SQL = """
SELECT 'client_catg' AS dimension, client_catg AS value, count(*) AS clients FROM client_train WHERE client_catg IS NOT NULL GROUP BY 2
UNION ALL SELECT 'disrict', disrict, count(*) FROM client_train WHERE disrict IS NOT NULL GROUP BY 2
UNION ALL SELECT 'region', region, count(*) FROM client_train WHERE region IS NOT NULL GROUP BY 2
UNION ALL SELECT 'target', CAST(target AS VARCHAR), count(*) FROM client_train WHERE target IS NOT NULL GROUP BY 2
"""

SIGNUP_COHORTS_SQL = """
WITH y AS (SELECT CAST(year(try_strptime(creation_date, '%d/%m/%Y')) AS INTEGER) AS signup_year, target FROM client_train
           WHERE regexp_full_match(creation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
SELECT signup_year, count(*) AS clients, count(*) FILTER (WHERE target = 1) AS fraud_clients,
       count(*) FILTER (WHERE target = 1) / count(*) AS fraud_rate
FROM y WHERE signup_year IS NOT NULL GROUP BY signup_year
"""

NON_NULL_COUNTS_BY_SEGMENT_SQL = """
SELECT column_name, client_catg, target, non_null FROM (
  SELECT client_catg, target, count(client_id) AS client_id, count(disrict) AS disrict, count(region) AS region,
         count(creation_date) AS creation_date
  FROM client_train GROUP BY client_catg, target
) UNPIVOT (non_null FOR column_name IN (client_id, disrict, region, creation_date))
"""

TABLE_INFO_SQL = """
SELECT column_name, data_type, non_null, rows FROM (
  SELECT * FROM (VALUES ('invoice_id','bigint'),('client_id','string'),('invoice_date','string'),('tarif_type','string'),
    ('counter_number','string'),('counter_statue','string'),('counter_code','string'),('reading_remarque','int'),
    ('counter_coefficient','double'),('consommation_level_1','double'),('consommation_level_2','double'),
    ('consommation_level_3','double'),('consommation_level_4','double'),('old_index','double'),('new_index','double'),
    ('months_number','int'),('counter_type','string'),('received_at','timestamp')) t(column_name, data_type)
) types JOIN (
  SELECT column_name, non_null FROM (SELECT count(invoice_id) AS invoice_id, count(client_id) AS client_id,
    count(invoice_date) AS invoice_date, count(tarif_type) AS tarif_type, count(counter_number) AS counter_number,
    count(counter_statue) AS counter_statue, count(counter_code) AS counter_code, count(reading_remarque) AS reading_remarque,
    count(counter_coefficient) AS counter_coefficient, count(consommation_level_1) AS consommation_level_1,
    count(consommation_level_2) AS consommation_level_2, count(consommation_level_3) AS consommation_level_3,
    count(consommation_level_4) AS consommation_level_4, count(old_index) AS old_index, count(new_index) AS new_index,
    count(months_number) AS months_number, count(counter_type) AS counter_type, count(received_at) AS received_at
    FROM invoice_train) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
) c USING (column_name), (SELECT count(*) AS rows FROM invoice_train) r
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
        quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM invoice_train"""
    for c in NUMERIC_MEASURES
)

_ALL_COLS = [
    "invoice_id", "client_id", "invoice_date", "tarif_type", "counter_number", "counter_statue", "counter_code",
    "reading_remarque", "counter_coefficient", *TIERS, "old_index", "new_index", "months_number", "counter_type",
    "received_at",
]

MISSING_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls,
        CASE WHEN count({c}) > 0 THEN 100.0 * (count(*) - count({c})) / count({c}) END AS missing_per_present,
        CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count({c})) / count(*) END AS missing_pct FROM invoice_train"""
    for c in _ALL_COLS
)

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM invoice_train" for c in _ALL_COLS
)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
              AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
             THEN corr({a}, {b}) END AS corr FROM invoice_train"""
    for a in NUMERIC_MEASURES
    for b in NUMERIC_MEASURES
)

DISTINCT_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM invoice_train WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["tarif_type", "counter_statue", "counter_code", "counter_type"]
)

_LABELLED = f"(SELECT i.*, c.target FROM {_INV} i JOIN client_train c ON c.client_id = i.client_id)"

LABEL_CROSSTAB_SQL = f"""
WITH l AS (
  SELECT 'counter_code' AS column_name, counter_code AS value, target FROM {_LABELLED} WHERE counter_code IS NOT NULL
  UNION ALL SELECT 'reading_remarque', CAST(reading_remarque AS VARCHAR), target FROM {_LABELLED} WHERE reading_remarque IS NOT NULL
  UNION ALL SELECT 'counter_coefficient', CAST(counter_coefficient AS VARCHAR), target FROM {_LABELLED} WHERE counter_coefficient IS NOT NULL
  UNION ALL SELECT 'counter_statue', counter_statue, target FROM {_LABELLED} WHERE counter_statue IS NOT NULL
), v AS (SELECT DISTINCT column_name, value FROM l)
SELECT v.column_name, v.value, t.target, CAST(count(l.target) AS BIGINT) AS invoices
FROM v CROSS JOIN (VALUES (0), (1)) t(target)
LEFT JOIN l ON l.column_name = v.column_name AND l.value = v.value AND l.target = t.target
GROUP BY v.column_name, v.value, t.target
"""

HISTOGRAM_SQL = """
WITH s AS (SELECT min(consommation_level_1) AS lo, max(consommation_level_1) AS hi FROM invoice_train),
p AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1 ELSE 50 END AS bins, CASE WHEN lo = hi THEN 0 ELSE (hi - lo) / 50 END AS w FROM s),
b AS (SELECT CAST(CASE WHEN p.lo = p.hi THEN 0 ELSE least(floor((v.consommation_level_1 - p.lo) / (p.hi - p.lo) * 50), 49) END AS INTEGER) AS bin
      FROM invoice_train v, p WHERE v.consommation_level_1 IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM p, range(p.bins))
SELECT g.bin, p.lo + g.bin * p.w AS lower, CASE WHEN p.lo = p.hi THEN p.lo ELSE p.lo + (g.bin + 1) * p.w END AS upper,
       CAST(count(b.bin) AS BIGINT) AS rows
FROM g CROSS JOIN p LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, p.lo, p.hi, p.w
"""

DENSITY_GRID_SQL = f"""
WITH r AS (SELECT i.consommation_level_3 AS x, CAST(c.target AS DOUBLE) AS y FROM client_train c JOIN {_INV} i ON i.client_id = c.client_id
           WHERE i.consommation_level_3 IS NOT NULL AND c.target IS NOT NULL),
s AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM r)
SELECT CAST(CASE WHEN x0 = x1 THEN 0 ELSE least(floor((x - x0) / (x1 - x0) * 500), 499) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y0 = y1 THEN 0 ELSE least(floor((y - y0) / (y1 - y0) * 500), 499) END AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS rows
FROM r, s GROUP BY 1, 2
"""

CONSUMPTION_STATS_SQL = f"""
WITH r AS (SELECT client_id, {", ".join(f"{t} / months_number AS {t}" for t in TIERS)} FROM {_INV} WHERE months_number <> 0),
a AS (SELECT client_id, {", ".join(f"min({t}) AS {t}_min, max({t}) AS {t}_max, quantile_cont({t}, 0.5) AS {t}_median, coalesce(sum({t}), 0.0) AS {t}_sum, stddev_samp({t}) AS {t}_std" for t in TIERS)}
      FROM r GROUP BY client_id)
SELECT a.*, CAST(c.target AS DOUBLE) AS target_mean FROM a JOIN client_train c ON c.client_id = a.client_id
"""

TIER_USAGE_COUNTS_SQL = f"""
SELECT client_id, {", ".join(f"count(*) FILTER (WHERE {t} > 0) AS entries_level_{i}" for i, t in enumerate(TIERS, 1))}
FROM {_INV} GROUP BY client_id
"""

def _bin_sql(c: str, bins: int) -> str:
    return (f"CAST(CASE WHEN {c} IS NULL THEN NULL WHEN lo_{c} = hi_{c} THEN 0 "
            f"ELSE least(floor(({c} - lo_{c}) / (hi_{c} - lo_{c}) * {bins}), {bins - 1}) END AS INTEGER)")


PAIRWISE_DENSITY_SQL = f"""
WITH r AS {_LABELLED},
s AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in PAIR_COLUMNS)} FROM r),
b AS (SELECT target, {", ".join(f"{_bin_sql(c, 20)} AS {c}" for c in PAIR_COLUMNS)} FROM r, s)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, target, {a} AS bin_a, {b} AS bin_b, CAST(count(*) AS BIGINT) AS rows
        FROM b WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY target, {a}, {b}"""
    for i, a in enumerate(PAIR_COLUMNS)
    for b in PAIR_COLUMNS[i + 1:]
)

CLASS_DENSITY_SQL = f"""
WITH v AS (SELECT target, meter_broken AS v FROM ({features.BEHAVIOUR_FEATURES_SQL}) WHERE meter_broken IS NOT NULL),
s AS (SELECT target, count(*) AS n, stddev_samp(v) AS sd, min(v) AS a, max(v) AS b FROM v GROUP BY target
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
p AS (SELECT target, n, sd * pow(n, -0.2) AS h, a - 3 * sd * pow(n, -0.2) AS lo,
             (b + 3 * sd * pow(n, -0.2) - (a - 3 * sd * pow(n, -0.2))) / 199 AS step FROM s),
g AS (SELECT p.*, CAST(range AS INTEGER) AS point, p.lo + range * p.step AS x FROM p, range(200))
SELECT g.target, g.point, g.x,
       sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON v.target = g.target GROUP BY g.target, g.point, g.x, g.n, g.h
"""
