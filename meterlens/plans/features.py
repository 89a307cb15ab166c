"""Client- and invoice-grain feature exports.

Every client export follows one plan: scan only the needed invoice columns,
drop exact re-deliveries, clean, aggregate per client (partial aggregation
before the shuffle on ``client_id``), then join the much smaller aggregate to
the client register. Aggregating before the join keeps a heavy client from
being duplicated through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.billing import (
    fuel_flag,
    meter_broken,
    monthly_rate,
    share_per_month,
    tier_total,
)
from meterlens.functions.dates import date_serial, parse_dmy_date
from meterlens.operators.aggregates import aggregate_by_spec, safe_mode, spec_from_rows
from meterlens.operators.cleaning import clean_invoices, unique_dated_rows, unique_rows
from meterlens.operators.encoding import fit_vocabulary, one_hot
from meterlens.operators.history import previous_row
from meterlens.operators.joins import join_with_suffixes
from meterlens.plans import oracle
from meterlens.schemas import ENCODED_CODE_COLUMNS, TIERS
from meterlens.sources.storage import output_path, write_parquet
from meterlens.sources.tables import read_table

PROFILE_CODES = ["tarif_type", "counter_statue", "counter_code", "reading_remarque", "counter_coefficient"]
FUEL_FLAGS = ["counter_type_GAZ", "counter_type_ELEC"]
# Of its codes a client keeps the most frequent value, except the remark, where the highest tells most.
CODE_AGGREGATIONS = {c: "max" if c == "reading_remarque" else "safe_mode" for c in PROFILE_CODES}

# Invoice columns the client and invoice exports read.
FEATURE_INVOICE_COLUMNS = [
    "invoice_id",
    "client_id",
    "invoice_date",
    "tarif_type",
    "counter_statue",
    "counter_code",
    "reading_remarque",
    "counter_coefficient",
    *TIERS,
    "months_number",
    "counter_type",
]


def with_fuel_flags(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns({"counter_type_GAZ": fuel_flag("GAZ"), "counter_type_ELEC": fuel_flag("ELEC")})


def prepared_clients(clients: DataFrame) -> DataFrame:
    """Client register with ``creation_date`` as its spreadsheet day number."""
    return clients.withColumn("creation_date", date_serial(parse_dmy_date(F.col("creation_date"))))


def kept_invoices(invoices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct cleaned invoices with fuel flags."""
    cols = columns or FEATURE_INVOICE_COLUMNS
    return with_fuel_flags(clean_invoices(unique_rows(invoices, cols)))


def client_profile(
    clients: DataFrame,
    invoices: DataFrame,
    tiers: str = "mean",
    raw_invoices: DataFrame | None = None,
) -> DataFrame:
    """Client billing profile from cleaned invoices, one row per client with a kept invoice.

    ``tiers`` selects what the tier columns hold: ``mean`` or ``sum`` of each
    tier, ``norm`` (peak monthly share of the invoice total) or ``max_change``
    (largest change between neighbouring invoices, over ``raw_invoices``
    before cleaning).
    """
    kept = kept_invoices(invoices)
    tier_cols = list(TIERS)
    chosen = dict(CODE_AGGREGATIONS)
    if tiers in ("mean", "sum"):
        chosen |= dict.fromkeys(TIERS, tiers)
    elif tiers == "norm":
        kept = kept.withColumns({f"{t}_norm": share_per_month(t) for t in TIERS})
        tier_cols = [f"{t}_norm" for t in TIERS]
        chosen |= dict.fromkeys(tier_cols, "max")
    elif tiers == "max_change":
        tier_cols = [f"{t}_max_change" for t in TIERS]
    else:
        raise ValueError(f"unknown tier aggregation: {tiers}")
    chosen |= dict.fromkeys(FUEL_FLAGS, "max")
    profile = aggregate_by_spec(kept, spec_from_rows([(c, True, how) for c, how in chosen.items()]))
    if tiers == "max_change":
        changes = max_changes(raw_invoices if raw_invoices is not None else invoices)
        profile = profile.join(changes, "client_id", "left")

    client_cols = [c for c in ["client_id", "disrict", "client_catg", "region", "creation_date", "target"] if c in clients.columns]
    out = prepared_clients(clients.select(*client_cols)).join(profile, "client_id", "inner")
    return out.select(
        *client_cols, "transactions_count", *PROFILE_CODES, *tier_cols, *FUEL_FLAGS
    )


def consumption_changes(invoices: DataFrame) -> DataFrame:
    """Per invoice, the absolute change of each tier from the client's next newer invoice.

    Uncleaned invoices, exact repeats once, unparsable dates left out; order is
    newest first with invoice number ascending within a day, across fuels and meters.
    """
    dated = unique_dated_rows(invoices, ["invoice_id", "client_id", "invoice_date", *TIERS])
    linked = previous_row(dated, TIERS, newest_first=True)
    return linked.select(
        "invoice_id",
        "client_id",
        "invoice_date",
        *[F.abs(F.col(t) - F.col(f"previous_{t}")).alias(f"change_{i}") for i, t in enumerate(TIERS, 1)],
    )


def max_changes(invoices: DataFrame) -> DataFrame:
    """Largest tier change per client, as ``<tier>_max_change``; NULL for a single invoice."""
    changes = consumption_changes(invoices)
    return changes.groupBy("client_id").agg(
        *[F.max(f"change_{i}").alias(f"{t}_max_change") for i, t in enumerate(TIERS, 1)]
    )


def invoice_table(clients: DataFrame, invoices: DataFrame, normalised: bool = False) -> DataFrame:
    """Kept invoices of register clients with client attributes and fuel flags.

    Dates, readings, meter number and fuel text are left out. ``normalised``
    replaces the tiers by the invoice total and each tier's monthly share.
    """
    kept = kept_invoices(invoices)
    client_cols = ["client_id", "disrict", "client_catg", "region", "creation_date"] + (
        ["target"] if "target" in clients.columns else []
    )
    joined = kept.join(prepared_clients(clients.select(*client_cols)), "client_id", "inner")
    if normalised:
        total = tier_total()
        tiers = [total.alias("consommation_total")] + [
            share_per_month(t, total).alias(f"{t}_norm") for t in TIERS
        ]
        tail = [F.col("months_number"), *tiers]
    else:
        tail = [F.col(t) for t in TIERS] + [F.col("months_number")]
    return joined.select("invoice_id", *client_cols, *PROFILE_CODES, *tail, *FUEL_FLAGS)


def behaviour(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Consumption-behaviour features per client, in one aggregation over uncleaned invoices.

    Rates are tier per billed month over invoices billing at least one month; a
    client with only zero-month invoices gets no row.
    """
    cols = ["invoice_id", "client_id", *TIERS, "old_index", "new_index", "months_number"]
    inv = unique_rows(invoices, cols)
    agg = inv.groupBy("client_id").agg(
        F.count_if(F.col("months_number") != 0).alias("_rate_rows"),
        F.count_if(F.col("consommation_level_3") > 0).alias("entries_level_3"),
        F.coalesce(F.stddev_samp(monthly_rate("consommation_level_2")), F.lit(0.0)).alias("level_2_std"),
        F.min(monthly_rate("consommation_level_1")).alias("level_1_min"),
        F.min(monthly_rate("consommation_level_2")).alias("level_2_min"),
        F.min(monthly_rate("consommation_level_4")).alias("level_4_min"),
        F.avg(meter_broken()).alias("meter_broken"),
    )
    agg = agg.filter(F.col("_rate_rows") > 0).drop("_rate_rows")
    return agg.join(clients.select("client_id", "target"), "client_id", "inner").select(
        "client_id", "entries_level_3", "level_2_std", "level_1_min", "level_2_min", "level_4_min", "target", "meter_broken"
    )


BEHAVIOUR_MEASURES = ["entries_level_3", "level_2_std", "level_1_min", "level_2_min", "level_4_min", "meter_broken"]


def encoded(df: DataFrame, columns: list[str] | None = None, vocabulary: dict | None = None) -> DataFrame:
    """One-hot encode the code columns, fitting the vocabulary on ``df`` unless one is given."""
    columns = columns or ENCODED_CODE_COLUMNS
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(df, columns)
    return one_hot(df, vocab)


# ---------------------------------------------------------------- queries


def billing_tables(spark: SparkSession, sf_dir: str, labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    suffix = "train" if labelled else "test"
    return read_table(spark, sf_dir, f"client_{suffix}"), read_table(spark, sf_dir, f"invoice_{suffix}")


def _export(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_parquet(df, output_path(spark, "tables", name))


def clean_invoices_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned invoice table every feature job starts from, written to storage."""
    inv = read_table(spark, sf_dir, "invoice_train")
    kept = clean_invoices(unique_rows(inv))
    return _export(spark, kept, "clean_invoices")


def client_features_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main client export: modal codes, top remark, tier means and fuel flags."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, client_profile(clients, invoices, "mean"), "client_features_mean")


def client_features_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Client export with each tier summed over kept invoices."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, client_profile(clients, invoices, "sum"), "client_features_sum")


def client_features_max_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Client export whose tiers hold the largest change between neighbouring raw invoices."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, client_profile(clients, invoices, "max_change"), "client_features_max_change")


def client_features_normalised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Client export whose tiers hold the peak monthly share of the invoice total."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, client_profile(clients, invoices, "norm"), "client_features_normalised")


def client_features_mean_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean export with the five text code columns one-hot encoded."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, encoded(client_profile(clients, invoices, "mean")), "client_features_mean_encoded")


def client_features_sum_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum export with the five text code columns one-hot encoded."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, encoded(client_profile(clients, invoices, "sum")), "client_features_sum_encoded")


def unlabelled_client_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean export of the unlabelled clients to be scored."""
    clients, invoices = billing_tables(spark, sf_dir, labelled=False)
    return _export(spark, client_profile(clients, invoices, "mean"), "unlabelled_client_features")


def invoice_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice-grain export: kept invoices with client attributes and fuel flags."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, invoice_table(clients, invoices), "invoice_features")


def invoice_features_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice-grain export with the five text code columns one-hot encoded."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, encoded(invoice_table(clients, invoices)), "invoice_features_encoded")


def invoice_features_normalised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice-grain export with the invoice total and monthly tier shares."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, invoice_table(clients, invoices, normalised=True), "invoice_features_normalised")


def client_features_by_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate cleaned invoices per client as the aggregation spec table directs."""
    invoices = read_table(spark, sf_dir, "invoice_train")
    spec_rows = (
        read_table(spark, sf_dir, "aggregation_spec")
        .select("column_name", "is_active", "aggregation")
        .collect()
    )
    spec = spec_from_rows([(r[0], r[1], r[2]) for r in spec_rows])
    kept = with_fuel_flags(clean_invoices(unique_rows(invoices), drop_meter_number=False))
    return aggregate_by_spec(kept, spec, drop=["invoice_date", "old_index", "new_index"])


def behaviour_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Behaviour features per labelled client, written to storage."""
    clients, invoices = billing_tables(spark, sf_dir)
    return _export(spark, behaviour(clients, invoices), "behaviour_features")


def combined_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Max-change profile joined with the behaviour features, one label column."""
    clients, invoices = billing_tables(spark, sf_dir)
    profile = client_profile(clients, invoices, "max_change")
    joined = join_with_suffixes(profile, behaviour(clients, invoices), suffixes=("", "_behaviour"))
    return joined.drop("target_behaviour")


def basic_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Starter table: every labelled client with invoice count and mean tiers over raw invoices."""
    clients, invoices = billing_tables(spark, sf_dir)
    inv = unique_rows(invoices, ["invoice_id", "client_id", *TIERS])
    agg = inv.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("transactions_count"),
        *[F.avg(t).alias(f"{t}_mean") for t in TIERS],
    )
    return clients.select("client_id", "disrict", "client_catg", "region", "target").join(
        agg, "client_id", "left"
    )


def client_modal_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exploratory profile: modal value of twelve attributes, mean tiers and a row count.

    Invoices are aggregated per client before the join, and the register's own
    attributes, constant within a client, are their own most frequent value.
    """
    clients, invoices = billing_tables(spark, sf_dir)
    cols = [
        "invoice_id", "client_id", "tarif_type", "counter_statue", "counter_code",
        "reading_remarque", "counter_coefficient", "months_number", "counter_type", *TIERS,
    ]
    inv = unique_rows(invoices, cols)
    agg = inv.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            safe_mode(c).alias(f"{c}_safe_mode")
            for c in ["tarif_type", "counter_statue", "counter_code", "reading_remarque",
                      "counter_coefficient", "months_number", "counter_type"]
        ],
        *[F.avg(t).alias(f"{t}_mean") for t in TIERS],
    )
    joined = clients.join(agg, "client_id", "left")
    return joined.select(
        "client_id",
        F.coalesce(F.col("_n"), F.lit(1)).cast("bigint").alias("transactions_count"),
        F.col("disrict").alias("disrict_safe_mode"),
        F.col("client_catg").alias("client_catg_safe_mode"),
        F.col("region").alias("region_safe_mode"),
        F.col("creation_date").alias("creation_date_safe_mode"),
        F.col("target").alias("target_safe_mode"),
        "tarif_type_safe_mode", "counter_statue_safe_mode", "counter_code_safe_mode",
        "reading_remarque_safe_mode", "counter_coefficient_safe_mode", "months_number_safe_mode",
        "counter_type_safe_mode",
        *[f"{t}_mean" for t in TIERS],
    )


def consumption_changes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invoice, absolute tier changes from the client's next newer invoice."""
    return consumption_changes(read_table(spark, sf_dir, "invoice_train"))


# ---------------------------------------------------------------- reference SQL

_T = oracle.TIER_COLS


def _profile_sql(clients: str, invoices: str, tiers: str, with_target: bool) -> str:
    target = ", c.target" if with_target else ""
    if tiers == "mean":
        tier_sel = ", ".join(f"avg({t}) AS {t}" for t in _T)
        tier_out = ", ".join(f"a.{t}" for t in _T)
    elif tiers == "sum":
        tier_sel = ", ".join(f"coalesce(sum({t}), 0.0) AS {t}" for t in _T)
        tier_out = ", ".join(f"a.{t}" for t in _T)
    elif tiers == "norm":
        total = oracle.tier_total()
        tier_sel = ", ".join(
            f"max(CASE WHEN ({total}) <> 0 AND months_number <> 0 THEN ({t} / ({total})) / months_number END) AS {t}_norm"
            for t in _T
        )
        tier_out = ", ".join(f"a.{t}_norm" for t in _T)
    else:
        tier_sel = "1 AS _unused"
        tier_out = ", ".join(f"m.{t}_max_change" for t in _T)
    modes = ",\n".join(
        oracle.mode_cte(f"m_{c}", "kept", c) for c in ["tarif_type", "counter_statue", "counter_code", "counter_coefficient"]
    )
    change_cte = ""
    change_join = ""
    if tiers == "max_change":
        lags = ", ".join(
            f"abs({t} - lag({t}) OVER (PARTITION BY client_id ORDER BY invoice_date DESC, invoice_id ASC)) AS d{i}"
            for i, t in enumerate(_T, 1)
        )
        maxes = ", ".join(f"max(d{i}) AS {t}_max_change" for i, t in enumerate(_T, 1))
        change_cte = f""",
changes AS (SELECT client_id, {lags} FROM ({oracle.dated(invoices)})),
m AS (SELECT client_id, {maxes} FROM changes GROUP BY client_id)"""
        change_join = "LEFT JOIN m ON m.client_id = c.client_id"
    return f"""
WITH kept AS ({oracle.cleaned(invoices)}),
{modes},
a AS (
  SELECT client_id, count(*) AS transactions_count, max(reading_remarque) AS reading_remarque,
         {tier_sel},
         bool_or(coalesce(counter_type = 'GAZ', FALSE)) AS counter_type_GAZ,
         bool_or(coalesce(counter_type = 'ELEC', FALSE)) AS counter_type_ELEC
  FROM kept GROUP BY client_id
){change_cte}
SELECT c.client_id, c.disrict, c.client_catg, c.region, {oracle.creation_serial('c.creation_date')} AS creation_date{target},
       a.transactions_count, m_tarif_type.tarif_type, m_counter_statue.counter_statue, m_counter_code.counter_code,
       a.reading_remarque, m_counter_coefficient.counter_coefficient, {tier_out},
       a.counter_type_GAZ, a.counter_type_ELEC
FROM {clients} c
JOIN a ON a.client_id = c.client_id
LEFT JOIN m_tarif_type ON m_tarif_type.client_id = c.client_id
LEFT JOIN m_counter_statue ON m_counter_statue.client_id = c.client_id
LEFT JOIN m_counter_code ON m_counter_code.client_id = c.client_id
LEFT JOIN m_counter_coefficient ON m_counter_coefficient.client_id = c.client_id
{change_join}
"""


CLIENT_FEATURES_MEAN_SQL = _profile_sql("client_train", "invoice_train", "mean", True)
CLIENT_FEATURES_SUM_SQL = _profile_sql("client_train", "invoice_train", "sum", True)
CLIENT_FEATURES_NORMALISED_SQL = _profile_sql("client_train", "invoice_train", "norm", True)
CLIENT_FEATURES_MAX_CHANGE_SQL = _profile_sql("client_train", "invoice_train", "max_change", True)
UNLABELLED_CLIENT_FEATURES_SQL = _profile_sql("client_test", "invoice_test", "mean", False)

CLEAN_INVOICES_SQL = f"""
SELECT invoice_id, client_id, invoice_date, tarif_type, counter_statue, counter_code, reading_remarque,
       counter_coefficient, {", ".join(_T)}, old_index, new_index, months_number, counter_type, received_at
FROM ({oracle.cleaned("invoice_train")})
"""


def _invoice_sql(normalised: bool) -> str:
    total = oracle.tier_total("k")
    if normalised:
        tail = f"k.months_number, {total} AS consommation_total, " + ", ".join(
            f"CASE WHEN ({total}) <> 0 AND k.months_number <> 0 THEN (k.{t} / ({total})) / k.months_number END AS {t}_norm"
            for t in _T
        )
    else:
        tail = ", ".join(f"k.{t}" for t in _T) + ", k.months_number"
    return f"""
WITH k AS ({oracle.cleaned("invoice_train")})
SELECT k.invoice_id, c.client_id, c.disrict, c.client_catg, c.region,
       {oracle.creation_serial('c.creation_date')} AS creation_date, c.target,
       k.tarif_type, k.counter_statue, k.counter_code, k.reading_remarque, k.counter_coefficient, {tail},
       coalesce(k.counter_type = 'GAZ', FALSE) AS counter_type_GAZ,
       coalesce(k.counter_type = 'ELEC', FALSE) AS counter_type_ELEC
FROM k JOIN client_train c ON c.client_id = k.client_id
"""


INVOICE_FEATURES_SQL = _invoice_sql(False)
INVOICE_FEATURES_NORMALISED_SQL = _invoice_sql(True)

CLIENT_FEATURES_BY_SPEC_SQL = f"""
WITH kept AS ({oracle.cleaned("invoice_train")}),
{",".join(oracle.mode_cte(f"m_{c}", "kept", c) for c in ["tarif_type", "counter_statue", "counter_code", "counter_coefficient"])},
a AS (
  SELECT client_id, count(*) AS transactions_count, max(reading_remarque) AS reading_remarque,
         {", ".join(f"avg({t}) AS {t}" for t in _T)},
         bool_or(coalesce(counter_type = 'GAZ', FALSE)) AS counter_type_GAZ,
         bool_or(coalesce(counter_type = 'ELEC', FALSE)) AS counter_type_ELEC
  FROM kept GROUP BY client_id
)
SELECT a.client_id, a.transactions_count, m_tarif_type.tarif_type, m_counter_statue.counter_statue,
       m_counter_code.counter_code, a.reading_remarque, m_counter_coefficient.counter_coefficient,
       {", ".join(f"a.{t}" for t in _T)}, a.counter_type_GAZ, a.counter_type_ELEC
FROM a
LEFT JOIN m_tarif_type ON m_tarif_type.client_id = a.client_id
LEFT JOIN m_counter_statue ON m_counter_statue.client_id = a.client_id
LEFT JOIN m_counter_code ON m_counter_code.client_id = a.client_id
LEFT JOIN m_counter_coefficient ON m_counter_coefficient.client_id = a.client_id
"""

_RATE = "CASE WHEN months_number <> 0 THEN {t} / months_number END"

BEHAVIOUR_FEATURES_SQL = f"""
WITH inv AS (SELECT DISTINCT * FROM invoice_train),
a AS (
  SELECT client_id,
         count(*) FILTER (WHERE months_number <> 0) AS rate_rows,
         count(*) FILTER (WHERE consommation_level_3 > 0) AS entries_level_3,
         coalesce(stddev_samp({_RATE.format(t="consommation_level_2")}), 0.0) AS level_2_std,
         min({_RATE.format(t="consommation_level_1")}) AS level_1_min,
         min({_RATE.format(t="consommation_level_2")}) AS level_2_min,
         min({_RATE.format(t="consommation_level_4")}) AS level_4_min,
         avg(CAST({oracle.meter_mismatch()} AS INTEGER)) AS meter_broken
  FROM inv GROUP BY client_id
)
SELECT a.client_id, a.entries_level_3, a.level_2_std, a.level_1_min, a.level_2_min, a.level_4_min,
       c.target, a.meter_broken
FROM a JOIN client_train c ON c.client_id = a.client_id
WHERE a.rate_rows > 0
"""

COMBINED_FEATURES_SQL = f"""
WITH p AS ({CLIENT_FEATURES_MAX_CHANGE_SQL}), b AS ({BEHAVIOUR_FEATURES_SQL})
SELECT p.*, b.entries_level_3, b.level_2_std, b.level_1_min, b.level_2_min, b.level_4_min, b.meter_broken
FROM p LEFT JOIN b ON b.client_id = p.client_id
"""

BASIC_FEATURES_SQL = f"""
WITH inv AS (SELECT DISTINCT * FROM invoice_train),
a AS (SELECT client_id, count(*) AS transactions_count, {", ".join(f"avg({t}) AS {t}_mean" for t in _T)}
      FROM inv GROUP BY client_id)
SELECT c.client_id, c.disrict, c.client_catg, c.region, c.target, a.transactions_count,
       {", ".join(f"a.{t}_mean" for t in _T)}
FROM client_train c LEFT JOIN a ON a.client_id = c.client_id
"""

_MODAL = ["tarif_type", "counter_statue", "counter_code", "reading_remarque", "counter_coefficient", "months_number", "counter_type"]

CLIENT_MODAL_PROFILE_SQL = f"""
WITH inv AS (SELECT DISTINCT * FROM invoice_train),
{",".join(oracle.mode_cte(f"m_{c}", "inv", c) for c in _MODAL)},
a AS (SELECT client_id, count(*) AS n, {", ".join(f"avg({t}) AS {t}_mean" for t in _T)} FROM inv GROUP BY client_id)
SELECT c.client_id, CAST(coalesce(a.n, 1) AS BIGINT) AS transactions_count,
       c.disrict AS disrict_safe_mode, c.client_catg AS client_catg_safe_mode, c.region AS region_safe_mode,
       c.creation_date AS creation_date_safe_mode, c.target AS target_safe_mode,
       {", ".join(f"m_{m}.{m} AS {m}_safe_mode" for m in _MODAL)},
       {", ".join(f"a.{t}_mean" for t in _T)}
FROM client_train c LEFT JOIN a ON a.client_id = c.client_id
{" ".join(f"LEFT JOIN m_{m} ON m_{m}.client_id = c.client_id" for m in _MODAL)}
"""

CONSUMPTION_CHANGES_SQL = f"""
SELECT invoice_id, client_id, invoice_date,
       {", ".join(f"abs({t} - lag({t}) OVER (PARTITION BY client_id ORDER BY invoice_date DESC, invoice_id ASC)) AS change_{i}" for i, t in enumerate(_T, 1))}
FROM ({oracle.dated("invoice_train")})
"""
