"""Edge cases on a tiny invented client register and invoice table, run through the
real jobs from a table folder. Every value below is made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from meterlens.operators.cleaning import clean_invoices
from meterlens.plans import audits, features, preparation
from meterlens.schemas import CLIENT_TRAIN, INVOICE

CLIENTS = [
    ("A", "60", "11", "101", "31/12/1994", 0),
    ("B", "69", "51", "107", "29/05/2002", 1),
    ("C", "62", "12", "301", "13/03/1986", 0),
    ("D", "63", "11", "312", "01/01/2005", 0),
    ("E", "60", "11", "101", "05/06/2010", 1),
]

# invoice_id, client, date, tariff, meter, status, code, remark, coef, l1..l4, old, new, months, fuel
INVOICES = [
    (1, "A", "2004-12-31", "11", "100", "0", "203", 6, 1.0, 900, 0, 0, 0, 0, 900, 4, "ELEC"),
    (2, "A", "2005-01-01", "11", "100", "0", "203", 8, 1.0, 100, 0, 0, 0, 900, 1000, 4, "ELEC"),
    (3, "A", "2005-05-01", "11", "100", "0", "203", 9, 1.0, 300, 100, 0, 0, 1000, 1400, 4, "ELEC"),
    (4, "A", "2005-05-01", "40", "200", "1", "5", 6, 1.0, 40, 0, 0, 0, 0, 50, 4, "GAZ"),
    (5, "A", "2005-07-15", "40", "200", "1", "5", 6, 1.0, 0, 0, 0, 0, 50, 50, 2, "GAZ"),
    (6, "B", "2010-03-01", "10", "300", "5", "413", 9, 1.0, 200, 100, 60, 40, 0, 400, 12, "ELEC"),
    (7, "C", "2011-06-01", "11", "0", "0", "203", 6, 1.0, 80, 0, 0, 0, 0, 80, 0, "ELEC"),
    (8, "D", "2012-01-01", "11", "400", "A", "203", 6, 1.0, 10, 0, 0, 0, 0, 10, 4, "ELEC"),
    (9, "D", "2012-05-01", "11", "400", "6", "203", 6, 1.0, 20, 0, 0, 0, 10, 30, 4, "ELEC"),
    (10, "D", "2013-06-01", "11", "400", "0", "203", 6, 1.0, 65, 0, 0, 0, 30, 95, 13, "ELEC"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    arrived = datetime.datetime(2020, 1, 1)
    inv = [(*r[:9], *[float(x) for x in r[9:15]], r[15], r[16], arrived) for r in INVOICES]
    spark.createDataFrame(CLIENTS, CLIENT_TRAIN).write.parquet(str(root / "client_train.parquet"))
    spark.createDataFrame(inv, INVOICE).write.parquet(str(root / "invoice_train.parquet"))
    # A re-delivered copy of invoice 3 must count once everywhere.
    spark.createDataFrame(inv[2:3], INVOICE).write.mode("append").parquet(str(root / "invoice_train.parquet"))
    return str(root)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_cutoff(spark, folder):
    raw = spark.read.parquet(folder + "/invoice_train.parquet").distinct()
    kept = sorted(r.invoice_id for r in clean_invoices(raw).collect())
    assert kept == [2, 3, 4, 5, 6, 7]
    exclusive = sorted(r.invoice_id for r in clean_invoices(raw, inclusive=False).collect())
    assert exclusive == [3, 4, 5, 6, 7]


def test_mean_profile(spark, folder):
    out = _by(features.client_features_mean(spark, folder), "client_id")
    assert sorted(out) == ["A", "B", "C"]
    a = out["A"]
    assert a.creation_date == 34699
    assert (a.transactions_count, a.tarif_type, a.counter_code, a.counter_statue) == (4, "11", "203", 0)
    assert a.reading_remarque == 9
    assert a.consommation_level_1 == pytest.approx(110.0)
    assert a.counter_type_GAZ and a.counter_type_ELEC
    assert _by(features.client_features_sum(spark, folder), "client_id")["A"].consommation_level_1 == 440.0


def test_serial_of_cutoff_day(spark, folder):
    clients = spark.read.parquet(folder + "/client_train.parquet")
    d = features.prepared_clients(clients).filter(F.col("client_id") == "D").first()
    assert d.creation_date == 38353


def test_meter_check_and_shares(spark, folder):
    bad = _by(audits.inconsistent_readings(spark, folder), "invoice_id")
    assert list(bad) == [4] and bad[4].discrepancy == -10.0
    norm = _by(features.invoice_features_normalised(spark, folder), "invoice_id")
    assert norm[3].consommation_level_1_norm == pytest.approx(0.1875)
    assert norm[5].consommation_level_1_norm is None
    assert norm[7].consommation_level_1_norm is None
    assert _by(features.client_features_normalised(spark, folder), "client_id")["A"].consommation_level_1_norm == 0.25


def test_max_change_reads_raw_invoices(spark, folder):
    out = _by(features.client_features_max_change(spark, folder), "client_id")
    assert out["A"].consommation_level_1_max_change == 800.0
    assert out["B"].consommation_level_1_max_change is None


def test_mean_fills_clients_with_one_invoice(spark, folder):
    filled = preparation.impute_mean(spark, folder)
    # The profile isn't made from the invoices again after its means are known.
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "invoice_train" not in plan
    # A alone has changes to average. Its third invoice came twice; D has no valid one.
    assert {r.client_id: tuple(r)[1:] for r in filled.collect()} == dict.fromkeys("ABC", (800.0, 100.0, 0.0, 0.0))


def test_gaps_and_cadence(spark, folder):
    gaps = _by(audits.invoice_gaps(spark, folder), "invoice_id")
    assert [gaps[i].gap_months for i in [3, 4, 5]] == [4.0, 0.0, 2.5]
    assert gaps[1].gap_months is None
    assert gaps[2].gap_months == pytest.approx(1 / 30)
    assert [gaps[i].gap_months_rounded for i in [2, 3, 4, 5]] == [0, 4, 0, 2]
    mean = _by(audits.cadence_check_mean(spark, folder), "client_id")["A"]
    assert (mean.invoice_mean_rounded, mean.months_number_mean_rounded, mean.matches) == (2, 4, False)


def test_behaviour_features(spark, folder):
    out = _by(features.behaviour_features(spark, folder), "client_id")
    assert "C" not in out
    assert out["A"].level_2_std == pytest.approx(11.1803, abs=1e-4)
    assert out["A"].meter_broken == pytest.approx(0.2)
    assert out["B"].entries_level_3 == 1 and out["B"].level_2_std == 0.0
    assert out["D"].level_1_min == 2.5


def test_coverage(spark, folder):
    issues = _by(audits.key_coverage(spark, folder), "client_id")
    assert {k: v.issue for k, v in issues.items()} == {"E": "client_without_invoices"}
