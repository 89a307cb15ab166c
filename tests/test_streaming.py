"""Streaming jobs over a tiny invented feed, run in two sittings to cover a restart."""

import datetime
import time

from meterlens.schemas import CLIENT_TRAIN, INVOICE
from meterlens.streaming import invoices as streams

T0 = datetime.datetime(2020, 1, 1, 8, 0, 0)


def _row(invoice_id, client, date, l1, old, new, months=4, status="0", fuel="ELEC", days=0):
    return (invoice_id, client, date, "11", "m1", status, "203", 6, 1.0, float(l1), 0.0, 0.0, 0.0,
            float(old), float(new), months, fuel, T0 + datetime.timedelta(days=days))


# Invented invoices: a re-delivered copy (id 2), an unparsable date (id 3), a reading
# mismatch (id 4), a status that is not digits (id 5) and an invoice arriving years late (id 7).
FIRST = [_row(1, "a", "2010-01-01", 100, 0, 100), _row(2, "a", "2010-05-01", 50, 100, 150, days=1),
         _row(2, "a", "2010-05-01", 50, 100, 150, days=1), _row(3, "b", "2010-13-01", 10, 0, 10, days=1)]
SECOND = [_row(4, "b", "2011-02-01", 30, 0, 40, fuel="GAZ", days=2), _row(5, "b", "2011-03-01", 5, 40, 45, status="A", days=2),
          _row(6, "a", "2012-01-01", 70, 150, 220, days=3), _row(7, "b", "2006-04-01", 20, 0, 20, days=3)]


def _land(spark, rows, feed):
    spark.createDataFrame(rows, INVOICE).coalesce(1).write.mode("append").parquet(feed)
    time.sleep(1.1)


def _two_sittings(spark, tmp_path, start):
    feed = str(tmp_path / "feed")
    for rows in (FIRST, SECOND):
        _land(spark, rows, feed)
        streams.run_until_idle(start(streams.read_feed(spark, feed)))


def test_ingest_deduplicates_and_quarantines(spark, tmp_path):
    out, bad, ckpt = (str(tmp_path / p) for p in ("typed", "bad", "ckpt"))
    _two_sittings(spark, tmp_path, lambda feed: streams.start_ingest(feed, out, bad, ckpt))
    typed = spark.read.parquet(out)
    assert sorted(r.invoice_id for r in typed.collect()) == [1, 2, 4, 5, 6, 7]
    assert [r.invoice_id for r in spark.read.parquet(bad).collect()] == [3]
    assert dict(typed.dtypes)["invoice_date"] == "date"


def test_client_features_survive_restart(spark, tmp_path):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _two_sittings(spark, tmp_path, lambda feed: [streams.start_client_features(feed, table, ckpt)])
    rows = {r.client_id: r for r in streams.client_features(spark, table).collect()}
    assert rows["a"].invoices == 3 and rows["a"].consommation_level_1_sum == 220.0
    assert rows["a"].last_invoice_date == datetime.date(2012, 1, 1)
    assert rows["a"].broken_invoices == 0 and rows["a"].counter_type_ELEC and not rows["a"].counter_type_GAZ
    assert rows["b"].invoices == 2 and rows["b"].broken_invoices == 1 and rows["b"].counter_type_GAZ


def test_a_batch_saves_only_its_own_changes_of_the_state(spark, tmp_path):
    table, ckpt = str(tmp_path / "table"), tmp_path / "ckpt"
    _two_sittings(spark, tmp_path, lambda feed: [streams.start_client_features(feed, table, str(ckpt))])
    assert {f.name.split("_")[0].split(".")[0] for f in ckpt.glob("state/0/*/*.changelog")} >= {"1", "2"}


def test_alerts_and_monthly_totals(spark, tmp_path):
    alerts_table, monthly_table = str(tmp_path / "alerts"), str(tmp_path / "monthly")
    clients = spark.createDataFrame([("a", "60", "11", "101", "01/01/2000", 0), ("b", "61", "51", "102", "01/01/2000", 1)], CLIENT_TRAIN)

    def start(feed):
        return [
            streams.start_broken_meter_alerts(feed, alerts_table, str(tmp_path / "c1")),
            streams.start_monthly_consumption(feed, clients, monthly_table, str(tmp_path / "c2")),
        ]

    _two_sittings(spark, tmp_path, start)
    alerts = [tuple(r) for r in streams.broken_meter_alerts(spark, alerts_table).collect()]
    assert alerts == [("b", datetime.date(2020, 1, 3), 2, 1)]
    monthly = {(r.disrict, r.invoice_month): (r.invoices, r.billed) for r in streams.monthly_consumption(spark, monthly_table).collect()}
    assert monthly[("61", datetime.date(2006, 4, 1))] == (1, 20.0)
    assert monthly[("60", datetime.date(2010, 5, 1))] == (1, 50.0)
    assert ("61", datetime.date(2010, 1, 1)) not in monthly


def test_replayed_batch_counts_once_and_earlier_ones_stay(spark, tmp_path):
    table, ckpt = tmp_path / "table", tmp_path / "ckpt"
    start = lambda feed: [streams.start_client_features(feed, str(table), str(ckpt))]
    _two_sittings(spark, tmp_path, start)
    before = sorted(streams.client_features(spark, str(table)).collect())
    first, last = sorted(table.iterdir())
    written = [f.stat().st_mtime_ns for f in sorted(first.iterdir())]
    # Without its commit the last batch counts as interrupted, so the restarted stream runs it again.
    for name in ("1", ".1.crc"):
        (ckpt / "commits" / name).unlink(missing_ok=True)
    (last / "_SUCCESS").unlink()
    assert sum(r.invoices for r in streams.client_features(spark, str(table)).collect()) == 2
    streams.run_until_idle(start(streams.read_feed(spark, str(tmp_path / "feed"))))
    assert sorted(streams.client_features(spark, str(table)).collect()) == before
    assert [f.stat().st_mtime_ns for f in sorted(first.iterdir())] == written
