import csv
import datetime
import re

import pytest
from pyspark.sql import functions as F

from meterlens.functions.dates import parse_dmy_date, parse_iso_date
from meterlens.plans import loads
from meterlens.schemas import CLIENT_TRAIN, INVOICE, TABLE_SCHEMAS
from meterlens.sources.csv_files import load_csv
from meterlens.sources.tables import read_csv_inferred

CLIENTS = ["target", "client_id", "region", "disrict", "client_catg", "creation_date"]


def write(path, header, rows):
    with open(path, "w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerows([header, *rows])
    return str(path)


def test_keeps_every_row_and_all_text(spark, tmp_path):
    # Invented register rows in another column order than declared: commas, quotes, line breaks, blanks.
    good = [
        ["1", 'a,"b"\nc', " 101 ", "60", "11", "31/12/1994"],
        ["0", "two\r\nlines", "", "069", "51", "01/01/2005"],
        ["", "same", "7", "1", "11", "29/02/2004"],
        ["", "same", "7", "1", "11", "29/02/2004"],
    ]
    bad = [
        ["1", "no date", "1", "1", "1", ""],
        ["1", "no such day", "1", "1", "1", "29/02/2005"],
        ["1", "other form", "1", "1", "1", "2005-01-01"],
        ["1.5", "no whole number", "1", "1", "1", "01/01/2005"],
        ["yes", "no number", "1", "1", "1", "01/01/2005"],
    ]
    path = write(tmp_path / "clients.csv", CLIENTS, good + bad)
    with open(path, "a") as out:
        out.write("1,too few\n1,too many,1,1,1,01/01/2005,more\n")
    loaded, rest = load_csv(spark, path, CLIENT_TRAIN, {"creation_date": parse_dmy_date})
    assert [f.name for f in loaded.schema] == CLIENT_TRAIN.names
    assert dict(loaded.dtypes)["creation_date"] == "date" and dict(loaded.dtypes)["target"] == "int"
    rows = {(r.client_id, r.disrict, r.region, r.target, r.creation_date) for r in loaded.collect()}
    assert rows == {
        ('a,"b"\nc', "60", " 101 ", 1, datetime.date(1994, 12, 31)),
        ("two\r\nlines", "069", None, 0, datetime.date(2005, 1, 1)),
        ("same", "1", "7", None, datetime.date(2004, 2, 29)),
    }
    assert loaded.count() == 4
    assert sorted(r.client_id for r in rest.collect()) == sorted([b[1] for b in bad] + ["too few", "too many"])


def test_reads_numbers_and_times_exactly(spark, tmp_path):
    # Invented invoice with a long meter number, microseconds and an empty quoted field.
    values = dict.fromkeys(INVOICE.names, "1") | {
        "invoice_date": "2010-01-31", "counter_number": "9" * 35, "old_index": "0.1", "new_index": "1e3",
        "received_at": "2010-02-01 00:00:00.000001", "counter_code": "",
    }
    lines = ",".join(values), ",".join(f'"{v}"' for v in values.values()), ",".join((values | {"old_index": "1.5d"}).values())
    path = tmp_path / "invoices.csv"
    path.write_text("\n".join(lines) + "\n")
    loaded, rest = load_csv(spark, str(path), INVOICE, {"invoice_date": parse_iso_date})
    [row] = loaded.collect()
    assert (row.counter_number, row.old_index, row.new_index, row.counter_code) == ("9" * 35, 0.1, 1000.0, None)
    assert loaded.selectExpr("unix_micros(received_at) % 1000000").first()[0] == 1
    assert rest.count() == 1


def test_missing_column_is_an_error(spark, tmp_path):
    path = write(tmp_path / "clients.csv", CLIENTS[:-1], [["1"] * 5])
    with pytest.raises(ValueError, match="creation_date"):
        load_csv(spark, path, CLIENT_TRAIN)


def test_reports_every_column(spark, tmp_path):
    # Invented deliveries: two clients, one without a date, and no invoices.
    for name in loads.BILLING_FILES:
        rows = [["1", "a", "", "1", "1", "01/01/2005"], ["1", "b", "", "1", "1", ""]] if name == "client_train" else []
        write(tmp_path / name, CLIENTS if name == "client_train" else TABLE_SCHEMAS[name].names, rows)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in loads.csv_billing_load(spark, str(tmp_path)).collect()}
    assert len(report) == sum(len(TABLE_SCHEMAS[name]) for name in loads.BILLING_FILES)
    assert report["client_train", "region"] == ("string", 1, 1, 0, 0)
    assert report["client_train", "creation_date"] == ("date", 1, 1, 1, 1)
    assert report["invoice_test", "received_at"] == ("timestamp", 0, 0, 0, 0)


def test_counts_values_in_short_rows(spark):
    # Invented rows: a repeat, a column without values, both zeros and not-a-number twice.
    rows = [(1, "a", None, 0.0, 0), (1, "a", None, -0.0, 0), (2, "A", None, float("nan"), 3600), (None, "", None, float("nan"), None)]
    table = spark.createDataFrame(rows, "n int, code string, nothing string, x double, seconds long")
    table = table.select("n", "code", "nothing", "x", F.timestamp_seconds("seconds").alias("at"))
    report = loads.column_report(table, "t", 5)
    assert {r.column_name: tuple(r)[2:] for r in report.collect()} == {
        "n": ("int", 4, 5, 3, 2), "code": ("string", 4, 5, 4, 3), "nothing": ("string", 4, 5, 0, 0),
        "x": ("double", 4, 5, 4, 2), "at": ("timestamp", 4, 5, 3, 2),
    }
    # Rows are counted by a column's name and one value, however many columns there are.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    widths = {len(row.split(", ")) for row in re.findall(r"Expand \[.*\], \[(.*)\]", plan)}
    assert widths == {2}


def test_inferred_scan_reads_codes_as_numbers(spark, tmp_path):
    path = write(tmp_path / "clients.csv", CLIENTS, [["1", "c1", "101", "60", "11", "31/12/1994"]])
    assert dict(read_csv_inferred(spark, path).dtypes)["disrict"] == "int"
