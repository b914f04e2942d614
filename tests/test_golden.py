"""Small hand-worked cases: NULL ids and amounts, a bad timestamp, the threshold, broken logs."""

from __future__ import annotations

import datetime as dt

from orderlens.plans import readings as rd
from orderlens.plans import runs, sales
from orderlens.sinks import write_csv
from orderlens.sources import read_csv, read_csv_inferred
from orderlens.sources.tables import ORDER_CSV_SCHEMA

# Made-up orders for the test.
ORDERS_CSV = """order_id,customer_id,product_id,quantity,price,discount,country,order_date,total_amount
0,100,P001,2,10.0,0.0,USA,2023-01-01 00:00:00,20.0
1,101,P002,1,100.0,0.25,USA,2023-01-01 23:00:00,75.0
2,102,P001,4,50.0,0.25,China,2023-01-02 00:00:00,150.0
,103,P003,3,25.0,0.0,China,2023-01-02 01:00:00,75.0
4,104,P004,5,,0.1,USA,2023-01-02 02:00:00,
5,105,P005,1,40.0,0.0,,not-a-date,40.0
"""


def _orders(spark, scratch):
    path = f"{scratch}/orders_small.csv"
    lines = spark.createDataFrame([(line,) for line in ORDERS_CSV.splitlines()], "value string").coalesce(1)
    lines.write.mode("overwrite").text(path)
    return read_csv(spark, path, ORDER_CSV_SCHEMA, timestamp_format="yyyy-MM-dd HH:mm:ss")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_country_report(spark, scratch):
    got = rows(sales.country_stats(_orders(spark, scratch)))
    assert got == [("China", 1, 225.0, 112.5, 7), ("USA", 3, 95.0, 47.5, 8), (None, 1, 40.0, 40.0, 1)]


def test_product_report(spark, scratch):
    got = rows(sales.top_products(_orders(spark, scratch)))
    assert got == [("P001", 2, 6, 170.0), ("P002", 1, 1, 75.0), ("P003", 0, 3, 75.0),
                   ("P005", 1, 1, 40.0), ("P004", 1, 5, None)]
    assert rows(sales.top_products(_orders(spark, scratch), 2)) == got[:2]


def test_daily_report(spark, scratch):
    got = rows(sales.daily_stats(_orders(spark, scratch)))
    assert got == [(None, 1, 40.0), ("2023-01-01", 2, 95.0), ("2023-01-02", 2, 225.0)]


# Made-up measurements for the test.
MEASUREMENTS = ["category,value", "a,50", "a,51", "a,99", "b,10", "b,", "c,50.5", ",80"]


def _measurements(spark, scratch, extra=()):
    path = f"{scratch}/measurements{len(extra)}.csv"
    spark.createDataFrame([(x,) for x in MEASUREMENTS + list(extra)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return read_csv_inferred(spark, path)


def test_category_report_and_junk_value(spark, scratch):
    want = [(None, 80.0, 1), ("a", 75.0, 2), ("c", 50.5, 1)]
    plain = _measurements(spark, scratch)
    assert sorted(rows(rd.category_stats(plain)), key=repr) == sorted(want, key=repr)
    junk = _measurements(spark, scratch, ["a,oops"])
    assert dict(junk.dtypes)["value"] == "string"
    assert sorted(rows(rd.category_stats(junk)), key=repr) == sorted(want, key=repr)


# Made-up run logs for the test; g.txt is named by the manifest but has no log.
LOGS = [
    (0, "a.txt", "plain", "start\n[TIME] 12.5\n[MEMORY] 256 MB\n"),
    (1, "b.txt", "repeated", "[TIME] 9\r\n[MEMORY] -3.5mb\r\n[TIME] 0\r\n"),
    (2, "c.txt", "no memory", "[TIME] 7"),
    (3, "d.txt", "bad unit", "[TIME] 4\n[TIME] 12s\n[MEMORY] 1\n"),
    (4, "e.txt", "prefixed", "[INFO] [TIME] 3\n[MEMORY] 1\n"),
    (5, "f.txt", "empty", ""),
    (6, "g.txt", "missing", None),
]


def test_run_comparison(spark):
    logs = spark.createDataFrame([(f, t, dt.datetime(2024, 1, 1)) for _, f, _, t in LOGS if t is not None],
                                 "file string, text string, written_at timestamp_ntz")
    manifest = spark.createDataFrame([(p, f, label) for p, f, label, _ in LOGS],
                                     "position bigint, file string, label string")
    lines = runs.log_lines(logs)
    assert lines.count() == 12
    assert runs.log_tail(logs, 2).count() == 9
    latest = runs.log_latest_metrics(runs.log_metric_lines(lines))
    assert rows(runs.run_comparison(latest, manifest)) == [(0, "plain", 12.5, 256.0), (1, "repeated", 0.0, -3.5)]
    assert sorted(r.file for r in runs.incomplete_runs(latest, manifest).collect()) == \
        ["c.txt", "d.txt", "e.txt", "f.txt", "g.txt"]


def test_csv_sink_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows for the test: commas, quotes, line ends, empty text and NULL.
    df = spark.createDataFrame([(1, 'a,"b"', dt.datetime(2023, 1, 1, 0, 0, 0, 123456)),
                                (2, "line\nend", None), (3, "", dt.datetime(2023, 1, 2)), (4, None, None),
                                (5, "  spaced  ", None)],
                               "id bigint, text string, at timestamp_ntz")
    write_csv(df, f"{scratch}/odd_csv")
    back = read_csv(spark, f"{scratch}/odd_csv", df.schema, multiline=True)
    assert sorted(rows(back), key=repr) == sorted(rows(df), key=repr)
