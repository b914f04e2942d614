"""Export CSV parsing checked against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from orderlens.plans import exports as X
from orderlens.sources import order_exports

NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$")
KINDS = ["bigint", "bigint", "string", "int", "double", "double", "string", "timestamp", "double"]


def _value(raw, kind):
    if raw is None:
        return None
    if kind == "string":
        return raw
    if kind in ("bigint", "int"):
        if not INT.match(raw):
            return None
        v = int(raw)
        limit = 2**63 if kind == "bigint" else 2**31
        return v if -limit <= v < limit else None
    if kind == "double":
        return float(raw) if NUM.match(raw) else None
    if not TS.match(raw):
        return None
    try:
        return dt.datetime.strptime(raw.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_force(file, text):
    """Rows of one export file: header skipped, empty lines skipped, fields by position."""
    body = text[:-1] if text.endswith("\n") else text
    lines = body.split("\n") if text else []
    lines = [ln[:-1] if ln.endswith("\r") and (i < len(lines) - 1 or text.endswith("\n")) else ln for i, ln in enumerate(lines)]
    rows = []
    for line in lines[1:]:
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        # csv gives '' for both an unquoted empty field and ""; an unquoted empty one is NULL.
        raw = []
        rest = line
        for f in fields:
            quoted = rest.startswith('"')
            raw.append(None if (f == "" and not quoted) else f)
            if quoted:
                end = 1
                while True:
                    end = rest.index('"', end)
                    if rest[end + 1:end + 2] == '"':
                        end += 2
                        continue
                    break
                rest = rest[end + 2:]
            else:
                cut = rest.find(",")
                rest = "" if cut < 0 else rest[cut + 1:]
        raw += [None] * (9 - len(raw))
        rows.append(tuple(_value(r, k) for r, k in zip(raw[:9], KINDS)) + (file,))
    return rows


# Made-up export text for the test: CRLF and LF, quoted commas and quotes, bad values.
ODD_FILES = [
    ("a.csv", "ORDER_ID,cust,prod,q,p,d,c,t,amt\r\n"
              "1,2,P00001,3,10.5,0.1,USA,2023-01-01 10:00:00,28.35\r\n"
              "2,,P00002,N/A,11,0.2,\"Korea, Rep.\",2023-01-02T11:00:00,\r\n"
              "\r\n"
              "3,4,\"P\"\"X\",1,2,0,\"\",not-a-date,2,extra\r\n"
              "4,5,P00004,2"),
    ("b.csv", "order_id,customer_id,product_id,quantity,price,discount,country,order_date,total_amount\n"
              "9,9,P00009,1,1.5,0,China,2024-02-30 00:00:00,1.5\n"),
    ("empty.csv", ""),
]


def test_parse_matches_brute_force_on_odd_lines(spark):
    exports = spark.createDataFrame([(f, t, dt.datetime(2024, 1, 1)) for f, t in ODD_FILES],
                                    "file string, text string, written_at timestamp_ntz")
    got = sorted(tuple(r) for r in X.orders_from_exports(exports).collect())
    want = sorted(r for f, t in ODD_FILES for r in brute_force(f, t))
    assert [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in got] == want
    bad = {(r.file, r.line_no) for r in X.bad_export_lines(exports).collect()}
    assert bad == {("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2)}


def test_parse_matches_brute_force_on_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        exports = order_exports(spark, folder)
        got = X.orders_from_exports(exports)
        want = [r for row in exports.collect() for r in brute_force(row.file, row.text)]
        cols = got.columns
        got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
        want_rows = sorted(want, key=repr)
        assert len(got_rows) == len(want_rows)
        for g, w in zip(got_rows, want_rows):
            g = tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in g)
            assert g == w, (cols, g, w)


def test_file_summary_counts_lines(spark, odd):
    exports = order_exports(spark, odd)
    summary = {r.file: r for r in X.export_file_summary(exports).collect()}
    assert set(summary) == {r.file for r in exports.select("file").collect()}
    loaded = X.orders_from_exports(exports).groupBy("file").count().collect()
    for r in loaded:
        assert summary[r.file].data_lines == r["count"]
    bad = X.bad_export_lines(exports).groupBy("file").count().collect()
    for r in bad:
        assert summary[r.file].bad_lines == r["count"]


def test_bad_lines_are_a_subset_of_loaded_lines(spark, sf0001):
    exports = order_exports(spark, sf0001)
    lines = X.parsed_lines(exports)
    assert X.bad_export_lines(exports).join(lines.select("file", "line_no"), ["file", "line_no"], "left_anti").count() == 0
    assert lines.where(F.col("bad")).count() == X.bad_export_lines(exports).count()
