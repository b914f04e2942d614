"""Run-log parsing checked against a brute-force line-by-line parse."""

from __future__ import annotations

import datetime as dt
import os
import re

from orderlens.plans import runs
from orderlens.sources import run_logs, run_manifest, text_files

NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _number(text):
    return float(text) if NUM.match(text) else None


def brute_metric(line):
    """(kind, value) of one log line, or None when it carries no tag."""
    if "[TIME]" in line:
        kind = "time"
    elif "[MEMORY]" in line:
        kind = "memory"
    else:
        return None
    after = line.strip().split("]", 2)
    text = after[1] if len(after) > 1 else ""
    text = text.strip()
    if kind == "memory":
        text = text.lower().replace("mb", "")
    return kind, _number(text.strip())


def brute_latest(text):
    lines = text.split("\n") if text else []
    if text.endswith("\n"):
        lines = lines[:-1]
    lines = [ln[:-1] if ln.endswith("\r") and (i < len(lines) - 1 or text.endswith("\n")) else ln for i, ln in enumerate(lines)]
    latest = {}
    for ln in lines:
        m = brute_metric(ln)
        if m:
            latest[m[0]] = m[1]
    return latest


# Made-up log text for the test, with the broken metric forms the parser must handle.
ODD_LOGS = [
    ("r1.log", "start\r\n[TIME] 12.5\r\n[MEMORY] 300 MB\r\n[TIME] 13\r\n"),
    ("r2.log", "[TIME] 12s\n[MEMORY] 3GB\n[INFO] [TIME] 3\n[MEMORY] -4 mb"),
    ("r3.log", "[TIME]\n[MEMORY] 0 Mb\n"),
    ("r4.log", ""),
    ("r5.log", "nothing here\n"),
]


def test_latest_metrics_match_brute_force_on_odd_logs(spark):
    logs = spark.createDataFrame([(f, t, dt.datetime(2024, 1, 1)) for f, t in ODD_LOGS],
                                 "file string, text string, written_at timestamp_ntz")
    got = {r.file: (r.time_s, r.memory_mb)
           for r in runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(logs))).collect()}
    want = {}
    for f, t in ODD_LOGS:
        latest = brute_latest(t)
        if latest:
            want[f] = (latest.get("time"), latest.get("memory"))
    assert got == want
    assert got["r1.log"] == (13.0, 300.0)
    assert got["r2.log"] == (None, -4.0)
    assert got["r3.log"] == (None, 0.0)


def test_latest_metrics_match_brute_force_on_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        logs = run_logs(spark, folder)
        got = {r.file: (r.time_s, r.memory_mb)
               for r in runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(logs))).collect()}
        want = {}
        for row in logs.collect():
            latest = brute_latest(row.text or "")
            if latest:
                want[row.file] = (latest.get("time"), latest.get("memory"))
        assert got == want


def test_tail_keeps_last_two_lines(spark, odd):
    logs = run_logs(spark, odd)
    tail = runs.log_tail(logs, 2)
    got = {}
    for r in tail.collect():
        got.setdefault(r.file, []).append((r.line_no, r.line))
    for row in logs.collect():
        text = row.text or ""
        lines = text.split("\n") if text else []
        if text.endswith("\n"):
            lines = lines[:-1]
        lines = [ln[:-1] if ln.endswith("\r") and (i < len(lines) - 1 or text.endswith("\n")) else ln for i, ln in enumerate(lines)]
        want = [(i, ln) for i, ln in enumerate(lines)][-2:]
        assert sorted(got.get(row.file, [])) == want


def test_every_manifest_run_is_complete_or_incomplete(spark, odd):
    latest = runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(run_logs(spark, odd))))
    manifest = run_manifest(spark, odd)
    complete = {r.position for r in runs.run_comparison(latest, manifest).collect()}
    incomplete = {r.position for r in runs.incomplete_runs(latest, manifest).collect()}
    assert complete.isdisjoint(incomplete)
    assert complete | incomplete == {r.position for r in manifest.collect()}


def test_cache_speedup_pairs_plain_and_cached_labels(spark):
    # Made-up comparison rows for the test.
    rows = [(0, "1 node", 10.0, 100.0), (1, "1 node", 14.0, 120.0), (2, "1 node (cached)", 6.0, 300.0),
            (3, "3 nodes", 8.0, 50.0), (4, "5 nodes", 4.0, 10.0), (5, "5 nodes (cached)", 0.0, 20.0),
            (6, "7 nodes (cached)", 1.0, 1.0), (7, "1 Node (cached)", 2.0, 2.0)]
    comparison = spark.createDataFrame(rows, "position bigint, label string, time_s double, memory_mb double")
    got = [tuple(r) for r in runs.cache_speedup_by_nodes(comparison).collect()]
    want = []
    labels = {r[1] for r in rows}
    for setting in sorted(lb for lb in labels if not lb.endswith(" (cached)") and lb + " (cached)" in labels):
        p = [r for r in rows if r[1] == setting]
        c = [r for r in rows if r[1] == setting + " (cached)"]
        pt, ct = sum(r[2] for r in p) / len(p), sum(r[2] for r in c) / len(c)
        want.append((setting, len(p), len(c), pt, ct, sum(r[3] for r in p) / len(p), sum(r[3] for r in c) / len(c),
                     pt / ct if ct != 0 else None))
    assert got == want
    assert [g[0] for g in got] == ["1 node", "5 nodes"]


def test_logs_are_read_from_a_folder(spark, scratch):
    folder = os.path.join(scratch.removeprefix("file:"), "logs")
    os.makedirs(folder)
    # Made-up logs for the test.
    for name, text in {"a.log": "start\n[TIME] 2.5\n[MEMORY] 10 MB\n", "b.log": "[TIME] 3\n[TIME] 4\n", "c.txt": "[TIME] 9\n"}.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    latest = runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(text_files(spark, folder, "*.log")))).collect()
    assert {r.file.rsplit("/", 1)[1]: (r.time_s, r.memory_mb) for r in latest} == {"a.log": (2.5, 10.0), "b.log": (4.0, None)}


def test_log_summary_failures_and_orphans(spark):
    # Made-up logs for the test.
    logs = spark.createDataFrame([("a", "x\n[TIME] 1\n[MEMORY] 2 MB\n", None), ("b", "[TIME] soon\n", None), ("c", "", None)],
                                 "file string, text string, written_at timestamp_ntz")
    summary = {r.file: tuple(r)[1:] for r in runs.log_file_summary(logs).collect()}
    assert summary == {"a": (3, 1, 1, 0, 25), "b": (1, 1, 0, 1, 12), "c": (0, 0, 0, 0, 0)}
    lines = runs.log_lines(logs)
    assert [(r.file, r.line) for r in runs.metric_parse_failures(lines).collect()] == [("b", "[TIME] soon")]
    manifest = spark.createDataFrame([("b", 1, "one")], "file string, position int, label string")
    orphans = runs.orphan_logs(logs, manifest, runs.log_latest_metrics(runs.log_metric_lines(lines))).collect()
    assert {r.file: r.has_metrics for r in orphans} == {"a": True, "c": False}
