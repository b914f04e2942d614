"""Run-log analytics: time and memory metrics of analytics job runs, compared by setting.

A run log is free text; metric lines carry ``[TIME] <seconds>`` or
``[MEMORY] <number> MB``.  Every log is one row holding its whole text, so each
log is split into ordered lines inside one task (no shuffle), and any number of
logs spread over all tasks.  A bad number yields a NULL metric, never an error:
one broken file cannot stop the job.

Parsing rules for a line: ``[TIME]`` (case-sensitive) makes a time line, else
``[MEMORY]`` a memory line.  The number is the text after the line's first
``]`` up to the next ``]`` or the end, with surrounding white space removed;
for memory it is first lower-cased and every ``mb`` is removed.  It must be a
plain decimal, so ``12s``, ``3GB`` and ``[INFO] [TIME] 3`` give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_decimal, strip_space
from orderlens.operators import split_lines

CACHED_SUFFIX = " (cached)"


def log_lines(logs: DataFrame) -> DataFrame:
    """One row per line of every log: ``file``, 0-based ``line_no``, ``line``."""
    return split_lines(logs, "text", ("file",))


def _metric_text(line: Column) -> Column:
    stripped = strip_space(line)
    return F.substring_index(F.substring_index(stripped, "]", 2), "]", -1)


def metric_kind(line="line") -> Column:
    """``'time'``, ``'memory'`` or NULL for a line that carries neither tag."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(c.contains("[TIME]"), F.lit("time"))
            .when(c.contains("[MEMORY]"), F.lit("memory")))


def metric_value(line="line", kind="metric") -> Column:
    """The line's metric number, NULL when it does not parse."""
    c = F.col(line) if isinstance(line, str) else line
    k = F.col(kind) if isinstance(kind, str) else kind
    text = _metric_text(c)
    memory_text = F.replace(F.lower(text), F.lit("mb"), F.lit(""))
    return F.when(k == "time", parse_decimal(text)).when(k == "memory", parse_decimal(memory_text))


def tagged_lines(lines: DataFrame) -> DataFrame:
    """Metric lines with ``metric`` and ``value`` added; other lines dropped."""
    return (lines.withColumn("metric", metric_kind())
            .where(F.col("metric").isNotNull())
            .withColumn("value", metric_value()))


def log_metric_lines(lines: DataFrame) -> DataFrame:
    """One row per time or memory line: ``file``, ``line_no``, ``metric``, ``value``."""
    return tagged_lines(lines).select("file", "line_no", "metric", "value")


def metric_parse_failures(lines: DataFrame) -> DataFrame:
    """Time and memory lines whose number could not be read, with the line text."""
    return (tagged_lines(lines).where(F.col("value").isNull())
            .select("file", "line_no", "metric", "line"))


def log_latest_metrics(metric_lines: DataFrame) -> DataFrame:
    """Per file with metric lines: the value of its last time line and of its last memory line.

    The last line wins even when its value is NULL.  ``max_by`` is a plain
    aggregate with a partial step, so a log's lines never need to meet in
    one place before the shuffle.
    """
    def last(kind: str) -> Column:
        return F.max_by(F.col("value"), F.when(F.col("metric") == kind, F.col("line_no")))
    return metric_lines.groupBy("file").agg(last("time").alias("time_s"), last("memory").alias("memory_mb"))


def _complete(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("time_s").isNotNull() & F.col("memory_mb").isNotNull())


def run_comparison(latest: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest row whose log has both metrics: position, label, time and memory, by position."""
    return (manifest.join(_complete(latest), "file", "inner")
            .select("position", "label", "time_s", "memory_mb")
            .orderBy("position"))


def incomplete_runs(latest: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest rows whose log is missing, empty or lacks a usable time or memory value."""
    return (manifest.join(_complete(latest).select("file"), "file", "left_anti")
            .select("position", "file", "label"))


def manifest_comparison(latest: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every manifest row with the metrics of its log, NULL where it has none, by position; ``complete`` needs both."""
    return (manifest.join(latest, "file", "left")
            .select("position", "file", "label", "time_s", "memory_mb",
                    (F.col("time_s").isNotNull() & F.col("memory_mb").isNotNull()).alias("complete"))
            .orderBy("position"))


def orphan_logs(logs: DataFrame, manifest: DataFrame, latest: DataFrame) -> DataFrame:
    """Logs no manifest row names, with whether both their metrics are usable."""
    complete = _complete(latest).select("file", F.lit(True).alias("__ok"))
    return (logs.select("file", "written_at")
            .join(manifest.select("file"), "file", "left_anti")
            .join(complete, "file", "left")
            .select("file", "written_at", F.coalesce("__ok", F.lit(False)).alias("has_metrics")))


def label_comparison(comparison: DataFrame) -> DataFrame:
    """Per label: complete runs and the mean, least and greatest time and memory."""
    return (comparison.groupBy("label")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("time_s").alias("mean_time_s"), F.min("time_s").alias("min_time_s"),
                 F.max("time_s").alias("max_time_s"),
                 F.avg("memory_mb").alias("mean_memory_mb"), F.min("memory_mb").alias("min_memory_mb"),
                 F.max("memory_mb").alias("max_memory_mb"))
            .orderBy("label"))


def cache_speedup_by_nodes(comparison: DataFrame) -> DataFrame:
    """Per setting run both plain and cached: runs, mean time and memory of each, and the speed-up.

    A label ending in `` (cached)`` is the cached run of the setting named by
    the rest of the label.  One aggregation per setting computes both sides
    with conditional measures, so the comparison is read once and shuffled
    once; settings missing either side are left out.
    """
    is_cached = F.col("label").endswith(CACHED_SUFFIX)
    setting = F.when(is_cached, F.expr(f"left(label, length(label) - {len(CACHED_SUFFIX)})")) \
        .otherwise(F.col("label"))
    plain, cached = ~F.col("__cached"), F.col("__cached")
    per_setting = (comparison.select(setting.alias("setting"), is_cached.alias("__cached"), "time_s", "memory_mb")
                   .groupBy("setting")
                   .agg(F.count_if(plain).alias("plain_runs"), F.count_if(cached).alias("cached_runs"),
                        F.avg(F.when(plain, F.col("time_s"))).alias("plain_mean_time_s"),
                        F.avg(F.when(cached, F.col("time_s"))).alias("cached_mean_time_s"),
                        F.avg(F.when(plain, F.col("memory_mb"))).alias("plain_mean_memory_mb"),
                        F.avg(F.when(cached, F.col("memory_mb"))).alias("cached_mean_memory_mb")))
    speedup = F.when(F.col("cached_mean_time_s") != 0,
                     F.col("plain_mean_time_s") / F.col("cached_mean_time_s"))
    return (per_setting.where((F.col("plain_runs") > 0) & (F.col("cached_runs") > 0))
            .select("setting", "plain_runs", "cached_runs", "plain_mean_time_s", "cached_mean_time_s",
                    "plain_mean_memory_mb", "cached_mean_memory_mb", speedup.alias("speedup"))
            .orderBy("setting"))


def log_tail(logs: DataFrame, n: int = 2) -> DataFrame:
    """The last ``n`` lines of every log (all lines of a shorter one).

    Each row knows its file's line count, so the tail is a filter in the same
    task that splits the file: no window and no shuffle.
    """
    lines = split_lines(logs, "text", ("file",), count_col="__lines")
    return lines.where(F.col("line_no") >= F.col("__lines") - n).select("file", "line_no", "line")


def log_file_summary(logs: DataFrame) -> DataFrame:
    """Per log, empty ones included: lines, time lines, memory lines, bad metric lines, characters."""
    lines = tagged_lines_all(logs)
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("metric") == "time").alias("time_lines"),
        F.count_if(F.col("metric") == "memory").alias("memory_lines"),
        F.count_if(F.col("metric").isNotNull() & F.col("value").isNull()).alias("bad_lines"))
    zero = F.lit(0).cast("bigint")
    return (logs.select("file", F.length("text").cast("bigint").alias("chars"))
            .join(per_file, "file", "left")
            .select("file", F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("time_lines", zero).alias("time_lines"),
                    F.coalesce("memory_lines", zero).alias("memory_lines"),
                    F.coalesce("bad_lines", zero).alias("bad_lines"), "chars"))


def tagged_lines_all(logs: DataFrame) -> DataFrame:
    """Every line of every log with ``metric`` (NULL when untagged) and ``value``."""
    return (log_lines(logs).withColumn("metric", metric_kind()).withColumn("value", metric_value()))


# DuckDB reference SQL.  Lines: split at LF, drop one CR before each LF and one final line end.
LOG_LINES_SQL = """
WITH parts AS (
  SELECT file, text, string_split(text, chr(10)) AS p FROM run_logs WHERE length(text) > 0
)
SELECT file, CAST(i - 1 AS INTEGER) AS line_no,
       CASE WHEN i < len(p) THEN regexp_replace(p[i], '\\r$', '') ELSE p[i] END AS line
FROM parts, range(1, len(p) + 1) t(i)
WHERE i <= CASE WHEN suffix(text, chr(10)) THEN len(p) - 1 ELSE len(p) END
"""

_DECIMAL = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_WS = "' \\t\\n\\r\\x0b\\x0c'"

LOG_METRIC_LINES_SQL = f"""
WITH lines AS ({LOG_LINES_SQL}),
tagged AS (
  SELECT file, line_no, line,
         CASE WHEN contains(line, '[TIME]') THEN 'time' WHEN contains(line, '[MEMORY]') THEN 'memory' END AS metric,
         split_part(trim(line), ']', 2) AS after
  FROM lines
), parsed AS (
  SELECT file, line_no, line, metric,
         trim(CASE WHEN metric = 'memory' THEN replace(lower(after), 'mb', '') ELSE after END) AS num
  FROM tagged WHERE metric IS NOT NULL
)
SELECT file, line_no, metric,
       CASE WHEN regexp_full_match(num, {_DECIMAL}) THEN CAST(num AS DOUBLE) END AS value
FROM parsed
"""

LOG_LATEST_METRICS_SQL = f"""
WITH m AS ({LOG_METRIC_LINES_SQL})
SELECT file,
       arg_max_null(value, CASE WHEN metric = 'time' THEN line_no END) AS time_s,
       arg_max_null(value, CASE WHEN metric = 'memory' THEN line_no END) AS memory_mb
FROM m GROUP BY file
"""

RUN_COMPARISON_SQL = f"""
WITH latest AS ({LOG_LATEST_METRICS_SQL})
SELECT position, label, time_s, memory_mb
FROM run_manifest JOIN latest USING (file)
WHERE time_s IS NOT NULL AND memory_mb IS NOT NULL
ORDER BY position
"""

INCOMPLETE_RUNS_SQL = f"""
WITH latest AS ({LOG_LATEST_METRICS_SQL})
SELECT position, file, label
FROM run_manifest LEFT JOIN latest USING (file)
WHERE time_s IS NULL OR memory_mb IS NULL
"""

MANIFEST_COMPARISON_SQL = f"""
WITH latest AS ({LOG_LATEST_METRICS_SQL})
SELECT position, file, label, time_s, memory_mb, time_s IS NOT NULL AND memory_mb IS NOT NULL AS complete
FROM run_manifest LEFT JOIN latest USING (file)
ORDER BY position
"""

LABEL_COMPARISON_SQL = f"""
WITH c AS ({RUN_COMPARISON_SQL})
SELECT label, count(*) AS runs, avg(time_s) AS mean_time_s, min(time_s) AS min_time_s,
       max(time_s) AS max_time_s, avg(memory_mb) AS mean_memory_mb, min(memory_mb) AS min_memory_mb,
       max(memory_mb) AS max_memory_mb
FROM c GROUP BY label ORDER BY label
"""
