"""Run-comparison jobs over the run logs and the run manifest in a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import runs
from orderlens.sinks import append_table, write_table
from orderlens.sources import numbered_lines, run_logs, run_manifest
from orderlens.workspace import fresh_folder


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(run_logs(spark, source_dir))))


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.log_lines(run_logs(spark, source_dir))


def log_metric_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.log_metric_lines(runs.log_lines(run_logs(spark, source_dir)))


def log_latest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _latest(spark, source_dir)


def metric_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.metric_parse_failures(runs.log_lines(run_logs(spark, source_dir)))


def log_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.log_file_summary(run_logs(spark, source_dir))


def incomplete_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.incomplete_runs(_latest(spark, source_dir), run_manifest(spark, source_dir))


def orphan_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.orphan_logs(run_logs(spark, source_dir), run_manifest(spark, source_dir),
                            _latest(spark, source_dir))


def label_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    comparison = runs.run_comparison(_latest(spark, source_dir), run_manifest(spark, source_dir))
    return runs.label_comparison(comparison)


def cache_speedup_by_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    comparison = runs.run_comparison(_latest(spark, source_dir), run_manifest(spark, source_dir))
    return runs.cache_speedup_by_nodes(comparison)


def run_comparison_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the labelled comparison and the incomplete runs; return the comparison as written.

    The logs are parsed once: the latest metrics per log (one small row per
    log) are written to ``<root>/latest_metrics`` first, and both outputs are
    computed from that table, not from the logs again.  The logs are only
    read.  Each output folder is replaced as a whole, so a rerun after a stop
    leaves the same tables.
    """
    root = output_root or fresh_folder(spark, "run_comparison")
    write_table(_latest(spark, source_dir), f"{root}/latest_metrics")
    latest = spark.read.parquet(f"{root}/latest_metrics")
    manifest = run_manifest(spark, source_dir)
    write_table(runs.run_comparison(latest, manifest), f"{root}/comparison")
    write_table(runs.incomplete_runs(latest, manifest), f"{root}/incomplete_runs")
    return spark.read.parquet(f"{root}/comparison").orderBy("position")


def log_file_name(file: Column) -> Column:
    """A name for the log ``file`` that any store accepts, whatever characters its path holds."""
    return F.concat(F.sha2(file, 256), F.lit(".log"))


def run_comparison_from_folder(spark: SparkSession, folder: str, manifest: DataFrame, output_root: str | None = None,
                               name_of=log_file_name) -> DataFrame:
    """Compare the runs of ``manifest`` by the log files in ``folder``; write the comparison and return it.

    ``name_of`` turns a manifest's ``file`` into the name of its log in the folder.  Every
    manifest row comes out once; where its log is missing, empty or lacks a metric, that
    metric is NULL.  Logs of any length are read in parallel, and none is changed.
    """
    root = output_root or fresh_folder(spark, "run_comparison_from_folder")
    lines = numbered_lines(spark, folder).withColumnRenamed("name", "file")
    latest = runs.log_latest_metrics(runs.log_metric_lines(lines)).withColumnRenamed("file", "name")
    named = manifest.select("file").distinct().withColumn("name", name_of(F.col("file")))
    write_table(runs.manifest_comparison(named.join(latest, "name").drop("name"), manifest), f"{root}/comparison")
    return spark.read.parquet(f"{root}/comparison").orderBy("position")


def log_tail(spark: SparkSession, source_dir: str, store: str | None = None, n: int = 2) -> DataFrame:
    """Append the last ``n`` lines of every log to the result store and return what was appended.

    The logs themselves are never changed or deleted.
    """
    target = store or fresh_folder(spark, "log_tail")
    tail = runs.log_tail(run_logs(spark, source_dir), n)
    return append_table(tail, target)
