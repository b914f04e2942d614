"""The category job: above-threshold statistics per measurement category, plain or cached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import episodes, readings as rd
from orderlens.sinks import cached, write_table, write_variant
from orderlens.sources import read_csv_inferred, readings
from orderlens.workspace import fresh_folder


def run_category_report(measurements: DataFrame, root: str, cache: bool = False,
                        threshold: float = 50) -> DataFrame:
    """Compute the report and write it to ``<root>/optimized`` (cached) or ``<root>/default``.

    Only the two columns the report reads are cached, and the cache is
    released after the write.  The other mode's folder is left alone.  The
    returned rows are read back from what was written.
    """
    needed = measurements.select("category", "value")
    with cached(needed, cache) as rows:
        path = write_variant(rd.category_stats(rows, threshold), root, cache)
    return measurements.sparkSession.read.parquet(path)


def category_report_job(spark: SparkSession, source_dir: str, output_root: str | None = None,
                        cache: bool = False, threshold: float = 50) -> DataFrame:
    """The category job over the readings table."""
    root = output_root or fresh_folder(spark, "category_report")
    return run_category_report(readings(spark, source_dir), root, cache, threshold)


def category_report_from_csv(spark: SparkSession, csv_path: str, output_root: str,
                             cache: bool = False, threshold: float = 50, multiline: bool = False) -> DataFrame:
    """The category job over measurement CSV files whose column types Spark infers.

    Set ``multiline`` when quoted fields may hold line ends; each file is then one task.
    """
    return run_category_report(read_csv_inferred(spark, csv_path, multiline), output_root, cache, threshold)


def category_report_both_modes(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the category job plain and cached into one root; return both results side by side."""
    root = output_root or fresh_folder(spark, "category_report")
    measurements = readings(spark, source_dir)
    plain = run_category_report(measurements, root, cache=False)
    optimized = run_category_report(measurements, root, cache=True)
    return (plain.select(F.lit("default").alias("mode"), "*")
            .unionByName(optimized.select(F.lit("optimized").alias("mode"), "*")))


def readings_above_threshold(spark: SparkSession, source_dir: str, output: str | None = None,
                             threshold: float = 50) -> DataFrame:
    """Write the readings above ``threshold`` with a typed value, replacing earlier output."""
    path = output or fresh_folder(spark, "readings_above_threshold")
    write_table(rd.readings_above_threshold(readings(spark, source_dir), threshold), path)
    return spark.read.parquet(path)


def threshold_episodes(spark: SparkSession, source_dir: str, threshold: float = 50) -> DataFrame:
    """When, how long and how far each site's readings stayed above ``threshold``."""
    return episodes.threshold_episodes(readings(spark, source_dir), threshold)
