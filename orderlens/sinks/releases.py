"""Several tables that become visible together.

A job that writes more than one table can stop between two of them, and readers
would then see new tables beside old ones.  A :class:`Release` writes every table of
a run into a new folder and lists that folder only when all are complete.  The
listing is one small file, so a release is either there as a whole or not at all,
and readers keep the last one until then.

Older releases are not deleted, as readers may still be using them; remove their
folders under ``<root>/tables`` when they no longer matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.tables import write_table
from orderlens.sources.paths import read_parquet_if_present


class Release:
    """The tables of one run under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), uuid.uuid4().hex

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as written; others do not see it yet."""
        return self.spark.read.parquet(write_table(df, f"{self.root}/tables/{self.name}/{table}"))

    def publish(self) -> None:
        """Let readers see all tables written so far, in place of those of earlier releases."""
        last = _listed(self.spark, self.root)
        row = [(0 if last is None else last["number"] + 1, self.name)]
        (self.spark.createDataFrame(row, "number long, name string").coalesce(1)
             .write.mode("append").parquet(f"{self.root}/releases"))


def _listed(spark: SparkSession, root: str):
    """The last published release, or None."""
    releases = read_parquet_if_present(spark, f"{root}/releases")
    return None if releases is None else releases.orderBy(F.desc("number"), "name").first()


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table of the last published release under ``root``; None before the first one."""
    last = _listed(spark, root.rstrip("/"))
    return None if last is None else spark.read.parquet(f"{root.rstrip('/')}/tables/{last['name']}/{table}")
