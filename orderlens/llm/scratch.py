"""Intermediate tables that outlive the executors which made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.workspace import fresh_folder


class Scratch:
    """Named tables of one run of one job, in a new folder under ``spark.checkpoint.dir``.

    Writing a table cuts its lineage: if an executor is lost, later steps read
    the files instead of computing again.  It also tells Spark the table's size,
    so that a small one is broadcast and a large one is not.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, fresh_folder(spark, job)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under a name not used before and return the written table."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
