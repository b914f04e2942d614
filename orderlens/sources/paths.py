"""Finding out what has been written, and removing what is no longer needed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Write options that leave a ``_SUCCESS`` marker even where the cluster's settings switch it off.
MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` reached its job commit (it leaves a ``_SUCCESS`` marker).

    A folder written by a job that stopped part-way may hold some of its files
    but never the marker.  Only the folder listing is read, no data.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, unless it is there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
