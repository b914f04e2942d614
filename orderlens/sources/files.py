"""Folders of plain text files, such as run logs, one row for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_records(files: DataFrame) -> DataFrame:
    """``(file, text, written_at)`` of whole files read as text.

    ``file`` is the file's full path and ``written_at`` its modification time.
    """
    return files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"))


def text_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The files of ``folder`` whose names match ``pattern``, in the form of the ``run_logs`` table."""
    return file_records(spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, line_no, line)`` of all text files in ``folder``, however long they are.

    Spark reads a long file in several tasks, none of which knows how many lines come
    before its own.  A first pass counts the lines of each part; running sums of these
    counts number the lines from 0.  Lines are those of
    :func:`orderlens.operators.split_lines`.  Empty files have none.
    """
    parts = ["path", "start"]
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("bytes"), F.monotonically_increasing_id().alias("at"), "value")
    counts = lines.groupBy(*parts, "bytes").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value").cast("long") + 1).alias("read"))
    file, earlier = Window.partitionBy("path"), Window.partitionBy("path").orderBy("start")
    counts = counts.select(*parts, (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                           # The last line of a file that has no line end keeps its carriage return.
                           F.when(F.sum("read").over(file) > F.col("bytes"), F.sum("n").over(file) - 1).alias("open_line"))
    line_no = F.col("at") + F.col("shift")
    line = F.when(line_no.eqNullSafe(F.col("open_line")), F.col("value")).otherwise(F.regexp_replace("value", "\r\\z", ""))
    name = F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.join(counts, parts).select(name.alias("name"), line_no.cast("int").alias("line_no"), line.alias("line"))
