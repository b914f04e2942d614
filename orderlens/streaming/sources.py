"""Streaming readers over landing folders.

Each reader is a Structured Streaming file source: Spark lists the folder,
takes each new file exactly once and records what it took in the query's
checkpoint, so a restarted query resumes where it stopped.  Schemas are
declared, never inferred, because a stream cannot rescan its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.files import file_records
from orderlens.sources.tables import READINGS_SCHEMA, SHOP_ORDERS_SCHEMA, TEXT_FILES_SCHEMA


def _parquet_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def order_rows_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loaded order rows as Parquet files land in ``landing``."""
    return _parquet_stream(spark, landing, SHOP_ORDERS_SCHEMA, max_files_per_trigger)


def readings_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Measurement rows as Parquet files land in ``landing``."""
    return _parquet_stream(spark, landing, READINGS_SCHEMA, max_files_per_trigger)


def file_records_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole text files delivered as ``(file, text, written_at)`` records in Parquet files.

    This is the form in which the shop's exports and run logs are collected:
    every record carries its own file name and content, so a file is always
    processed whole, in the same micro-batch.
    """
    return _parquet_stream(spark, landing, TEXT_FILES_SCHEMA, max_files_per_trigger)


def raw_text_files_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text files landing in ``landing`` as ``(file, text, written_at)``, one row per file.

    ``file`` is the file's full path and ``written_at`` its modification time.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_records(reader.text(landing, wholetext=True))
