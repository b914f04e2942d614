"""Writing results.

Every writer replaces or appends through Spark's own commit protocol: task
files go to a staging folder and are published only when the job commits, so
readers never see half a result, and a rerun after a stop replaces it whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.csv import TIMESTAMP_FORMAT
from orderlens.sources.paths import MARKED


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path`` (replacing earlier output by default)."""
    writer = df.write.mode(mode).options(**MARKED)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, batch_col: str = "batch_id") -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` as one new batch; return that batch's rows.

    Each append goes to its own ``batch_id=<id>`` part, so what one run added
    can be read back on its own while the table accumulates every run.
    """
    batch = uuid.uuid4().hex
    df.withColumn(batch_col, F.lit(batch)).write.mode("append").partitionBy(batch_col).parquet(path)
    spark = df.sparkSession
    schema = df.withColumn(batch_col, F.lit(batch)).schema
    return spark.read.schema(schema).parquet(path).where(F.col(batch_col) == batch).drop(batch_col)


def write_reports(reports: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each named report to ``<root>/<name>``, one after the other, replacing each."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}") for name, df in reports.items()}


def write_variant(df: DataFrame, root: str, cached_mode: bool) -> str:
    """Write to ``<root>/optimized`` in cached mode, else ``<root>/default``; the other is untouched."""
    return write_table(df, f"{root.rstrip('/')}/{'optimized' if cached_mode else 'default'}")


def write_csv(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT) -> str:
    """Headed CSV that reads back to the same rows with ``orderlens.sources.read_csv(..., multiline=True)``.

    Without ``multiline`` that holds for text without line ends.

    Text with commas, quotes or line ends is quoted with doubled inner quotes;
    NULL is an empty field and empty text is ``""``; white space is kept;
    timestamps carry microseconds and doubles their shortest exact form.
    """
    (df.write.mode("overwrite").options(**MARKED)
       .option("header", True)
       .option("escape", '"')
       .option("quoteAll", False)
       .option("emptyValue", '""')
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", timestamp_format)
       .option("timestampNTZFormat", timestamp_format)
       .csv(path))
    return path


@contextmanager
def cached(df: DataFrame, enabled: bool = False) -> Iterator[DataFrame]:
    """Optionally cache ``df`` for the block's several actions, and release it afterwards.

    Results do not change either way; caching only pays when more than one
    action reads the same input.
    """
    if not enabled:
        yield df
        return
    kept = df.cache()
    try:
        yield kept
    finally:
        kept.unpersist()
