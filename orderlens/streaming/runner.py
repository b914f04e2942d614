"""Running a streaming query until it has caught up with its input, and batch-keyed outputs.

Jobs here are restartable: each keeps its progress in a checkpoint folder
under its job folder.  ``run_available`` starts the query with the
``availableNow`` trigger, which processes every file present at start (in
as many micro-batches as the source limits allow) and stops; run it again
later and it continues from the checkpoint with only the new files.

Outputs written from ``foreachBatch`` are keyed by the micro-batch id: a
batch that is replayed after a failure overwrites its own part, so nothing
is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlens.sources.paths import MARKED, read_parquet_if_present, remove_folder, write_finished


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all input available now, then stop; failures are raised."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").options(**MARKED).parquet(f"{path}/batch_id={batch_id}")


def report_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete results: each one replaces those before it.

    The last two parts stay, so that a reader of the previous result can finish.
    Only parts that this run wrote are removed.
    """
    written: list[int] = []

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_part(df, path, batch_id)
        written.append(batch_id)
        if len(written) > 2:
            remove_folder(df.sparkSession, f"{path}/batch_id={written.pop(0)}")
    return write


def all_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every batch part written by ``write_batch_part``, without the batch id."""
    found = read_parquet_if_present(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return found.drop("batch_id")


def latest_batch(spark: SparkSession, path: str, schema) -> DataFrame:
    """The part of the latest finished micro-batch: the current complete result of an aggregate.

    A part whose write stopped before its job commit (no ``_SUCCESS`` marker)
    is passed over; the query replays that batch when it is restarted.
    """
    found = read_parquet_if_present(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    candidates = found
    while True:
        last = candidates.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], schema)
        if write_finished(spark, f"{path}/batch_id={last}"):
            return found.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        candidates = candidates.where(F.col("batch_id") < F.lit(last))
