"""Logs as files in a folder: written by tasks, read in many parts, and compared by the manifest."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from orderlens.jobs import runs as jobs
from orderlens.plans import runs
from orderlens.sinks import write_text_files
from orderlens.sources import numbered_lines, run_logs, run_manifest

# Made-up logs: all kinds of line ends, a long one, and names with odd characters.
LOGS = {"a b+c%20.log": "one\r\ntwo\n\nthree", "b": "last\r", "c": "\n", "d": "", "e": "x\ry\n\n", "é": "ü\r\r\n", "long": "".join(f"line {i}\r\n" for i in range(20_000)) + "end\r"}


@pytest.mark.parametrize("part", ["128m", "10k"])
def test_long_files_are_numbered_across_tasks(spark, scratch, part):
    logs = spark.createDataFrame(list(LOGS.items()), "name string, text string")
    write_text_files(logs.repartition(3), scratch)
    write_text_files(logs, scratch)
    whole = {r["name"]: r["text"] for r in spark.read.text(scratch, wholetext=True).select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("text")).collect()}
    assert sorted(whole.values()) == sorted(x for x in LOGS.values() if x)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        found = numbered_lines(spark, scratch)
        assert part != "10k" or found.select(F.spark_partition_id()).distinct().count() > 1
        want = runs.log_lines(logs.withColumnRenamed("name", "file"))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_comparison_from_a_folder_is_that_of_the_table(spark, scratch, table, request):
    source = request.getfixturevalue(table)
    logs, manifest = run_logs(spark, source), run_manifest(spark, source)
    write_text_files(logs.select(jobs.log_file_name(F.col("file")).alias("name"), "text"), scratch)
    found = jobs.run_comparison_from_folder(spark, scratch, manifest)
    assert_same(found, duck(source), runs.MANIFEST_COMPARISON_SQL, ordered=True)
    assert found.count() == manifest.count()


def test_comparison_without_logs(spark, scratch, odd):
    write_text_files(spark.createDataFrame([], "name string, text string"), scratch)
    found = jobs.run_comparison_from_folder(spark, scratch, run_manifest(spark, odd))
    assert found.count() == run_manifest(spark, odd).count() and found.where("complete or time_s is not null").isEmpty()
