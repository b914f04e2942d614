"""Spark-native analytics for a shop's orders, sensor readings and job run logs.

The library is a set of lazy DataFrame transforms and Column builders:

- ``orderlens.functions``: Column expressions (number parsing, text folding,
  calendar keys, net amounts, log metric parsing).
- ``orderlens.operators``: reusable DataFrame transforms (top-k, latest
  version per key, calendar filling, trailing windows, line splitting).
- ``orderlens.sources`` / ``orderlens.sinks``: reading tables, CSV and logs;
  writing Parquet, CSV and report sets.
- ``orderlens.plans``: the reports themselves, DataFrame in, DataFrame out.
- ``orderlens.jobs``: runnable jobs taking ``(spark, source_dir)``.
- ``orderlens.streaming``: Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
