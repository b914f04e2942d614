"""Runnable jobs.  Each takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns a DataFrame; jobs that write tables also accept an
output folder (by default a fresh folder under ``spark.checkpoint.dir``)."""
