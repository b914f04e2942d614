"""When, how long and how far measurements stayed above a threshold.

An episode is an unbroken run of readings above the threshold at one site.  A busy
site may hold a large share of all readings, so runs are found within short spans of
time first, each small enough for one task.  Most runs end inside their span.  Only
the first and the last run of each span are then lined up to join those that go on
across a cut, which leaves at most two rows a span whatever the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.readings import _VALUE_SQL, measured_value, normalized_category


def threshold_episodes(readings: DataFrame, threshold: float = 50, span: str = "HOUR") -> DataFrame:
    """One row per episode of each site and category: first reading, start, end, readings and peak.

    Readings without a number are left out and end nothing; one of exactly
    ``threshold`` ends an episode.  Categories are compared trimmed and in lower case.
    Readings follow each other by ``taken_at``, then ``reading_id``.  ``span`` (a unit of
    ``date_trunc``) only decides how the work is split.
    """
    rows = readings.select("reading_id", "site", normalized_category().alias("category"), "taken_at", measured_value(readings).alias("value"))
    rows = rows.where(F.col("value").isNotNull()).withColumns({
        "above": F.col("value") > threshold, "span": F.date_trunc(span, "taken_at")})

    within = Window.partitionBy("site", "category", "span").orderBy("taken_at", "reading_id")
    before = F.lag("above").over(within)
    rows = rows.withColumns({"opens": before.isNull(), "closes": F.lead("above").over(within).isNull(),
                             "turn": (before.isNull() | (before != F.col("above"))).cast("int")})
    runs = (rows.withColumn("run", F.sum("turn").over(within))
                .groupBy("site", "category", "span", "run", "above")
                .agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"),
                     F.min(F.struct("taken_at", "reading_id")).alias("first"), F.max("taken_at").alias("ended_at"),
                     F.count(F.lit(1)).alias("readings"), F.max("value").alias("peak_value")))

    at_cut = F.col("opens") | F.col("closes")
    across = Window.partitionBy("site", "category").orderBy("span", "run")
    goes_on = F.col("opens") & F.col("above") & F.coalesce(F.lag("above").over(across), F.lit(False))
    joined = (runs.where(at_cut).withColumn("goes_on", goes_on)
                  .withColumn("episode", F.sum((~F.col("goes_on")).cast("int")).over(across)).where("above")
                  .groupBy("site", "category", "episode")
                  .agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"),
                       F.sum("readings").alias("readings"), F.max("peak_value").alias("peak_value")))
    columns = [F.col("first.reading_id").alias("first_reading_id"), "site", "category",
               F.col("first.taken_at").alias("started_at"), "ended_at", "readings", "peak_value"]
    return runs.where(~at_cut & F.col("above")).select(*columns).unionByName(joined.select(*columns))


THRESHOLD_EPISODES_SQL = f"""
WITH numbered AS (
  SELECT reading_id, site, nullif(lower(trim(category, ' \t\n\r\x0b\x0c')), '') AS category, taken_at, {_VALUE_SQL} AS v
  FROM readings
), runs AS (
  SELECT *, count(*) FILTER (WHERE v <= 50) OVER (PARTITION BY site, category ORDER BY taken_at, reading_id) AS run
  FROM numbered WHERE v IS NOT NULL
)
SELECT arg_min(reading_id, (taken_at, reading_id)) AS first_reading_id, site, category, min(taken_at) AS started_at,
       max(taken_at) AS ended_at, count(*) AS readings, max(v) AS peak_value
FROM runs WHERE v > 50
GROUP BY site, category, run
"""
