"""Measurement reports over sensor readings.

``value`` arrives as text.  It is a number only when, stripped of surrounding
white space, it is a plain decimal (see ``orderlens.functions.numbers``);
anything else is a missing value, never an error, so one junk cell cannot stop
a job or turn the whole column into text.  Tables whose ``value`` was already
read as a number (CSV with inferred types) are used as they are.

Filters come before grouping, so Spark evaluates them in the scan stage and
only surviving rows reach the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from orderlens.functions import fold_lower, parse_decimal, strip_space


def measured_value(df: DataFrame, col: str = "value") -> Column:
    """The measured number of each row as a double, NULL when missing or not a number."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, StringType):
        return parse_decimal(col)
    if isinstance(dtype, NumericType):
        return F.col(col).cast("double")
    return parse_decimal(F.col(col).cast("string"))


def above_threshold(df: DataFrame, threshold: float = 50, col: str = "value") -> DataFrame:
    """Rows whose measured number is strictly above ``threshold``, with ``value`` as a double."""
    return df.withColumn(col, measured_value(df, col)).where(F.col(col) > F.lit(threshold))


def category_stats(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per exact category among rows above ``threshold``: mean value and row count."""
    return (above_threshold(readings, threshold)
            .groupBy("category")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("records")))


# Plain decimal after stripping white space, as DuckDB SQL.
_VALUE_SQL = ("CASE WHEN regexp_full_match(trim(value, ' \t\n\r\x0b\x0c'), "
              "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
              "THEN CAST(trim(value, ' \t\n\r\x0b\x0c') AS DOUBLE) END")

CATEGORY_STATS_SQL = f"""
SELECT category, avg(v) AS avg_value, count(*) AS records
FROM (SELECT category, {_VALUE_SQL} AS v FROM readings)
WHERE v > 50
GROUP BY category
"""


def normalized_category(col: str = "category") -> Column:
    """Category without surrounding white space, lower-cased; NULL for NULL or blank."""
    t = strip_space(col)
    return F.when(t != "", fold_lower(t))


def category_stats_normalized(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """``category_stats`` with categories compared after trimming and case folding."""
    return category_stats(readings.withColumn("category", normalized_category()), threshold)


def category_stats_by_site(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per (site, exact category) among rows above ``threshold``: mean value and row count."""
    return (above_threshold(readings, threshold)
            .groupBy("site", "category")
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("records")))


CATEGORY_STATS_BY_SITE_SQL = f"""
SELECT site, category, avg(v) AS avg_value, count(*) AS records
FROM (SELECT site, category, {_VALUE_SQL} AS v FROM readings)
WHERE v > 50
GROUP BY site, category
"""


def category_value_profile(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per exact category: readings, missing numbers, numbers at or below and above ``threshold``."""
    v = measured_value(readings)
    t = F.lit(threshold)
    return (readings.select("category", v.alias("v"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("v").isNull()).alias("missing"),
                 F.count_if(F.col("v") <= t).alias("at_or_below"),
                 F.count_if(F.col("v") > t).alias("above"),
                 F.min("v").alias("min_value"), F.max("v").alias("max_value")))


CATEGORY_VALUE_PROFILE_SQL = f"""
SELECT category, count(*) AS readings,
       count(*) FILTER (WHERE v IS NULL) AS missing,
       count(*) FILTER (WHERE v <= 50) AS at_or_below,
       count(*) FILTER (WHERE v > 50) AS above,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT category, {_VALUE_SQL} AS v FROM readings)
GROUP BY category
"""


def readings_bad_values(readings: DataFrame) -> DataFrame:
    """Rows whose value text is present and not blank, yet not a plain decimal."""
    stripped = strip_space("value")
    return (readings.where(F.col("value").isNotNull() & (stripped != "")
                           & parse_decimal("value").isNull())
            .select("reading_id", "category", "value"))


READINGS_BAD_VALUES_SQL = f"""
SELECT reading_id, category, value
FROM readings
WHERE value IS NOT NULL AND trim(value, ' \t\n\r\x0b\x0c') <> '' AND ({_VALUE_SQL}) IS NULL
"""


def readings_above_threshold(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Readings above ``threshold`` with ``value`` typed as a double, other columns unchanged."""
    return above_threshold(readings, threshold).select("reading_id", "category", "value", "site", "taken_at")


READINGS_ABOVE_THRESHOLD_SQL = f"""
SELECT reading_id, category, v AS value, site, taken_at
FROM (SELECT *, {_VALUE_SQL} AS v FROM readings)
WHERE v > 50
"""


def approx_category_value_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact category: exact count of numbers, approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per group and task;
    its rank error is at most ``n / accuracy``.
    """
    v = measured_value(readings)
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (readings.select("category", v.alias("v")).where(F.col("v").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("median_value"), F.col("q")[1].alias("p90_value")))
