"""Synthetic order tables with the nine order fields, generated on the executors.

Every column is an expression over ``spark.range``: each row's draws come from
hashing the seed, the column name and the row id, so the table is the same
whatever the partitioning, and any number of rows is made without a shuffle.

A draw ``u`` in [0, 1) is the first eight hex digits of
``md5("<seed>:<column>:<id>")`` over 2**32.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Countries of the shop's buyers and the share of orders from each.
COUNTRIES = ["USA", "China", "Germany", "Japan", "UK", "France", "Canada"]
COUNTRY_WEIGHTS = [0.30, 0.25, 0.15, 0.10, 0.10, 0.05, 0.05]

START = "2023-01-01 00:00:00"


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A repeatable uniform draw in [0, 1) for one column of one row."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column), row_id.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Whole number in ``[low, high)``."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("int")


def uniform_real(u: Column, low: float, high: float, scale: int = 2) -> Column:
    """Real number in ``[low, high]`` rounded half up to ``scale`` places."""
    factor = 10 ** scale
    return F.floor((F.lit(low) + u * F.lit(high - low)) * F.lit(factor) + F.lit(0.5)) / F.lit(float(factor))


def code(n: Column, prefix: str = "P", width: int = 3) -> Column:
    """``prefix`` and ``n`` zero-padded to ``width`` digits (wider numbers are kept whole)."""
    return F.format_string(f"{prefix}%0{width}d", n)


def choice(u: Column, values: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """One of ``values``: equally likely, or by ``weights`` (which must sum to 1)."""
    if weights is None:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))
    expr = None
    bound = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        bound += weight
        expr = (F.when(u < F.lit(bound), F.lit(value)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(value)))
    return F.lit(values[-1]) if expr is None else expr.otherwise(F.lit(values[-1]))


def generate_orders(spark: SparkSession, seed: int, rows: int = 100_000, products: int = 100,
                    unit: str = "HOUR", start: str = START) -> DataFrame:
    """The nine-field orders table: ``rows`` orders, one every ``unit`` from ``start``.

    Customers are 100..499, quantities 1..9, prices 10..200 and discounts
    0..0.3 with two places, product codes ``P001``..``P<products>``, countries
    by their weights; ``total_amount`` is price × quantity × (1 − discount).
    """
    i = F.col("id")

    def u(name: str) -> Column:
        return uniform(seed, name, i)

    priced = spark.range(rows).select(
        i.alias("order_id"),
        uniform_int(u("customer_id"), 100, 500).cast("bigint").alias("customer_id"),
        code(uniform_int(u("product_id"), 1, products + 1)).alias("product_id"),
        uniform_int(u("quantity"), 1, 10).alias("quantity"),
        uniform_real(u("price"), 10, 200).alias("price"),
        uniform_real(u("discount"), 0, 0.3).alias("discount"),
        choice(u("country"), COUNTRIES, COUNTRY_WEIGHTS).alias("country"),
        F.timestamp_add(unit, i, F.lit(start).cast("timestamp_ntz")).alias("order_date"))
    return priced.withColumn("total_amount", F.col("price") * F.col("quantity") * (F.lit(1) - F.col("discount")))


def ensure_orders(spark: SparkSession, path: str, seed: int, rows: int = 100_000) -> DataFrame:
    """Write the generated table to ``path`` only if nothing is there yet; return what is there."""
    generate_orders(spark, seed, rows).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)
