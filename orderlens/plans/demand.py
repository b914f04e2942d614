"""How many items of each product will sell next, from what sold before.

Sales are first added up per product and period, counted back from the cutoff.  The
forecast is the mean over all periods since the product's first sale, where each older
one weighs less by a fixed factor.  Which factor suits the shop is found by forecasting the
last few known periods from those before them.  Sums are decimals, so that a
rerun gives the same digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import wall_clock
from orderlens.plans.sales import normalized_product

#: Weights of a period relative to the next one that are tried, and known periods that they are tried on.
FACTORS, TRIALS = (0.5, 0.8, 0.9, 0.95, 1.0), 3


def items_by_period(orders: DataFrame, cutoff: datetime, days: int = 28) -> DataFrame:
    """Items sold per product and period of ``days`` before ``cutoff`` (0 is the last one).

    ``first_day`` tells how many days before the cutoff the product first sold in the period.
    Products are compared trimmed and in upper case; rows without a code or an order time,
    and all from the cutoff on, are left out.
    """
    midnight = datetime(cutoff.year, cutoff.month, cutoff.day)
    shifted = F.col("order_date") - F.lit(cutoff - midnight) if cutoff > midnight else F.col("order_date")
    ago = F.date_diff(F.lit(midnight.date()), shifted.cast("date"))
    sold = (orders.where(F.col("order_date") < wall_clock(cutoff))
                  .select(normalized_product().alias("product_id"), "quantity", ago.alias("ago")).where("product_id is not null"))
    return (sold.groupBy("product_id", F.floor((F.col("ago") - 1) / days).cast("int").alias("period"))
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"), F.max("ago").alias("first_day")))


def _weight(factor: float, periods: Column) -> Column:
    """Total weight of this many periods, the last of them perhaps in part; a whole one at least."""
    periods = F.greatest(periods, F.lit(1.0))
    whole = F.floor(periods)
    last = F.pow(F.lit(factor), whole)
    return (whole if factor == 1 else (1 - last) / (1 - factor)) + last * (periods - whole)


def _expected(factor: float, start: int, days: int) -> Column:
    """Items expected in the period before ``start`` in time order, from period ``start`` and all older ones."""
    weight = F.pow(F.lit(factor), F.col("period") - start).cast("decimal(12,10)")
    items = F.sum(F.when(F.col("period") >= start, F.col("items").cast("decimal(18,0)") * weight)).cast("double")
    mean = items / _weight(factor, F.max("first_day") / days - start)
    return F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))


def best_factor(periods: DataFrame, days: int = 28, factors: Sequence[float] = FACTORS, trials: int = TRIALS) -> float:
    """The factor that forecasts the last ``trials`` known periods with the least error over all products."""
    def missed(factor: float, start: int) -> Column:
        sold = F.coalesce(F.sum(F.when(F.col("period") == start - 1, F.col("items"))), F.lit(0))
        return F.abs(_expected(factor, start, days) - sold).cast("decimal(28,6)")

    per_product = periods.groupBy("product_id").agg(
        *[sum((missed(factor, start) for start in range(1, trials + 1)), F.lit(0)).alias(f"f{i}") for i, factor in enumerate(factors)])
    errors = per_product.agg(*[F.sum(f"f{i}") for i in range(len(factors))]).first()
    return min(zip(errors, factors), key=lambda pair: (pair[0] is None, pair[0] or 0))[1]


def demand_forecast(periods: DataFrame, factor: float, days: int = 28) -> DataFrame:
    """Per product of :func:`items_by_period` the items sold in the last period and those expected in the next one."""
    recent = F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("items"))), F.lit(0))
    return periods.groupBy("product_id").agg(recent.alias("recent_items"), _expected(factor, 0, days).alias("forecast_items"))


RECENT_ITEMS_SQL = """
SELECT product_id, CAST(coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2024-12-04' - INTERVAL 28 DAY), 0) AS BIGINT) AS recent_items
FROM (SELECT * REPLACE (nullif(upper(replace(trim(product_id, ' \t\n\r\x0b\x0c'), 'ß', 'ss')), '') AS product_id) FROM shop_orders)
WHERE product_id IS NOT NULL AND order_date < TIMESTAMP '2024-12-04'
GROUP BY product_id
"""
