"""Order amount arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str, scale: int | None = None) -> Column:
    """Sum of a double column.

    Adding doubles rounds at every step, so the last digits depend on how the rows are
    split.  With ``scale`` each value is taken as a decimal of that many places first: the
    sum is then exact and the same for any order, provided that the values have no more
    places.  NULL where there are no values.
    """
    return F.sum(column) if scale is None else F.sum(F.col(column).cast(f"decimal(28,{scale})")).cast("double")


def exact_mean(column: str, scale: int | None = None) -> Column:
    """Mean of the non-NULL values of a double column; ``scale`` is that of :func:`exact_sum`."""
    return F.avg(column) if scale is None else F.when(F.count(column) > 0, exact_sum(column, scale) / F.count(column))


def net_amount(price="price", quantity="quantity", discount="discount") -> Column:
    """``price * quantity * (1 - discount)`` in double precision, left to right, unrounded.

    NULL when any input is NULL.  The evaluation order matters for the last
    bits of the result, so it is spelled out rather than left to reassociation.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    d = F.col(discount) if isinstance(discount, str) else discount
    return (p * q.cast("double")) * (F.lit(1.0) - d)
