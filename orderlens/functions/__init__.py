"""Column builders: every function returns a ``pyspark.sql.Column``."""

from orderlens.functions.numbers import parse_bigint, parse_decimal, parse_int, is_plain_decimal
from orderlens.functions.text import fold_lower, fold_upper, strip_space, blank_to_null
from orderlens.functions.calendar import day_text, month_text, hour_start, delay_seconds, parse_timestamp_text, wall_clock
from orderlens.functions.money import exact_mean, exact_sum, net_amount

__all__ = [
    "parse_bigint", "parse_decimal", "parse_int", "is_plain_decimal",
    "fold_lower", "fold_upper", "strip_space", "blank_to_null",
    "day_text", "month_text", "hour_start", "delay_seconds", "parse_timestamp_text", "wall_clock",
    "exact_mean", "exact_sum", "net_amount",
]
