"""Reports compared with their DuckDB SQL over the same Parquet tables (small and odd data)."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from orderlens.plans import approx, runs
from orderlens.sources import run_logs, shop_orders


def _orders(spark, d):
    return shop_orders(spark, d)


def _latest(spark, d):
    return runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(run_logs(spark, d))))


def test_approx_distinct_is_exact_while_small(spark, sf0001):
    got = approx.approx_distinct_customers_by_country(shop_orders(spark, sf0001))
    assert_same(got, duck(sf0001), approx.APPROX_DISTINCT_CUSTOMERS_BY_COUNTRY_SQL)
