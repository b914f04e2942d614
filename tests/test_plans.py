"""Physical plans: scans read only needed columns, filters reach the scan, work stays JVM-side."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from orderlens.plans import approx, readings as rd, runs, sales
from orderlens.sources import readings, run_logs, shop_orders


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _latest(spark, d):
    return runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(run_logs(spark, d))))


def test_category_report_prunes_columns_and_aggregates_partially(spark, sf0001):
    text = plan(rd.category_stats(readings(spark, sf0001)))
    assert "ReadSchema: struct<category:string,value:string>" in text
    assert "partial_avg" in text and "partial_count" in text


def test_country_report_reads_four_columns(spark, sf0001):
    text = plan(sales.country_stats(shop_orders(spark, sf0001)))
    assert "ReadSchema: struct<order_id:bigint,quantity:int,country:string,total_amount:double>" in text


def test_top_products_is_a_bounded_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(sales.top_products(shop_orders(spark, sf0001)))


def test_load_time_cutoff_reaches_the_scan(spark, sf0001):
    text = plan(sales.daily_stats_as_of(shop_orders(spark, sf0001), dt.datetime(2024, 1, 1)))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("loaded_at" in line for line in pushed)


def test_log_lines_are_split_without_a_shuffle(spark, sf0001):
    text = plan(runs.log_lines(run_logs(spark, sf0001)))
    assert "Exchange" not in text and "Generate" in text


def test_latest_version_per_key_combines_before_the_shuffle(spark, sf0001):
    from orderlens.operators import latest_per_key
    text = plan(latest_per_key(shop_orders(spark, sf0001), "order_id", "loaded_at"))
    assert "partial_max" in text
    assert text.count("Exchange (") == 1
