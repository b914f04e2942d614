"""Episodes above a threshold, also across the spans that the work is split into."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from oracle import assert_same, duck
from orderlens.jobs import categories
from orderlens.plans import episodes
from orderlens.sources import readings


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_episodes_match_sql(spark, table, request):
    source = request.getfixturevalue(table)
    assert_same(categories.threshold_episodes(spark, source), duck(source), episodes.THRESHOLD_EPISODES_SQL)


@pytest.mark.parametrize("span", ["MINUTE", "HOUR", "YEAR"])
def test_runs_go_on_across_cuts(spark, span):
    rng, start, rows = np.random.default_rng(5), datetime(2023, 1, 1), []
    for i in range(1500):
        above = (i // 40) % 3 > 0 if i < 600 else rng.random() < 0.7
        at = start + timedelta(minutes=int(i // 3 * rng.choice([1, 1, 30]))) if i > 900 else start + timedelta(minutes=i // 3)
        rows.append((i * 7919 % 1501, "Heat " if i % 2 else "heat", "51" if above else "50" if i % 5 else "oops", "busy", at))
    table = spark.createDataFrame(rows, "reading_id long, category string, value string, site string, taken_at timestamp_ntz").repartition(5)
    want, run = [], []
    for reading, _, value, _, at in sorted((r for r in rows if r[2] != "oops"), key=lambda r: (r[4], r[0])) + [(0, "", "50", "", start)]:
        if value == "51":
            run.append((reading, at))
        elif run:
            want.append((run[0][0], "busy", "heat", run[0][1], run[-1][1], len(run), 51.0))
            run = []
    assert sorted(map(tuple, episodes.threshold_episodes(table, span=span).collect())) == sorted(want)


def test_no_readings_no_episodes(spark, odd):
    assert episodes.threshold_episodes(readings(spark, odd).limit(0)).collect() == []
