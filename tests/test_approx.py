"""Approximate queries stay within their stated error bounds of exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from vodlake import queries
from vodlake.functions.dates import day_list


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_viewers_within_five_percent(spark, folder):
    path = tables_dir(folder)
    exact = {r.contentid: r.viewers for r in queries.distinct_viewers_per_title(spark, path).collect()}
    est = {r.contentid: r.viewers_estimate
           for r in queries.approx_distinct_viewers_per_title(spark, path).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sessions_per_day_within_five_percent(spark, duck, folder):
    path = tables_dir(folder)
    exact = dict(duck(path).sql("""
        SELECT CAST(d AS DATE), count(DISTINCT m.manifestid)
        FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
        LEFT JOIN manifests m ON contains(m.datetime, strftime(d, '%Y-%m-%d'))
        GROUP BY 1""").fetchall())
    est = {r.day: r.sessions_estimate
           for r in queries.approx_distinct_sessions_per_day(spark, path).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


def test_percentiles_within_rank_error(spark):
    path = tables_dir("sf0.01")
    t = queries.open_tables(spark, path)
    days = day_list("2025-03-01", "2025-03-31")
    from vodlake.functions.dates import days_held
    rows = queries.manifest_watch_seconds(spark, path)
    m = t.manifests.where(F.size(days_held(F.col("datetime"), days)) > 0)
    values = {}
    full = m.join(queries.segment_counts(spark, path), "manifestid", "left") \
            .select("device", (F.coalesce("segments", F.lit(0)) * F.col("segduration").cast("int"))
                    .alias("w")).where(F.col("w").isNotNull())
    for r in full.collect():
        values.setdefault(r.device, []).append(r.w)
    out = {r.device: r for r in queries.approx_watch_time_percentiles(spark, path).collect()}
    assert set(out) == set(values)
    for dev, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[dev].requests == n
        for q, got in ((0.5, out[dev].p50), (0.9, out[dev].p90), (0.99, out[dev].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
    assert rows is not None


def test_merged_daily_sketches_within_five_percent(spark):
    path = tables_dir("odd")
    exact = {r.contentid: r.viewers for r in queries.distinct_viewers_per_title(spark, path).collect()}
    est = {r.contentid: r.viewers_estimate
           for r in queries.approx_viewers_from_daily_sketches(spark, path).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n
