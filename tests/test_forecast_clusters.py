"""Forecasts recover a known trend on held-out days; clusters recover planted tastes."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import assert_same_rows
from vodlake import queries
from vodlake.operators.clusters import viewer_taste_clusters
from vodlake.operators.forecast import title_demand_forecast
from vodlake.operators.plain_sql import MONTH_PLAYBACKS_CTE

PB_SCHEMA = "day date, contentid string, client string, genre string, channel string, " \
            "watch_seconds bigint"


def _synthetic_daily(spark, days, plays_of):
    rows = []
    for t, d in enumerate(days):
        for title, f in plays_of.items():
            for _ in range(f(t, d)):
                rows.append((d, title, "v", "g", "c", 10))
    return spark.createDataFrame(rows, PB_SCHEMA)


def test_held_out_days_follow_trend_and_weekday(spark):
    start = dt.date(2025, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range(35)]
    weekday_bump = {5: 6, 6: 9}  # Saturday, Sunday extra plays

    def plays(t, d):
        return 20 + 2 * t + weekday_bump.get(d.weekday(), 0)

    pb = _synthetic_daily(spark, days, {"t1": plays, "t2": lambda t, d: 5})
    # Fit on 28 days, check the 7 held-out days.
    out = title_demand_forecast(spark, pb, days[0].isoformat(), days[27].isoformat(), 7)
    got = {(r.contentid, r.forecast_day): r for r in out.collect()}
    for d in days[28:]:
        t = (d - start).days
        assert math.isclose(got[("t1", d)].plays_forecast, plays(t, d), abs_tol=1.0)
        assert math.isclose(got[("t2", d)].plays_forecast, 5.0, abs_tol=1e-6)
        assert math.isclose(got[("t2", d)].watch_seconds_forecast, 50.0, abs_tol=1e-6)


def test_matches_least_squares_on_the_month(spark):
    """The projection equals numpy's least-squares fit of weekday levels plus a trend."""
    folder = tables_dir("sf0.01")
    month = queries.month_playbacks(spark, folder)
    out = queries.title_demand_forecast(spark, folder, horizon=1).collect()
    daily = {}
    for r in month.where(F.col("contentid").isNotNull()).groupBy("contentid", "day").count().collect():
        daily.setdefault(r.contentid, {})[r.day] = r["count"]
    start = dt.date(2025, 3, 1)
    dates = [start + dt.timedelta(days=i) for i in range(31)]
    x = np.zeros((31, 8))
    for i, d in enumerate(dates):
        x[i, d.weekday()] = 1.0
        x[i, 7] = i
    target = dt.date(2025, 4, 1)
    assert len(out) == len(daily)
    for r in out[:25]:
        y = np.array([daily[r.contentid].get(d, 0) for d in dates], dtype=float)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        expected = max(beta[target.weekday()] + beta[7] * 31, 0.0)
        assert math.isclose(r.plays_forecast, expected, rel_tol=1e-6, abs_tol=1e-6)


def test_clusters_recover_planted_tastes(spark):
    rows = []
    for v in range(40):
        genre, channel = ("Drama", "One") if v % 2 == 0 else ("Kids", "Two")
        for i in range(5):
            rows.append((dt.date(2025, 3, 1 + i), f"t{v % 3}", f"v{v}", genre, channel, 100))
        rows.append((dt.date(2025, 3, 9), "t9", f"v{v}", "News", "Three", 1))
    pb = spark.createDataFrame(rows, PB_SCHEMA)
    out = {r.client: r for r in viewer_taste_clusters(pb, k=2).collect()}
    assert len(out) == 40
    even = {out[f"v{v}"].cluster for v in range(0, 40, 2)}
    odd = {out[f"v{v}"].cluster for v in range(1, 40, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd
    assert out["v0"].leading_genre == "Drama" and out["v1"].leading_channel == "Two"


def test_clusters_cover_every_viewer(spark):
    folder = tables_dir("sf0.01")
    month = queries.month_playbacks(spark, folder)
    viewers = month.where(F.col("client").isNotNull()).select("client").distinct().count()
    out = queries.viewer_taste_clusters(spark, folder)
    assert out.count() == viewers
    assert out.select("client").distinct().count() == viewers


def test_forecast_accuracy_over_the_held_out_week(spark, duck):
    path = tables_dir("sf0.01")
    rows = queries.title_demand_forecast_accuracy(spark, path).collect()
    expected = duck(path).sql(MONTH_PLAYBACKS_CTE + """
        SELECT t.contentid, CAST(d.day AS DATE), count_if(p.day = d.day),
          count_if(p.day = d.day - INTERVAL 7 DAY)
        FROM (SELECT DISTINCT contentid FROM month_playbacks WHERE contentid IS NOT NULL) t
        CROSS JOIN range(DATE '2025-03-25', DATE '2025-04-01', INTERVAL 1 DAY) d(day)
        JOIN month_playbacks p ON p.contentid = t.contentid GROUP BY ALL""").fetchall()
    assert_same_rows([(r.contentid, r.day, r.plays, r.last_week) for r in rows], expected)
    mean_square = sum((r.forecast - r.plays) ** 2 for r in rows) / len(rows)
    assert rows[0].rmse == pytest.approx(mean_square ** 0.5)
    assert min(r.forecast for r in rows) >= 0
    assert rows[0].rmse <= rows[0].last_week_rmse


def test_segment_profiles_add_up(spark, duck):
    path = tables_dir("sf0.01")
    rows = queries.viewer_taste_clusters_profile(spark, path).collect()
    con = duck(path)

    def counts(column):
        return dict(con.sql(MONTH_PLAYBACKS_CTE + f"""SELECT {column}, count(*) FROM month_playbacks
            WHERE client IS NOT NULL AND {column} IS NOT NULL GROUP BY 1""").fetchall())

    viewers, seconds = con.sql(MONTH_PLAYBACKS_CTE + """SELECT count(DISTINCT client),
        sum(watch_seconds) FROM month_playbacks WHERE client IS NOT NULL""").fetchall()[0]
    assert len(rows) >= 2
    assert (sum(r.viewers for r in rows), sum(r.watch_seconds for r in rows)) == (viewers, seconds)
    leading = alone = 0
    for column, values in (("genre", "genres"), ("channel", "channels")):
        total = {}
        for r in rows:
            assert r[values] == sorted(r[values], key=lambda v: (-v.playback_rows, v.name))
            leading += r[values][0].playback_rows if r[values] else 0
            for v in r[values]:
                total[v.name] = total.get(v.name, 0) + v.playback_rows
        assert total == counts(column)
        alone += max(total.values())
    assert leading >= 1.05 * alone


def test_no_viewers_give_no_segments(spark):
    empty = spark.createDataFrame([], PB_SCHEMA)
    assert viewer_taste_clusters(empty).count() == 0
