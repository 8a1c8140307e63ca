"""Per-title demand forecast from daily history.

For each title, daily plays (playback rows) and watch time over a history window are fitted
by least squares with one level per weekday and a common linear trend over the day index,
``y(t) = c[weekday(t)] + b * t``, and projected over the following days, floored at zero.
Days without playbacks count as zero.

The design matrix depends only on the calendar, so its normal-equation inverse (at most
8 x 8) is computed once from the parameters, and each title's coefficients are fixed linear
combinations of its per-weekday sums and its sum of ``t * y``: one aggregation over the
title-day totals, with no dense title x day grid.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlake.functions.dates import day_list

_MEASURES = ("plays", "watch")


def _design(days: list[str]) -> tuple[list[int], np.ndarray]:
    """Weekdays present (Spark numbering, 1 = Sunday) and the normal-equation inverse."""
    spark_dow = [dt.date.fromisoformat(d).isoweekday() % 7 + 1 for d in days]
    present = sorted(set(spark_dow))
    x = np.zeros((len(days), len(present) + 1))
    for t, w in enumerate(spark_dow):
        x[t, present.index(w)] = 1.0
        x[t, -1] = t
    return present, np.linalg.pinv(x.T @ x)


def title_demand_forecast(spark: SparkSession, playbacks: DataFrame, history_start: str,
                          history_end: str, horizon: int = 7) -> DataFrame:
    """Forecast plays and watch seconds per title for ``horizon`` days after the history.

    ``playbacks`` carries ``day`` (date), ``contentid`` and ``watch_seconds`` (as from
    :func:`vodlake.operators.rollup.playbacks_for_days`).
    """
    days = day_list(history_start, history_end)
    present, inverse = _design(days)
    start = F.to_date(F.lit(days[0]))
    daily = (playbacks.where(F.col("contentid").isNotNull()
                             & F.col("day").between(F.lit(days[0]), F.lit(days[-1])))
             .groupBy("contentid", "day")
             .agg(F.count(F.lit(1)).cast("double").alias("plays"),
                  F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("double").alias("watch")))
    t = F.datediff("day", start).cast("double")
    w = F.dayofweek("day")
    sums = []
    for m in _MEASURES:
        sums += [F.coalesce(F.sum(F.when(w == k, F.col(m))), F.lit(0.0)).alias(f"s{k}_{m}")
                 for k in present]
        sums.append(F.sum(t * F.col(m)).alias(f"st_{m}"))
    per_title = daily.groupBy("contentid").agg(*sums)

    def coefficient(m: str, j: int) -> Column:
        rhs = [F.col(f"s{k}_{m}") for k in present] + [F.col(f"st_{m}")]
        out = F.lit(0.0)
        for i, c in enumerate(rhs):
            out = out + F.lit(float(inverse[j, i])) * c
        return out

    fitted = per_title
    for m in _MEASURES:
        for j, k in enumerate(present):
            fitted = fitted.withColumn(f"c{k}_{m}", coefficient(m, j))
        fitted = fitted.withColumn(f"b_{m}", coefficient(m, len(present)))

    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    target_day = F.date_add(F.to_date(F.lit(days[-1])), F.col("_h"))
    target_t = F.lit(float(len(days) - 1)) + F.col("_h")
    target_w = F.dayofweek(target_day)

    def forecast(m: str) -> Column:
        level = sum((F.col(f"c{k}_{m}") for k in present), F.lit(0.0)) / F.lit(len(present))
        for k in present:
            level = F.when(target_w == k, F.col(f"c{k}_{m}")).otherwise(level)
        return F.greatest(level + F.col(f"b_{m}") * target_t, F.lit(0.0))

    return steps.select("contentid", target_day.alias("forecast_day"),
                        forecast("plays").alias("plays_forecast"),
                        forecast("watch").alias("watch_seconds_forecast"),
                        F.lit(len(days)).alias("history_days"))


def forecast_against_plays(spark: SparkSession, playbacks: DataFrame, history_start: str,
                           history_end: str, horizon: int = 7) -> DataFrame:
    """The forecast made at ``history_end`` beside what was played: per title and following day
    ``forecast``, ``plays`` and ``last_week`` (plays seven days earlier), 0 where there are none."""
    first = dt.date.fromisoformat(history_end) + dt.timedelta(days=1)
    days = day_list(first, first + dt.timedelta(days=horizon - 1))
    plays = (playbacks.where(F.col("contentid").isNotNull()).groupBy("contentid", "day")
             .agg(F.count(F.lit(1)).alias("n"))
             .select("contentid", "n", F.col("day").alias("_played"),
                     F.explode(F.array(*[F.to_date(F.lit(d)) for d in days])).alias("day")))
    actual = plays.select(
        "day", "contentid", F.lit(0.0).alias("forecast"),
        F.when(F.col("_played") == F.col("day"), F.col("n")).otherwise(0).alias("plays"),
        F.when(F.date_add("_played", 7) == F.col("day"), F.col("n")).otherwise(0)
        .alias("last_week"))
    forecasts = title_demand_forecast(spark, playbacks, history_start, history_end, horizon).select(
        F.col("forecast_day").alias("day"), "contentid", F.col("plays_forecast").alias("forecast"),
        F.lit(0).cast("long").alias("plays"), F.lit(0).cast("long").alias("last_week"))
    return actual.unionByName(forecasts).groupBy("day", "contentid").agg(
        *[F.sum(c).alias(c) for c in ("forecast", "plays", "last_week")])


def with_errors(scored: DataFrame) -> DataFrame:
    """Adds the root mean square errors over all rows: ``rmse`` of the forecast, and
    ``last_week_rmse`` of taking last week's plays for it. ``scored`` is read three times."""
    def error(guess: str) -> Column:
        off = F.col(guess) - F.col("plays")
        return scored.agg(F.sqrt(F.avg(off * off))).scalar()

    return scored.withColumn("rmse", error("forecast")) \
                 .withColumn("last_week_rmse", error("last_week"))
