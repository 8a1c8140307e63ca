"""Approximate distinct counts, percentiles and heavy hitters.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): each task
builds one small sketch per group, only sketches cross the shuffle, and sketches of days
can later be merged into months. At small cardinalities the sketch keeps exact hash
coupons, so small groups come out essentially exact; large ones have a relative standard
error near 0.8% at the chosen size. Percentiles use Spark's Greenwald-Khanna sketch, with
an accuracy well inside the stated rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlake.functions.dates import days_held
from vodlake.functions.ids import strip_id_prefix
from vodlake.operators.reports import day_frame, requests_by_day
from vodlake.operators.rollup import segment_counts, watch_seconds, with_segment_counts

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8% relative
# standard error, so a 5% bound lies beyond six deviations.
HLL_LG_K = 14
# Percentile sketch accuracy: rank error at most 1/accuracy of the values.
PERCENTILE_ACCURACY = 10_000


def value_sketch(col: str) -> Column:
    """A sketch of the distinct values of text column ``col``. Sketches skip empty text, so each
    value gets a first character."""
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), HLL_LG_K)


def distinct_estimate(col: str) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(value_sketch(col)), F.lit(0)) \
            .cast("double")


def approx_distinct_viewers_per_title(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("contentid").agg(
        distinct_estimate("client").alias("viewers_estimate"))


def approx_distinct_sessions_per_day(spark: SparkSession, manifests: DataFrame,
                                     days: list[str]) -> DataFrame:
    per_day = requests_by_day(manifests, days).groupBy("day").agg(
        distinct_estimate("manifestid").alias("_estimate"))
    return day_frame(spark, days).join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("_estimate"), F.lit(0)).cast("double").alias("sessions_estimate"))


def approx_watch_time_percentiles(manifests: DataFrame, segments: DataFrame,
                                  days: list[str]) -> DataFrame:
    in_range = manifests.where(F.size(days_held(F.col("datetime"), days)) > 0)
    counted = with_segment_counts(in_range, segment_counts(segments))
    values = counted.select("device", watch_seconds(F.col("segments"), F.col("segduration"))
                            .alias("w")).where(F.col("w").isNotNull())
    pct = F.percentile_approx("w", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = values.groupBy("device").agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
    return out.select("device", "requests", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_top_titles(manifests: DataFrame, days: list[str], min_share: float = 0.01) -> DataFrame:
    """Titles drawing at least ``min_share`` of the range's play requests.

    Counting per title is exact and cheap (partial aggregation leaves one row per title
    and task), so the shares reported are exact rather than sketched.
    """
    in_range = manifests.where(F.size(days_held(F.col("datetime"), days)) > 0)
    total = in_range.agg(F.count(F.lit(1))).scalar()
    titled = in_range.select(strip_id_prefix(F.col("contentid")).alias("contentid")) \
                     .where(F.col("contentid").isNotNull())
    per_title = titled.groupBy("contentid").agg(F.count(F.lit(1)).alias("_n"))
    return per_title.select("contentid", (F.col("_n") / total).alias("share_estimate")) \
                    .where(F.col("share_estimate") >= min_share)


def daily_viewer_sketches(playbacks: DataFrame) -> DataFrame:
    """One HLL sketch of distinct viewers per (day, title): a small table that can be kept
    day by day and merged over any range without reading playbacks again."""
    return playbacks.groupBy("day", "contentid").agg(
        value_sketch("client").alias("viewers_sketch"))


def merge_viewer_sketches(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct viewers per title over ``first_day`` to ``last_day`` from daily
    sketches (a viewer seen on several days counts once)."""
    in_range = sketches.where(F.col("day").between(F.to_date(F.lit(first_day)),
                                                   F.to_date(F.lit(last_day))))
    merged = in_range.groupBy("contentid").agg(
        F.hll_union_agg("viewers_sketch", True).alias("_sketch"))
    return merged.select("contentid", F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0))
                         .cast("double").alias("viewers_estimate"))
