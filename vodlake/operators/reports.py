"""Monthly and daily reports over playbacks and play requests.

Most reports start from the playbacks of every day of a range, computed in one pass by
:func:`vodlake.operators.rollup.playbacks_for_days`, and aggregate them further. Sums
ignore NULL watch times and are NULL when every value is NULL, as SQL's SUM is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vodlake.functions.dates import days_held, start_hour
from vodlake.functions.ids import strip_id_prefix
from vodlake.operators.catalog import catalog_ids
from vodlake.operators.cleanup import segment_session_ids
from vodlake.operators.rollup import rollup, segment_counts


def day_frame(spark: SparkSession, days: list[str]) -> DataFrame:
    """A calendar of the given days (``day`` date), so days without rows still appear."""
    return spark.createDataFrame([(d,) for d in days], "day string") \
                .select(F.to_date("day").alias("day"))


def requests_by_day(manifests: DataFrame, days: list[str]) -> DataFrame:
    """Play requests paired with each day of ``days`` that their text holds (``day`` date)."""
    return (manifests.withColumn("_days", days_held(F.col("datetime"), days))
            .where(F.size("_days") > 0)
            .select(F.explode("_days").alias("day"), *manifests.columns)
            .withColumn("day", F.to_date("day")))


def with_orphan_flag(requests: DataFrame, segments: DataFrame | None = None,
                     counts: DataFrame | None = None) -> DataFrame:
    """Adds ``_orphan``: a non-NULL id that no chunk request of any date carries.

    Pass per-session ``counts`` (from :func:`vodlake.operators.rollup.segment_counts`)
    instead of ``segments`` to reuse an aggregation another part of the query needs.
    """
    if counts is not None:
        seg = counts.select("manifestid", F.lit(True).alias("_has_chunks"))
    else:
        seg = segment_session_ids(segments).withColumn("_has_chunks", F.lit(True))
    joined = requests.join(seg, "manifestid", "left")
    return joined.withColumn(
        "_orphan", F.col("manifestid").isNotNull() & F.col("_has_chunks").isNull())


def _sum_watch() -> Column:
    return F.sum("watch_seconds").alias("watch_seconds")


def _rows() -> Column:
    return F.count(F.lit(1)).alias("playback_rows")


def watch_time_by_title(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", "contentid").agg(_rows(), _sum_watch())


def watch_time_by_channel(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", "channel").agg(_rows(), _sum_watch())


def watch_time_by_country_device(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", "country", "device").agg(_rows(), _sum_watch())


def operator_daily_report(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", "mso").agg(
        _rows(), F.count_distinct("client").alias("viewers"), _sum_watch())


def series_watch_time(playbacks: DataFrame) -> DataFrame:
    episodes = playbacks.where(F.col("contenttype") == "episode")
    return episodes.groupBy("serietitle", "season").agg(
        _rows(), F.count_distinct("episode").alias("episodes"), _sum_watch())


def genre_share_by_day(playbacks: DataFrame) -> DataFrame:
    per_genre = playbacks.groupBy("day", "genre").agg(
        F.coalesce(F.sum("watch_seconds"), F.lit(0).cast("bigint")).alias("watch_seconds"))
    totals = per_genre.groupBy("day").agg(F.sum("watch_seconds").alias("_day_total"))
    out = per_genre.join(totals, "day")
    return out.select("day", "genre", "watch_seconds",
                      F.when(F.col("_day_total") != 0,
                             F.col("watch_seconds") / F.col("_day_total")).alias("share"))


def top_titles_per_day(playbacks: DataFrame, k: int = 10) -> DataFrame:
    """Titles ranked by the day's watch time, ties sharing a rank; ranks 1 to ``k``.

    The rank filter lets Spark keep only each partition's top rows before the window's
    shuffle, so a day's full title list never gathers in one task.
    """
    totals = (playbacks.where(F.col("contentid").isNotNull())
              .groupBy("day", "contentid").agg(F.sum("watch_seconds").alias("watch_seconds"))
              .where(F.col("watch_seconds").isNotNull()))
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("watch_seconds"))))
    return ranked.where(F.col("rank") <= k).select("day", "contentid", "watch_seconds",
                                                   F.col("rank").cast("int"))


def distinct_viewers_per_title(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("contentid").agg(F.count_distinct("client").alias("viewers"),
                                              _rows())


def title_completion_rate(playbacks: DataFrame) -> DataFrame:
    watched = playbacks.where(F.col("watch_seconds").isNotNull() & (F.col("duration") > 0))
    per_title = watched.groupBy("contentid", "duration").agg(_rows(), _sum_watch())
    return per_title.withColumn(
        "completion",
        F.col("watch_seconds") / (F.col("duration") * F.col("playback_rows")).cast("double"))


def viewer_daily_activity(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", "client").agg(
        _rows(), F.count_distinct("contentid").alias("titles"), _sum_watch())


def watch_time_by_hour(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("day", start_hour(F.col("datetime")).alias("hour")) \
                    .agg(_rows(), _sum_watch())


def orphan_rate_by_day(manifests: DataFrame, segments: DataFrame, days: list[str]) -> DataFrame:
    flagged = with_orphan_flag(requests_by_day(manifests, days), segments)
    per = flagged.groupBy("day", "device").agg(F.count(F.lit(1)).alias("requests"),
                                               F.count_if(F.col("_orphan")).alias("orphans"))
    return per.withColumn("orphan_share", F.col("orphans") / F.col("requests"))


def uncatalogued_share_by_day(spark: SparkSession, manifests: DataFrame, catalog: DataFrame,
                              days: list[str]) -> DataFrame:
    reqs = requests_by_day(manifests, days)
    ids = catalog_ids(catalog)
    flagged = reqs.join(ids, strip_id_prefix(reqs["contentid"]) == ids["_catalog_id"], "left")
    per_day = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_catalog_id").isNull()).alias("uncatalogued"))
    out = day_frame(spark, days).join(per_day, "day", "left")
    requests = F.coalesce(F.col("requests"), F.lit(0).cast("bigint"))
    uncatalogued = F.coalesce(F.col("uncatalogued"), F.lit(0).cast("bigint"))
    return out.select("day", requests.alias("requests"), uncatalogued.alias("uncatalogued"),
                      F.when(requests > 0, uncatalogued / requests).alias("share"))


def daily_kpis(spark: SparkSession, manifests: DataFrame, segments: DataFrame,
               catalog: DataFrame, days: list[str]) -> DataFrame:
    """Requests, orphans, playback rows, viewers and watch time for every day of ``days``.

    The chunk count per session is aggregated once and serves both the orphan flags and
    the playback rollup.
    """
    counts = segment_counts(segments)
    requests = requests_by_day(manifests, days)
    flagged = with_orphan_flag(requests, counts=counts)
    playbacks = rollup(requests, counts, catalog, leading_keys=["day"])
    reqs = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                      F.count_if(F.col("_orphan")).alias("orphans"))
    plays = playbacks.groupBy("day").agg(_rows(), F.count_distinct("client").alias("viewers"),
                                         _sum_watch())
    zero = F.lit(0).cast("bigint")
    out = day_frame(spark, days).join(reqs, "day", "left").join(plays, "day", "left")
    return out.select("day",
                      F.coalesce("requests", zero).alias("requests"),
                      F.coalesce("orphans", zero).alias("orphans"),
                      F.coalesce("playback_rows", zero).alias("playback_rows"),
                      F.coalesce("viewers", zero).alias("viewers"),
                      "watch_seconds")


def viewer_retention_by_week(manifests: DataFrame, days: list[str]) -> DataFrame:
    """Weekly retention: viewers grouped by the week (starting Monday) of their first play
    request in ``days``, and how many of each cohort request a title in each later week.

    Requests are reduced to distinct (viewer, week) pairs before anything is joined, so a
    viewer with thousands of requests weighs one row per week.
    """
    reqs = requests_by_day(manifests, days)
    weeks = (reqs.select(strip_id_prefix(F.col("client")).alias("client"),
                         F.date_trunc("week", F.col("day")).cast("date").alias("week"))
             .where(F.col("client").isNotNull()).distinct())
    first = weeks.groupBy("client").agg(F.min("week").alias("cohort_week"))
    per_week = weeks.join(first, "client").groupBy("cohort_week", "week") \
                    .agg(F.count(F.lit(1)).alias("viewers"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_viewers"))
    return per_week.join(sizes, "cohort_week").select(
        "cohort_week", "week", "viewers", "cohort_viewers",
        (F.col("viewers") / F.col("cohort_viewers")).alias("retention"))
