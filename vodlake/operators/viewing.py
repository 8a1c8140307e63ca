"""How viewers move through time and through series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vodlake.functions.dates import leading_date, leading_second
from vodlake.functions.ids import strip_id_prefix


def _seconds(time: Column) -> Column:
    """Seconds since 1970 of ``YYYY-MM-DD HH:MM:SS`` text, without a time zone."""
    hours, minutes, seconds = (F.substring(time, at, 2).cast("long") for at in (12, 15, 18))
    return F.unix_date(leading_date(time)) * 86400 + hours * 3600 + minutes * 60 + seconds


def viewing_sittings(manifests: DataFrame, segments: DataFrame,
                     gap_minutes: int = 30) -> DataFrame:
    """Unbroken sittings of each viewer: chunks at most ``gap_minutes`` apart, over all sessions.

    Sessions that several viewers share, or whose viewer is unknown in some row, are left out. Chunks
    of one session within one gap's length always belong together, so they are counted as one row
    before any join; a faulty player's chunks then weigh no more than a long session.
    """
    gap = gap_minutes * 60
    requests = (manifests.where(F.col("manifestid").isNotNull())
                .select("manifestid", strip_id_prefix(F.col("client")).alias("client"),
                        strip_id_prefix(F.col("contentid")).alias("title")).distinct())
    owned = (requests.groupBy("manifestid")
             .agg(F.min("client").alias("client"), F.max("client").alias("_last"),
                  F.count_if(F.col("client").isNull()).alias("_unknown"),
                  F.min("title").alias("first_title"))
             .where("client = _last AND _unknown = 0").drop("_last", "_unknown"))
    blocks = (segments.select("manifestid", leading_second(F.col("datetime")).alias("time"))
              .where(F.col("manifestid").isNotNull() & F.col("time").isNotNull())
              .groupBy("manifestid", F.floor(_seconds(F.col("time")) / gap).alias("_block"))
              .agg(F.min("time").alias("started"), F.max("time").alias("ended"),
                   F.count(F.lit(1)).alias("chunks")))

    in_order = Window.partitionBy("client").orderBy("started")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = _seconds(F.col("started")) - _seconds(F.col("_before")) > gap
    sitting = F.sum(F.when(apart, 1).otherwise(0)).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))
    sessions = (blocks.join(owned, "manifestid").withColumn("_before", before)
                .withColumn("_sitting", sitting)
                .groupBy("client", "_sitting", "manifestid", "first_title")
                .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                     F.sum("chunks").alias("chunks")))

    # A session has a row for each of its titles here; its chunks count in the first one only.
    titles = requests.where(F.col("title").isNotNull()).select("manifestid", "title").distinct()
    counts_here = F.col("title").isNull() | (F.col("title") == F.col("first_title"))
    return (sessions.join(titles, "manifestid", "left").groupBy("client", "_sitting")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.count_distinct("manifestid").alias("sessions"),
                 F.count_distinct("title").alias("titles"),
                 F.sum(F.when(counts_here, F.col("chunks"))).alias("chunks"))
            .drop("_sitting"))


def series_drop_off(playbacks: DataFrame) -> DataFrame:
    """Viewers of each episode, and how many of them went on to the series' next one.

    ``playbacks`` carries ``day``. Only episodes with a numeric season and number count.
    """
    def number(name: str) -> Column:
        return F.when(F.col(name).rlike(r"^[0-9]{1,9}\z"), F.col(name).cast("int")).alias(name)

    watched = (playbacks.where("contenttype = 'episode' AND watch_seconds > 0")
               .select("serietitle", number("season"), number("episode"), "client", "day")
               .dropna())
    views = (watched.groupBy("serietitle", "season", "episode", "client")
             .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))

    # The viewer's own next episode. It is the series' next one or lies beyond it.
    place = F.struct("season", "episode")
    own = Window.partitionBy("serietitle", "client").orderBy("season", "episode")
    moves = (views.select("serietitle", "season", "episode", F.lead(place).over(own).alias("to"),
                          (F.lead("last_day").over(own) >= F.col("first_day")).alias("later"))
             .groupBy("serietitle", "season", "episode", "to")
             .agg(F.count(F.lit(1)).alias("viewers"), F.count_if("later").alias("continued")))
    episodes = moves.groupBy("serietitle", "season", "episode").agg(
        F.sum("viewers").alias("viewers"), F.min("to").alias("nearest"),
        F.min_by("continued", "to").alias("continued"))
    following = F.lead(place).over(Window.partitionBy("serietitle").orderBy("season", "episode"))
    return episodes.withColumn("next", following).select(
        "serietitle", "season", "episode", "viewers", F.col("next.season").alias("next_season"),
        F.col("next.episode").alias("next_episode"),
        F.when(F.col("next") == F.col("nearest"), F.col("continued")).otherwise(0)
        .alias("continued"))
