"""Audience segments: viewers grouped by the mix of genres and channels they watch.

Each viewer's playbacks become a vector of shares per genre and channel, and distributed k-means
groups the vectors. Genres and channels are free text, so they are hashed to places in the vector
instead of being listed first.
"""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.session import workspace_dir

HASHED_FEATURES = 256


def _stored(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{workspace_dir(spark)}/vodlake-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def segmented_tastes(playbacks: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Playback rows and watch time per viewer, genre and channel, with the viewer's ``cluster``
    (one of up to ``k``). Playbacks without a viewer are left out."""
    tastes = _stored(playbacks.where(F.col("client").isNotNull())
                     .groupBy("client", "genre", "channel")
                     .agg(F.count(F.lit(1)).alias("playback_rows"),
                          F.sum("watch_seconds").alias("watch_seconds")), "tastes")
    if tastes.isEmpty():
        return tastes.withColumn("cluster", F.lit(0))
    hashed = FeatureHasher(inputCols=["genre", "channel"], outputCol="taste",
                           numFeatures=HASHED_FEATURES).transform(tastes)
    viewers = hashed.groupBy("client").agg(
        Summarizer.mean(F.col("taste"), F.col("playback_rows").cast("double")).alias("features"))
    model = KMeans(k=k, seed=seed, predictionCol="cluster").fit(viewers)
    return _stored(tastes.join(model.transform(viewers).select("client", "cluster"), "client"),
                   "segments")


def segment_profiles(tastes: DataFrame) -> DataFrame:
    """One row per segment of :func:`segmented_tastes`: its viewers, watch time, and the playback
    rows of each genre and channel, most first."""
    def ranked(dimension: str) -> DataFrame:
        order = F.struct((-F.col("n")).alias("n"), F.col(dimension).alias("name"))
        return (tastes.where(F.col(dimension).isNotNull()).groupBy("cluster", dimension)
                .agg(F.sum("playback_rows").alias("n")).groupBy("cluster")
                .agg(F.transform(F.array_sort(F.collect_list(order)), lambda x: F.struct(
                    x["name"].alias("name"), (-x["n"]).alias("playback_rows")))
                    .alias(f"{dimension}s")))

    totals = tastes.groupBy("cluster").agg(
        F.count_distinct("client").alias("viewers"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).alias("watch_seconds"))
    return (totals.join(ranked("genre"), "cluster", "left")
            .join(ranked("channel"), "cluster", "left")
            .select(F.col("cluster").alias("segment"), "viewers", "watch_seconds",
                    *[F.coalesce(c, F.array().cast("array<struct<name:string,playback_rows:bigint>>"))
                      .alias(c) for c in ("genres", "channels")]))


def viewer_taste_clusters(playbacks: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """One row per viewer: ``cluster``, the cluster's most played genre and channel, and the
    viewer's own playback rows and watch time."""
    tastes = segmented_tastes(playbacks, k, seed)
    leading = segment_profiles(tastes).select(
        F.col("segment").alias("cluster"), F.get("genres", F.lit(0))["name"].alias("leading_genre"),
        F.get("channels", F.lit(0))["name"].alias("leading_channel"))
    viewers = tastes.groupBy("client", "cluster").agg(
        F.sum("playback_rows").alias("playback_rows"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).alias("watch_seconds"))
    # There are at most k segments.
    return viewers.join(F.broadcast(leading), "cluster").select(
        "client", "cluster", "leading_genre", "leading_channel", "playback_rows", "watch_seconds")
