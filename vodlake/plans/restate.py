"""Correcting days that are published already.

Chunk requests arrive after the daily run, and titles are loaded later than they are played. A
restatement computes past days anew from the stored tables, compares them with what was published,
and replaces only the days that differ.

It works like the daily job: the new days and the report are staged first, then only the folders
of changed days are replaced. Called again under the same name after a stop, a restatement goes on
from what is staged, so it ends with the same tables and the same report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType)

from vodlake.operators import catalog, rollup
from vodlake.plans.store import PlaybackStore, committed
from vodlake.schemas import PLAYBACK_COLUMNS, PLAYBACKS

_FIGURES = ["rows", "watch_seconds", "uncatalogued"]
REPORT = StructType([StructField("day", DateType()),
                     *[StructField(f"{figure}_{side}", LongType())
                       for figure in _FIGURES for side in ("before", "after")],
                     StructField("changed", BooleanType())])
_STAGED = StructType([*PLAYBACKS.fields, StructField("day", StringType())])


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of a row as a decimal. NULLs count, though Spark's hash skips them."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")


def day_figures(playbacks: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per ``day``: the figures of the report, and a fingerprint of its rows.

    The fingerprint adds up two hashes of every row, so it does not depend on their order, repeats
    count, and only one row per task and day is shuffled.
    """
    ids = catalog.catalog_ids(titles)
    marked = playbacks.join(ids, playbacks["contentid"] == ids["_catalog_id"], "left")
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("watch_seconds").alias("watch_seconds"),
        F.count_if(F.col("_catalog_id").isNull()).alias("uncatalogued"),
        F.struct(*[F.sum(row_hash(PLAYBACK_COLUMNS, seed)) for seed in (1, 2)])
        .alias("fingerprint"))


def restate_playbacks(store: PlaybackStore, name: str, days: list[str],
                      titles_before: DataFrame) -> DataFrame:
    """Compute ``days`` anew, replace the published ones that differ, and report on each.

    ``titles_before`` is the catalog that the published days were computed with; it only serves to
    count their uncatalogued rows. The report has a row per day: the figures ``before`` and
    ``after``, and whether the day ``changed``. Days up to the last purged one are refused: some of
    their chunk requests are gone, and their watch time would be lost.
    """
    spark, folder = store.spark, store.path("restatements", name)
    too_old = [d for d in days if d <= max(store.purged_days(), default="")]
    if too_old:
        raise ValueError(f"chunk requests of {', '.join(too_old)} may have been purged")
    if not committed(spark, f"{folder}/report"):
        rollup.playbacks_from_counts(
            store.manifests(), rollup.total_counts(store.session_counts_partitioned()),
            store.title_catalog(), days) \
            .withColumn("day", F.col("day").cast("string")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy("day").parquet(f"{folder}/playbacks")
        all_days = spark.createDataFrame([(d,) for d in days], "day string") \
                        .select(F.to_date("day").alias("day"))
        report = all_days
        for side, playbacks, titles in (
                ("before", store.playbacks(), titles_before),
                ("after", _staged(store, folder).withColumn("day", F.to_date("day")),
                 store.title_catalog())):
            # Each side is a job of its own: in one plan, Spark takes two readings of a folder for the
            # same, even if files were added in between.
            figures = day_figures(playbacks, titles)
            figures.write.mode("overwrite").parquet(f"{folder}/{side}")
            figures = spark.read.schema(figures.schema).parquet(f"{folder}/{side}")
            report = report.join(figures.select("day", *[F.col(c).alias(f"{c}_{side}")
                                                         for c in [*_FIGURES, "fingerprint"]]),
                                 "day", "left")
        none = {f"{c}_{side}": 0 for c in ("rows", "uncatalogued") for side in ("before", "after")}
        report.fillna(none).withColumn("changed", ~F.col("fingerprint_before").eqNullSafe(
            F.col("fingerprint_after"))).select(*REPORT.fieldNames()) \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/report")
    report = spark.read.schema(REPORT).parquet(f"{folder}/report")
    if not committed(spark, f"{folder}/done"):
        changed = report.where("changed").select(F.col("day").cast("string"), "rows_after").collect()
        store.replace_playback_days(_staged(store, folder), [day for day, _ in changed],
                                    emptied=[day for day, rows in changed if not rows])
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/done")
    return report


def _staged(store: PlaybackStore, folder: str) -> DataFrame:
    return store.spark.read.schema(_STAGED).parquet(f"{folder}/playbacks")
