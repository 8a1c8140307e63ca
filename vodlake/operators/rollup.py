"""Playback rollup: chunk counts per session, watch time per play request, and the daily
playbacks table with title metadata.

The rollup joins every play request with all chunk requests of its session and with every
catalog row of its title, then counts the chunk rows per group of look-alike requests.
Rather than join the chunk rows themselves, chunks are counted per session first (a
partial aggregation before the shuffle) and the counts summed per group. The result is
the same, repeats included, but the shuffle carries one row per session instead of one
per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlake.functions.dates import days_held, holds_day
from vodlake.functions.ids import strip_id_prefix
from vodlake.operators.joins import CATALOG_BROADCAST_ROWS, broadcast_if_bounded
from vodlake.schemas import CATALOG_VALUE_COLUMNS

# Manifest columns a playback group is keyed on, raw (prefixes still on).
MANIFEST_GROUP_KEYS = ["datetime", "country", "mso", "device", "client", "contentid"]

# Hash values that session ids are told apart by before a shuffle; every task may get them all.
ID_SLOTS = 1 << 22


def watch_seconds(chunks: Column, segduration: Column) -> Column:
    """Chunk count times the chunk length read as an integer (spaces allowed).

    NULL length gives NULL; other non-integer text fails the job, as it should.
    """
    return chunks * segduration.cast("int")


def segment_counts(segments: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """Number of chunk requests per non-NULL session id, any date, repeats counted.

    Chunks are counted within each task before the shuffle, whatever their number.
    ``only_ids`` (rows with a ``manifestid``) then keeps the counts of those sessions.
    """
    return total_counts(segments.select("manifestid", F.lit(1).cast("bigint").alias("segments")),
                        only_ids)


def total_counts(counts: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """The sum of each non-NULL session id's counts (``manifestid``, ``segments``).

    With ``only_ids``, most counts of other sessions are dropped where they are read, by a hash of
    their id, so that the shuffle grows with the wanted sessions and not with all that are stored.
    """
    counts = counts.where(F.col("manifestid").isNotNull())
    if only_ids is None:
        return _sum_counts(counts)
    ids = only_ids.select("manifestid").where(F.col("manifestid").isNotNull()).distinct()
    slot = F.pmod(F.xxhash64("manifestid"), F.lit(ID_SLOTS)).alias("_slot")
    near = counts.select("manifestid", "segments", slot) \
                 .join(F.broadcast(ids.select(slot).distinct()), "_slot", "left_semi")
    return _sum_counts(near).join(ids, "manifestid", "left_semi")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("manifestid").agg(F.sum("segments").alias("segments"))


def with_segment_counts(manifests: DataFrame, counts: DataFrame) -> DataFrame:
    """Each play request with its chunk count (0 for a NULL or unmatched id).

    Requests without an id skip the join, where they would all meet in one task.
    """
    none = F.lit(0).cast("bigint")
    with_id = (manifests.where(F.col("manifestid").isNotNull()).join(counts, "manifestid", "left")
               .withColumn("segments", F.coalesce(F.col("segments"), none)))
    without_id = manifests.where(F.col("manifestid").isNull()).withColumn("segments", none)
    return with_id.unionByName(without_id)


def manifest_watch_seconds(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Watch time of every play request of any date, repeats kept."""
    counted = with_segment_counts(manifests, segment_counts(segments))
    return counted.select("manifestid", "datetime", "contentid", "segments",
                          watch_seconds(F.col("segments"), F.col("segduration"))
                          .alias("watch_seconds"))


def catalog_side(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed for the playback join, broadcast when proven small.

    Popular titles draw a third of all plays, so a shuffle join on the title id would
    pile them onto a few tasks; broadcasting the dimension avoids that shuffle entirely.
    """
    side = catalog.select(F.col("contentid").alias("_catalog_id"), *CATALOG_VALUE_COLUMNS) \
                  .where(F.col("_catalog_id").isNotNull())
    return broadcast_if_bounded(side, CATALOG_BROADCAST_ROWS, source=catalog)


def rollup(manifests: DataFrame, counts: DataFrame, catalog: DataFrame,
           leading_keys: list[str] | None = None) -> DataFrame:
    """Playback rows from play requests, per-session chunk counts and the catalog.

    Groups by ``leading_keys`` plus the raw manifest keys, the ten catalog columns and the
    raw chunk length; NULLs group together and identical output rows stay separate.
    """
    lead = list(leading_keys or [])
    joined = with_segment_counts(manifests, counts)
    cat = catalog_side(catalog)
    joined = joined.join(cat, strip_id_prefix(joined["contentid"]) == cat["_catalog_id"], "left")
    keys = [*lead, *MANIFEST_GROUP_KEYS, *CATALOG_VALUE_COLUMNS, "segduration"]
    grouped = joined.groupBy(*keys).agg(F.sum("segments").alias("_chunks"))
    return grouped.select(
        *lead, "datetime", "country", "mso", "device",
        strip_id_prefix(F.col("client")).alias("client"),
        strip_id_prefix(F.col("contentid")).alias("contentid"),
        *CATALOG_VALUE_COLUMNS,
        watch_seconds(F.col("_chunks"), F.col("segduration")).alias("watch_seconds"))


def daily_playbacks(manifests: DataFrame, segments: DataFrame, catalog: DataFrame,
                    day: str) -> DataFrame:
    """The day's playbacks: one row per group of look-alike play requests, with title
    metadata and watch time. Chunk requests of any date count (sessions cross midnight)."""
    day_rows = manifests.where(holds_day(F.col("datetime"), day))
    counts = segment_counts(segments, only_ids=day_rows)
    return rollup(day_rows, counts, catalog)


def playbacks_for_days(manifests: DataFrame, segments: DataFrame, catalog: DataFrame,
                       days: list[str]) -> DataFrame:
    """:func:`daily_playbacks` for every day of ``days`` at once, each row tagged ``day``.

    One scan and one rollup: each play request is paired with the days its text holds,
    so the result equals the union of the single-day rollups.
    """
    return playbacks_from_counts(manifests, segment_counts(segments), catalog, days)


def playbacks_from_counts(manifests: DataFrame, counts: DataFrame, catalog: DataFrame,
                          days: list[str]) -> DataFrame:
    """:func:`playbacks_for_days` from chunk counts per session id."""
    tagged = (manifests.withColumn("_days", days_held(F.col("datetime"), days))
              .where(F.size("_days") > 0)
              .select(F.explode("_days").alias("day"), *manifests.columns))
    out = rollup(tagged, counts, catalog, leading_keys=["day"])
    return out.withColumn("day", F.to_date("day"))
