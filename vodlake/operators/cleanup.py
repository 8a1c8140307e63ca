"""Day selection and the two deletes of the daily job: the segment purge and the orphan
manifest delete. Each delete is expressed as the rows it keeps, so storage can replace a
table (or only the affected day partitions) with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.functions.dates import holds_day, holds_day_strict


def filter_day(manifests: DataFrame, day: str) -> DataFrame:
    """Play requests whose datetime text contains ``day`` (pushed to the scan as a
    string-contains filter). NULL never matches."""
    return manifests.where(holds_day(F.col("datetime"), day))


def count_manifests(manifests: DataFrame, day: str) -> DataFrame:
    """One row: the day and its number of play requests, repeats and NULL ids included."""
    return (filter_day(manifests, day).agg(F.count(F.lit(1)).alias("manifests"))
            .select(F.lit(day).alias("day"), F.col("manifests")))


def segment_session_ids(segments: DataFrame) -> DataFrame:
    """Distinct non-NULL session ids of the chunk requests.

    The distinct runs within each task before the shuffle, so a session with thousands of
    chunks (or a faulty player's id holding a tenth of all rows) ships one row per task.
    """
    return segments.select("manifestid").where(F.col("manifestid").isNotNull()).distinct()


def manifests_without_segments(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct non-NULL manifest ids, of any date, that no chunk request refers to."""
    ids = manifests.select("manifestid").where(F.col("manifestid").isNotNull()).distinct()
    return ids.join(segment_session_ids(segments), "manifestid", "left_anti")


def orphans_for_day(manifests: DataFrame, segments: DataFrame, day: str) -> DataFrame:
    """The day's play requests with a non-NULL id that no chunk request of any date carries."""
    day_rows = filter_day(manifests, day).where(F.col("manifestid").isNotNull())
    return day_rows.join(segment_session_ids(segments), "manifestid",
                         "left_anti").select(*manifests.columns)


def delete_orphan_manifests(manifests: DataFrame, segments: DataFrame, day: str) -> DataFrame:
    """The play requests kept once the day's orphans are removed.

    Only the day's rows meet the segment ids: rows of other days, rows with a NULL
    datetime or id, and rows with at least one chunk request pass through.
    """
    in_day = holds_day_strict(F.col("datetime"), day)
    other_days = manifests.where(~in_day)
    day_rows = manifests.where(in_day)
    null_ids = day_rows.where(F.col("manifestid").isNull())
    with_chunks = day_rows.join(segment_session_ids(segments), "manifestid",
                                "left_semi")
    cols = manifests.columns
    return other_days.select(*cols).unionByName(null_ids.select(*cols)) \
                     .unionByName(with_chunks.select(*cols))


def purge_segments(segments: DataFrame, purge_day: str) -> DataFrame:
    """Chunk requests kept after removing those whose datetime contains ``purge_day``.

    Only that one day goes; NULL datetimes stay.
    """
    return segments.where(~holds_day_strict(F.col("datetime"), purge_day))

