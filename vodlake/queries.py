"""Named queries over a delivery folder of raw tables.

Every function takes a Spark session and the folder holding ``<table>.parquet`` for the
five raw tables (``manifests``, ``segments``, ``title_catalog``, ``metadata_docs``,
``channel_routes``), plus optional parameters with the job's defaults, and returns a lazy
DataFrame. Nothing is collected to the driver. Run one from the command line with
``python -m vodlake <query> <folder>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from vodlake.functions import ids, text
from vodlake.functions.dates import day_list, run_dates
from vodlake.operators import (approx, catalog, cleanup, clusters, forecast, reports,
                               rollup, viewing)
from vodlake.plans.daily_job import ABORT_BATCH, KEEP_VALID, DailyJob, RunResult
from vodlake.plans.store import PlaybackStore
from vodlake.schemas import MANIFESTS, PLAYBACK_COLUMNS, SEGMENTS
from vodlake.streaming.jobs import (CatalogEnrichmentStream, RequestsPerMinuteStream,
                                    WatchSecondsStream, stream_table)
from vodlake.sources.tables import Tables, open_tables, table_row_counts

# The processed day and run date the job uses when none is given.
DEFAULT_DAY = "2025-03-15"
DEFAULT_RUN_DATE = "2025-03-16"
DEFAULT_PURGE_DAY = "2025-03-13"
MONTH_START, MONTH_END = "2025-03-01", "2025-03-31"


# ---- scans and day selection -------------------------------------------------------------

def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each raw table, read with its declared schema (fails on a missing or
    retyped column)."""
    t = open_tables(spark, folder)
    for name in t.by_name():
        getattr(t, name)
    return table_row_counts(t)


def filter_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Play requests whose datetime text holds ``day``."""
    return cleanup.filter_day(open_tables(spark, folder).manifests, day)


def count_manifests(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Number of play requests of ``day`` before any cleanup."""
    return cleanup.count_manifests(open_tables(spark, folder).manifests, day)


# ---- cleanup -------------------------------------------------------------------------------

def manifests_without_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids, any date, that no chunk request refers to."""
    t = open_tables(spark, folder)
    return cleanup.manifests_without_segments(t.manifests, t.segments)


def orphans_for_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's play requests that never fetched a chunk."""
    t = open_tables(spark, folder)
    return cleanup.orphans_for_day(t.manifests, t.segments, day)


def delete_orphan_manifests(spark: SparkSession, folder: str,
                            day: str = DEFAULT_DAY) -> DataFrame:
    """The play requests kept after the day's orphans are removed."""
    t = open_tables(spark, folder)
    return cleanup.delete_orphan_manifests(t.manifests, t.segments, day)


def purge_segments(spark: SparkSession, folder: str,
                   purge_day: str = DEFAULT_PURGE_DAY) -> DataFrame:
    """The chunk requests kept after the purge day's are removed."""
    return cleanup.purge_segments(open_tables(spark, folder).segments, purge_day)


# ---- rollup --------------------------------------------------------------------------------

def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of chunk requests per session id."""
    return rollup.segment_counts(open_tables(spark, folder).segments)


def manifest_watch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time of every play request."""
    t = open_tables(spark, folder)
    return rollup.manifest_watch_seconds(t.manifests, t.segments)


def daily_playbacks(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's playbacks with title metadata and watch time."""
    t = open_tables(spark, folder)
    return rollup.daily_playbacks(t.manifests, t.segments, t.title_catalog, day)


# ---- ids -----------------------------------------------------------------------------------

def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client and content ids with their two-character prefix removed."""
    m = open_tables(spark, folder).manifests
    pairs = m.select(F.lit("client").alias("kind"), F.col("client").alias("raw")).unionByName(
        m.select(F.lit("contentid").alias("kind"), F.col("contentid").alias("raw"))).distinct()
    return pairs.withColumn("stripped", ids.strip_id_prefix(F.col("raw")))


def channel_code(spark: SparkSession, folder: str) -> DataFrame:
    """Channel code inside each requested title id."""
    req = catalog.requested_ids(open_tables(spark, folder).manifests)
    return req.withColumn("code", ids.channel_code(F.col("content_id")))


def metadata_object_key(spark: SparkSession, folder: str) -> DataFrame:
    """Object-store location of each requested title's metadata document."""
    t = open_tables(spark, folder)
    return catalog.metadata_object_key_table(t.manifests, t.channel_routes)


# ---- catalog enrichment ------------------------------------------------------------------

def missing_content_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requested title ids the catalog lacks."""
    t = open_tables(spark, folder)
    return catalog.missing_content_ids(t.manifests, t.title_catalog)


def manifests_without_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Play requests of any date whose title is not catalogued."""
    t = open_tables(spark, folder)
    return catalog.manifests_without_catalog(t.manifests, t.title_catalog)


def route_content(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and folder of each missing title, by the channel code in its id."""
    t = open_tables(spark, folder)
    return catalog.route_content(catalog.missing_content_ids(t.manifests, t.title_catalog),
                                 t.channel_routes)


def fetch_metadata_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata object bytes of each routable missing title."""
    t = open_tables(spark, folder)
    missing = catalog.missing_content_ids(t.manifests, t.title_catalog)
    return catalog.fetch_metadata_objects(missing, t.channel_routes, t.metadata_docs)


def decode_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Each object body decoded strictly as UTF-8 (NULL when invalid)."""
    d = open_tables(spark, folder).metadata_docs
    return d.select("object_key", text.decode_utf8(F.col("body")).alias("text"))


def xml_child_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and text of the root's direct-child fields, per document and tag."""
    return catalog.xml_child_fields(open_tables(spark, folder).metadata_docs)


def xml_first_descendant_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and text of the first match at any depth, per document and tag."""
    return catalog.xml_first_descendant_fields(open_tables(spark, folder).metadata_docs)


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's duration text, tokens and seconds."""
    return catalog.duration_table(open_tables(spark, folder).metadata_docs)


def parse_metadata_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Every metadata document parsed into catalog fields or a reject reason."""
    return catalog.parse_metadata_docs(open_tables(spark, folder).metadata_docs)


def _candidates(t: Tables) -> DataFrame:
    missing = catalog.missing_content_ids(t.manifests, t.title_catalog)
    return catalog.title_candidates(missing, t.channel_routes, t.metadata_docs)


def enrich_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows built from the documents of the missing titles that load."""
    return catalog.loaded_titles(_candidates(open_tables(spark, folder)))


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Missing titles that cannot load, with the first reason that applies."""
    return catalog.rejected_titles(_candidates(open_tables(spark, folder)))


def loaded_content_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted list of requested ids the catalog load appends."""
    return catalog.loaded_content_ids(catalog.loaded_titles(_candidates(open_tables(spark, folder))))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Requested, catalogued and missing titles per channel code."""
    t = open_tables(spark, folder)
    return catalog.catalog_coverage(t.manifests, t.title_catalog, t.channel_routes)


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected missing titles per reason and channel code."""
    return catalog.reject_reason_summary(
        catalog.rejected_titles(_candidates(open_tables(spark, folder))))


# ---- monthly reports ---------------------------------------------------------------------

def month_playbacks(spark: SparkSession, folder: str, start: str = MONTH_START,
                    end: str = MONTH_END) -> DataFrame:
    """Playbacks of every day from ``start`` to ``end``, each row tagged with its day."""
    t = open_tables(spark, folder)
    return rollup.playbacks_for_days(t.manifests, t.segments, t.title_catalog,
                                     day_list(start, end))


def watch_time_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Daily watch time per title over the month."""
    return reports.watch_time_by_title(month_playbacks(spark, folder))


def watch_time_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily watch time per catalog channel over the month."""
    return reports.watch_time_by_channel(month_playbacks(spark, folder))


def watch_time_by_country_device(spark: SparkSession, folder: str) -> DataFrame:
    """Daily watch time per viewer country and device over the month."""
    return reports.watch_time_by_country_device(month_playbacks(spark, folder))


def operator_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Playbacks, distinct viewers and watch time per pay-TV operator and day."""
    return reports.operator_daily_report(month_playbacks(spark, folder))


def series_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time per series and season over the month."""
    return reports.series_watch_time(month_playbacks(spark, folder))


def genre_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of a day's watch time."""
    return reports.genre_share_by_day(month_playbacks(spark, folder))


def top_titles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most watched titles of each day, ties included."""
    return reports.top_titles_per_day(month_playbacks(spark, folder))


def distinct_viewers_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers and playback rows per title over the month."""
    return reports.distinct_viewers_per_title(month_playbacks(spark, folder))


def title_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Average share of each title's running time its playbacks cover."""
    return reports.title_completion_rate(month_playbacks(spark, folder))


def viewer_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Playbacks, distinct titles and watch time per viewer and day."""
    return reports.viewer_daily_activity(month_playbacks(spark, folder))


def watch_time_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time per day and hour in which playback started."""
    return reports.watch_time_by_hour(month_playbacks(spark, folder))


def orphan_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's play requests, per device, that never fetched a chunk."""
    t = open_tables(spark, folder)
    return reports.orphan_rate_by_day(t.manifests, t.segments, day_list(MONTH_START, MONTH_END))


def uncatalogued_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's play requests whose title is not catalogued."""
    t = open_tables(spark, folder)
    return reports.uncatalogued_share_by_day(spark, t.manifests, t.title_catalog,
                                             day_list(MONTH_START, MONTH_END))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per day: requests, orphans, playbacks, viewers, watch time."""
    t = open_tables(spark, folder)
    return reports.daily_kpis(spark, t.manifests, t.segments, t.title_catalog,
                              day_list(MONTH_START, MONTH_END))


# ---- data quality --------------------------------------------------------------------------


# ---- viewing habits ------------------------------------------------------------------------

def viewing_sittings(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """When each viewer really watched: unbroken sittings across sessions and titles."""
    t = open_tables(spark, folder)
    return viewing.viewing_sittings(t.manifests, t.segments, gap_minutes)


def series_drop_off(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers of each episode over the month, and how many went on to the next one."""
    return viewing.series_drop_off(month_playbacks(spark, folder))


# ---- approximate ---------------------------------------------------------------------------

def approx_distinct_viewers_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewers per title over the month."""
    return approx.approx_distinct_viewers_per_title(month_playbacks(spark, folder))


def approx_distinct_sessions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions starting on each day of the month."""
    return approx.approx_distinct_sessions_per_day(
        spark, open_tables(spark, folder).manifests, day_list(MONTH_START, MONTH_END))


def approx_watch_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-request watch time per device."""
    t = open_tables(spark, folder)
    return approx.approx_watch_time_percentiles(t.manifests, t.segments,
                                                day_list(MONTH_START, MONTH_END))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles drawing at least one percent of the month's play requests."""
    return approx.approx_top_titles(open_tables(spark, folder).manifests,
                                    day_list(MONTH_START, MONTH_END))


# ---- the stored daily job ------------------------------------------------------------------

def _store(spark: SparkSession, name: str, root: str | None) -> PlaybackStore:
    """The store at ``root``, or a new one in the shared working folder."""
    return PlaybackStore(spark, root) if root else PlaybackStore.in_workspace(spark, name)


def _new_store(spark: SparkSession, folder: str, name: str,
               root: str | None = None) -> tuple[Tables, PlaybackStore]:
    """A store loaded with the delivery's tables; one at ``root`` is loaded only once."""
    t = open_tables(spark, folder)
    store = _store(spark, name, root)
    if not store.is_loaded():
        store.ingest(t)
    return t, store


def _raise_on_error(result: RunResult) -> RunResult:
    failed = result.summary.where(F.col("error").isNotNull()).select("error").first()
    if failed is not None:
        raise RuntimeError(f"daily job for {result.run_date} failed: {failed['error']}")
    return result


def run_job(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
            on_error: str = ABORT_BATCH, name: str = "daily-job") -> RunResult:
    """Load the delivery into a fresh store and run the daily job for ``run_date``. A failure
    is reported in the summary."""
    t, store = _new_store(spark, folder, name)
    job = DailyJob(store, t.channel_routes, t.metadata_docs, on_error)
    return job.run(run_date)


def daily_job(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The whole daily job; one failing title discards the catalog load. Returns the
    processed day's playbacks as stored."""
    return _raise_on_error(run_job(spark, folder, run_date, ABORT_BATCH)).playbacks


def daily_job_keep_valid_titles(spark: SparkSession, folder: str,
                                run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily job with a per-title catalog load: good titles load, failing ones are
    kept with their reason. Returns the processed day's playbacks as stored."""
    return _raise_on_error(run_job(spark, folder, run_date, KEEP_VALID,
                                   "daily-job-keep-valid")).playbacks


def run_summary(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The summary row of a daily job run (also stored as one JSON text in the run log)."""
    return run_job(spark, folder, run_date, ABORT_BATCH, "run-summary").summary


def backfill_daily_job(spark: SparkSession, folder: str, first_run_date: str = "2025-03-02",
                       last_run_date: str = "2025-04-01", root: str | None = None) -> DataFrame:
    """The daily job for every run date of a range, in order, each on the tables the
    previous run left; the playbacks of every run, tagged with its run date. Called again with
    the same store folder ``root``, it goes on from the first date not finished."""
    t, store = _new_store(spark, folder, "backfill", root)
    job = DailyJob(store, t.channel_routes, t.metadata_docs, ABORT_BATCH)
    for result in job.backfill(first_run_date, last_run_date):
        _raise_on_error(result)
    days = [run_dates(d)[1] for d in day_list(first_run_date, last_run_date)]
    pb = store.playbacks().where(F.col("day").isin([F.to_date(F.lit(d)) for d in days]))
    return pb.select(F.date_add("day", 1).alias("run_date"), *PLAYBACK_COLUMNS)


def write_playbacks_partition(spark: SparkSession, folder: str,
                              days: tuple[str, ...] = ("2025-03-14", "2025-03-15",
                                                       "2025-03-14")) -> DataFrame:
    """Write daily playbacks into a day-partitioned table, day by day (a repeated day
    replaces its rows), and read the table back."""
    t = open_tables(spark, folder)
    store = PlaybackStore.in_workspace(spark, "playbacks")
    for day in days:
        store.write_playbacks(
            rollup.daily_playbacks(t.manifests, t.segments, t.title_catalog, day), day)
    return store.playbacks()


def append_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Append the titles the catalog load builds to the stored catalog; the catalog as
    stored afterwards."""
    t, store = _new_store(spark, folder, "catalog")
    store.write_catalog_batch(catalog.loaded_titles(_candidates(t)), "appended")
    return store.title_catalog()


def purge_segments_stored(spark: SparkSession, folder: str,
                          purge_day: str = DEFAULT_PURGE_DAY) -> DataFrame:
    """Purge one day from a stored segments table (rewriting only the partitions that can
    hold it) and read the table back."""
    _, store = _new_store(spark, folder, "purge")
    store.purge_segments(purge_day)
    return store.segments()


def delete_orphan_manifests_stored(spark: SparkSession, folder: str,
                                   day: str = DEFAULT_DAY) -> DataFrame:
    """Delete the day's orphans from a stored manifests table and read the table back."""
    _, store = _new_store(spark, folder, "orphans")
    store.delete_orphan_manifests(day)
    return store.manifests()


# ---- streams -------------------------------------------------------------------------------

# Called again with the same folder ``root``, a stream goes on where it stopped.

def streaming_watch_seconds(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """Watch time of every play request, kept current while chunk requests stream in from
    the delivery's segments files; returns the result once the files are processed."""
    t = open_tables(spark, folder)
    job = WatchSecondsStream(spark, _store(spark, "watch-stream", root).root)
    job.start(stream_table(spark, folder, SEGMENTS, "segments.parquet")).awaitTermination()
    return job.watch_seconds(t.manifests)


def streaming_requests_per_minute(spark: SparkSession, folder: str,
                                  root: str | None = None) -> DataFrame:
    """Chunk requests per minute, counted as the segments files stream in."""
    job = RequestsPerMinuteStream(spark, _store(spark, "minute-stream", root).root)
    job.start(stream_table(spark, folder, SEGMENTS, "segments.parquet")).awaitTermination()
    return job.requests_per_minute()


def streaming_catalog_enrichment(spark: SparkSession, folder: str,
                                 root: str | None = None) -> DataFrame:
    """Each missing title tried once as play requests stream in; the titles loaded."""
    t = open_tables(spark, folder)
    store = _store(spark, "catalog-stream", root)
    job = CatalogEnrichmentStream(store, t.title_catalog, t.channel_routes, t.metadata_docs)
    job.start(stream_table(spark, folder, MANIFESTS, "manifests.parquet")).awaitTermination()
    return job.loaded()


# ---- forecasting and segmentation ----------------------------------------------------------

def title_demand_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Plays and watch time per title for the week after the month, from a linear trend
    and day-of-week offsets fitted to the month's daily playbacks."""
    return forecast.title_demand_forecast(spark, month_playbacks(spark, folder), MONTH_START,
                                          MONTH_END, horizon)


def title_demand_forecast_accuracy(spark: SparkSession, folder: str,
                                   history_end: str = "2025-03-24") -> DataFrame:
    """The title demand forecast measured on the week after ``history_end``, which it never saw."""
    path = PlaybackStore.in_workspace(spark, "forecast").path("scored")
    forecast.forecast_against_plays(spark, month_playbacks(spark, folder), MONTH_START,
                                    history_end).write.parquet(path)
    return forecast.with_errors(spark.read.parquet(path))


def viewer_taste_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Viewers grouped by the genres and channels they watch over the month."""
    return clusters.viewer_taste_clusters(month_playbacks(spark, folder), k)


def viewer_taste_clusters_profile(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Each audience segment in one row: size, watch time, leading genres and channels."""
    return clusters.segment_profiles(clusters.segmented_tastes(month_playbacks(spark, folder), k))


def approx_viewers_from_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers per title over the month, estimated by merging per-day sketches."""
    sketches = approx.daily_viewer_sketches(month_playbacks(spark, folder))
    return approx.merge_viewer_sketches(sketches, MONTH_START, MONTH_END)


def viewer_retention_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly viewer cohorts over the month and how many of each return in later weeks."""
    return reports.viewer_retention_by_week(open_tables(spark, folder).manifests,
                                            day_list(MONTH_START, MONTH_END))
