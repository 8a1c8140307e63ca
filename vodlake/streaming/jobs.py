"""Structured Streaming jobs: chunk requests and play requests arriving over time.

Each job reads a folder of Parquet files as a stream and handles every micro-batch with
``foreachBatch``, writing the batch's result to a folder named by its epoch (replacing
it). Spark records a batch's input files before running it and re-runs the same batch
after a stop, so a replayed epoch rewrites the same folder: nothing is lost or counted
twice. The checkpoint folder holds the stream's progress; results live in the sink folder.

* Watch time: each batch adds its per-session chunk counts (partially aggregated before
  the shuffle) as a delta; the current count of a session is the sum of its deltas, so
  late chunks simply add to it, however late.
* Requests per minute: a stateful streaming aggregation keeps one count per minute
  (small, bounded state) and each batch writes the minutes it changed; the current count
  of a minute is its value from the latest batch that changed it.
* Catalog enrichment: each batch tries the titles it brings that the catalog lacks and no
  earlier batch tried, once, and appends the ones that load as a catalog batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vodlake.functions.dates import minute_text, valid_minute
from vodlake.functions.ids import strip_id_prefix
from vodlake.operators import catalog
from vodlake.operators.rollup import watch_seconds, with_segment_counts
from vodlake.plans.store import PlaybackStore, is_folder, path_exists
from vodlake.schemas import CATALOG_ROWS

_EPOCH = StructField("epoch", LongType(), True)
_COUNT_DELTAS = StructType([StructField("manifestid", StringType()),
                            StructField("segments", LongType()), _EPOCH])
_MINUTE_UPDATES = StructType([StructField("minute", StringType()),
                              StructField("requests", LongType()), _EPOCH])
_TRIED = StructType([StructField("requested_id", StringType()),
                     StructField("reject_reason", StringType()), *CATALOG_ROWS.fields[1:],
                     _EPOCH])


def stream_table(spark: SparkSession, folder: str, schema: StructType,
                 table: str | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A folder of Parquet files as a stream; new files are picked up as they land.

    ``table`` names a table in the folder, which is either one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if table and is_folder(spark, f"{folder.rstrip('/')}/{table}"):
        folder = f"{folder.rstrip('/')}/{table}"
    elif table:
        reader = reader.option("pathGlobFilter", table)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---- watch time per play request -------------------------------------------------------------

class WatchSecondsStream:
    """Keeps every play request's watch time current as chunk requests stream in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.deltas = f"{self.root}/segment_count_deltas"
        self.checkpoint = f"{self.root}/_checkpoints/segment_counts"

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        counts = batch.where(F.col("manifestid").isNotNull()) \
                      .groupBy("manifestid").agg(F.count(F.lit(1)).alias("segments"))
        counts.write.mode("overwrite").parquet(f"{self.deltas}/epoch={epoch}")

    def start(self, segments_stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        return _start(segments_stream.select("manifestid"), self._handle, self.checkpoint,
                      available_now, processing_time)

    def segment_counts(self) -> DataFrame:
        """Chunk requests per session id over every batch processed so far."""
        return _read_epochs(self.spark, self.deltas, _COUNT_DELTAS) \
            .groupBy("manifestid").agg(F.sum("segments").alias("segments"))

    def watch_seconds(self, manifests: DataFrame) -> DataFrame:
        """Every play request with its current chunk count and watch time."""
        counted = with_segment_counts(manifests, self.segment_counts())
        return counted.select("manifestid", "datetime", "contentid", "segments",
                              watch_seconds(F.col("segments"), F.col("segduration"))
                              .alias("watch_seconds"))


# ---- chunk requests per minute -------------------------------------------------------------

class RequestsPerMinuteStream:
    """Counts chunk requests per minute; late rows correct their own minute."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.updates = f"{self.root}/minute_updates"
        self.checkpoint = f"{self.root}/_checkpoints/requests_per_minute"

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        # Validity is a function of the minute text, so it is tested on the changed groups.
        valid = batch.where(F.col("minute").isNotNull() & valid_minute(F.col("minute")))
        valid.write.mode("overwrite").parquet(f"{self.updates}/epoch={epoch}")

    def start(self, segments_stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        per_minute = (segments_stream
                      .select(minute_text(F.col("datetime")).alias("minute"))
                      .groupBy("minute").agg(F.count(F.lit(1)).alias("requests")))
        writer = per_minute.writeStream.outputMode("update").foreachBatch(self._handle) \
                           .option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def requests_per_minute(self) -> DataFrame:
        """The latest count of every minute seen so far."""
        updates = _read_epochs(self.spark, self.updates, _MINUTE_UPDATES)
        return updates.groupBy("minute").agg(
            F.max_by("requests", "epoch").alias("requests"))


# ---- catalog enrichment as play requests arrive ----------------------------------------------

class CatalogEnrichmentStream:
    """Tries each newly requested, uncatalogued title once as play requests stream in,
    appending the titles that load to the store's catalog and keeping the rejects. ``docs`` is a
    table of documents or the location of each bucket."""

    def __init__(self, store: PlaybackStore, catalog_given: DataFrame, routes: DataFrame,
                 docs: DataFrame | dict[str, str]):
        self.store = store
        self.spark = store.spark
        self.catalog_given = catalog_given
        self.routes = routes
        self.docs = docs
        self.tried = store.path("streamed_titles")
        self.checkpoint = store.path("_checkpoints", "catalog_enrichment")

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        requested = batch.select(strip_id_prefix(F.col("contentid")).alias("content_id")) \
                         .distinct()
        missing = catalog.uncatalogued(requested, self.catalog_given)
        earlier = _read_epochs(self.spark, self.tried, _TRIED) \
            .where(F.col("epoch") < epoch).select("requested_id")
        new = missing.join(earlier, missing["content_id"].eqNullSafe(earlier["requested_id"]),
                           "left_anti")
        candidates = catalog.title_candidates(new, self.routes, self.docs)
        out = f"{self.tried}/epoch={epoch}"
        candidates.write.mode("overwrite").parquet(out)
        tried = self.spark.read.schema(StructType(_TRIED.fields[:-1])).parquet(out)
        self.store.write_catalog_batch(catalog.loaded_titles(tried), f"stream-{epoch}")

    def start(self, manifests_stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        return _start(manifests_stream.select("contentid"), self._handle, self.checkpoint,
                      available_now, processing_time)

    def tried_titles(self) -> DataFrame:
        return _read_epochs(self.spark, self.tried, _TRIED)

    def loaded(self) -> DataFrame:
        """Every title loaded so far, with its requested id (one row per requested id)."""
        return catalog.loaded_titles(self.tried_titles())

    def rejected(self) -> DataFrame:
        return catalog.rejected_titles(self.tried_titles())
