"""A folder of Parquet tables that the daily job reads and rewrites.

Layout below the store root:

``manifests/day_key=*/batch=*/``, ``segments/day_key=*/batch=*/``
    Raw requests, partitioned by the day their ``datetime`` text holds, then by delivery.
    ``day_key`` is that text's only ``YYYY-MM-DD`` shaped substring, ``__multi__`` when it
    holds several and ``__none__`` when it holds none (NULL or junk). A row holds day P
    exactly when it lives in partition P, or in ``__multi__`` and contains P, so a delete by
    day rewrites two small partitions instead of the whole table. ``batch`` names the
    delivery that brought the rows (``merged`` once a delete has rewritten the day), so
    sending a delivery again replaces its rows instead of adding them twice.
``session_counts/day_key=*/batch=*/``
    Chunk requests counted per session and day. Each folder holds the counts of the segments
    folder of the same name and is replaced together with it, so the counts follow deliveries
    and deletes without counting other rows again.
``settled/manifests/``, ``settled/segments/``
    The days of each delivery that a delete has rewritten. Sent again, the delivery leaves
    these days alone: its rows are in ``merged`` already, without the deleted ones.
``title_catalog/batch=*/``
    The catalog: the initial load as ``batch=base`` and one batch per run that loaded
    titles, so an append can be repeated without adding rows twice.
``refreshed_catalogs/<number>/batch=*/``
    The catalog after a refresh, in the same form. The last complete one takes the place of
    ``title_catalog``; earlier ones are no longer read.
``playbacks/day=*/``
    Daily playbacks; writing a day replaces that day's folder only.
``catalog_rejects/run_date=*/``, ``run_log/run_date=*/``, ``failed_runs/run_date=*/``
    Per-run outputs. A run counts as done once its ``run_log`` partition exists.
``_staging/<run_date>/``, ``_deletes/<table>/<day>-*/``
    The results of a run, or the rows that a single delete keeps, before they are published.

Every write replaces one folder, so repeating a step after a stop leaves the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from vodlake.schemas import (CATALOG_COLUMNS, CATALOG_REJECTS, MANIFEST_COLUMNS, MANIFESTS,
                             PLAYBACK_COLUMNS, PLAYBACKS, SEGMENTS, TITLE_CATALOG)
from vodlake.functions.dates import leading_date, run_dates
from vodlake.session import workspace_dir
from vodlake.sources.tables import Tables

MULTI_DAY = "__multi__"
NO_DAY = "__none__"
BASE_BATCH = "base"
MERGED_BATCH = "merged"

_REQUESTS = {"manifests": MANIFESTS, "segments": SEGMENTS}
SESSION_COUNTS = StructType([StructField("manifestid", StringType()), StructField("day", DateType()),
                             StructField("segments", LongType())])
_SETTLED = StructType([StructField("day_key", StringType()), StructField("batch", StringType())])

_DATE_LIKE_ANYWHERE = r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"


def day_key(datetime_col: Column) -> Column:
    """The partition a row of a day-partitioned table lives in (see module notes)."""
    found = F.array_distinct(F.regexp_extract_all(datetime_col, F.lit(_DATE_LIKE_ANYWHERE),
                                                  F.lit(1)))
    n = F.coalesce(F.size(found), F.lit(0))
    # Nearly all texts start with a date and have no hyphen left for another one, which spares them
    # the search at every position.
    only_date_leads = leading_date(datetime_col).isNotNull() & (F.locate("-", datetime_col, 9) == 0)
    return (F.when(only_date_leads, F.substring(datetime_col, 1, 10))
            .when(n == 1, F.element_at(found, 1))
            .when(n > 1, F.lit(MULTI_DAY))
            .otherwise(F.lit(NO_DAY)))


def count_sessions(segments: DataFrame, *keys: str) -> DataFrame:
    """Chunk requests per session id and leading date of their time (NULL if it has none)."""
    return segments.groupBy("manifestid", leading_date(F.col("datetime")).alias("day"), *keys) \
                   .agg(F.count(F.lit(1)).alias("segments"))


def _with_partition(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields, StructField(name, StringType(), True)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class PlaybackStore:
    """The job's tables under one root folder (see module notes for the layout)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_workspace(cls, spark: SparkSession, name: str) -> PlaybackStore:
        """A new, empty store in the cluster's shared working folder."""
        return cls(spark, f"{workspace_dir(spark)}/vodlake-{name}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # ---- loading -------------------------------------------------------------------------

    def is_loaded(self) -> bool:
        """True once :meth:`ingest` has finished."""
        return committed(self.spark, self.path("title_catalog", f"batch={BASE_BATCH}"))

    def ingest(self, tables: Tables) -> None:
        """Load a delivery's manifests, segments and catalog into a store that has none yet, or
        only part of them after a stop."""
        if self.is_loaded():
            raise FileExistsError(f"{self.root} is loaded already")
        self.add_delivery(tables.manifests, tables.segments, BASE_BATCH)
        tables.title_catalog.select(*CATALOG_COLUMNS).write.mode("overwrite") \
            .option("partitionOverwriteMode", "static") \
            .parquet(self.path("title_catalog", f"batch={BASE_BATCH}"))

    def add_delivery(self, manifests: DataFrame | None, segments: DataFrame | None,
                     batch: str) -> None:
        """Add newly delivered play and chunk requests as delivery ``batch``.

        Each (day, delivery) folder is replaced as a whole, so sending the same delivery
        again after a stop leaves one copy. Days of it that a delete has rewritten since stay
        as they are. Run deliveries between daily runs; one that stopped after it had computed its
        results is completed first, as these replace whole days.
        """
        from vodlake.plans.daily_job import publish_staged_runs

        self.finish_deletes()
        publish_staged_runs(self)
        writes = []
        for name, df in (("manifests", manifests), ("segments", segments)):
            if df is None:
                continue
            df = df.withColumn("day_key", day_key(F.col("datetime")))
            if path_exists(self.spark, self.path("settled", name)):
                settled = self.spark.read.schema(_SETTLED).parquet(self.path("settled", name))
                df = df.join(settled.where(F.col("batch") == batch), "day_key", "left_anti")
            writes.append((name, df))
            if name == "segments":
                writes.append(("session_counts", count_sessions(df, "day_key")))
        # The tables have separate folders, so the last tasks of one write overlap with the next.
        with ThreadPoolExecutor(max_workers=3) as pool:
            for future in [pool.submit(self._write_delivery, *write, batch) for write in writes]:
                future.result()

    def _write_delivery(self, name: str, rows: DataFrame, batch: str) -> None:
        # Sorting within each task (no shuffle) keeps one open file per task at a time;
        # a shuffle on the day would send a whole day to a single task.
        (rows.withColumn("batch", F.lit(batch))
             .sortWithinPartitions("day_key")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day_key", "batch").parquet(self.path(name)))

    # ---- reading -------------------------------------------------------------------------

    def _read_partitioned(self, name: str, schema: StructType, *keys: str) -> DataFrame:
        full = schema
        for key in keys:
            full = _with_partition(full, key)
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def manifests_partitioned(self) -> DataFrame:
        """Manifests with their ``day_key`` partition column."""
        return self._read_partitioned("manifests", MANIFESTS, "day_key", "batch").drop("batch")

    def segments_partitioned(self) -> DataFrame:
        """Segments with their ``day_key`` partition column."""
        return self._read_partitioned("segments", SEGMENTS, "day_key", "batch").drop("batch")

    def manifests(self) -> DataFrame:
        return self.manifests_partitioned().select(*MANIFEST_COLUMNS)

    def segments(self) -> DataFrame:
        return self.segments_partitioned().select("manifestid", "datetime")

    def session_counts_partitioned(self) -> DataFrame:
        """Kept chunk counts with their ``day_key``; a session and day can have several rows."""
        return self._read_partitioned("session_counts", SESSION_COUNTS, "day_key", "batch") \
                   .drop("batch")

    def session_counts(self) -> DataFrame:
        """Chunk requests stored per session id and day."""
        return self.session_counts_partitioned().groupBy("manifestid", "day") \
                   .agg(F.sum("segments").alias("segments"))

    def _catalog(self) -> str:
        """The folder of the current catalog, below the root."""
        done = [int(n) for n in list_dirs(self.spark, self.path("refreshed_catalogs"))
                if committed(self.spark, self.path("refreshed_catalogs", n, f"batch={BASE_BATCH}"))]
        return f"refreshed_catalogs/{max(done)}" if done else "title_catalog"

    def title_catalog(self) -> DataFrame:
        return self._read_partitioned(self._catalog(), TITLE_CATALOG, "batch") \
                   .select(*CATALOG_COLUMNS)

    def playbacks(self) -> DataFrame:
        """All stored playbacks with their ``day`` (date)."""
        df = self._read_partitioned("playbacks", PLAYBACKS, "day")
        return df.select(F.to_date("day").alias("day"), *PLAYBACK_COLUMNS)

    def catalog_rejects(self) -> DataFrame:
        df = self._read_partitioned("catalog_rejects", CATALOG_REJECTS, "run_date")
        return df.select(F.to_date("run_date").alias("run_date"), "requested_id",
                         "reject_reason")

    @staticmethod
    def partitions_holding(day: str) -> Column:
        """Partitions that can hold rows whose text contains ``day``."""
        return F.col("day_key").isin(day, MULTI_DAY)

    # ---- writing -------------------------------------------------------------------------

    def replace_day_partitions(self, name: str, rows: DataFrame, keys: list[str]) -> None:
        """Replace partitions ``keys`` of a day-partitioned table with ``rows`` (which carry
        ``day_key``); a partition with no rows left becomes empty."""
        settled = [(key, unquote(folder.removeprefix("batch="))) for key in keys
                   for folder in list_dirs(self.spark, self.path(name, f"day_key={key}"))
                   if folder.startswith("batch=") and folder != f"batch={MERGED_BATCH}"]
        if settled:
            self.spark.createDataFrame(settled, _SETTLED).coalesce(1) \
                .write.mode("append").parquet(self.path("settled", name))
        for key in keys:
            part = rows.where(F.col("day_key") == key).drop("day_key") \
                       .withColumn("batch", F.lit(MERGED_BATCH))
            # Static: a session set to dynamic overwrites would keep the old deliveries.
            parts = {name: part}
            if name == "segments":
                parts["session_counts"] = count_sessions(part, "batch")
            for table, left in parts.items():
                left.write.mode("overwrite").option("partitionOverwriteMode", "static") \
                    .partitionBy("batch") \
                    .parquet(self.path(table, f"day_key={key}"))

    def write_catalog_batch(self, rows: DataFrame, batch: str) -> None:
        """Store ``rows`` as catalog batch ``batch``, replacing an earlier write of it."""
        rows.select(*CATALOG_COLUMNS).write.mode("overwrite") \
            .parquet(self.path(self._catalog(), f"batch={batch}"))

    def replace_catalog(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` in place of the whole catalog and read them back, with any columns they have
        besides the catalog's. Until they are written completely, the old catalog stays in force."""
        numbers = [int(n) for n in list_dirs(self.spark, self.path("refreshed_catalogs"))]
        path = self.path("refreshed_catalogs", str(max(numbers, default=0) + 1),
                         f"batch={BASE_BATCH}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def refresh_catalog(self, routes: DataFrame, docs: DataFrame | dict[str, str]) -> DataFrame:
        """Bring the stored catalog up to date with the documents of its titles.

        ``docs`` gives the location of each bucket in object storage, or a table of documents. A title
        that loads gets one new row; the rows of others stay as they are. Returns the new catalog
        with the ``reject_reason`` of titles that did not load.
        """
        from vodlake.operators import catalog

        old = self.title_catalog()
        ids = old.select(F.col("contentid").alias("content_id")).distinct()
        tried = self.path("_staging", f"refresh-{uuid.uuid4().hex}")
        candidates = catalog.title_candidates(ids, routes, docs)
        candidates.write.parquet(tried)  # each document is fetched once
        return self.replace_catalog(catalog.refreshed_catalog(
            old, self.spark.read.schema(candidates.schema).parquet(tried)))

    def write_playbacks(self, rows: DataFrame, day: str, mode: str = "overwrite") -> None:
        """Store the playbacks of ``day``, replacing whatever that day held; with
        ``mode="append"`` the rows are added to the day instead."""
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        rows.select(*PLAYBACK_COLUMNS).write.mode(mode) \
            .parquet(self.path("playbacks", f"day={day}"))

    def replace_playback_days(self, rows: DataFrame, days: list[str], emptied: list[str]) -> None:
        """Store the playbacks of several ``days`` at once, from rows tagged with ``day`` text. Other
        days keep their files; ``emptied`` names the days without any rows."""
        rows.where(F.col("day").isin(days)).select(*PLAYBACK_COLUMNS, "day") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(self.path("playbacks"))
        for day in emptied:
            self.write_playbacks(rows.where(F.lit(False)), day)

    def write_rejects(self, rows: DataFrame, run_date: str) -> None:
        rows.select("requested_id", "reject_reason").write.mode("overwrite") \
            .parquet(self.path("catalog_rejects", f"run_date={run_date}"))

    # ---- single deletes ------------------------------------------------------------------

    def _open_deletes(self, name: str) -> list[str]:
        """Folders of deletes that stopped before all of their partitions were replaced."""
        folders = [self.path("_deletes", name, d)
                   for d in list_dirs(self.spark, self.path("_deletes", name))]
        return [f for f in folders if committed(self.spark, f"{f}/kept")
                and not committed(self.spark, f"{f}/removed")]

    def _publish_delete(self, name: str, folder: str) -> int:
        """Replace a delete's partitions with the rows it keeps; returns the rows removed."""
        day = folder.rsplit("/", 1)[1][:10]
        kept = self.spark.read.schema(_with_partition(_REQUESTS[name], "day_key")) \
                   .parquet(f"{folder}/kept")
        removed = self.spark.read.parquet(f"{folder}/before").first()["n"] - kept.count()
        self.replace_day_partitions(name, kept, [day, MULTI_DAY])
        self.spark.range(1).select(F.lit(removed).alias("n")).write.parquet(f"{folder}/removed")
        return removed

    def finish_deletes(self) -> None:
        """Complete the single deletes that were stopped. Their partitions may have lost their
        files, so this comes before anything else reads or writes them."""
        for name in _REQUESTS:
            for folder in self._open_deletes(name):
                self._publish_delete(name, folder)

    def _delete(self, name: str, day: str, keep: Callable[[DataFrame], DataFrame]) -> int:
        """Apply ``keep`` to the partitions that can hold ``day``; returns the rows removed.

        The kept rows are written aside before any partition is touched. Called again after a
        stop, the delete goes on from that copy.
        """
        stopped = [f for f in self._open_deletes(name) if f.rsplit("/", 1)[1].startswith(day)]
        if stopped:
            return sum(self._publish_delete(name, folder) for folder in stopped)
        self.finish_deletes()
        affected = self._read_partitioned(name, _REQUESTS[name], "day_key", "batch") \
                       .drop("batch").where(self.partitions_holding(day))
        folder = self.path("_deletes", name, f"{day}-{uuid.uuid4().hex}")
        affected.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/before")
        keep(affected).write.parquet(f"{folder}/kept")
        return self._publish_delete(name, folder)

    def purged_days(self) -> list[str]:
        """The days whose segments were removed, by single purges and by daily runs."""
        single = [d[:10] for d in list_dirs(self.spark, self.path("_deletes", "segments"))]
        runs = [d.removeprefix("run=") for d in list_dirs(self.spark, self.path("run_log"))]
        return sorted({*single, *(run_dates(d)[2] for d in runs)})

    def purge_segments(self, purge_day: str) -> int:
        """Remove the segments whose text holds ``purge_day``; returns the rows removed."""
        holds = F.coalesce(F.col("datetime").contains(purge_day), F.lit(False))
        return self._delete("segments", purge_day, lambda rows: rows.where(~holds))

    def delete_orphan_manifests(self, day: str) -> int:
        """Remove the day's manifests whose non-NULL id no segment carries; returns the
        rows removed."""
        from vodlake.operators.cleanup import delete_orphan_manifests

        return self._delete("manifests", day,
                            lambda rows: delete_orphan_manifests(rows, self.segments(), day))
