"""The daily job: purge old chunk requests, delete orphan play requests, load missing
titles into the catalog and write the processed day's playbacks, then report the run.

Run on day D, the job processes day P = D-1 and purges day R = D-3. It works in two
phases so that a stop at any point, or a rerun of the same date, ends as one clean run:

1. **Stage.** Compute every result from the stored tables as they are, and write it below
   ``_staging/<D>/``. Nothing published is touched, so this phase can simply be redone.
   The staged run summary, written last, marks the phase complete.
2. **Publish.** Copy the staged results over the affected folders (two day partitions of
   segments and of manifests, one catalog batch, one playbacks day, one rejects
   partition), each an overwrite of one folder, then write the run's ``run_log`` entry,
   which marks the run done. A rerun of a done date returns its stored results.

Segments and manifests are partitioned by the day their text holds, so the purge and the
orphan delete rewrite only the partitions that can hold the day (see
:mod:`vodlake.plans.store`).
"""

from __future__ import annotations

import datetime as _dt
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vodlake.functions.dates import day_list, holds_day_strict, run_dates
from vodlake.operators import catalog, rollup
from vodlake.plans.store import (MULTI_DAY, PlaybackStore, committed, count_sessions, list_dirs,
                                 path_exists)
from vodlake.schemas import (CATALOG_COLUMNS, CATALOG_ROWS, MANIFESTS, PLAYBACKS, RUN_SUMMARY,
                             SEGMENTS)

ABORT_BATCH = "abort_batch"  # one failing title discards the whole catalog load
KEEP_VALID = "keep_valid"    # good titles load, failing ones are kept with their reason

_DAY_KEY = StructField("day_key", StringType(), True)
_STAGED_SEGMENTS = StructType([*SEGMENTS.fields, _DAY_KEY])
_STAGED_MANIFESTS = StructType([*MANIFESTS.fields, _DAY_KEY])
_CANDIDATES = StructType([CATALOG_ROWS.fields[0], StructField("reject_reason", StringType()),
                          *CATALOG_ROWS.fields[1:]])
_MISSING = StructType([StructField("content_id", StringType(), True)])
_DAY_COUNTS = StructType([StructField("manifestid", StringType(), True),
                          StructField("segments", LongType(), True)])
_RUN_LOG = StructType([*RUN_SUMMARY.fields, StructField("summary_json", StringType(), True)])


class RunOrderError(RuntimeError):
    """A run date earlier than a finished run: its segments may already be purged."""


@dataclass
class RunResult:
    run_date: str
    processed_day: str
    summary: DataFrame   # one row, the run summary columns
    playbacks: DataFrame  # the processed day's playbacks as stored
    resumed: bool        # True when the date was already done and nothing ran


def _write_observed(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the number of rows written."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


class DailyJob:
    """The daily job over a :class:`PlaybackStore`, the channel routing table and the metadata
    documents: a table of them (``bucket``, ``object_key``, ``body``), or a dictionary with the
    location of each bucket, from which the wanted ones are fetched."""

    def __init__(self, store: PlaybackStore, routes: DataFrame, docs: DataFrame | dict[str, str],
                 on_error: str = ABORT_BATCH):
        if on_error not in (ABORT_BATCH, KEEP_VALID):
            raise ValueError(f"on_error must be {ABORT_BATCH!r} or {KEEP_VALID!r}")
        self.store = store
        self.spark = store.spark
        self.routes = routes
        self.docs = docs
        self.on_error = on_error
        # Figures of the current run, for its summary if it fails.
        self._gathered: dict = {}

    # ---- run bookkeeping -----------------------------------------------------------------

    def _run_log_path(self, run_date: str) -> str:
        return self.store.path("run_log", f"run={run_date}")

    def run_log(self) -> DataFrame:
        """Summaries of the finished runs."""
        path = self.store.path("run_log")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _RUN_LOG)
        return self.spark.read.schema(StructType([*_RUN_LOG.fields,
                                                  StructField("run", StringType())])) \
                   .parquet(path).drop("run")

    def is_done(self, run_date: str) -> bool:
        return committed(self.spark, self._run_log_path(run_date))

    def finished_dates(self) -> list[str]:
        """Run dates with a run-log entry, read from the folder names (no Spark job)."""
        names = list_dirs(self.spark, self.store.path("run_log"))
        return sorted(n.split("=", 1)[1] for n in names if n.startswith("run=")
                      and committed(self.spark, self.store.path("run_log", n)))

    def _check_order(self, run_date: str) -> None:
        if any(d > run_date for d in self.finished_dates()):
            raise RunOrderError(
                f"run date {run_date} precedes a finished run; its segments may be purged")

    def _staged(self, run_date: str, name: str) -> str:
        return self.store.path("_staging", run_date, name)

    def _read_staged(self, run_date: str, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._staged(run_date, name))

    # ---- phase 1: stage ------------------------------------------------------------------

    def _stage(self, run_date: str, processed_day: str, purge_day: str) -> None:
        st = self.store
        keys_r, keys_p = [purge_day, MULTI_DAY], [processed_day, MULTI_DAY]

        # (1) Purge: only the purge day's partition and the multi-day partition can hold it.
        segments = st.segments_partitioned()
        seg_affected = segments.where(F.col("day_key").isin(*keys_r))
        purge = Observation("purge")
        seg_affected.observe(purge, F.count_if(holds_day_strict(F.col("datetime"), purge_day))
                             .alias("removed")) \
            .where(~holds_day_strict(F.col("datetime"), purge_day)) \
            .write.mode("overwrite").parquet(self._staged(run_date, "segments"))
        purged = count_sessions(self._read_staged(run_date, "segments", _STAGED_SEGMENTS))
        kept_counts = st.session_counts_partitioned().where(~F.col("day_key").isin(*keys_r)) \
                        .drop("day_key").unionByName(purged)

        # (2) Orphan delete. The day's sessions are counted once over every date, from the counts
        # that the store keeps; only the purged partitions are counted anew. The result serves
        # both the delete and the rollup in step (4).
        manifests = st.manifests_partitioned()
        man_affected = manifests.where(F.col("day_key").isin(*keys_p))
        day_rows = man_affected.where(holds_day_strict(F.col("datetime"), processed_day))
        rollup.total_counts(kept_counts, only_ids=day_rows) \
            .write.mode("overwrite").parquet(self._staged(run_date, "day_counts"))
        day_counts = self._read_staged(run_date, "day_counts", _DAY_COUNTS)
        found = Observation("found")
        kept = Observation("kept")
        observed = man_affected.observe(
            found, F.count(F.lit(1)).alias("rows"),
            F.count_if(holds_day_strict(F.col("datetime"), processed_day)).alias("found"))
        flagged = observed.join(day_counts, "manifestid", "left")
        orphan = (holds_day_strict(F.col("datetime"), processed_day)
                  & F.col("manifestid").isNotNull() & F.col("segments").isNull())
        flagged.where(~orphan).select(*man_affected.columns) \
            .observe(kept, F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(self._staged(run_date, "manifests"))
        seg_removed = purge.get["removed"]
        man_found, man_rows, man_kept = found.get["found"], found.get["rows"], kept.get["rows"]
        self._gathered |= {"segments_purged": seg_removed, "manifests_found": man_found,
                           "manifests_deleted": man_rows - man_kept}
        day_manifests = self._read_staged(run_date, "manifests", _STAGED_MANIFESTS)
        manifests_after = manifests.where(~F.col("day_key").isin(*keys_p)) \
                                   .unionByName(day_manifests)

        # (3) Catalog load: every missing title is fetched and parsed once, here.
        cat_live = st.title_catalog()
        # The ids are stored first, as the load needs them twice and they take a scan of all requests.
        catalog.missing_content_ids(manifests_after.drop("day_key"), cat_live) \
            .write.mode("overwrite").parquet(self._staged(run_date, "missing"))
        missing = self._read_staged(run_date, "missing", _MISSING)
        tried = Observation("tried")
        catalog.title_candidates(missing, self.routes, self.docs) \
            .observe(tried, F.count(F.lit(1)).alias("missing"),
                     F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")) \
            .write.mode("overwrite").parquet(self._staged(run_date, "candidates"))
        candidates = self._read_staged(run_date, "candidates", _CANDIDATES)
        counts = tried.get
        self._gathered |= {"missing_titles": counts["missing"],
                           "catalog_rejected": counts["rejected"]}
        loaded = catalog.loaded_titles(candidates)
        if self.on_error == ABORT_BATCH and counts["rejected"] > 0:
            loaded = loaded.where(F.lit(False))
        n_loaded = _write_observed(loaded, self._staged(run_date, "catalog_batch"), "loaded")
        batch = self._read_staged(run_date, "catalog_batch", CATALOG_ROWS)
        self._gathered["catalog_loaded"] = n_loaded

        # (4) Playbacks of the processed day: only the staged partitions can hold it.
        catalog_after = cat_live.unionByName(batch.select(*CATALOG_COLUMNS))
        day_requests = day_manifests.drop("day_key") \
                                    .where(holds_day_strict(F.col("datetime"), processed_day))
        playbacks = rollup.rollup(day_requests, day_counts, catalog_after)
        n_playbacks = _write_observed(playbacks, self._staged(run_date, "playbacks"),
                                      "playbacks")

        # The staged summary is written last: its presence marks this phase complete.
        summary = catalog.loaded_content_ids(batch).select(
            F.to_date(F.lit(run_date)).alias("run_date"),
            F.lit(seg_removed).cast("bigint").alias("segments_purged"),
            F.lit(man_found).cast("bigint").alias("manifests_found"),
            F.lit(man_rows - man_kept).cast("bigint").alias("manifests_deleted"),
            F.lit(counts["missing"]).cast("bigint").alias("missing_titles"),
            F.lit(n_loaded).cast("bigint").alias("catalog_loaded"),
            F.lit(counts["rejected"]).cast("bigint").alias("catalog_rejected"),
            "loaded_ids",
            F.lit(n_playbacks).cast("bigint").alias("playbacks_registered"),
            F.lit(None).cast("double").alias("elapsed_seconds"),
            F.lit(None).cast("string").alias("error"))
        summary.coalesce(1).write.mode("overwrite").parquet(self._staged(run_date, "summary"))

    # ---- phase 2: publish ----------------------------------------------------------------

    def _publish(self, run_date: str, processed_day: str, purge_day: str,
                 started: float) -> None:
        st = self.store
        steps = [
            lambda: st.replace_day_partitions(
                "segments", self._read_staged(run_date, "segments", _STAGED_SEGMENTS),
                [purge_day, MULTI_DAY]),
            lambda: st.replace_day_partitions(
                "manifests", self._read_staged(run_date, "manifests", _STAGED_MANIFESTS),
                [processed_day, MULTI_DAY]),
            lambda: st.write_catalog_batch(
                self._read_staged(run_date, "catalog_batch", CATALOG_ROWS), f"run-{run_date}"),
            lambda: st.write_rejects(catalog.rejected_titles(
                self._read_staged(run_date, "candidates", _CANDIDATES)), run_date),
            lambda: st.write_playbacks(
                self._read_staged(run_date, "playbacks", PLAYBACKS), processed_day),
        ]
        # The copies touch separate folders, so they run as concurrent Spark jobs; the
        # run-log entry that marks the run done is written only after all of them.
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()
        summary = self._read_staged(run_date, "summary", RUN_SUMMARY) \
                      .withColumn("elapsed_seconds",
                                  F.lit(round(time.time() - started, 3)).cast("double"))
        summary_json(summary).coalesce(1).write.mode("overwrite") \
                             .parquet(self._run_log_path(run_date))

    def finish_staged(self, before: str = "9999-12-31") -> None:
        """Publish earlier dates that stopped between staging and publishing."""
        for d in sorted(list_dirs(self.spark, self.store.path("_staging"))):
            if re.fullmatch(r"\d{4}-\d\d-\d\d", d) and d < before and not self.is_done(d) \
                    and committed(self.spark, self._staged(d, "summary")):
                self._publish(*run_dates(d), time.time())

    # ---- entry ---------------------------------------------------------------------------

    def run(self, run_date: str) -> RunResult:
        """Run (or resume) the job for ``run_date``; a failure is reported in the summary's
        ``error`` field and recorded under ``failed_runs``. It keeps the segment purge, if that
        was reached, and leaves all other tables as they were."""
        d, p, r = run_dates(run_date)
        if self.is_done(d):
            return RunResult(d, p, self.summary(d), self.processed_playbacks(p), True)
        started = time.time()
        self._gathered = {}
        try:
            self.store.finish_deletes()
            self.finish_staged(before=d)
            self._check_order(d)
            if not committed(self.spark, self._staged(d, "summary")):
                self._stage(d, p, r)
            self._publish(d, p, r, started)
        except Exception as exc:
            # The purge does not depend on what failed later, so it stays in force.
            if "segments_purged" in self._gathered and not committed(
                    self.spark, self._staged(d, "summary")):
                self.store.purge_segments(r)
            if "catalog_loaded" in self._gathered:
                self._gathered["loaded_ids"] = catalog.loaded_content_ids(self._read_staged(
                    d, "catalog_batch", CATALOG_ROWS)).first()["loaded_ids"]
            failed = self.spark.createDataFrame(
                [tuple({**dict.fromkeys(RUN_SUMMARY.fieldNames()), **self._gathered,
                        "run_date": _dt.date.fromisoformat(d),
                        "elapsed_seconds": round(time.time() - started, 3),
                        "error": f"{type(exc).__name__}: {exc}"}.values())], RUN_SUMMARY)
            summary_json(failed).coalesce(1).write.mode("overwrite") \
                .parquet(self.store.path("failed_runs", f"run={d}"))
            return RunResult(d, p, failed, self.processed_playbacks(p), False)
        return RunResult(d, p, self.summary(d), self.processed_playbacks(p), False)

    def summary(self, run_date: str) -> DataFrame:
        """The run summary of a finished date."""
        return self.spark.read.schema(_RUN_LOG).parquet(self._run_log_path(run_date)) \
                   .select(*RUN_SUMMARY.fieldNames())

    def summary_text(self, run_date: str) -> DataFrame:
        """The run summary of a finished date as one JSON text (``summary_json``)."""
        return self.spark.read.schema(_RUN_LOG).parquet(self._run_log_path(run_date)) \
                   .select("summary_json")

    def processed_playbacks(self, processed_day: str) -> DataFrame:
        """The stored playbacks of one processed day."""
        return self.store.playbacks().where(F.col("day") == F.to_date(F.lit(processed_day))) \
                   .drop("day")

    def backfill(self, first_run_date: str, last_run_date: str) -> list[RunResult]:
        """Run every date from first to last in order, each on the tables the previous run
        left; finished dates are skipped, so a stopped backfill resumes where it stopped.
        Stops at the first failing run."""
        results = []
        for d in day_list(first_run_date, last_run_date):
            res = self.run(d)
            results.append(res)
            if res.summary.where(F.col("error").isNotNull()).limit(1).count() > 0:
                break
        return results


def publish_staged_runs(store: PlaybackStore) -> None:
    """Complete the runs that stopped while publishing. Their results are all in the store."""
    DailyJob(store, routes=None, docs={}).finish_staged()


def summary_json(summary: DataFrame) -> DataFrame:
    """Adds ``summary_json``: the summary row as one JSON text, fields in order, NULLs kept."""
    fields = [F.col(n) for n in RUN_SUMMARY.fieldNames()]
    return summary.withColumn("summary_json",
                              F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
