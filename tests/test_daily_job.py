"""The stored daily job: results, restarts, reruns and the run summary."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import assert_same_rows, bag
from vodlake.operators import catalog, cleanup, rollup
from vodlake.plans.daily_job import ABORT_BATCH, KEEP_VALID, DailyJob, RunOrderError
from vodlake.plans.store import PlaybackStore
from vodlake.schemas import RUN_SUMMARY
from vodlake.sources.tables import open_tables

D, P, R = "2025-03-16", "2025-03-15", "2025-03-13"


def _fresh(spark, folder="sf0.01", on_error=ABORT_BATCH):
    t = open_tables(spark, tables_dir(folder))
    store = PlaybackStore.in_workspace(spark, "test")
    store.ingest(t)
    return t, store, DailyJob(store, t.channel_routes, t.metadata_docs, on_error)


def _expected(t, on_error):
    """The job's result composed in memory from the pure operators."""
    segs = cleanup.purge_segments(t.segments, R)
    mans = cleanup.delete_orphan_manifests(t.manifests, segs, P)
    cands = catalog.title_candidates(catalog.missing_content_ids(mans, t.title_catalog),
                                     t.channel_routes, t.metadata_docs)
    loaded = catalog.loaded_titles(cands)
    if on_error == ABORT_BATCH and catalog.rejected_titles(cands).count() > 0:
        loaded = loaded.where(F.lit(False))
    cat = catalog.append_catalog(t.title_catalog, loaded)
    return segs, mans, cat, rollup.daily_playbacks(mans, segs, cat, P)


@pytest.mark.parametrize("on_error", [ABORT_BATCH, KEEP_VALID])
def test_job_matches_composed_operators(spark, on_error):
    t, store, job = _fresh(spark, "odd", on_error)
    segs, mans, cat, playbacks = _expected(t, on_error)
    result = job.run(D)
    assert_same_rows(result.playbacks.collect(), playbacks.collect())
    assert_same_rows(store.segments().collect(), segs.collect())
    assert_same_rows(store.manifests().collect(), mans.collect())
    assert_same_rows(store.title_catalog().collect(), cat.collect())
    s = result.summary.first()
    assert s.error is None
    assert s.segments_purged == t.segments.count() - segs.count()
    assert s.manifests_deleted == t.manifests.count() - mans.count()
    assert s.manifests_found == t.manifests.where(F.col("datetime").contains(P)).count()
    assert s.playbacks_registered == playbacks.count()
    assert s.catalog_loaded == cat.count() - t.title_catalog.count()
    assert s.loaded_ids == sorted(s.loaded_ids)
    if on_error == KEEP_VALID:
        assert s.catalog_loaded > 0
        assert store.catalog_rejects().count() == s.catalog_rejected


def test_rerun_of_a_done_date_changes_nothing(spark):
    _, store, job = _fresh(spark)
    first = job.run(D)
    before = {n: bag(getattr(store, n)().collect())
              for n in ("segments", "manifests", "title_catalog", "playbacks")}
    again = job.run(D)
    assert again.resumed
    for n, rows in before.items():
        assert bag(getattr(store, n)().collect()) == rows
    assert bag(again.summary.collect()) == bag(first.summary.collect())


def test_restart_after_a_stop_between_phases(spark):
    """A stop after staging (nothing published yet) resumes with the publish step."""
    t, store, job = _fresh(spark)
    _, _, _, playbacks = _expected(t, ABORT_BATCH)
    job._stage(D, P, R)
    result = job.run(D)
    assert not result.resumed
    assert_same_rows(result.playbacks.collect(), playbacks.collect())


def test_restart_after_a_stop_during_publish(spark):
    """A stop half-way through publishing: the rerun publishes again from staging."""
    t, store, job = _fresh(spark)
    segs, mans, _, playbacks = _expected(t, ABORT_BATCH)
    job._stage(D, P, R)
    staged = job._read_staged(D, "segments", job_schema("segments"))
    store.replace_day_partitions("segments", staged, [R])
    result = job.run(D)
    assert_same_rows(result.playbacks.collect(), playbacks.collect())
    assert_same_rows(store.segments().collect(), segs.collect())
    assert_same_rows(store.manifests().collect(), mans.collect())


def job_schema(name):
    from vodlake.plans import daily_job
    return {"segments": daily_job._STAGED_SEGMENTS}[name]


def test_earlier_date_after_a_later_run_is_refused(spark):
    _, _, job = _fresh(spark)
    job.run("2025-03-17")
    result = job.run(D)
    err = result.summary.first().error
    assert err is not None and RunOrderError.__name__ in err


def test_summary_json_keeps_field_order(spark):
    _, _, job = _fresh(spark)
    job.run(D)
    text = job.summary_text(D).first().summary_json
    assert list(json.loads(text)) == RUN_SUMMARY.fieldNames()


def test_write_playbacks_replaces_a_day(spark):
    t = open_tables(spark, tables_dir("sf0.01"))
    store = PlaybackStore.in_workspace(spark, "test-pb")
    days = ["2025-03-14", "2025-03-15"]
    expected = {d: rollup.daily_playbacks(t.manifests, t.segments, t.title_catalog, d)
                for d in days}
    for d in days + ["2025-03-14"]:
        store.write_playbacks(expected[d], d)
    stored = store.playbacks()
    for d in days:
        assert_same_rows(stored.where(F.col("day") == F.to_date(F.lit(d))).drop("day").collect(),
                         expected[d].collect())


def test_backfill_resumes_from_first_unfinished_date(spark):
    t, store, job = _fresh(spark, "sf0.001")
    job.backfill("2025-03-02", "2025-03-04")
    done = {r.run_date.isoformat() for r in job.run_log().collect()}
    assert done == {"2025-03-02", "2025-03-03", "2025-03-04"}
    results = job.backfill("2025-03-02", "2025-03-05")
    assert [r.resumed for r in results] == [True, True, True, False]

    fresh_t, fresh_store, fresh_job = _fresh(spark, "sf0.001")
    fresh_job.backfill("2025-03-02", "2025-03-05")
    assert bag(store.playbacks().collect()) == bag(fresh_store.playbacks().collect())
    assert bag(store.segments().collect()) == bag(fresh_store.segments().collect())


def test_deliveries_in_batches_equal_one_load(spark):
    """Requests delivered in two batches (one sent twice) give the same run as one load."""
    t = open_tables(spark, tables_dir("sf0.001"))
    store = PlaybackStore.in_workspace(spark, "test-deliveries")
    half = F.pmod(F.xxhash64("manifestid", "datetime"), F.lit(2))
    first_m, second_m = t.manifests.where(half == 0), t.manifests.where(half == 1)
    first_s, second_s = t.segments.where(half == 0), t.segments.where(half == 1)
    store.add_delivery(first_m, first_s, "d1")
    store.add_delivery(second_m, second_s, "d2")
    store.add_delivery(second_m, second_s, "d2")
    t.title_catalog.write.parquet(store.path("title_catalog", "batch=base"))
    assert bag(store.manifests().collect()) == bag(t.manifests.collect())
    assert bag(store.segments().collect()) == bag(t.segments.collect())
    job = DailyJob(store, t.channel_routes, t.metadata_docs)
    _, _, ref_job = _fresh(spark, "sf0.001")
    assert_same_rows(job.run(D).playbacks.collect(), ref_job.run(D).playbacks.collect())
    store.add_delivery(None, second_s, "d3")
    assert store.segments().count() == ref_job.store.segments().count() + second_s.count()
