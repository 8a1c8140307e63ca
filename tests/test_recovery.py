"""Tables of several files, failed runs and overwrite modes, through the named queries."""

import shutil

import pytest
from tests.conftest import RAW, tables_dir
from tests.helpers import assert_same_rows
from pyspark.sql import functions as F

from vodlake import queries as q
from vodlake.plans.store import PlaybackStore
from vodlake.sources.tables import open_tables


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """The small delivery with its request tables as folders of part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in RAW:
        source = f"{tables_dir('sf0.001')}/{name}.parquet"
        if name in ("manifests", "segments"):
            spark.read.parquet(source).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        else:
            shutil.copy(source, f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["streaming_watch_seconds", "streaming_requests_per_minute",
                                  "streaming_catalog_enrichment"])
def test_streams_read_tables_of_several_files(spark, in_parts, name):
    whole = getattr(q, name)(spark, tables_dir("sf0.001")).collect()
    parts = getattr(q, name)(spark, in_parts).collect()
    assert whole
    assert_same_rows(parts, whole)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_stored_deletes_in_both_overwrite_modes(spark, mode):
    folder = tables_dir("sf0.001")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        assert_same_rows(q.purge_segments_stored(spark, folder).collect(),
                         q.purge_segments(spark, folder).collect())
        assert_same_rows(q.delete_orphan_manifests_stored(spark, folder).collect(),
                         q.delete_orphan_manifests(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_failed_run_reports_its_figures_and_error(spark, in_parts):
    good = q.run_summary(spark, in_parts).first()
    # A made-up request whose chunk length isn't a whole number makes the last step fail.
    bad = spark.read.parquet(f"{in_parts}/manifests.parquet").limit(1).select(
        *[F.lit(v).cast("string").alias(c) for c, v in {
            "manifestid": None, "datetime": "2025-03-15 12:00:00", "country": None, "mso": None,
            "device": None, "client": None, "contentid": None, "segduration": "6.5"}.items()])
    bad.write.mode("append").parquet(f"{in_parts}/manifests.parquet")
    failed = q.run_summary(spark, in_parts).first()
    assert good.error is None and failed.error
    assert failed.manifests_found == good.manifests_found + 1
    assert failed.segments_purged == good.segments_purged
    assert failed.playbacks_registered is None and failed.loaded_ids is not None


@pytest.fixture
def loaded(spark):
    tables = open_tables(spark, tables_dir("sf0.001"))
    store = PlaybackStore.in_workspace(spark, "test-deletes")
    store.ingest(tables)
    return tables, store


def test_a_delivery_sent_again_does_not_undo_deletes(spark, loaded):
    tables, store = loaded
    before = store.segments().count(), store.manifests().count()
    removed = store.purge_segments("2025-03-13"), store.delete_orphan_manifests("2025-03-15")
    assert all(removed)
    left = store.segments().collect(), store.manifests().collect()
    assert tuple(len(rows) for rows in left) == (before[0] - removed[0], before[1] - removed[1])
    store.add_delivery(tables.manifests, tables.segments, "base")
    assert_same_rows(store.segments().collect(), left[0])
    assert_same_rows(store.manifests().collect(), left[1])
    # Another delivery may still bring rows of these days.
    late = tables.segments.where(F.col("datetime").contains("2025-03-13"))
    store.add_delivery(None, late, "late")
    assert store.segments().count() == len(left[0]) + late.count()


@pytest.mark.parametrize("then", ["delete again", "deliver"])
def test_a_delete_stopped_while_replacing_a_partition_loses_nothing(spark, loaded, monkeypatch,
                                                                    then):
    tables, store = loaded
    day = "2025-03-15"
    expected = q.delete_orphan_manifests(spark, tables_dir("sf0.001")).collect()
    before = store.manifests().count()

    def stop_when_emptied(name, rows, keys):
        store_replace(name, rows.limit(0), keys[:1])
        raise KeyboardInterrupt

    store_replace = store.replace_day_partitions
    with monkeypatch.context() as patch:
        patch.setattr(store, "replace_day_partitions", stop_when_emptied)
        with pytest.raises(KeyboardInterrupt):
            store.delete_orphan_manifests(day)
    assert store.manifests().count() < len(expected)
    if then == "deliver":
        store.add_delivery(tables.manifests, None, "base")
    else:
        assert store.delete_orphan_manifests(day) == before - len(expected)
    assert_same_rows(store.manifests().collect(), expected)


def test_queries_go_on_in_the_store_they_are_given(spark, tmp_path):
    folder, root = tables_dir("sf0.001"), str(tmp_path / "stream")
    first = q.streaming_requests_per_minute(spark, folder, root).collect()
    assert first
    assert_same_rows(q.streaming_requests_per_minute(spark, folder, root).collect(), first)

    root = str(tmp_path / "backfill")
    first = q.backfill_daily_job(spark, folder, "2025-03-16", "2025-03-16", root).collect()
    both = q.backfill_daily_job(spark, folder, "2025-03-16", "2025-03-17", root).collect()
    assert {str(r.run_date) for r in both} == {"2025-03-16", "2025-03-17"}
    assert_same_rows([r for r in both if str(r.run_date) == "2025-03-16"], first)
