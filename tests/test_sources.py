"""Raw-table reading with declared schemas, and keyed object fetches from a folder."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import assert_same_rows
from vodlake.operators import catalog
from vodlake.plans.daily_job import KEEP_VALID, DailyJob
from vodlake.plans.store import PlaybackStore
from vodlake.sources.objects import fetch_objects
from vodlake.sources.tables import SchemaMismatch, open_tables, read_table
from vodlake.schemas import MANIFESTS, SEGMENTS


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="vodlake-schema-")
    spark.createDataFrame([("m", 1)], "manifestid string, datetime int") \
         .write.parquet(os.path.join(folder, "segments.parquet"))
    with pytest.raises(SchemaMismatch, match="datetime"):
        read_table(spark, os.path.join(folder, "segments.parquet"), SEGMENTS)
    with pytest.raises(SchemaMismatch, match="country is missing"):
        read_table(spark, os.path.join(folder, "segments.parquet"), MANIFESTS)


def test_rows_are_kept_as_stored(spark, duck):
    path = tables_dir("odd")
    got = open_tables(spark, path).manifests.collect()
    assert_same_rows(got, duck(path).sql("SELECT * FROM manifests").fetchall())


def _bucket_folders(t):
    """Writes each document as a file, and gives the folder of each bucket."""
    root = tempfile.mkdtemp(prefix="vodlake-objects-")
    for r in t.metadata_docs.collect():
        path = os.path.join(root, r.bucket, r.object_key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(bytes(r.body))
    return {r.bucket: os.path.join(root, r.bucket)
            for r in t.channel_routes.select("bucket").distinct().collect()}


def test_daily_job_fetches_from_buckets(spark):
    t = open_tables(spark, tables_dir("sf0.001"))
    found = []
    for docs in (t.metadata_docs, _bucket_folders(t)):
        store = PlaybackStore.in_workspace(spark, "buckets")
        store.ingest(t)
        DailyJob(store, t.channel_routes, docs, KEEP_VALID).run("2025-03-16")
        found.append((store.title_catalog().collect(), store.catalog_rejects().collect()))
    for from_table, from_buckets in zip(*found):
        assert from_table
        assert_same_rows(from_buckets, from_table)


def test_only_missing_objects_are_null(spark):
    folder = tempfile.mkdtemp(prefix="vodlake-objects-")
    os.makedirs(os.path.join(folder, "a-folder"))
    where = spark.createDataFrame([("b", "absent"), (None, "x"), ("b", None)],
                                  "bucket string, object_key string")
    assert [r.body for r in fetch_objects(where, {"b": folder}).collect()] == [None] * 3
    for bucket, key in (("b", "a-folder"), ("unknown", "x")):
        bad = spark.createDataFrame([(bucket, key)], where.schema)
        with pytest.raises(PySparkException):
            fetch_objects(bad, {"b": folder}).collect()


def test_fetch_from_folders_matches_table_fetch(spark):
    t = open_tables(spark, tables_dir("sf0.01"))
    buckets = _bucket_folders(t)
    missing = catalog.missing_content_ids(t.manifests, t.title_catalog)
    located = catalog.object_locations(missing, t.channel_routes) \
                     .withColumnRenamed("content_id", "requested_id")
    from_files = fetch_objects(located, buckets).select("requested_id", "code", "bucket",
                                                        "object_key", "body")
    from_table = catalog.fetch_metadata_objects(missing, t.channel_routes, t.metadata_docs)
    assert_same_rows(from_files.collect(), from_table.collect())
    assert from_files.where(F.col("body").isNull()).count() >= 1


def test_missing_table_fails_with_a_clear_error(spark):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        read_table(spark, os.path.join(tempfile.mkdtemp(), "absent.parquet"), SEGMENTS)
