"""Streams: chunks and play requests arriving in shuffled batches, with a stop between."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import assert_same_rows
from vodlake import queries
from vodlake.plans.store import PlaybackStore
from vodlake.schemas import MANIFESTS
from vodlake.sources.tables import open_tables
from vodlake.streaming.jobs import (CatalogEnrichmentStream,
                                    stream_table)


def _land(df, folder, pieces, seed):
    """Write ``df`` as ``pieces`` files into ``folder``; rows go to pieces by a hash of the
    whole row, so every piece mixes days and arrival order differs from time order."""
    piece = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(pieces))
    tagged = df.withColumn("_piece", piece)
    for i in range(pieces):
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
              .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(pieces)]


def _landing(spark, df, pieces, seed):
    stage = tempfile.mkdtemp(prefix="vodlake-stage-")
    landing = tempfile.mkdtemp(prefix="vodlake-landing-")
    dirs = _land(df, stage, pieces, seed)

    def arrive(i):
        for f in os.listdir(dirs[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(dirs[i], f), os.path.join(landing, f"{i}-{f}"))
    return landing, arrive


def test_catalog_enrichment_stream_tries_each_title_once(spark):
    folder = tables_dir("odd")
    t = open_tables(spark, folder)
    landing, arrive = _landing(spark, t.manifests, 3, 11)
    store = PlaybackStore.in_workspace(spark, "enrich-stream-test")
    for i in range(3):
        arrive(i)
        job = CatalogEnrichmentStream(store, t.title_catalog, t.channel_routes, t.metadata_docs)
        job.start(stream_table(spark, landing, MANIFESTS)).awaitTermination()
    assert_same_rows(job.loaded().collect(), queries.enrich_catalog(spark, folder).collect())
    tried = [r.requested_id for r in job.tried_titles().collect()]
    assert len(tried) == len(set(tried))
    assert_same_rows(job.rejected().collect(), queries.catalog_rejects(spark, folder).collect())
