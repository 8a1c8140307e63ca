"""Data that comes after a day was published: restated days, refreshed titles, kept counts. All rows
are made up for the tests."""

import os
import threading
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from vodlake.operators import catalog, rollup
from vodlake.plans import restate
from vodlake.plans.daily_job import DailyJob
from vodlake.plans.store import PlaybackStore
from vodlake.schemas import CHANNEL_ROUTES, MANIFESTS, SEGMENTS, TITLE_CATALOG
from vodlake.sources.tables import Tables

DAYS = ["2025-03-14", "2025-03-15", "2025-03-16"]


def play(session, day, title="c:00000111", client="u:1"):
    return (session, f"{day} 10:00:00", "US", "m", "web", client, title, "4")


def title(content_id, name="Old"):
    return (content_id, "movie", "Cinema", name, "na", "2001", "na", "na", "Drama", "PG", 60)


def document(name, duration="01:00:00"):
    return (f"<a><externalId>other</externalId><contentType>movie</contentType><channel>Cinema"
            f"</channel><release>2002</release><duration>{duration}</duration><title>{name}</title>"
            f"<genre>Drama</genre><rating>PG</rating></a>").encode()


@pytest.fixture
def store(spark):
    manifests = spark.createDataFrame([play("a", DAYS[0]), play("b", DAYS[1]), play("b", DAYS[1]),
                                       play("c", DAYS[2], "c:00000211")], MANIFESTS)
    segments = spark.createDataFrame([("a", f"{DAYS[0]} 10:00:01"), ("b", f"{DAYS[1]} 10:00:01"),
                                      ("c", f"{DAYS[2]} 10:00:01"), (None, None)], SEGMENTS)
    titles = spark.createDataFrame([title("00000111")], TITLE_CATALOG)
    routes = spark.createDataFrame([("11", "bucket", "f")], CHANNEL_ROUTES)
    made = PlaybackStore.in_workspace(spark, "late")
    made.ingest(Tables(manifests, segments, titles, None, routes))
    made.routes = routes
    return made


def publish(store):
    for day in DAYS:
        store.write_playbacks(rollup.daily_playbacks(store.manifests(), store.segments(),
                                                     store.title_catalog(), day), day)


def files(store, day):
    folder = store.path("playbacks", f"day={day}").removeprefix("file:")
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def test_restatement_replaces_only_changed_days(spark, store, monkeypatch):
    publish(store)
    before, old = {day: files(store, day) for day in DAYS}, store.title_catalog()
    late = spark.createDataFrame([("b", f"{DAYS[2]} 00:00:01")] * 2, SEGMENTS)
    store.add_delivery(None, late, "late")
    store.write_catalog_batch(spark.createDataFrame([title("00000211")], TITLE_CATALOG), "late")

    # Stop after the report and before any day is replaced, then call again.
    with monkeypatch.context() as stopped:
        stopped.setattr(PlaybackStore, "replace_playback_days", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            restate.restate_playbacks(store, "first", DAYS, old)
    report = restate.restate_playbacks(store, "first", DAYS, old).orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(1, 1, 4, 4, 0, 0, False), (1, 1, 8, 24, 0, 0, True),
                                              (1, 1, 4, 4, 1, 0, True)]
    assert [files(store, d) == before[d] for d in DAYS] == [True, False, False]
    for day in DAYS:
        expected = rollup.daily_playbacks(store.manifests(), store.segments(),
                                          store.title_catalog(), day)
        assert_same_rows(store.playbacks().where(F.col("day") == day).drop("day").collect(),
                         expected.collect())
    again = restate.restate_playbacks(store, "second", DAYS, store.title_catalog())
    assert again.where("changed").isEmpty()


def test_restatement_of_days_without_rows_and_after_a_purge(spark, store):
    publish(store)
    store.write_playbacks(store.playbacks().where("client = '1'").drop("day"), "2025-03-20")
    days = ["2025-03-20", "2025-03-21"]
    report = restate.restate_playbacks(store, "empty", days, store.title_catalog())
    assert sorted((r.rows_before, r.rows_after, r.watch_seconds_after, r.changed)
                  for r in report.collect()) == [(0, 0, None, False), (3, 0, None, True)]
    assert store.playbacks().where("day = '2025-03-20'").isEmpty()
    store.purge_segments(DAYS[1])
    with pytest.raises(ValueError, match="purged"):
        restate.restate_playbacks(store, "purged", DAYS, store.title_catalog())


def test_fingerprints_tell_null_positions_and_repeats_apart(spark, store):
    publish(store)
    one = store.playbacks().where(F.col("day") == DAYS[0])
    moved = one.withColumn("country", F.lit(None).cast("string")).withColumn("mso", F.lit("US"))
    other = one.withColumn("mso", F.lit(None).cast("string")).withColumn("country", F.lit("US"))
    prints = [restate.day_figures(rows, store.title_catalog()).first()["fingerprint"]
              for rows in (one, moved, other, one.unionAll(one), one.unionAll(moved),
                           moved.unionAll(one))]
    assert len(set(prints)) == 5 and prints[4] == prints[5]


def test_a_refreshed_catalog_replaces_the_old_one(spark, store, tmp_path):
    rows = [title("00000111", "Edited"), title("00000211"), title("00000211"), title(None),
            title("00000311"), title("00000499")]
    store.write_catalog_batch(spark.createDataFrame(rows, TITLE_CATALOG), "more")
    for number, body in (("00000111", document("New")), ("00000211", document("X", "junk"))):
        (tmp_path / "f" / number).mkdir(parents=True)
        (tmp_path / "f" / number / f"{number}.xml").write_bytes(body)
    found = store.refresh_catalog(store.routes, {"bucket": str(tmp_path)}).collect()
    assert Counter((r.contentid, r.title, r.duration, r.reject_reason) for r in found) == Counter({
        ("00000111", "New", 3600, None): 1, ("00000211", "Old", 60, "bad_duration"): 2,
        (None, "Old", 60, "null_id"): 1, ("00000311", "Old", 60, "fetch_failed"): 1,
        ("00000499", "Old", 60, "unknown_route"): 1})
    assert_same_rows(store.title_catalog().collect(), [tuple(r)[:-1] for r in found])
    store.write_catalog_batch(spark.createDataFrame([title("1")], TITLE_CATALOG), "new")
    assert store.title_catalog().count() == len(found) + 1


def test_a_stopped_refresh_leaves_the_old_catalog(spark, store):
    old = store.title_catalog().collect()
    broken = store.title_catalog().withColumn("title", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_catalog(broken)
    assert_same_rows(store.title_catalog().collect(), old)
    assert store.refresh_catalog(store.routes, {"bucket": "/nowhere"}).count() == len(old)


def test_kept_counts_follow_deliveries_and_purges(spark, store):
    def fresh():
        rows = Counter((r.manifestid, (r.datetime or "")[:10]) for r in store.segments().collect())
        return {(i, d if d in DAYS else None): n for (i, d), n in rows.items()}

    def kept():
        return {(r.manifestid, r.day and r.day.isoformat()): r.segments
                for r in store.session_counts().collect()}

    more = spark.createDataFrame([("a", f"{DAYS[0]} 11:00:00")] * 3 + [("a", "junk"), ("b", None)]
                                 + [("c", f"{DAYS[1]} {DAYS[0]}")], SEGMENTS)
    for _ in range(2):
        store.add_delivery(None, more, "more")
        assert kept() == fresh() and kept()["a", DAYS[0]] == 4
    store.purge_segments(DAYS[0])
    assert kept() == fresh() and ("a", DAYS[0]) not in kept()
    store.add_delivery(None, more, "more")
    assert kept() == fresh() and ("a", DAYS[0]) not in kept()


@pytest.mark.parametrize("stop", ["replace_day_partitions", "write_playbacks", None])
def test_a_delivery_after_a_stopped_run_is_kept(spark, store, monkeypatch, stop):
    job = DailyJob(store, store.routes, {"bucket": "/nowhere"})
    job._stage(DAYS[2], DAYS[1], "2025-03-13")
    if stop:
        with monkeypatch.context() as stopped:
            stopped.setattr(PlaybackStore, stop, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                job._publish(DAYS[2], DAYS[1], "2025-03-13", time.time())
    new = spark.createDataFrame([play("late", DAYS[1])] * 5, MANIFESTS)
    store.add_delivery(new, None, "late")
    result = job.run(DAYS[2])
    assert result.resumed and result.playbacks.count() == 1
    assert store.manifests().where("manifestid = 'late'").count() == 5
    assert store.manifests().count() == 9


def test_tables_of_a_delivery_are_written_together(spark, monkeypatch):
    write, all_started = PlaybackStore._write_delivery, threading.Barrier(3, timeout=60)

    def write_once_all_started(*args):
        all_started.wait()
        write(*args)

    monkeypatch.setattr(PlaybackStore, "_write_delivery", write_once_all_started)
    made = PlaybackStore.in_workspace(spark, "together")
    made.add_delivery(spark.createDataFrame([play("a", DAYS[0])], MANIFESTS),
                      spark.createDataFrame([("a", DAYS[0])] * 2, SEGMENTS), "first")
    assert (made.manifests().count(), made.segments().count()) == (1, 2)
    assert [r.segments for r in made.session_counts().collect()] == [2]


def test_documents_are_parsed_by_several_tasks(spark, store):
    ids = [f"0000{i:02}11" for i in range(40)]
    docs = spark.createDataFrame([("bucket", f"f/{i}/{i}.xml", document(i)) for i in ids],
                                 "bucket string, object_key string, body binary").coalesce(1)
    missing = spark.createDataFrame([(i,) for i in ids], "content_id string").coalesce(1)
    found = catalog.title_candidates(missing, store.routes, docs) \
        .select("title", "reject_reason", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.title, r.reject_reason) for r in found) == [(i, None) for i in ids]
    assert len({r.task for r in found}) > 1
