"""Parsing and validating metadata documents: golden cases and an independent check."""

import datetime
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from vodlake import queries
from vodlake.functions.durations import duration_seconds, duration_tokens
from vodlake.operators import catalog
from vodlake.schemas import METADATA_DOCS

# A made-up episode document used as the base of the variants below.
EPISODE = """<asset>
  <externalId>00000251</externalId>
  <contentType>episode</contentType>
  <channel>Five</channel>
  <titles><title>Pilot</title><title>Piloto</title></titles>
  <series><seriesTitle>Beta</seriesTitle></series>
  <release>2020</release>
  <season>1</season>
  <episode>2</episode>
  <genres><genre>Crime</genre><genre>Drama</genre></genres>
  <ratings><rating>R</rating></ratings>
  <duration>00:42:30</duration>
</asset>"""

EPISODE_ROW = ("00000251", "episode", "Five", "Pilot", "Beta", "2020", "1", "2", "Crime", "R",
               2550)


def _docs(spark, bodies):
    ts = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(f"k{i}", "b", body if isinstance(body, bytes) else body.encode("utf-8"), ts)
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, METADATA_DOCS)


def _parse(spark, body):
    row = catalog.parse_metadata_docs(_docs(spark, [body])).collect()[0]
    return tuple(row)[1:12], row["reject_reason"]


def test_episode_loads(spark):
    fields, reason = _parse(spark, EPISODE)
    assert reason is None
    assert fields == EPISODE_ROW


# (variant body, expected reject reason or None, expected changes to the loaded row)
VARIANTS = [
    (EPISODE.replace(">episode<", ">movie<"), None,
     {1: "movie", 4: "na", 6: "na", 7: "na"}),
    (EPISODE.replace(">episode<", ">Movie<"), "unsupported_type", None),
    (EPISODE.replace(">episode<", ">trailer<"), "unsupported_type", None),
    (EPISODE.replace("<contentType>episode</contentType>", "<contentType/>"),
     "unsupported_type", None),
    (EPISODE.replace("<title>Pilot</title>", "<title/>"), None, {3: None}),
    (EPISODE.replace("<title>Pilot</title>", "<title> T </title>"), None, {3: " T "}),
    (EPISODE.replace("<title>Pilot</title>", "<title>A<b>B</b>C</title>"), None, {3: "A"}),
    (EPISODE.replace("<title>Pilot</title>", "<title>A&amp;E</title>"), None, {3: "A&E"}),
    (EPISODE.replace("<title>Pilot</title>", "<title><![CDATA[A&E]]></title>"), None,
     {3: "A&E"}),
    (EPISODE.replace("<titles><title>Pilot</title><title>Piloto</title></titles>", ""),
     "missing_field", None),
    (EPISODE.replace("<genres><genre>Crime</genre><genre>Drama</genre></genres>", ""),
     "missing_field", None),
    (EPISODE.replace("<ratings><rating>R</rating></ratings>", ""), "missing_field", None),
    (EPISODE.replace("<channel>Five</channel>", "<w><channel>Five</channel></w>"),
     "missing_field", None),
    (EPISODE.replace("<season>1</season>", ""), "missing_field", None),
    (EPISODE.replace("<asset>", '<asset xmlns="urn:x">'), "missing_field", None),
    (EPISODE.replace("<duration>00:42:30</duration>", "<duration/>"), "bad_duration", None),
    (EPISODE.replace("00:42:30", "42:30"), "bad_duration", None),
    (EPISODE.replace("00:42:30", "00::42:30"), None, {10: 2550}),
    (EPISODE.replace("</asset>", ""), "malformed_xml", None),
    (EPISODE.replace("Pilot", "A & B", 1), "malformed_xml", None),
    (EPISODE + "<extra/>", "malformed_xml", None),
    ("﻿" + EPISODE, None, {}),
    (EPISODE.replace(">00000251<", ">00000999<"), None, {0: "00000999"}),
    # Deliberately corrupted bytes, made up for this test.
    (EPISODE.encode("utf-8").replace(b"Five", b"Fi\xffe"), "bad_encoding", None),
]


@pytest.mark.parametrize("body,reason,changes", VARIANTS)
def test_variants(spark, body, reason, changes):
    fields, got_reason = _parse(spark, body)
    assert got_reason == reason
    if reason is None:
        expected = list(EPISODE_ROW)
        for i, v in changes.items():
            expected[i] = v
        assert fields == tuple(expected)
    else:
        assert all(v is None for v in fields)


# Duration text -> seconds (None: rejected).
DURATIONS = [
    ("01:30:00", 5400), ("01::30:00", 5400), (":01:30:00:", 5400), ("00:90:00", 5400),
    ("25:00:00", 90000), (" 1: 2: 3", 3723), ("-1:00:00", -3600), ("00:95:00", 5700),
    ("1:2:3", 3723), ("01::30", None), ("30:00", None), ("01:30:00:12", None),
    ("01:30:00.5", None), ("5400", None), ("01:30:00.000", None), (None, None),
    ("1_0:00:00", None),
]


@pytest.mark.parametrize("text,seconds", DURATIONS)
def test_duration_seconds(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(duration_seconds(duration_tokens(F.col("t"))).alias("s")).first()["s"]
    assert got == seconds


def _first_text(node):
    """Text before the first child element, via the DOM (an independent reading)."""
    parts = []
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            parts.append(child.data)
    text = "".join(parts)
    return text if text else None


def test_fields_match_dom_reading(spark):
    """Direct-child and first-descendant fields agree with a DOM-based reading of every
    well-formed document of the test tables."""
    docs = queries.open_tables(spark, tables_dir("sf0.01")).metadata_docs
    child = {(r.object_key, r.tag): (r.present, r.value)
             for r in catalog.xml_child_fields(docs).collect()}
    desc = {(r.object_key, r.tag): (r.present, r.value)
            for r in catalog.xml_first_descendant_fields(docs).collect()}
    checked = 0
    for row in docs.collect():
        try:
            root = xml.dom.minidom.parseString(bytes(row.body).decode("utf-8")).documentElement
        except Exception:
            assert (row.object_key, "externalId") not in child
            continue
        checked += 1
        for tag in ["externalId", "contentType", "channel", "release", "season", "episode",
                    "duration"]:
            nodes = [c for c in root.childNodes
                     if c.nodeType == c.ELEMENT_NODE and c.tagName == tag
                     and c.namespaceURI is None]
            expected = (bool(nodes), _first_text(nodes[0]) if nodes else None)
            assert child[(row.object_key, tag)] == expected
        for tag in ["title", "seriesTitle", "genre", "rating"]:
            nodes = [n for n in ([root] + list(root.getElementsByTagName(tag)))
                     if n.tagName == tag and n.namespaceURI is None]
            expected = (bool(nodes), _first_text(nodes[0]) if nodes else None)
            assert desc[(row.object_key, tag)] == expected
    assert checked > 50


def test_every_missing_title_loads_or_is_rejected(spark):
    folder = tables_dir("odd")
    loaded = {r.requested_id for r in queries.enrich_catalog(spark, folder).collect()}
    rejected = [r.requested_id for r in queries.catalog_rejects(spark, folder).collect()]
    missing = [r.content_id for r in queries.missing_content_ids(spark, folder).collect()]
    assert not loaded & set(rejected)
    assert sorted(map(str, list(loaded) + rejected)) == sorted(map(str, missing))


def test_decode_utf8_agrees_with_python(spark):
    docs = queries.open_tables(spark, tables_dir("odd")).metadata_docs
    got = {r.object_key: r.text for r in queries.decode_utf8(spark, tables_dir("odd")).collect()}
    for row in docs.collect():
        try:
            expected = bytes(row.body).decode("utf-8")
        except UnicodeDecodeError:
            expected = None
        assert got[row.object_key] == expected
