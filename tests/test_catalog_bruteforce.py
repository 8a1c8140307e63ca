"""The catalog load checked against a brute-force Python reading of every document."""

import xml.dom.minidom

import pytest

from tests.conftest import tables_dir
from tests.helpers import assert_same_rows
from vodlake import queries
from vodlake.sources.tables import open_tables

CHILD = ["externalId", "contentType", "channel", "release", "season", "episode", "duration"]
ANYWHERE = ["title", "seriesTitle", "genre", "rating"]


def _text(node):
    parts = []
    for c in node.childNodes:
        if c.nodeType == c.ELEMENT_NODE:
            break
        if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
            parts.append(c.data)
    return "".join(parts) or None


def _seconds(text):
    if text is None:
        return None
    tokens = [t for t in text.split(":") if t != ""]
    if len(tokens) != 3:
        return None
    values = []
    for t in tokens:
        s = t.strip(" \t\n\r")
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isascii() or not body.isdigit():
            return None
        values.append(int(s))
    return values[0] * 3600 + values[1] * 60 + values[2]


def brute_parse(body):
    """(reject_reason, eleven catalog fields) for one document body."""
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        root = xml.dom.minidom.parseString(text).documentElement
    except Exception:
        return "malformed_xml", None
    child, anywhere = {}, {}
    for tag in CHILD:
        nodes = [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE
                 and c.tagName == tag and c.namespaceURI is None]
        child[tag] = (bool(nodes), _text(nodes[0]) if nodes else None)
    for tag in ANYWHERE:
        nodes = [n for n in [root] + list(root.getElementsByTagName(tag))
                 if n.tagName == tag and n.namespaceURI is None]
        anywhere[tag] = (bool(nodes), _text(nodes[0]) if nodes else None)
    ctype = child["contentType"][1]
    need_child = ["externalId", "contentType", "channel", "release", "duration"]
    need_any = ["title", "genre", "rating"]
    if ctype == "episode":
        need_child += ["season", "episode"]
        need_any += ["seriesTitle"]
    if not all(child[t][0] for t in need_child) or not all(anywhere[t][0] for t in need_any):
        return "missing_field", None
    seconds = _seconds(child["duration"][1])
    if seconds is None:
        return "bad_duration", None
    if ctype not in ("movie", "episode"):
        return "unsupported_type", None
    movie = ctype == "movie"
    return None, (child["externalId"][1], ctype, child["channel"][1], anywhere["title"][1],
                  "na" if movie else anywhere["seriesTitle"][1], child["release"][1],
                  "na" if movie else child["season"][1], "na" if movie else child["episode"][1],
                  anywhere["genre"][1], anywhere["rating"][1], seconds)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_metadata_docs_matches_brute_force(spark, folder):
    docs = open_tables(spark, tables_dir(folder)).metadata_docs.collect()
    expected = []
    for d in docs:
        reason, fields = brute_parse(d.body)
        expected.append((d.object_key, *(fields or [None] * 11), reason))
    got = queries.parse_metadata_docs(spark, tables_dir(folder)).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_and_rejects_match_brute_force(spark, duck, folder):
    path = tables_dir(folder)
    con = duck(path)
    missing = [r[0] for r in con.sql("""
        SELECT DISTINCT substr(m.contentid, 3) FROM manifests m
        WHERE NOT EXISTS (SELECT 1 FROM title_catalog x WHERE x.contentid = substr(m.contentid, 3))
        """).fetchall()]
    routes = {c: (b, f) for c, b, f in con.sql("SELECT * FROM channel_routes").fetchall()}
    bodies = {(b, k): body for k, b, body in
              con.sql("SELECT object_key, bucket, body FROM metadata_docs").fetchall()}
    loaded, rejected = [], []
    for rid in missing:
        if rid is None:
            rejected.append((rid, "null_id"))
            continue
        route = routes.get(rid[6:8])
        if route is None:
            rejected.append((rid, "unknown_route"))
            continue
        body = bodies.get((route[0], f"{route[1]}/{rid}/{rid}.xml"))
        if body is None:
            rejected.append((rid, "fetch_failed"))
            continue
        reason, fields = brute_parse(body)
        if reason:
            rejected.append((rid, reason))
        else:
            loaded.append((rid, *fields))
    assert_same_rows(queries.enrich_catalog(spark, path).collect(), loaded)
    assert_same_rows(queries.catalog_rejects(spark, path).collect(), rejected)
    ids = queries.loaded_content_ids(spark, path).first().loaded_ids
    assert ids == sorted({r[0] for r in loaded})
    catalog = con.sql("SELECT * FROM title_catalog").fetchall()
    assert_same_rows(queries.append_catalog(spark, path).collect(),
                     catalog + [r[1:] for r in loaded])
