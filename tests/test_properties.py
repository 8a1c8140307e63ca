"""Property tests over small generated tables with NULLs, repeats and odd text."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from vodlake.operators import cleanup, rollup
from vodlake.schemas import MANIFESTS, SEGMENTS, TITLE_CATALOG

# Made-up ids, times and catalog values for generated test tables.
IDS = st.sampled_from(["m1", "m2", "M1", "m3", " m1", None])
TIMES = st.sampled_from(["2025-03-15 10:00:00", "2025-03-15T23:59:59.000Z",
                         "2025-03-16 00:01:00", "2025-03-13 08:00:00", "x2025-03-15",
                         "2025-03-152025-03-13", None, ""])
CONTENT = st.sampled_from(["c:00000111", "C:00000111", "c:00000222", "c:", "c", None])
CLIENT = st.sampled_from(["u:1", "g:1", "u:2", None])
SEGLEN = st.sampled_from(["6", " 4 ", None])

MANIFEST = st.tuples(IDS, TIMES, st.just("CO"), st.just("op"), st.just("tv"), CLIENT, CONTENT,
                     SEGLEN)
SEGMENT = st.tuples(IDS, TIMES)
CATALOG_ROW = st.tuples(st.sampled_from(["00000111", "00000222", None]), st.just("movie"),
                        st.just("ch"), st.sampled_from(["A", "B"]), st.just("na"),
                        st.just("2000"), st.just("na"), st.just("na"), st.just("g"),
                        st.just("PG"), st.sampled_from([60, None]))

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _plain_rollup(manifests, segments, catalog, day):
    """The playbacks by the plain definition: join every chunk and catalog row, count."""
    groups = collections.Counter()
    for m in manifests:
        if m[1] is None or day not in m[1]:
            continue
        stripped = m[6][2:] if m[6] is not None else None
        matches = [c for c in catalog if stripped is not None and c[0] == stripped] or [None]
        chunks = sum(1 for s in segments if m[0] is not None and s[0] == m[0])
        for c in matches:
            key = (m[1], m[2], m[3], m[4], m[5], m[6],
                   *(c[1:] if c is not None else [None] * 10), m[7])
            groups[key] += chunks
    out = []
    for key, n in groups.items():
        seglen = key[-1]
        watch = None if seglen is None else n * int(seglen.strip())
        client = key[4][2:] if key[4] is not None else None
        content = key[5][2:] if key[5] is not None else None
        out.append((key[0], key[1], key[2], key[3], client, content, *key[6:16], watch))
    return out


@SETTINGS
@given(st.lists(MANIFEST, max_size=12), st.lists(SEGMENT, max_size=12),
       st.lists(CATALOG_ROW, max_size=4))
def test_rollup_equals_plain_definition(spark, manifests, segments, catalog):
    m = spark.createDataFrame(manifests, MANIFESTS)
    s = spark.createDataFrame(segments, SEGMENTS)
    c = spark.createDataFrame(catalog, TITLE_CATALOG)
    got = rollup.daily_playbacks(m, s, c, "2025-03-15").collect()
    assert bag(got) == bag(_plain_rollup(manifests, segments, catalog, "2025-03-15"))
    month = rollup.playbacks_for_days(m, s, c, ["2025-03-13", "2025-03-15"])
    day15 = [tuple(r)[1:] for r in month.collect() if r.day.isoformat() == "2025-03-15"]
    assert bag(day15) == bag(got)


@SETTINGS
@given(st.lists(MANIFEST, max_size=15), st.lists(SEGMENT, max_size=15))
def test_kept_and_deleted_make_the_input(spark, manifests, segments):
    m = spark.createDataFrame(manifests, MANIFESTS)
    s = spark.createDataFrame(segments, SEGMENTS)
    kept = bag(cleanup.delete_orphan_manifests(m, s, "2025-03-15").collect())
    deleted = bag(cleanup.orphans_for_day(m, s, "2025-03-15").collect())
    assert kept + deleted == bag(manifests)
    purged = bag(cleanup.purge_segments(s, "2025-03-13").collect())
    removed = collections.Counter(r for r in segments
                                  if r[1] is not None and "2025-03-13" in r[1])
    assert purged + bag(removed.elements()) == bag(segments)


@SETTINGS
@given(st.lists(MANIFEST, min_size=1, max_size=12), st.lists(SEGMENT, max_size=12),
       st.integers(min_value=1, max_value=5))
def test_result_does_not_depend_on_partitioning(spark, manifests, segments, parts):
    m = spark.createDataFrame(manifests, MANIFESTS)
    s = spark.createDataFrame(segments, SEGMENTS)
    c = spark.createDataFrame([], TITLE_CATALOG)
    one = rollup.daily_playbacks(m.coalesce(1), s.coalesce(1), c, "2025-03-15").collect()
    many = rollup.daily_playbacks(m.repartition(parts), s.repartition(parts), c,
                                  "2025-03-15").collect()
    assert bag(one) == bag(many)
