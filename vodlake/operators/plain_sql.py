"""Plain SQL (DuckDB dialect) stating what several operators return.

Each constant is a plain, unoptimised formulation over views named after the raw tables
(``manifests``, ``segments``, ``title_catalog``, ``metadata_docs``, ``channel_routes``).
The test suite runs them in DuckDB and compares with the Spark operators, so the
operators' pre-aggregation and partitioning choices are checked independently.
"""

# Days of March 2025, the month the monthly reports cover.
_MONTH_DAYS = """
days AS (
  SELECT strftime(d, '%Y-%m-%d') AS p, CAST(d AS DATE) AS day
  FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
)"""

# Chunks of each session and the different catalog rows with how often each is stored; a
# play request is counted once for every stored catalog row of its title.
_COUNTED = """
fetched AS (SELECT manifestid, count(*) AS chunks FROM segments GROUP BY manifestid),
titles AS (SELECT *, count(*) AS copies FROM title_catalog GROUP BY ALL),
requests AS (
  SELECT r.* EXCLUDE (manifestid), t.* EXCLUDE (contentid, copies),
    coalesce(f.chunks, 0) * coalesce(t.copies, 1) AS chunks
  FROM manifests r
  LEFT JOIN fetched f USING (manifestid)
  LEFT JOIN titles t ON t.contentid = r.contentid[3:]
)"""

# What turns a group of look-alike requests into a playback row.
_PLAYBACK_COLUMNS = """
  * EXCLUDE (segduration, chunks) REPLACE (client[3:] AS client, contentid[3:] AS contentid),
  CAST(chunks * trim(segduration)::INTEGER AS BIGINT) AS watch_seconds"""

# Playbacks of one day.
DAILY_PLAYBACKS_SQL = "WITH " + _COUNTED + """,
look_alikes AS (
  SELECT * REPLACE (sum(chunks) AS chunks) FROM requests
  WHERE contains(datetime, '2025-03-15') GROUP BY ALL
)
SELECT """ + _PLAYBACK_COLUMNS + " FROM look_alikes"

# Playbacks of every day of the month, each tagged with its day.
MONTH_PLAYBACKS_CTE = "WITH " + _MONTH_DAYS + "," + _COUNTED + """,
look_alikes AS (
  SELECT day, requests.* REPLACE (sum(chunks) AS chunks)
  FROM days JOIN requests ON contains(datetime, p) GROUP BY ALL
),
month_playbacks AS (SELECT """ + _PLAYBACK_COLUMNS + " FROM look_alikes)\n"

FILTER_DAY_SQL = "SELECT * FROM manifests WHERE contains(datetime, '2025-03-15')"

COUNT_MANIFESTS_SQL = """
SELECT '2025-03-15' AS day, count(*) AS manifests FROM manifests
WHERE contains(datetime, '2025-03-15')
"""

MANIFESTS_WITHOUT_SEGMENTS_SQL = """
SELECT manifestid FROM manifests WHERE manifestid IS NOT NULL
EXCEPT SELECT manifestid FROM segments
"""

ORPHANS_FOR_DAY_SQL = """
SELECT m.* FROM manifests m
WHERE contains(m.datetime, '2025-03-15') AND m.manifestid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM segments s WHERE s.manifestid = m.manifestid)
"""

DELETE_ORPHAN_MANIFESTS_SQL = """
SELECT m.* FROM manifests m
WHERE NOT (coalesce(contains(m.datetime, '2025-03-15'), false) AND m.manifestid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM segments s WHERE s.manifestid = m.manifestid))
"""

PURGE_SEGMENTS_SQL = """
SELECT * FROM segments WHERE NOT coalesce(contains(datetime, '2025-03-13'), false)
"""

SEGMENT_COUNTS_SQL = """
SELECT manifestid, count(*) AS segments FROM segments
WHERE manifestid IS NOT NULL GROUP BY manifestid
"""

MANIFEST_WATCH_SECONDS_SQL = """
SELECT m.manifestid, m.datetime, m.contentid, count(s.manifestid) AS segments,
  CAST(count(s.manifestid) * CAST(trim(m.segduration) AS INTEGER) AS BIGINT) AS watch_seconds
FROM (SELECT *, row_number() OVER () AS _row FROM manifests) m
LEFT JOIN segments s ON m.manifestid = s.manifestid
GROUP BY m._row, m.manifestid, m.datetime, m.contentid, m.segduration
"""

WATCH_TIME_BY_TITLE_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, contentid, count(*) AS playback_rows, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY day, contentid
"""

WATCH_TIME_BY_CHANNEL_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, channel, count(*) AS playback_rows, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY day, channel
"""

WATCH_TIME_BY_COUNTRY_DEVICE_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, country, device, count(*) AS playback_rows,
  CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY day, country, device
"""

OPERATOR_DAILY_REPORT_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, mso, count(*) AS playback_rows, count(DISTINCT client) AS viewers,
  CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY day, mso
"""

SERIES_WATCH_TIME_SQL = MONTH_PLAYBACKS_CTE + """
SELECT serietitle, season, count(*) AS playback_rows, count(DISTINCT episode) AS episodes,
  CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks WHERE contenttype = 'episode' GROUP BY serietitle, season
"""

GENRE_SHARE_BY_DAY_SQL = MONTH_PLAYBACKS_CTE + """,
g AS (SELECT day, genre, CAST(coalesce(sum(watch_seconds), 0) AS BIGINT) AS watch_seconds
      FROM month_playbacks GROUP BY day, genre)
SELECT day, genre, watch_seconds,
  CASE WHEN sum(watch_seconds) OVER (PARTITION BY day) <> 0
    THEN watch_seconds / sum(watch_seconds) OVER (PARTITION BY day) END AS share
FROM g
"""

TOP_TITLES_PER_DAY_SQL = MONTH_PLAYBACKS_CTE + """,
t AS (SELECT day, contentid, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
      FROM month_playbacks WHERE contentid IS NOT NULL GROUP BY day, contentid
      HAVING sum(watch_seconds) IS NOT NULL)
SELECT day, contentid, watch_seconds, rank FROM (
  SELECT t.*, CAST((SELECT count(*) FROM t t2 WHERE t2.day = t.day
                    AND t2.watch_seconds > t.watch_seconds) + 1 AS INTEGER) AS rank FROM t)
WHERE rank <= 10
"""

DISTINCT_VIEWERS_PER_TITLE_SQL = MONTH_PLAYBACKS_CTE + """
SELECT contentid, count(DISTINCT client) AS viewers, count(*) AS playback_rows
FROM month_playbacks GROUP BY contentid
"""

TITLE_COMPLETION_RATE_SQL = MONTH_PLAYBACKS_CTE + """
SELECT contentid, duration, count(*) AS playback_rows,
  CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds,
  sum(watch_seconds) / (duration * count(*)) AS completion
FROM month_playbacks WHERE watch_seconds IS NOT NULL AND duration > 0
GROUP BY contentid, duration
"""

VIEWER_DAILY_ACTIVITY_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, client, count(*) AS playback_rows, count(DISTINCT contentid) AS titles,
  CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY day, client
"""

WATCH_TIME_BY_HOUR_SQL = MONTH_PLAYBACKS_CTE + """
SELECT day, CASE WHEN regexp_full_match(substr(datetime, 12, 2), '(0[0-9]|1[0-9]|2[0-3])')
    THEN CAST(substr(datetime, 12, 2) AS INTEGER) END AS hour,
  count(*) AS playback_rows, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM month_playbacks GROUP BY ALL
"""

ORPHAN_RATE_BY_DAY_SQL = "WITH " + _MONTH_DAYS + """
SELECT d.day, m.device, count(*) AS requests,
  count_if(m.manifestid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM segments s WHERE s.manifestid = m.manifestid)) AS orphans,
  orphans / requests AS orphan_share
FROM days d JOIN manifests m ON contains(m.datetime, d.p)
GROUP BY d.day, m.device
"""

UNCATALOGUED_SHARE_BY_DAY_SQL = "WITH " + _MONTH_DAYS + """,
r AS (SELECT d.day, count(m.datetime) AS requests,
        count_if(m.datetime IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM title_catalog x WHERE x.contentid = substr(m.contentid, 3)))
          AS uncatalogued
      FROM days d LEFT JOIN manifests m ON contains(m.datetime, d.p) GROUP BY d.day)
SELECT day, requests, uncatalogued,
  CASE WHEN requests > 0 THEN uncatalogued / requests END AS share FROM r
"""

DAILY_KPIS_SQL = MONTH_PLAYBACKS_CTE + """,
r AS (SELECT d.day, count(m.datetime) AS requests,
        count_if(m.manifestid IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM segments s WHERE s.manifestid = m.manifestid)) AS orphans
      FROM days d LEFT JOIN manifests m ON contains(m.datetime, d.p) GROUP BY d.day),
p AS (SELECT day, count(*) AS playback_rows, count(DISTINCT client) AS viewers,
        CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds FROM month_playbacks GROUP BY day)
SELECT r.day, r.requests, r.orphans, coalesce(p.playback_rows, 0) AS playback_rows,
  coalesce(p.viewers, 0) AS viewers, p.watch_seconds
FROM r LEFT JOIN p ON r.day = p.day
"""

DUPLICATE_MANIFESTS_SQL = """
SELECT manifestid, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM manifests m2 WHERE m2.manifestid = m.manifestid))
    AS distinct_rows,
  count(DISTINCT datetime) AS distinct_datetimes
FROM manifests m WHERE manifestid IS NOT NULL GROUP BY manifestid HAVING count(*) >= 2
"""

DUPLICATE_SEGMENTS_SQL = """
SELECT manifestid, rows, repeated FROM (
  SELECT manifestid, count(*) AS rows,
    count(*) - (count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END))
      AS repeated
  FROM segments WHERE manifestid IS NOT NULL GROUP BY manifestid)
WHERE repeated > 0
"""

CATALOG_DUPLICATES_SQL = """
SELECT *, distinct_rows > 1 AS conflicting FROM (
  SELECT contentid, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM title_catalog c2
                           WHERE c2.contentid = c.contentid)) AS distinct_rows
  FROM title_catalog c WHERE contentid IS NOT NULL GROUP BY contentid HAVING count(*) >= 2)
"""

_LEADING_DATE = """CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"""

SESSIONS_CROSSING_MIDNIGHT_SQL = """
WITH ms AS (SELECT manifestid, min(""" + _LEADING_DATE.format(c="datetime") + """) AS start_day
            FROM manifests WHERE manifestid IS NOT NULL GROUP BY manifestid
            HAVING start_day IS NOT NULL),
ss AS (SELECT manifestid, """ + _LEADING_DATE.format(c="datetime") + """ AS day FROM segments)
SELECT ms.manifestid, ms.start_day, count_if(ss.day > ms.start_day) AS later_segments,
  max(ss.day) AS last_day
FROM ms JOIN ss ON ss.manifestid = ms.manifestid
GROUP BY ms.manifestid, ms.start_day HAVING later_segments > 0
"""

SEGMENTS_WITHOUT_MANIFEST_SQL = """
SELECT day, count(*) AS segments,
  count_if(manifestid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM manifests m WHERE m.manifestid = s.manifestid)) AS unmatched
FROM (SELECT manifestid, """ + _LEADING_DATE.format(c="datetime") + """ AS day FROM segments) s
WHERE day IS NOT NULL GROUP BY day
"""

SEGMENT_RETENTION_BACKLOG_SQL = """
SELECT day, count(*) AS segments
FROM (SELECT """ + _LEADING_DATE.format(c="datetime") + """ AS day FROM segments)
WHERE day < DATE '2025-03-13' GROUP BY day
"""

PREFIX_COLLISIONS_SQL = "SELECT *, count(*) AS copies FROM (" + DAILY_PLAYBACKS_SQL + \
    ") GROUP BY ALL HAVING count(*) >= 2"

HOT_MANIFEST_IDS_SQL = """
WITH c AS (SELECT manifestid, count(*) AS segments FROM segments
           WHERE manifestid IS NOT NULL GROUP BY manifestid)
SELECT manifestid, segments, segments / (SELECT count(*) FROM segments) AS share, rank
FROM (SELECT c.*, CAST((SELECT count(*) FROM c c2 WHERE c2.segments > c.segments) + 1 AS INTEGER)
        AS rank FROM c)
WHERE rank <= 20
"""

_MINUTE = """substr(datetime, 1, 10) || CASE WHEN substr(datetime, 11, 1) = 'T' THEN ' '
  ELSE substr(datetime, 11, 1) END || substr(datetime, 12, 5)"""

CONCURRENT_SESSIONS_PER_MINUTE_SQL = """
SELECT minute, count(DISTINCT manifestid) AS sessions, count(*) AS requests
FROM (SELECT manifestid, """ + _MINUTE + """ AS minute FROM segments)
WHERE regexp_full_match(minute, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
  AND try_strptime(minute, '%Y-%m-%d %H:%M') IS NOT NULL
GROUP BY minute
"""

STRIP_ID_PREFIX_SQL = """
SELECT DISTINCT 'client' AS kind, client AS raw, substr(client, 3) AS stripped FROM manifests
UNION
SELECT DISTINCT 'contentid', contentid, substr(contentid, 3) FROM manifests
"""

CHANNEL_CODE_SQL = """
SELECT DISTINCT substr(contentid, 3) AS content_id, substr(substr(contentid, 3), 7, 2) AS code
FROM manifests
"""

METADATA_OBJECT_KEY_SQL = """
SELECT DISTINCT substr(m.contentid, 3) AS content_id, r.bucket,
  r.folder || '/' || substr(m.contentid, 3) || '/' || substr(m.contentid, 3) || '.xml' AS object_key
FROM manifests m JOIN channel_routes r ON substr(substr(m.contentid, 3), 7, 2) = r.code
WHERE m.contentid IS NOT NULL
"""

MISSING_CONTENT_IDS_SQL = """
SELECT contentid[3:] AS content_id FROM manifests
EXCEPT SELECT contentid FROM title_catalog WHERE contentid IS NOT NULL
"""

MANIFESTS_WITHOUT_CATALOG_SQL = """
SELECT m.* FROM manifests m
WHERE NOT EXISTS (SELECT 1 FROM title_catalog x WHERE x.contentid = substr(m.contentid, 3))
"""

ROUTE_CONTENT_SQL = """
SELECT i.content_id AS requested_id, substr(i.content_id, 7, 2) AS code, r.bucket, r.folder
FROM (""" + MISSING_CONTENT_IDS_SQL + """) i
LEFT JOIN channel_routes r ON r.code = substr(i.content_id, 7, 2)
"""

FETCH_METADATA_OBJECTS_SQL = """
SELECT i.content_id AS requested_id, r.code, r.bucket,
  r.folder || '/' || i.content_id || '/' || i.content_id || '.xml' AS object_key, d.body
FROM (""" + MISSING_CONTENT_IDS_SQL + """) i
JOIN channel_routes r ON r.code = substr(i.content_id, 7, 2)
LEFT JOIN metadata_docs d ON d.bucket = r.bucket
  AND d.object_key = r.folder || '/' || i.content_id || '/' || i.content_id || '.xml'
WHERE i.content_id IS NOT NULL
"""

CATALOG_COVERAGE_SQL = """
WITH req AS (SELECT DISTINCT substr(contentid, 3) AS id FROM manifests WHERE contentid IS NOT NULL),
f AS (SELECT substr(id, 7, 2) AS code,
        EXISTS (SELECT 1 FROM title_catalog x WHERE x.contentid = req.id) AS catalogued,
        EXISTS (SELECT 1 FROM channel_routes r WHERE r.code = substr(req.id, 7, 2)) AS routed
      FROM req)
SELECT code, count(*) AS requested, count_if(catalogued) AS catalogued,
  count(*) - count_if(catalogued) AS missing, any_value(routed) AS routed
FROM f GROUP BY code
"""

APPROX_TOP_TITLES_EXACT_SQL = "WITH " + _MONTH_DAYS + """,
r AS (SELECT * FROM manifests m WHERE EXISTS (SELECT 1 FROM days d WHERE contains(m.datetime, d.p)))
SELECT substr(contentid, 3) AS contentid, count(*) / (SELECT count(*) FROM r) AS share_estimate
FROM r WHERE contentid IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM r) >= 0.01
"""

LOAD_RAW_TABLES_SQL = """
SELECT 'manifests' AS table_name, count(*) AS rows FROM manifests
UNION ALL SELECT 'segments', count(*) FROM segments
UNION ALL SELECT 'title_catalog', count(*) FROM title_catalog
UNION ALL SELECT 'metadata_docs', count(*) FROM metadata_docs
UNION ALL SELECT 'channel_routes', count(*) FROM channel_routes
"""

MONTH_PLAYBACKS_SQL = MONTH_PLAYBACKS_CTE + "SELECT * FROM month_playbacks"

VIEWER_RETENTION_BY_WEEK_SQL = "WITH " + _MONTH_DAYS + """,
r AS (SELECT DISTINCT substr(m.client, 3) AS client, CAST(date_trunc('week', d.day) AS DATE) AS week
      FROM days d JOIN manifests m ON contains(m.datetime, d.p) WHERE m.client IS NOT NULL),
f AS (SELECT client, min(week) AS cohort_week FROM r GROUP BY client),
s AS (SELECT cohort_week, count(*) AS cohort_viewers FROM f GROUP BY cohort_week)
SELECT f.cohort_week, r.week, count(*) AS viewers, s.cohort_viewers,
  count(*) / s.cohort_viewers AS retention
FROM r JOIN f ON r.client = f.client JOIN s ON s.cohort_week = f.cohort_week
GROUP BY f.cohort_week, r.week, s.cohort_viewers
"""

QUARANTINE_MANIFESTS_SQL = """
WITH f AS (SELECT *, list_filter([
    CASE WHEN NOT (regexp_full_match(trim(segduration, ' '), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(segduration, ' ') AS INTEGER) IS NOT NULL)
         THEN 'bad_segduration' END,
    CASE WHEN coalesce(len(list_filter(range(1, length(datetime) + 1), lambda i:
           regexp_full_match(substr(datetime, i, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_CAST(substr(datetime, i, 10) AS DATE) IS NOT NULL)), 0) = 0 THEN 'no_day' END,
    CASE WHEN manifestid IS NULL THEN 'null_session' END,
    CASE WHEN contentid IS NULL THEN 'null_title' END], lambda x: x IS NOT NULL) AS reasons
  FROM manifests)
SELECT * FROM f WHERE len(reasons) > 0
"""

VIEWING_SITTINGS_SQL = """
WITH owner AS (SELECT manifestid, min(substr(client, 3)) AS client FROM manifests
  WHERE manifestid IS NOT NULL GROUP BY manifestid
  HAVING count(*) = count(client) AND count(DISTINCT substr(client, 3)) = 1),
chunk AS (SELECT client, manifestid, TRY_CAST(CASE WHEN regexp_full_match(substr(datetime, 1, 19),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN substr(datetime, 1, 19) END AS TIMESTAMP) AS t FROM segments JOIN owner USING (manifestid)),
gap AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY client ORDER BY t) > INTERVAL 30 MINUTE,
    false) AS fresh
  FROM chunk WHERE t IS NOT NULL),
numbered AS (SELECT *, count_if(fresh) OVER (PARTITION BY client ORDER BY t) AS sitting FROM gap),
title AS (SELECT n.client, sitting, count(DISTINCT substr(m.contentid, 3)) AS titles
  FROM (SELECT DISTINCT client, sitting, manifestid FROM numbered) n
  JOIN manifests m USING (manifestid) GROUP BY n.client, sitting)
SELECT client, strftime(min(t), '%Y-%m-%d %H:%M:%S'), strftime(max(t), '%Y-%m-%d %H:%M:%S'),
  count(DISTINCT manifestid), any_value(titles), count(*)
FROM numbered JOIN title USING (client, sitting) GROUP BY client, sitting
"""

SERIES_DROP_OFF_SQL = MONTH_PLAYBACKS_CTE + """,
v AS (SELECT DISTINCT serietitle, TRY_CAST(season AS INTEGER) AS season,
    TRY_CAST(episode AS INTEGER) AS episode, client, day FROM month_playbacks
  WHERE contenttype = 'episode' AND serietitle IS NOT NULL AND client IS NOT NULL
    AND watch_seconds > 0 AND regexp_full_match(season, '[0-9]{1,9}')
    AND regexp_full_match(episode, '[0-9]{1,9}')),
e AS (SELECT serietitle, season, episode, count(DISTINCT client) AS viewers,
    lead(season) OVER w AS next_season, lead(episode) OVER w AS next_episode
  FROM v GROUP BY serietitle, season, episode
  WINDOW w AS (PARTITION BY serietitle ORDER BY season, episode))
SELECT e.*, (SELECT count(DISTINCT a.client) FROM v a JOIN v b
    ON a.client = b.client AND a.serietitle = b.serietitle AND b.day >= a.day
  WHERE a.serietitle = e.serietitle AND a.season = e.season AND a.episode = e.episode
    AND b.season = e.next_season AND b.episode = e.next_episode) AS continued
FROM e
"""
