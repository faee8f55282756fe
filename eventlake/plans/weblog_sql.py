"""Reference SQL (DuckDB dialect) for the clickstream queries.

Each constant states, over the raw tables registered as views under their
own names, what the query of the same name returns. The statements are
deliberately naive (one window per address, no bucketing) so they are an
independent check of the Spark plans.
"""

HITS_CTE = r"""
tok AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS t, log_day FROM access_log
),
raw AS (
  SELECT t, log_day, regexp_replace(t[4], '^\[', '') AS tm,
         array_to_string(t[12:], ' ') AS agent
  FROM tok WHERE len(t) >= 12
),
hits AS (
  SELECT t[1] AS remote_addr, t[3] AS remote_user,
         CAST(try_strptime(tm, '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS time_local,
         t[7] AS request,
         TRY_CAST(t[9] AS INTEGER) AS status,
         CASE WHEN t[10] = '-' THEN NULL ELSE TRY_CAST(t[10] AS BIGINT) END AS body_bytes_sent,
         t[11] AS http_referer,
         substr(agent, 2, length(agent) - 2) AS http_user_agent,
         log_day AS datestr
  FROM raw
  WHERE regexp_full_match(tm, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(tm, '%d/%b/%Y:%H:%M:%S') IS NOT NULL
    AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) IS NOT NULL
    AND (t[10] = '-' OR (regexp_full_match(t[10], '[+-]?[0-9]+') AND TRY_CAST(t[10] AS BIGINT) IS NOT NULL))
)"""

VALID_CTE = r"""
valid AS (
  SELECT true AS valid, * FROM hits WHERE request IN (SELECT path FROM site_pages)
)"""

PAGEVIEWS_CTE = r"""
ordered AS (
  SELECT *, epoch(time_local)::BIGINT AS ts,
         row_number() OVER w AS rn,
         lag(epoch(time_local)::BIGINT) OVER w AS prev
  FROM valid
  WINDOW w AS (PARTITION BY remote_addr ORDER BY time_local ASC NULLS FIRST, request ASC NULLS FIRST,
               http_referer ASC NULLS FIRST, http_user_agent ASC NULLS FIRST, remote_user ASC NULLS FIRST,
               status ASC NULLS FIRST, body_bytes_sent ASC NULLS FIRST, datestr ASC NULLS FIRST)
),
grouped AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY remote_addr ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
),
pv AS (
  SELECT *, remote_addr || '#' || CAST(min(ts) OVER (PARTITION BY remote_addr, sid) AS VARCHAR) AS session,
         CAST(row_number() OVER (PARTITION BY remote_addr, sid ORDER BY rn) AS INTEGER) AS visit_step,
         CAST(coalesce(lead(ts) OVER (PARTITION BY remote_addr, sid ORDER BY rn) - ts, 60) AS BIGINT) AS page_staylong
  FROM grouped
)"""

VISITS_CTE = r"""
visits AS (
  SELECT session, remote_addr,
         arg_min(time_local, visit_step) AS in_time, arg_max(time_local, visit_step) AS out_time,
         arg_min(request, visit_step) AS in_page, arg_max(request, visit_step) AS out_page,
         arg_min(http_referer, visit_step) AS referrer, CAST(max(visit_step) AS INTEGER) AS page_visits
  FROM pv GROUP BY session, remote_addr
)"""

REFERRER_CTE = r"""
unq AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(http_referer, '^"', ''), '"$', '') AS http_referer) FROM hits
),
parts AS (
  SELECT *, regexp_matches(http_referer, '^(?i)(https?|ftp)://') AS abs_,
         regexp_extract(http_referer, '^[A-Za-z]+://([^#]*)', 1) AS rest_
  FROM unq
),
refparts AS (
  SELECT remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer,
         http_user_agent, datestr,
         CASE WHEN abs_ THEN regexp_extract(rest_, '^([^/?#]*)', 1) END AS ref_host,
         CASE WHEN abs_ THEN regexp_extract(rest_, '^[^/?#]*(/[^?#]*)?', 1) END AS ref_path,
         CASE WHEN abs_ AND contains(rest_, '?') THEN regexp_extract(rest_, '\?([^#]*)', 1) END AS ref_query,
         CASE WHEN abs_ AND contains(rest_, '?') AND regexp_matches(regexp_extract(rest_, '\?([^#]*)', 1), '(^|&)id=')
              THEN regexp_extract(regexp_extract(rest_, '\?([^#]*)', 1), '(^|&)id=([^&]*)', 2) END AS ref_query_id
  FROM parts
),
detail AS (
  SELECT *, strftime(time_local, '%Y-%m-%d') AS daystr, strftime(time_local, '%H:%M:%S') AS timestr,
         strftime(time_local, '%Y') AS year, strftime(time_local, '%m') AS month,
         strftime(time_local, '%d') AS day, strftime(time_local, '%H') AS hour
  FROM refparts
)"""

_HITS_COLS = "remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer, http_user_agent, datestr"

WEBLOG_INGEST_SQL = f"WITH {HITS_CTE} SELECT * FROM hits"

WEBLOG_VALID_HITS_SQL = f"WITH {HITS_CTE}, {VALID_CTE} SELECT * FROM valid"

WEBLOG_PREPROCESS_SQL = f"""WITH {HITS_CTE}
SELECT request IN (SELECT path FROM site_pages) AS valid, * FROM hits"""

WEBLOG_SESSIONIZE_SQL = f"WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE} SELECT {_HITS_COLS}, session FROM pv"

WEBLOG_PAGEVIEWS_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}
SELECT session, remote_addr, remote_user, time_local, request, page_staylong, visit_step, status,
       body_bytes_sent, http_referer, http_user_agent, datestr FROM pv"""

WEBLOG_VISITS_SQL = f"WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE} SELECT * FROM visits"

WEBLOG_UV_SQL = f"WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE} SELECT count(*) AS uv FROM visits"

WEBLOG_PV_SQL = f"WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE} SELECT count(*) AS pv FROM pv"

WEBLOG_VISIT_DEPTH_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE}
SELECT p.pv, v.uv, CASE WHEN v.uv = 0 THEN NULL ELSE p.pv / v.uv END AS avgdv
FROM (SELECT count(*) AS pv FROM pv) p, (SELECT count(*) AS uv FROM visits) v"""

WEBLOG_PAGE_TRANSITIONS_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE},
steps AS (SELECT request AS page, lead(request) OVER (PARTITION BY session ORDER BY visit_step) AS next_page FROM pv)
SELECT page, next_page, count(*) AS transitions FROM steps WHERE next_page IS NOT NULL GROUP BY ALL"""

WEBLOG_DAILY_METRICS_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE}
SELECT CAST(in_time AS DATE) AS day, CAST(sum(page_visits) AS BIGINT) AS pv, count(*) AS uv,
       sum(page_visits) / count(*) AS avgdv
FROM visits GROUP BY 1"""

WEBLOG_ENTRY_PAGES_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE}
SELECT page, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits FROM (
  SELECT in_page AS page, 1 AS e, 0 AS x FROM visits
  UNION ALL SELECT out_page, 0, 1 FROM visits
) GROUP BY page"""

WEBLOG_REFERRER_HOSTS_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE},
r AS (SELECT regexp_replace(regexp_replace(referrer, '^"', ''), '"$', '') AS r, page_visits FROM visits)
SELECT CASE WHEN regexp_matches(r, '^(?i)(https?|ftp)://')
            THEN regexp_extract(regexp_extract(r, '^[A-Za-z]+://(.*)$', 1), '^([^/?#]*)', 1) END AS ref_host,
       count(*) AS visits, CAST(sum(page_visits) AS BIGINT) AS pageviews
FROM r GROUP BY 1"""

WEBLOG_REFERRER_PARTS_SQL = f"WITH {HITS_CTE}, {REFERRER_CTE} SELECT * FROM refparts"

WEBLOG_DETAIL_SQL = f"WITH {HITS_CTE}, {REFERRER_CTE} SELECT * FROM detail"

WEBLOG_PREVIEW_SQL = f"""WITH {HITS_CTE}, {REFERRER_CTE}
SELECT * FROM detail WHERE ref_host IS NOT NULL
ORDER BY time_local ASC NULLS FIRST, remote_addr ASC NULLS FIRST, request ASC NULLS FIRST,
         http_referer ASC NULLS FIRST, status ASC NULLS FIRST, body_bytes_sent ASC NULLS FIRST,
         http_user_agent ASC NULLS FIRST, remote_user ASC NULLS FIRST, datestr ASC NULLS FIRST
LIMIT 10"""

WEBLOG_HOURLY_HITS_SQL = f"""WITH {HITS_CTE}, {REFERRER_CTE}
SELECT daystr, hour, count(*) AS hits,
       count(*) FILTER (WHERE request IN (SELECT path FROM site_pages)) AS valid_hits,
       CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes
FROM detail GROUP BY daystr, hour"""

WEBLOG_BOUNCE_RATE_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE}, {VISITS_CTE}
SELECT CAST(in_time AS DATE) AS day, count(*) AS visits, count(*) FILTER (WHERE page_visits = 1) AS bounces,
       (count(*) FILTER (WHERE page_visits = 1)) / count(*) AS bounce_rate
FROM visits GROUP BY 1"""

WEBLOG_RETENTION_SQL = f"""WITH {HITS_CTE}, {VALID_CTE},
days AS (SELECT DISTINCT remote_addr, CAST(time_local AS DATE) AS day FROM valid),
seen AS (SELECT day, min(day) OVER (PARTITION BY remote_addr) AS cohort_day FROM days),
counts AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS visitors FROM seen GROUP BY 1, 2)
SELECT c.*, c.visitors / f.visitors AS share
FROM counts c JOIN counts f ON c.cohort_day = f.cohort_day AND f.day_offset = 0"""

WEBLOG_FUNNEL_SQL = f"""WITH {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE},
walks AS (
  SELECT CAST(min(time_local) AS DATE) AS day,
         string_agg(CASE WHEN request = '/' THEN '1' WHEN starts_with(request, '/products/') THEN '2' WHEN request = '/cart' THEN '3'
                         WHEN request = '/checkout' THEN '4' WHEN request = '/checkout/done' THEN '5' ELSE '-' END, '' ORDER BY visit_step) AS walk
  FROM pv GROUP BY session
),
steps(step, name, pattern) AS (
  VALUES (1, 'home', '1'), (2, 'product', '1.*2'), (3, 'cart', '1.*2.*3'), (4, 'checkout', '1.*2.*3.*4'), (5, 'done', '1.*2.*3.*4.*5')
),
counts AS (SELECT day, step, name, count(*) FILTER (WHERE regexp_matches(walk, pattern)) AS sessions FROM walks, steps GROUP BY 1, 2, 3),
before AS (SELECT *, coalesce(lag(sessions) OVER (PARTITION BY day ORDER BY step), sessions) AS base FROM counts)
SELECT day, step, name, sessions, CASE WHEN base = 0 THEN NULL ELSE sessions / base END AS rate FROM before"""

WEBLOG_LIVE_STATUS_SQL = f"""WITH {HITS_CTE}
SELECT strftime(time_local, '%Y-%m-%d %H:%M') AS minute, status, count(*) AS hits, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes
FROM hits GROUP BY ALL"""

WEBLOG_FREQUENT_PATHS_SQL = f"""WITH RECURSIVE {HITS_CTE}, {VALID_CTE}, {PAGEVIEWS_CTE},
total AS (SELECT count(DISTINCT session) AS n FROM pv),
walked AS (
  SELECT session, visit_step AS step, request AS path, 1 AS pages FROM pv
  UNION ALL
  SELECT w.session, pv.visit_step, w.path || ' ' || pv.request, pages + 1
  FROM walked w JOIN pv ON pv.session = w.session AND pv.visit_step = w.step + 1
  WHERE pages < 12
)
SELECT path, pages, count(DISTINCT session) AS sessions, count(DISTINCT session) / (SELECT n FROM total) AS share
FROM walked WHERE pages > 1 GROUP BY path, pages
HAVING count(DISTINCT session) >= 2 AND count(DISTINCT session) * 100 >= (SELECT n FROM total)"""

#: Exact numbers, of which the query returns estimates.
WEBLOG_VISITORS_BETWEEN_SQL = f"""WITH {HITS_CTE}, {VALID_CTE},
days AS (SELECT DISTINCT CAST(time_local AS DATE) AS day, request AS page, remote_addr FROM valid),
ranges AS (SELECT day - (n - 1) AS from_day, day AS to_day FROM (SELECT DISTINCT day FROM days), (VALUES (1), (7), (30)) s(n))
SELECT CAST(from_day AS DATE) AS from_day, to_day, page, count(DISTINCT remote_addr) AS visitors
FROM ranges JOIN days ON day BETWEEN from_day AND to_day GROUP BY ALL"""
