"""Reference SQL (DuckDB dialect) for the CDN and liveness queries.

The watermark is a plain running maximum over the arrival order here, one
window over the whole table, which is the rule stated directly.
"""

CLEAN_CTE = r"""
rec AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM cdn_records),
f AS (SELECT topic_partition, record_offset, arrival_ts, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM rec),
clean AS (
  SELECT topic_partition, record_offset, arrival_ts,
         CAST(try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, f[6] AS domain,
         TRY_CAST(f[7] AS BIGINT) AS traffic
  FROM f
  WHERE len(f) >= 7 AND f[3] = 'E'
    AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
)"""

KEPT_CTE = r"""
marked AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_ts, topic_partition, record_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM clean
),
kept AS (
  SELECT * FROM marked
  WHERE seen IS NULL OR time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 60 SECOND > seen - INTERVAL 10 SECOND
),
final AS (SELECT max(ts) - INTERVAL 10 SECOND AS w FROM clean)"""

OWNERS_CTE = r"""
owners AS (SELECT domain, arg_max(user_id, id) AS user_id FROM domain_owners GROUP BY domain)"""

CDN_CLEAN_SQL = f"WITH {CLEAN_CTE} SELECT topic_partition, record_offset, ts, domain, traffic FROM clean"

CDN_WATERMARK_SQL = f"WITH {CLEAN_CTE}, {KEPT_CTE} SELECT topic_partition, record_offset, ts, domain, traffic FROM kept"

CDN_DOMAIN_TRAFFIC_SQL = f"""WITH {CLEAN_CTE}, {KEPT_CTE}
SELECT strftime(time_bucket(INTERVAL 1 MINUTE, ts), '%Y-%m-%d %H:%M') AS time, domain, CAST(sum(traffic) AS BIGINT) AS traffics
FROM kept WHERE time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 60 SECOND <= (SELECT w FROM final)
GROUP BY 1, 2"""

CDN_DOMAIN_TRAFFIC_BATCH_SQL = f"""WITH {CLEAN_CTE}
SELECT strftime(time_bucket(INTERVAL 1 MINUTE, ts), '%Y-%m-%d %H:%M') AS time, domain, CAST(sum(traffic) AS BIGINT) AS traffics
FROM clean GROUP BY 1, 2"""

CDN_OWNER_JDBC_SQL = f"WITH {OWNERS_CTE} SELECT * FROM owners"

CDN_ENRICH_OWNER_SQL = f"""WITH {CLEAN_CTE}, {OWNERS_CTE}
SELECT c.topic_partition, c.record_offset, c.ts, c.domain, c.traffic, coalesce(o.user_id, '') AS userid
FROM clean c LEFT JOIN owners o USING (domain)"""

CDN_OWNER_TRAFFIC_SQL = f"""WITH {CLEAN_CTE}, {KEPT_CTE}, {OWNERS_CTE}
SELECT strftime(time_bucket(INTERVAL 1 MINUTE, ts), '%Y-%m-%d %H:%M') AS time, coalesce(o.user_id, '') AS userid,
       list_sort(list_distinct(list(k.domain))) AS domains, CAST(sum(traffic) AS BIGINT) AS traffics
FROM kept k LEFT JOIN owners o USING (domain)
WHERE time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 60 SECOND <= (SELECT w FROM final)
GROUP BY 1, 2"""

STREAM_LINES_SQL = "SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, value FROM cdn_records"

STREAM_HEARTBEAT_EXPIRY_SQL = r"""
WITH b AS (SELECT DISTINCT node_id, CAST(ts AS TIMESTAMP) AS ts FROM node_beats),
n AS (SELECT node_id, ts, lead(ts) OVER (PARTITION BY node_id ORDER BY ts) AS nxt FROM b)
SELECT node_id, ts AS last_seen, nxt AS next_seen FROM n
WHERE (nxt IS NOT NULL AND nxt > ts + INTERVAL 15 SECOND)
   OR (nxt IS NULL AND (SELECT max(ts) FROM b) > ts + INTERVAL 15 SECOND)"""

CDN_TRAFFIC_UPSERT_SQL = f"""WITH d AS ({CDN_DOMAIN_TRAFFIC_SQL})
SELECT time || '-' || domain AS id, time, domain, traffics FROM d"""

CDN_OWNER_TRAFFIC_STORE_SQL = f"""WITH d AS ({CDN_OWNER_TRAFFIC_SQL})
SELECT time || '-' || userid AS id, time, userid, domains, traffics FROM d"""

STREAM_MINUTE_ARCHIVE_SQL = r"""
SELECT strftime(arrival_ts, '%Y-%m-%d--%H%M') AS folder, value
FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM cdn_records)"""

CDN_BILLING_SQL = f"""WITH {CLEAN_CTE}, {OWNERS_CTE},
used AS (
  SELECT coalesce(o.user_id, '') AS userid, date_trunc('month', ts) AS m, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, sum(traffic) AS traffic
  FROM clean LEFT JOIN owners o USING (domain) GROUP BY 1, 2, 3
),
months AS (SELECT DISTINCT userid, m FROM used),
every AS (SELECT userid, m, unnest(generate_series(CAST(m AS TIMESTAMP), CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS slot FROM months),
filled AS (SELECT userid, m, coalesce(traffic, 0) AS traffic FROM every LEFT JOIN used USING (userid, m, slot)),
placed AS (SELECT *, row_number() OVER (PARTITION BY userid, m ORDER BY traffic DESC) AS place, count(*) OVER (PARTITION BY userid, m) AS n FROM filled)
SELECT strftime(m, '%Y-%m') AS month, userid, CAST(sum(traffic) AS BIGINT) AS traffics, CAST(max(traffic) AS BIGINT) AS peak,
       CAST(max(traffic) FILTER (WHERE place = n * 5 // 100 + 1) AS BIGINT) AS p95
FROM placed GROUP BY 1, 2"""

STREAM_HEARTBEAT_EXPIRY_STREAM_SQL = """
WITH records AS (SELECT DISTINCT ON (record_offset) * FROM node_beat_records),
arrived AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_ts, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM records
),
beats AS (SELECT DISTINCT node_id, ts FROM arrived WHERE top IS NULL OR ts >= top - INTERVAL 10 SECOND),
followed AS (SELECT node_id, ts AS last_seen, lead(ts) OVER (PARTITION BY node_id ORDER BY ts) AS next_seen FROM beats)
SELECT * FROM followed
WHERE (next_seen IS NULL OR next_seen > last_seen + INTERVAL 15 SECOND)
  AND (SELECT max(ts) FROM records) - INTERVAL 10 SECOND > last_seen + INTERVAL 15 SECOND
"""
