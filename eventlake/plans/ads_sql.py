"""Reference SQL (DuckDB dialect) for the ad queries.

The ingest statement is spelled out from the column list: a line is split
on ',' after trailing commas are removed, needs 79 fields, an empty number
is 0 and any other non-number turns the whole line into the all-default
event.
"""

from eventlake.sources.ad_log import AD_COLUMNS, OPTIONAL_DEFAULTS


def _field(name: str, kind: str, idx: int) -> tuple[str, str | None]:
    raw = f"coalesce(f[{idx + 1}], '')"
    present = f"(len(f) > {idx})"
    if kind == "string":
        default = OPTIONAL_DEFAULTS.get(name, "")
        return f"CASE WHEN {present} THEN {raw} ELSE '{default}' END", None
    sql_type = "INTEGER" if kind == "int" else "DOUBLE"
    pattern = "[+-]?[0-9]+" if kind == "int" else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = (
        f"CASE WHEN {raw} = '' THEN 0 WHEN regexp_full_match({raw}, '{pattern}') "
        f"THEN TRY_CAST({raw} AS {sql_type}) END"
    )
    if name in OPTIONAL_DEFAULTS:
        value = f"CASE WHEN {present} THEN {value} ELSE {OPTIONAL_DEFAULTS[name]} END"
    return f"CAST({value} AS {sql_type})", f"({value}) IS NOT NULL"


def _ingest_sql() -> str:
    typed, checks = [], ["len(f) >= 79"]
    for name, kind, idx in AD_COLUMNS:
        if idx is None:
            continue
        expr, ok = _field(name, kind, idx)
        typed.append(f"{expr} AS {name}")
        if ok:
            checks.append(ok)
    rd = "coalesce(f[12], '')"
    typed.append("'' AS decuuidunknow")
    typed.append(f"CASE WHEN {rd} = '' THEN 'unkown' ELSE substr({rd}, 1, strpos({rd}, ' ') - 1) END AS reqdate")
    typed.append(f"CASE WHEN {rd} = '' THEN 'unkown' ELSE substr({rd}, strpos({rd}, ' ') + 1, 2) END AS reqhour")
    checks.append(f"({rd} = '' OR (strpos({rd}, ' ') > 0 AND length({rd}) >= strpos({rd}, ' ') + 2))")
    zero = {"string": "''", "int": "0", "double": "0.0"}
    final = []
    for name, kind, _ in AD_COLUMNS:
        sql_type = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE"}[kind]
        final.append(f"CAST(CASE WHEN ok THEN {name} ELSE {zero[kind]} END AS {sql_type}) AS {name}")
    return (
        "WITH s AS (SELECT string_split(regexp_replace(coalesce(line, ''), ',+$', ''), ',') AS f FROM ad_log),\n"
        f"t AS (SELECT {', '.join(typed)}, ({' AND '.join(checks)}) AS ok FROM s)\n"
        f"SELECT {', '.join(final)} FROM t"
    )


AD_INGEST_SQL = _ingest_sql()

AD_REGION_REPORT_DAILY_SQL = f"""
WITH e AS ({AD_INGEST_SQL}),
m AS (
  SELECT *, iseffective = 1 AND isbilling = 1 AS billed,
         iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AS rtb
  FROM e
)
SELECT reqdate AS report_day, provincename AS province, cityname AS city,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS orginal_req,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_req,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_req,
  count(*) FILTER (WHERE rtb AND isbid = 1 AND adorderid <> 0) AS tpi_bid_num,
  count(*) FILTER (WHERE rtb AND iswin = 1) AS win_bid_num,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS show_ad_master_num,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS click_ad_master_num,
  count(*) FILTER (WHERE requestmode = 2 AND billed) AS show_ad_media_num,
  count(*) FILTER (WHERE requestmode = 3 AND billed) AS click_ad_media_num,
  CAST(round(coalesce(sum(CAST(winprice AS DECIMAL(20,6))) FILTER (WHERE rtb AND iswin = 1 AND adorderid >= 200000 AND adcreativeid >= 200000), 0) * 0.001, 2) AS DOUBLE) AS dsp_ad_xf,
  CAST(round(coalesce(sum(CAST(adpayment AS DECIMAL(20,6))) FILTER (WHERE rtb AND iswin = 1 AND adorderid >= 200000 AND adcreativeid >= 200000), 0) * 0.001, 2) AS DOUBLE) AS dsp_ad_cost
FROM m GROUP BY 1, 2, 3
"""


def region_report_sql(data_date: str) -> str:
    """The regional report over all days, stamped with ``data_date``."""
    return f"""
WITH d AS ({AD_REGION_REPORT_DAILY_SQL.replace("reqdate AS report_day, ", "")
           .replace("GROUP BY 1, 2, 3", "GROUP BY 1, 2")})
SELECT DATE '{data_date}' AS data_date, * FROM d"""


def region_counts_sql(data_date: str) -> str:
    """Events per province and city, stamped with ``data_date``."""
    return f"""WITH e AS ({AD_INGEST_SQL})
SELECT DATE '{data_date}' AS data_date, provincename AS province, cityname AS city, count(*) AS countz
FROM e GROUP BY 2, 3"""


AD_HOURLY_REQUESTS_SQL = f"""WITH e AS ({AD_INGEST_SQL})
SELECT reqdate, reqhour, count(*) AS events,
       count(*) FILTER (WHERE requestmode = 1) AS requests,
       count(*) FILTER (WHERE requestmode = 2) AS impressions,
       count(*) FILTER (WHERE requestmode = 3) AS clicks
FROM e GROUP BY 1, 2"""

_IDENTITY = """CASE WHEN coalesce(userid, '') <> '' THEN userid
  WHEN imei <> '' THEN 'IMEI:' || upper(replace(replace(imei, ':', ''), '-', ''))
  WHEN imeimd5 <> '' THEN 'IMEIMD5:' || upper(imeimd5)
  WHEN imeisha1 <> '' THEN 'IMEISHA1:' || upper(imeisha1)
  WHEN androidid <> '' THEN 'ANDROIDID:' || upper(androidid)
  WHEN androididmd5 <> '' THEN 'ANDROIDIDMD5:' || upper(androididmd5)
  WHEN androididsha1 <> '' THEN 'ANDROIDIDSHA1:' || upper(androididsha1)
  WHEN mac <> '' THEN 'MAC:' || upper(replace(replace(mac, ':', ''), '-', ''))
  WHEN macmd5 <> '' THEN 'MACMD5:' || upper(macmd5)
  WHEN macsha1 <> '' THEN 'MACSHA1:' || upper(macsha1)
  WHEN idfa <> '' THEN 'IDFA:' || upper(replace(replace(idfa, ':', ''), '-', ''))
  WHEN idfamd5 <> '' THEN 'IDFAMD5:' || upper(idfamd5)
  WHEN idfasha1 <> '' THEN 'IDFASHA1:' || upper(idfasha1)
  WHEN openudid <> '' THEN 'OPENUDID:' || upper(openudid)
  WHEN openudidmd5 <> '' THEN 'OPENUDIDMD5:' || upper(openudidmd5)
  WHEN openudidsha1 <> '' THEN 'OPENUDIDSHA1:' || upper(openudidsha1)
  ELSE 'UnKnown' END"""

AD_USER_IDENTITY_SQL = f"WITH e AS ({AD_INGEST_SQL}) SELECT sessionid, {_IDENTITY} AS userid FROM e"

AD_EVENT_TAGS_SQL = f"""WITH e AS (SELECT row_number() OVER () AS ev, * FROM ({AD_INGEST_SQL})),
t AS (
  SELECT ev, {_IDENTITY} AS userid, 'LC' AS family,
         CASE WHEN adspacetype BETWEEN 0 AND 9 THEN '0' || CAST(adspacetype AS VARCHAR) ELSE CAST(adspacetype AS VARCHAR) END AS value FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'APP', appname FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'CN', channelid FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'DEVICE', CAST(client AS VARCHAR) FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'NET', CAST(networkmannerid AS VARCHAR) FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'ISP', CAST(ispid AS VARCHAR) FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'ZP', provincename FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'ZC', cityname FROM e
  UNION ALL SELECT ev, {_IDENTITY}, 'KW', k FROM (SELECT *, unnest(string_split(keywords, '|')) AS k FROM e)
    WHERE length(k) BETWEEN 3 AND 8
)
SELECT userid, family, value FROM (SELECT DISTINCT ev, userid, family, value FROM t)"""

AD_USER_PROFILES_SQL = f"""WITH t AS ({AD_EVENT_TAGS_SQL})
SELECT userid, family, value, count(*) AS cnt FROM t GROUP BY 1, 2, 3"""

AD_DICTIONARY_INGEST_SQL = r"""
WITH l AS (SELECT family, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS body,
                  row_number() OVER () AS pos FROM tag_dictionary),
k AS (
  SELECT family, pos, regexp_replace(split_part(line, '=', 1), '^\s+|\s+$', '', 'g') AS id,
         regexp_replace(regexp_extract(line, '^[^=]*=(.*)$', 1), '^\s+|\s+$', '', 'g') AS rest
  FROM l
  WHERE body <> '' AND NOT starts_with(body, '#') AND NOT starts_with(body, '!') AND contains(line, '=')
),
p AS (
  SELECT family, pos, id, regexp_replace(regexp_replace(rest, '[^ \t]+$', ''), '^\s+|\s+$', '', 'g') AS label,
         regexp_extract(rest, '([^ \t]+)$', 1) AS code FROM k
)
SELECT family, id, arg_max(label, pos) AS label, arg_max(code, pos) AS code
FROM p WHERE label <> '' GROUP BY family, id"""

AD_TAG_DECODE_SQL = f"""WITH pr AS ({AD_USER_PROFILES_SQL}), d AS ({AD_DICTIONARY_INGEST_SQL}),
j AS (
  SELECT pr.userid, pr.family, coalesce(d.code, pr.value) AS value, pr.cnt FROM pr
  LEFT JOIN d ON d.id = pr.value AND d.family = CASE pr.family WHEN 'DEVICE' THEN 'device'
                                                  WHEN 'NET' THEN 'network' WHEN 'ISP' THEN 'isp' END
)
SELECT userid, family, value, CAST(sum(cnt) AS BIGINT) AS cnt FROM j GROUP BY 1, 2, 3"""

AD_TAG_POPULARITY_SQL = f"""WITH d AS ({AD_TAG_DECODE_SQL})
SELECT family, value, count(DISTINCT userid) AS users, CAST(sum(cnt) AS BIGINT) AS events FROM d GROUP BY 1, 2"""

AD_PROFILE_UPSERT_SQL = f"""WITH d AS ({AD_TAG_DECODE_SQL})
SELECT userid AS row_key, 'cf' AS column_family, family || '_' || value AS qualifier, CAST(cnt AS VARCHAR) AS value FROM d"""

AD_APP_CTR_SQL = f"""WITH e AS ({AD_INGEST_SQL})
SELECT appname, reqdate AS report_day,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
       CASE WHEN count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1))
                 / (count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1)) END AS ctr
FROM e GROUP BY 1, 2"""

# The report queries stamp their rows with the run date (counts) or the day
# before (report) unless a date is given.
AD_REGION_COUNTS_SQL = region_counts_sql("1970-01-01").replace("DATE '1970-01-01'", "current_date")

AD_REGION_REPORT_SQL = region_report_sql("1970-01-01").replace("DATE '1970-01-01'", "CAST(current_date - 1 AS DATE)")

AD_REGION_RATES_SQL = f"""WITH r AS ({AD_REGION_REPORT_SQL})
SELECT *, CASE WHEN tpi_bid_num = 0 THEN NULL ELSE win_bid_num / tpi_bid_num END AS win_rate,
       CASE WHEN show_ad_master_num = 0 THEN NULL ELSE click_ad_master_num / show_ad_master_num END AS ctr
FROM r"""

_EVENTS = f"WITH e AS ({AD_INGEST_SQL})"

AD_TAG_SLOT_SQL = f"""{_EVENTS}
SELECT sessionid, 'LC_' || CASE WHEN adspacetype BETWEEN 0 AND 9 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag FROM e"""

AD_TAG_APP_SQL = f"{_EVENTS} SELECT sessionid, 'APP_' || appname AS tag FROM e"

AD_TAG_CHANNEL_SQL = f"{_EVENTS} SELECT sessionid, 'CN_' || channelid AS tag FROM e"

AD_TAG_DEVICE_SQL = f"""{_EVENTS}
SELECT sessionid, 'DEVICE_' || CAST(client AS VARCHAR) AS tag FROM e
UNION ALL SELECT sessionid, 'NET_' || CAST(networkmannerid AS VARCHAR) FROM e
UNION ALL SELECT sessionid, 'ISP_' || CAST(ispid AS VARCHAR) FROM e"""

AD_TAG_KEYWORD_SQL = f"""{_EVENTS}, n AS (SELECT row_number() OVER () AS ev, * FROM e)
SELECT sessionid, tag FROM (
  SELECT DISTINCT ev, sessionid, 'KW_' || k AS tag
  FROM (SELECT ev, sessionid, unnest(string_split(keywords, '|')) AS k FROM n)
  WHERE length(k) BETWEEN 3 AND 8
)"""

AD_TAG_AREA_SQL = f"""{_EVENTS}
SELECT sessionid, 'ZP_' || provincename AS tag FROM e
UNION ALL SELECT sessionid, 'ZC_' || cityname FROM e"""

AD_FREQUENCY_SQL = f"""WITH e AS ({AD_INGEST_SQL.replace("FROM ad_log", "FROM (SELECT DISTINCT line FROM ad_log)")}),
seen AS (
  SELECT advertisersid, {_IDENTITY} AS person, count(*) FILTER (requestmode = 2) AS exposures, count(*) FILTER (requestmode = 3) AS clicks
  FROM e WHERE iseffective = 1 GROUP BY ALL)
SELECT advertisersid, exposures, count(*) AS users, count(*) FILTER (clicks > 0) AS clickers, count(*) FILTER (clicks > 0) / count(*) AS click_share
FROM seen WHERE person <> 'UnKnown' AND exposures > 0 GROUP BY ALL"""

AD_CLICK_ATTRIBUTION_SQL = f"""WITH e AS ({AD_INGEST_SQL.replace("FROM ad_log", "FROM (SELECT DISTINCT line FROM ad_log)")}),
known AS (
  SELECT {_IDENTITY} AS person, advertisersid, sessionid, requestmode, CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t
  FROM e WHERE iseffective = 1 AND requestmode IN (2, 3) AND regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
events AS (SELECT * FROM known WHERE person <> 'UnKnown' AND t IS NOT NULL),
shown AS (SELECT person, advertisersid, t, min(sessionid) AS sessionid FROM events WHERE requestmode = 2 GROUP BY ALL)
SELECT c.person AS userid, c.advertisersid, c.sessionid AS click_session, c.t AS click_time,
       i.sessionid AS imp_session, i.t AS imp_time, date_diff('second', i.t, c.t) AS delay_s
FROM (SELECT * FROM events WHERE requestmode = 3) c
ASOF LEFT JOIN shown i ON c.person = i.person AND c.advertisersid = i.advertisersid AND c.t >= i.t"""
