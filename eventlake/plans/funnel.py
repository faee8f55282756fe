"""Funnel jobs over the ``funnel_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.funnel import conversion
from eventlake.session import fresh_database, read_table
from eventlake.sinks.tables import replace_table
from eventlake.sources.funnel import parse_funnel_lines

FUNNEL_INGEST_SQL = r"""
WITH f AS (SELECT funnel_id, string_split(line, ',') AS f FROM funnel_lines),
t AS (
  SELECT funnel_id,
         regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') AS s,
         regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') AS name,
         regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS p
  FROM f WHERE len(f) = 3
)
SELECT funnel_id, TRY_CAST(s AS INTEGER) AS step, name, TRY_CAST(p AS BIGINT) AS pv FROM t
WHERE regexp_full_match(s, '[+-]?[0-9]+') AND regexp_full_match(p, '[+-]?[0-9]+')
  AND TRY_CAST(s AS INTEGER) IS NOT NULL AND TRY_CAST(p AS BIGINT) IS NOT NULL
"""

FUNNEL_CONVERSION_SQL = f"""
WITH i AS ({FUNNEL_INGEST_SQL}), d AS (SELECT DISTINCT * FROM i)
SELECT funnel_id, step, name, pv,
       CASE WHEN coalesce(lag(pv) OVER w, pv) = 0 THEN NULL
            ELSE pv / coalesce(lag(pv) OVER w, pv) END AS rate
FROM d WINDOW w AS (PARTITION BY funnel_id ORDER BY step, name, pv)
"""


def funnel_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed funnel step counts."""
    return parse_funnel_lines(read_table(spark, folder, "funnel_lines"))


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Step-to-step conversion rate of each funnel."""
    return conversion(funnel_ingest(spark, folder))


def funnel_conversion_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the funnel files into a step table (replaced each run), then rate it."""
    table = table or f"{fresh_database(spark, 'funnel')}.funnel_steps"
    steps = replace_table(funnel_ingest(spark, folder), table)
    return conversion(steps)
