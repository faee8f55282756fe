"""Combined-format web access logs.

A line looks like::

    ip - user [dd/Mon/yyyy:HH:mm:ss +0800] "GET path HTTP/1.1" status bytes "referrer" "agent"

It is split on single spaces after trailing spaces are removed; the request
path, referrer and user agent are taken from fixed token positions. The zone
offset is ignored: the wall clock is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import INT_PATTERN, keep_parsed, parse_utc

HIT_COLUMNS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "datestr",
]

MIN_TOKENS = 12
TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"


def parse_access_log(lines: DataFrame, line_col: str = "line", day_col: str = "log_day") -> DataFrame:
    """Turn access-log lines into typed hits; lines that do not parse are dropped.

    A line is dropped when it has fewer than 12 tokens, an impossible or
    unreadable time, a non-integer status, or bytes that are neither ``-`` nor
    an integer. ``datestr`` is the day of the file the line was shipped in.
    """
    tokens = F.split(F.rtrim(F.col(line_col)), " ")
    t = F.col("_tok")
    raw_time = F.regexp_replace(F.get(t, 3), r"^\[", "")
    time_local = parse_utc(raw_time, TIME_PATTERN)
    status = F.get(t, 8)
    status_value = F.when(status.rlike(INT_PATTERN), status.try_cast("int"))
    size = F.get(t, 9)
    size_value = F.when(size.rlike(INT_PATTERN), size.try_cast("bigint"))
    agent = F.array_join(F.slice(t, MIN_TOKENS, F.greatest(F.size(t) - (MIN_TOKENS - 1), F.lit(1))), " ")
    ok = (
        (F.size(t) >= MIN_TOKENS)
        & time_local.isNotNull()
        & status_value.isNotNull()
        & (size_value.isNotNull() | (size == "-"))
    )
    split = lines.select(tokens.alias("_tok"), F.col(day_col).alias("datestr"))
    return keep_parsed(
        split,
        ok,
        [
            F.get(t, 0).alias("remote_addr"),
            F.get(t, 2).alias("remote_user"),
            time_local.alias("time_local"),
            F.get(t, 6).alias("request"),
            status_value.alias("status"),
            size_value.alias("body_bytes_sent"),
            F.get(t, 10).alias("http_referer"),
            F.substring(agent, F.lit(2), F.length(agent) - 2).alias("http_user_agent"),
            F.col("datestr"),
        ],
    )
