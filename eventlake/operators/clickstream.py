"""Clickstream: hits to sessions, pageviews, visits and traffic metrics.

Sessionizing is the expensive step. A naive plan windows over each address,
which puts a crawler that sends a large share of all lines into one task. Here
hits are windowed per ``(address, time bucket)`` instead, and sessions that
cross a bucket edge are stitched together through a small per-bucket summary
(one row per address and bucket), so no task ever holds more than one
bucket of one address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import safe_ratio

SESSION_GAP_S = 1800
LAST_DWELL_S = 60
# No task sorts more than this many seconds of one address at once.
BUCKET_S = 600

# Order of hits of one address: time first, then the other fields, so that the
# order (and with it every step number) is fully determined. The day file
# comes last: a line shipped twice in two day files differs only there.
HIT_ORDER = [
    "time_local",
    "request",
    "http_referer",
    "http_user_agent",
    "remote_user",
    "status",
    "body_bytes_sent",
    "datestr",
]

VALID_HIT_COLUMNS = [
    "valid",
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

SESSIONIZED_COLUMNS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "datestr",
    "session",
]

PAGEVIEW_COLUMNS = [
    "session",
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "page_staylong",
    "visit_step",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "datestr",
]

VISIT_COLUMNS = [
    "session",
    "remote_addr",
    "in_time",
    "out_time",
    "in_page",
    "out_page",
    "referrer",
    "page_visits",
]

REFERRER_PART_COLUMNS = ["ref_host", "ref_path", "ref_query", "ref_query_id"]
TIME_PART_COLUMNS = ["daystr", "timestr", "year", "month", "day", "hour"]


# --------------------------------------------------------------------------- valid hits


def _allowed_pages(pages: DataFrame, path_col: str) -> DataFrame:
    return pages.select(F.col(path_col).alias("_page")).distinct().withColumn("_listed", F.lit(True))


def flag_valid_hits(hits: DataFrame, pages: DataFrame, max_status: int | None = None, path_col: str = "path") -> DataFrame:
    """Every hit with ``valid``: its request is exactly an allow-listed page.

    The allow-list is a small dimension table; the planner broadcasts it when
    its measured size is under the broadcast threshold and sort-merges
    otherwise. ``max_status`` optionally excludes hits with a higher status.
    """
    allowed = _allowed_pages(pages, path_col)
    joined = hits.join(allowed, hits["request"] == allowed["_page"], "left")
    valid = F.coalesce(F.col("_listed"), F.lit(False))
    if max_status is not None:
        valid = valid & F.coalesce(F.col("status") <= F.lit(max_status), F.lit(False))
    return joined.withColumn("valid", valid).select(*VALID_HIT_COLUMNS)


def valid_hits(hits: DataFrame, pages: DataFrame, max_status: int | None = None, path_col: str = "path") -> DataFrame:
    """Only the hits on allow-listed pages (query string counted, case-sensitive)."""
    allowed = _allowed_pages(pages, path_col).select("_page")
    kept = hits.join(allowed, hits["request"] == allowed["_page"], "left_semi")
    if max_status is not None:
        kept = kept.where(F.col("status") <= F.lit(max_status))
    return kept.withColumn("valid", F.lit(True)).select(*VALID_HIT_COLUMNS)


# --------------------------------------------------------------------------- sessions


def _sessionized(
    hits: DataFrame,
    gap_s: int,
    last_dwell_s: int,
    bucket_s: int,
) -> DataFrame:
    """Hits with ``session``, ``visit_step`` and ``page_staylong``.

    Pass 1 windows each ``(address, bucket)`` in hit order and finds the cuts
    (gaps of ``gap_s`` or more) inside it. A per-bucket summary, built from
    the times alone, then decides with a window over the buckets of an
    address (one row per bucket) whether the bucket's first hit opens a
    session and, if not, which session it continues and how many steps that
    session already has. Joining the summary back on ``(address, bucket)``
    reuses the partitioning of pass 1.
    """
    gap = F.lit(gap_s)
    ts = F.col("_ts")
    order = [F.col(c).asc_nulls_first() for c in HIT_ORDER]
    in_bucket = Window.partitionBy("remote_addr", "_bucket").orderBy(*order)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    stamped = hits.withColumn("_ts", F.unix_seconds("time_local")).withColumn("_bucket", F.floor(ts / bucket_s))
    pass1 = (
        stamped.withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_prev", F.lag("_ts").over(in_bucket))
        .withColumn("_next", F.lead("_ts").over(in_bucket))
        .withColumn("_cut", F.col("_prev").isNotNull() & ((ts - F.col("_prev")) >= gap))
        .withColumn("_cut_ts", F.max(F.when(F.col("_cut"), ts)).over(upto_row))
        .withColumn("_cut_rn", F.max(F.when(F.col("_cut"), F.col("_rn"))).over(upto_row))
    )

    # Cuts depend on times only: the first of several hits with the same time
    # is the one after the gap, and its position is one more than the number of
    # earlier times, whatever the order among equal times. So the per-bucket
    # summary needs only (address, bucket, time), a narrow shuffle.
    by_time = Window.partitionBy("remote_addr", "_bucket").orderBy("_ts")
    narrow = (
        stamped.select("remote_addr", "_bucket", "_ts")
        .withColumn("_rn", F.row_number().over(by_time))
        .withColumn("_prev", F.lag("_ts").over(by_time))
        .withColumn("_cut", F.col("_prev").isNotNull() & ((ts - F.col("_prev")) >= gap))
    )
    buckets = narrow.groupBy("remote_addr", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_ts").alias("_min"),
        F.max("_ts").alias("_max"),
        F.max(F.when(F.col("_cut"), ts)).alias("_last_cut_ts"),
        F.max(F.when(F.col("_cut"), F.col("_rn"))).alias("_last_cut_rn"),
    )
    by_addr = Window.partitionBy("remote_addr").orderBy("_bucket")
    upto_bucket = by_addr.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = (
        buckets.withColumn("_prev_max", F.lag("_max").over(by_addr))
        .withColumn("_next_min", F.lead("_min").over(by_addr))
        .withColumn("_head_start", F.col("_prev_max").isNull() | ((F.col("_min") - F.col("_prev_max")) >= gap))
        # The session open at the end of this bucket, when it started in this bucket.
        .withColumn("_end_start", F.coalesce("_last_cut_ts", F.when(F.col("_head_start"), F.col("_min"))))
        .withColumn(
            "_tail",
            F.when(F.col("_last_cut_rn").isNotNull(), F.col("_n") - F.col("_last_cut_rn") + 1).when(
                F.col("_head_start"), F.col("_n")
            ),
        )
        .withColumn("_grp", F.count("_end_start").over(upto_bucket))
    )
    in_group = Window.partitionBy("remote_addr", "_grp").orderBy("_bucket")
    upto_in_group = in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = (
        summary.withColumn("_open_start", F.first("_end_start").over(upto_in_group))
        .withColumn("_open_cnt", F.sum(F.coalesce("_tail", "_n")).over(upto_in_group))
        .select(
            "remote_addr",
            "_bucket",
            "_min",
            "_head_start",
            F.lag("_open_start").over(by_addr).alias("_carry_start"),
            F.lag("_open_cnt").over(by_addr).alias("_carry_cnt"),
            F.when(
                F.col("_next_min").isNotNull() & ((F.col("_next_min") - F.col("_max")) < gap),
                F.col("_next_min") - F.col("_max"),
            )
            .otherwise(F.lit(last_dwell_s))
            .alias("_last_dwell"),
        )
    )

    joined = pass1.join(summary, ["remote_addr", "_bucket"], "inner")
    start = F.coalesce(F.col("_cut_ts"), F.when(F.col("_head_start"), F.col("_min")), F.col("_carry_start"))
    step = (
        F.when(F.col("_cut_rn").isNotNull(), F.col("_rn") - F.col("_cut_rn") + 1)
        .when(F.col("_head_start"), F.col("_rn"))
        .otherwise(F.col("_carry_cnt") + F.col("_rn"))
    )
    next_gap = F.col("_next") - ts
    dwell = F.when(
        F.col("_next").isNotNull(), F.when(next_gap < gap, next_gap).otherwise(F.lit(last_dwell_s))
    ).otherwise(F.col("_last_dwell"))
    return joined.select(
        "*",
        F.concat(F.col("remote_addr"), F.lit("#"), start.cast("string")).alias("session"),
        step.cast("int").alias("visit_step"),
        dwell.cast("bigint").alias("page_staylong"),
    )


def sessionize(
    valid: DataFrame,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Valid hits with ``session`` = ``<address>#<epoch second of its first hit>``.

    Per address, in hit order, a gap of ``gap_s`` seconds or more starts a new
    session; sessions span the whole input, not one day.
    """
    return _sessionized(valid, gap_s, LAST_DWELL_S, bucket_s).select(*SESSIONIZED_COLUMNS)


def pageviews(
    valid: DataFrame,
    gap_s: int = SESSION_GAP_S,
    last_dwell_s: int = LAST_DWELL_S,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Valid hits as pageviews: 1-based ``visit_step`` and ``page_staylong``.

    The dwell is the whole seconds until the next hit of the same session,
    and ``last_dwell_s`` for a session's last hit.
    """
    return _sessionized(valid, gap_s, last_dwell_s, bucket_s).select(*PAGEVIEW_COLUMNS)


def _session_buckets(hits: DataFrame, gap_s: int, *found: Column) -> DataFrame:
    """Per address and time bucket: ``_n`` hits, ``_from`` and ``_to`` (seconds), ``found``, and whether it opens a session.

    No session ends inside a bucket that is shorter than the gap. So hits are
    aggregated before the shuffle, and only buckets are put in order.
    """
    ts = F.unix_seconds("time_local")
    buckets = hits.groupBy("remote_addr", F.floor(ts / min(BUCKET_S, gap_s)).alias("_bucket")).agg(
        F.count("*").alias("_n"), F.min(ts).alias("_from"), F.max(ts).alias("_to"), *found
    )
    by_addr = Window.partitionBy("remote_addr").orderBy("_bucket")
    return buckets.withColumn("_opens", F.coalesce(F.col("_from") - F.lag("_to").over(by_addr) >= gap_s, F.lit(True)))


def session_summaries(hits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per session of valid hits: ``remote_addr``, times ``_from`` and ``_to`` (seconds), ``_first`` and ``_last`` hit, ``_n`` hits."""
    hit = F.struct(*HIT_ORDER)
    return join_sessions(_session_buckets(hits, gap_s, F.min(hit).alias("_first"), F.max(hit).alias("_last")))


def join_sessions(parts: DataFrame, *found: Column) -> DataFrame:
    """Parts of sessions put together, from each that ``_opens`` a session to the next, with aggregates ``found``."""
    upto = Window.partitionBy("remote_addr").orderBy("_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = parts.withColumn("_session", F.count_if("_opens").over(upto))
    return numbered.groupBy("remote_addr", "_session").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_n").alias("_n"), *found,
    ).drop("_session")


def session_id() -> Column:
    """A session's name: its address and the second of its first hit."""
    return F.concat("remote_addr", F.lit("#"), F.col("_from").cast("string"))


def visit_rows(sessions: DataFrame, with_datestr: bool = False) -> DataFrame:
    """Session summaries as visits."""
    cols = [
        session_id().alias("session"),
        "remote_addr",
        F.col("_first.time_local").alias("in_time"),
        F.col("_last.time_local").alias("out_time"),
        F.col("_first.request").alias("in_page"),
        F.col("_last.request").alias("out_page"),
        F.col("_first.http_referer").alias("referrer"),
        F.col("_n").cast("int").alias("page_visits"),
    ]
    if with_datestr:
        cols.append(F.col("_first.datestr").alias("datestr"))
    return sessions.select(*cols)


def visits(hits: DataFrame, with_datestr: bool = False, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per session of valid hits: entry and exit time and page, entry referrer, page count."""
    return visit_rows(session_summaries(hits, gap_s), with_datestr)


# --------------------------------------------------------------------------- metrics


def page_transitions(views: DataFrame) -> DataFrame:
    """``(page, next_page, transitions)`` over consecutive pageviews of a session.

    Each pageview meets the one before it by session and step, so no session
    is sorted again.
    """
    later = views.select("session", (F.col("visit_step") - 1).alias("visit_step"), F.col("request").alias("next_page"))
    steps = views.select("session", "visit_step", F.col("request").alias("page")).join(later, ["session", "visit_step"])
    return steps.groupBy("page", "next_page").agg(F.count("*").alias("transitions"))


def visit_depth(hits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Pageviews ``pv``, sessions ``uv`` (not distinct people) and ``avgdv``, pageviews per session, of valid hits."""
    agg = _session_buckets(hits, gap_s).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("pv"), F.count_if("_opens").alias("uv")
    )
    return agg.select("pv", "uv", safe_ratio("pv", "uv").alias("avgdv"))


def retention(hits: DataFrame) -> DataFrame:
    """``(cohort_day, day_offset, visitors, share)``: how many addresses first seen on a day are back some days later.

    Each address counts once a day. ``share`` is relative to all addresses
    first seen on ``cohort_day``.
    """
    days = hits.select("remote_addr", F.to_date("time_local").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("remote_addr"))
    seen = days.withColumn("cohort_day", first).withColumn("day_offset", F.date_diff("day", "cohort_day"))
    counts = seen.groupBy("cohort_day", "day_offset").agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("visitors") / size)


def funnel_sessions(views: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    """``(day, step, name, sessions)``: sessions that start on a day and visit the pages of ``steps`` in order, up to each step.

    A step is a name and a page; ``*`` at the end stands for any rest. Other
    pages may lie between. Each step takes the earliest fitting pageview after
    that of the step before, found by a partially aggregated grouping, so a
    session of any length is spread over tasks. Days without such sessions
    count 0.
    """
    def fits(page: str) -> Column:
        return F.col("request").startswith(page[:-1]) if page.endswith("*") else F.col("request") == page

    reached = views.where("visit_step = 1").select("session", F.to_date("time_local").alias("day"), F.lit(0).alias("_at"))
    names = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("name")) for i, (name, _) in enumerate(steps, 1)])
    grid = reached.select("day").distinct().select("day", F.inline(names))
    counts = None
    for i, (_, page) in enumerate(steps, 1):
        fitting = views.where(fits(page)).select("session", "visit_step")
        later = fitting.join(reached, "session").where("visit_step > _at")
        reached = later.groupBy("session", "day").agg(F.min("visit_step").alias("_at"))
        found = reached.groupBy("day").agg(F.count("*").alias("sessions")).withColumn("step", F.lit(i))
        counts = found if counts is None else counts.unionByName(found)
    return grid.join(counts, ["day", "step"], "left").select("day", "step", "name", F.coalesce("sessions", F.lit(0)).alias("sessions"))


def daily_metrics(visits_df: DataFrame) -> DataFrame:
    """Per calendar day of the session start: sessions, their pageviews, depth."""
    agg = visits_df.groupBy(F.to_date("in_time").alias("day")).agg(
        F.sum("page_visits").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")
    )
    return agg.select("day", "pv", "uv", safe_ratio("pv", "uv").alias("avgdv"))


def bounce_rate(visits_df: DataFrame) -> DataFrame:
    """Per day of the session start: visits, one-page visits (bounces) and their share."""
    agg = visits_df.groupBy(F.to_date("in_time").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("page_visits") == 1).cast("bigint").alias("bounces")
    )
    return agg.select("day", "visits", "bounces", safe_ratio("bounces", "visits").alias("bounce_rate"))


def entry_exit_pages(visits_df: DataFrame) -> DataFrame:
    """Per page: visits that entered on it and visits that left from it."""
    ends = visits_df.select(
        F.explode(
            F.array(
                F.struct(F.col("in_page").alias("page"), F.lit(1).alias("e"), F.lit(0).alias("x")),
                F.struct(F.col("out_page").alias("page"), F.lit(0).alias("e"), F.lit(1).alias("x")),
            )
        ).alias("p")
    )
    return ends.groupBy(F.col("p.page").alias("page")).agg(
        F.sum("p.e").cast("bigint").alias("entries"), F.sum("p.x").cast("bigint").alias("exits")
    )


def referrer_hosts(visits_df: DataFrame) -> DataFrame:
    """Visits and their pageviews per host of the entry referrer (NULL host kept)."""
    host = referrer_part_columns(unquote(F.col("referrer")))["ref_host"]
    return visits_df.groupBy(host.alias("ref_host")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("page_visits").cast("bigint").alias("pageviews")
    )


# --------------------------------------------------------------------------- referrer and time parts


def unquote(c: Column) -> Column:
    """Drop one leading and one trailing double quote."""
    return F.regexp_replace(F.regexp_replace(c, '^"', ""), '"\\z', "")


def referrer_part_columns(r: Column) -> dict[str, Column]:
    """Host, path, query and ``id`` parameter of an absolute http, https or ftp URL.

    All four are NULL unless the text starts with such a scheme (any case).
    From the first ``#`` on, the text belongs to no part. Pipes and other odd
    characters are kept as text.
    """
    absolute = r.rlike(r"^(?i)(https?|ftp)://")
    rest = F.regexp_extract(r, r"^[A-Za-z]+://([^#]*)", 1)
    host = F.regexp_extract(rest, r"^([^/?]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?]*(/[^?]*)?", 1)
    has_query = rest.contains("?")
    query = F.regexp_extract(rest, r"(?s)\?(.*)\z", 1)
    has_id = query.rlike(r"(^|&)id=")
    query_id = F.regexp_extract(query, r"(^|&)id=([^&]*)", 2)
    return {
        "ref_host": F.when(absolute, host),
        "ref_path": F.when(absolute, path),
        "ref_query": F.when(absolute & has_query, query),
        "ref_query_id": F.when(absolute & has_query & has_id, query_id),
    }


def referrer_parts(hits: DataFrame) -> DataFrame:
    """Hits with the referrer unquoted and its host, path, query and ``id``."""
    r = unquote(F.col("http_referer"))
    parts = referrer_part_columns(F.col("http_referer"))
    base = [c for c in hits.columns if c != "valid"]
    unq = hits.select(*[r.alias(c) if c == "http_referer" else F.col(c) for c in base])
    return unq.select("*", *[v.alias(k) for k, v in parts.items()])


def detail(hits: DataFrame) -> DataFrame:
    """Wide per-hit table: referrer parts plus zero-padded date and time text."""
    t = F.col("time_local")
    with_parts = referrer_parts(hits)
    return with_parts.select(
        "*",
        F.date_format(t, "yyyy-MM-dd").alias("daystr"),
        F.date_format(t, "HH:mm:ss").alias("timestr"),
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        F.date_format(t, "HH").alias("hour"),
    )


def preview(df: DataFrame, n: int, order_by: list[str], not_null: str | None = None) -> DataFrame:
    """The first ``n`` rows in the given order, optionally where a column is set."""
    if not_null is not None:
        df = df.where(F.col(not_null).isNotNull())
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def hourly_hits(detail_df: DataFrame, pages: DataFrame, path_col: str = "path") -> DataFrame:
    """Per day and hour: hits, hits on allow-listed pages and bytes sent."""
    allowed = _allowed_pages(pages, path_col)
    joined = detail_df.join(allowed, detail_df["request"] == allowed["_page"], "left")
    return joined.groupBy("daystr", "hour").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count("_listed").alias("valid_hits"),
        F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
    )
