"""Clickstream jobs over the ``access_log`` and ``site_pages`` tables.

Each public function takes ``(spark, folder)``, reads the named Parquet
tables from ``folder`` and returns a DataFrame. The ``*_job`` functions also
write their tables, the way a scheduled daily run would, and return what they
wrote read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import clickstream as cs
from eventlake.operators import daily_sessions, visitors
from eventlake.operators.funnel import conversion
from eventlake.operators.paths import frequent_paths
from eventlake.sinks import delimited
from eventlake.sinks.tables import overwrite_partitions, replace_table
from eventlake.session import fresh_database, fresh_dir, materialize, read_lines, read_table, use_utc
from eventlake.sources.access_log import parse_access_log

DETAIL_ORDER = [
    "time_local",
    "remote_addr",
    "request",
    "http_referer",
    "status",
    "body_bytes_sent",
    "http_user_agent",
    "remote_user",
    "datestr",
]


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return parse_access_log(read_lines(spark, folder, "access_log"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_pages")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return cs.valid_hits(_hits(spark, folder), _pages(spark, folder))


def _pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return cs.pageviews(_valid(spark, folder))


#: Steps from the home page to a finished order; ``*`` stands for any rest.
ORDER_STEPS = [("home", "/"), ("product", "/products/*"), ("cart", "/cart"), ("checkout", "/checkout"), ("done", "/checkout/done")]

# --------------------------------------------------------------------------- queries


def weblog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hits from the raw access log; unparseable lines are dropped."""
    return _hits(spark, folder)


def weblog_valid_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits whose request is an allow-listed content page."""
    return cs.valid_hits(_hits(spark, folder), _pages(spark, folder))


def weblog_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Valid hits with their session id (30-minute inactivity gap)."""
    return cs.sessionize(_valid(spark, folder))


def weblog_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pageviews with step number and dwell seconds."""
    return _pageviews(spark, folder)


def weblog_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: entry/exit time and page, referrer, page count."""
    return cs.visits(_valid(spark, folder))


def weblog_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Total pageviews."""
    return _valid(spark, folder).agg(F.count("*").alias("pv"))


def weblog_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sessions, reported as ``uv``."""
    return cs.visit_depth(_valid(spark, folder)).select("uv")


def weblog_visit_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Pageviews, sessions and average visit depth."""
    return cs.visit_depth(_valid(spark, folder))


def weblog_page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per page and next page: how often a visit went from the one to the other."""
    return cs.page_transitions(_pageviews(spark, folder))


def weblog_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of session start: sessions, their pageviews and depth."""
    return cs.daily_metrics(cs.visits(_valid(spark, folder)))


def weblog_bounce_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: visits, single-page visits and the bounce rate."""
    return cs.bounce_rate(cs.visits(_valid(spark, folder)))


def weblog_entry_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: visits entering and leaving on it."""
    return cs.entry_exit_pages(cs.visits(_valid(spark, folder)))


def weblog_referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and pageviews per entry-referrer host."""
    return cs.referrer_hosts(cs.visits(_valid(spark, folder)))


def weblog_referrer_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with referrer host, path, query and ``id`` parameter."""
    return cs.referrer_parts(_hits(spark, folder))


def weblog_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-hit detail: referrer parts and zero-padded time parts."""
    return cs.detail(_hits(spark, folder))


def weblog_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` detail rows with a referrer host, in time order."""
    return cs.preview(cs.detail(_hits(spark, folder)), n, DETAIL_ORDER, not_null="ref_host")


def weblog_hourly_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, valid hits and bytes per day and hour."""
    return cs.hourly_hits(cs.detail(_hits(spark, folder)), _pages(spark, folder))


# --------------------------------------------------------------------------- jobs


def preprocess(hits: DataFrame, pages: DataFrame, table: str) -> DataFrame:
    """Write all hits, flagged valid or not, into the day-partitioned hit table.

    Only the days present in the input are replaced, so a rerun of one day
    never touches the others.
    """
    return overwrite_partitions(cs.flag_valid_hits(hits, pages), table, "datestr")


def weblog_preprocess_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Daily preprocessing: parse the log into the partitioned hit table."""
    database = database or fresh_database(spark, "weblog")
    return preprocess(_hits(spark, folder), _pages(spark, folder), f"{database}.hits")


def weblog_partition_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Create the partitioned hit table if missing and load every day into it."""
    return weblog_preprocess_job(spark, folder, database)


def clickstream(valid: DataFrame, pageview_table: str, visit_table: str) -> DataFrame:
    """Write the pageviews of valid hits by their day, and visits by the day of their first hit."""
    overwrite_partitions(cs.pageviews(valid), pageview_table, "datestr")
    written = overwrite_partitions(cs.visits(valid, with_datestr=True), visit_table, "datestr")
    return written.select(*cs.VISIT_COLUMNS)


def weblog_clickstream_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Sessions, pageviews and visits as day-partitioned tables; returns visits."""
    database = database or fresh_database(spark, "weblog")
    return clickstream(_valid(spark, folder), f"{database}.pageviews", f"{database}.visits")


def traffic_report(valid: DataFrame, database: str) -> DataFrame:
    """Replace the pv, uv and depth report tables; returns the depth row."""
    depth = replace_table(cs.visit_depth(valid), f"{database}.dw_avgpv_user")
    replace_table(depth.select("pv"), f"{database}.dw_pvs")
    replace_table(depth.select("uv"), f"{database}.dw_uvs")
    return depth


def weblog_traffic_report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Total pageviews, sessions and depth, materialized as report tables."""
    database = database or fresh_database(spark, "weblog")
    return traffic_report(_valid(spark, folder), database)


def weblog_funnel_job(spark: SparkSession, folder: str, steps: list[tuple[str, str]] = ORDER_STEPS) -> DataFrame:
    """Per day: sessions that got to each step of an order, and their share of the step before."""
    views = materialize(_pageviews(spark, folder).select("session", "visit_step", "time_local", "request"), "funnel-views")
    counts = cs.funnel_sessions(views, steps).withColumnRenamed("sessions", "pv")
    return conversion(counts, by=["day"]).withColumnRenamed("pv", "sessions")


def weblog_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen on a day, how many are back one, two or more days later."""
    return cs.retention(_valid(spark, folder))


def weblog_daily_sessions_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Visits from one day's log file per run, right across midnight, across runs and with late lines."""
    use_utc(spark)
    lines, pages = read_table(spark, folder, "access_log"), _pages(spark, folder)
    store = daily_sessions.session_store(path or fresh_dir(spark, "sessions"))
    for (day,) in lines.select("log_day").distinct().orderBy("log_day").collect():
        own = lines.where(F.col("log_day").eqNullSafe(day))
        daily_sessions.add_file(store, cs.valid_hits(parse_access_log(own), pages), str(day))
    return daily_sessions.stored_visits(store, spark)


def weblog_visitors_between(spark: SparkSession, folder: str, path: str | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Unique visitors per page between two days, from stored daily summaries; by default for the 1, 7 and 30 days up to each day."""
    path = path or fresh_dir(spark, "daily-visitors")
    visitors.daily_visitors(_valid(spark, folder)).write.mode("overwrite").parquet(path)
    summaries = spark.read.parquet(path)
    return visitors.visitors_between(summaries, visitors.trailing_ranges(summaries) if ranges is None else ranges)


def weblog_frequent_paths(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """The runs of pages, of any length, that at least one in a hundred sessions walk."""
    return frequent_paths(_pageviews(spark, folder), min_share)


def weblog_detail_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace the wide detail table, partitioned by day."""
    database = database or fresh_database(spark, "weblog")
    detail = cs.detail(_hits(spark, folder))
    written = replace_table(detail, f"{database}.detail", partition_by=["datestr"])
    return written.select(*detail.columns)


def weblog_materialize(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Drop a table and recreate it from the detail query."""
    table = table or f"{fresh_database(spark, 'weblog')}.detail_snapshot"
    return replace_table(cs.detail(_hits(spark, folder)), table)


def weblog_delimited_io(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Round-trip pageviews through \\001-delimited text and read them back."""
    path = path or fresh_dir(spark, "pageviews-text")
    pv = _pageviews(spark, folder)
    delimited.write_delimited(pv, path)
    return delimited.read_delimited(spark, path, pv.schema)
