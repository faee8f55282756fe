"""Clickstream queries against their reference SQL, plus session edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.operators import clickstream as cs
from eventlake.plans import weblog as W
from eventlake.plans import weblog_sql as S
from eventlake.sources.access_log import parse_access_log
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("weblog_page_transitions", S.WEBLOG_PAGE_TRANSITIONS_SQL),
    ("weblog_ingest", S.WEBLOG_INGEST_SQL),
    ("weblog_valid_hits", S.WEBLOG_VALID_HITS_SQL),
    ("weblog_sessionize", S.WEBLOG_SESSIONIZE_SQL),
    ("weblog_pageviews", S.WEBLOG_PAGEVIEWS_SQL),
    ("weblog_visits", S.WEBLOG_VISITS_SQL),
    ("weblog_pv", S.WEBLOG_PV_SQL),
    ("weblog_uv", S.WEBLOG_UV_SQL),
    ("weblog_visit_depth", S.WEBLOG_VISIT_DEPTH_SQL),
    ("weblog_daily_metrics", S.WEBLOG_DAILY_METRICS_SQL),
    ("weblog_entry_pages", S.WEBLOG_ENTRY_PAGES_SQL),
    ("weblog_bounce_rate", S.WEBLOG_BOUNCE_RATE_SQL),
    ("weblog_referrer_hosts", S.WEBLOG_REFERRER_HOSTS_SQL),
    ("weblog_retention_job", S.WEBLOG_RETENTION_SQL),
    ("weblog_funnel_job", S.WEBLOG_FUNNEL_SQL),
    ("weblog_frequent_paths", S.WEBLOG_FREQUENT_PATHS_SQL),
    ("weblog_referrer_parts", S.WEBLOG_REFERRER_PARTS_SQL),
    ("weblog_detail", S.WEBLOG_DETAIL_SQL),
    ("weblog_hourly_hits", S.WEBLOG_HOURLY_HITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same(getattr(W, name)(spark, folder), duck(folder, sql))


def test_preview_is_ordered(spark):
    folder = data_dir("odd")
    assert_same(W.weblog_preview(spark, folder), duck(folder, S.WEBLOG_PREVIEW_SQL), ordered=True)


def _line(ip, t, page, status="200", size="512", ref='"http://example.org/s?id=7&q=x"'):
    """A made-up access-log line for the tests (documentation address range)."""
    stamp = t.strftime("%d/%b/%Y:%H:%M:%S")
    return f'{ip} - ann [{stamp} +0000] "GET {page} HTTP/1.1" {status} {size} {ref} "Demo/1.0 (X11)"'


def _lines(spark, rows):
    return spark.createDataFrame([(r, "2024-03-05") for r in rows], "line string, log_day string")


def test_session_boundaries_across_buckets(spark):
    t0 = dt.datetime(2024, 3, 5, 13, 0, 0)
    offsets = [(0, "/a"), (10, "/b"), (1809, "/c"), (3609, "/d")]
    lines = _lines(spark, [_line("192.0.2.1", t0 + dt.timedelta(seconds=s), p) for s, p in offsets])
    hits = parse_access_log(lines)
    pages = spark.createDataFrame([(p,) for p in ["/a", "/b", "/c", "/d"]], "path string")
    for bucket in (60, 3600, 86400):
        pv = cs.pageviews(cs.valid_hits(hits, pages), bucket_s=bucket).orderBy("time_local").collect()
        assert [r.visit_step for r in pv] == [1, 2, 3, 1]
        assert [r.page_staylong for r in pv] == [10, 1799, 60, 60]
        start = int(t0.replace(tzinfo=dt.timezone.utc).timestamp())
        assert [r.session for r in pv] == [f"192.0.2.1#{start}"] * 3 + [f"192.0.2.1#{start + 3609}"]
    v = cs.visit_depth(cs.valid_hits(hits, pages)).collect()[0]
    assert (v.pv, v.uv, v.avgdv) == (4, 2, 2.0)


def test_bucketed_sessions_equal_plain_windows_on_odd_rows(spark):
    """Tiny buckets force many bucket edges; results must not change."""
    folder = data_dir("odd")
    valid = W.weblog_valid_hits(spark, folder)
    expected = duck(folder, S.WEBLOG_PAGEVIEWS_SQL)
    for bucket in (7, 600):
        assert_same(cs.pageviews(valid, bucket_s=bucket), expected)


def test_funnel_steps_count_only_in_order(spark):
    t0 = dt.datetime(2024, 3, 5, 13, 0, 0)
    walks = {1: ["/", "/products/a", "/", "/cart", "/checkout", "/checkout/done"], 2: ["/cart", "/", "/checkout", "/products/b"], 3: ["/about"]}
    views = [(f"s{s}", i, t0, page) for s, pages in walks.items() for i, page in enumerate(pages, 1)]
    got = cs.funnel_sessions(spark.createDataFrame(views, "session string, visit_step int, time_local timestamp, request string"), W.ORDER_STEPS)
    assert [(r.name, r.sessions) for r in got.orderBy("step").collect()] == [("home", 2), ("product", 2), ("cart", 1), ("checkout", 1), ("done", 1)]


def test_parser_edge_cases(spark):
    t = dt.datetime(2024, 3, 5, 13, 5, 9)
    good = _line("10.0.0.1", t, "/a")
    rows = [
        good,
        good.replace("13:05:09", "01:05:09"),
        good.replace(" 512 ", " - "),
        good.replace("05/Mar", "31/Feb"),
        good.replace("Mar", "Mrz"),
        good.replace(" 200 ", " - "),
        " ".join(good.split(" ")[:11]),
        "",
        good + "   ",
    ]
    hits = parse_access_log(_lines(spark, rows)).collect()
    assert len(hits) == 4
    assert hits[0].time_local.hour == 13 and hits[1].time_local.hour == 1
    assert hits[2].body_bytes_sent is None
    assert hits[0].http_user_agent == "Demo/1.0 (X11)"


def test_status_filter_is_optional(spark):
    t = dt.datetime(2024, 3, 5, 13, 5, 9)
    hits = parse_access_log(_lines(spark, [_line("10.0.0.1", t, "/a", status="404")]))
    pages = spark.createDataFrame([("/a",)], "path string")
    assert cs.valid_hits(hits, pages).count() == 1
    assert cs.valid_hits(hits, pages, max_status=400).count() == 0


def test_referrer_odd_values(spark):
    refs = ['"-"', '"http://a.example/x|y?id=3&id=4#f"', '"HTTPS://B.example?q=1"', '"android-app://x"', '"ftp://h"']
    t = dt.datetime(2024, 3, 5, 13, 5, 9)
    hits = parse_access_log(_lines(spark, [_line("10.0.0.1", t, "/a", ref=r) for r in refs]))
    got = {r.http_referer: r for r in cs.referrer_parts(hits).collect()}
    assert got["-"].ref_host is None
    assert (got["http://a.example/x|y?id=3&id=4#f"].ref_path, got["http://a.example/x|y?id=3&id=4#f"].ref_query_id) == ("/x|y", "3")
    assert (got["HTTPS://B.example?q=1"].ref_host, got["HTTPS://B.example?q=1"].ref_path) == ("B.example", "")
    assert got["HTTPS://B.example?q=1"].ref_query_id is None
    assert got["android-app://x"].ref_host is None
    assert (got["ftp://h"].ref_host, got["ftp://h"].ref_query) == ("h", None)


def test_jobs_write_and_replace(spark):
    folder = data_dir("sf0.001")
    db = "weblog_job_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    first = W.weblog_preprocess_job(spark, folder, db).count()
    again = W.weblog_preprocess_job(spark, folder, db).count()
    assert first == again == W.weblog_ingest(spark, folder).count()
    visits = W.weblog_clickstream_job(spark, folder, db)
    assert_same(visits, duck(folder, S.WEBLOG_VISITS_SQL))
    assert sorted(spark.table(f"{db}.pageviews").columns) == sorted(cs.PAGEVIEW_COLUMNS)
    W.weblog_traffic_report_job(spark, folder, db)
    report = W.weblog_traffic_report_job(spark, folder, db)
    assert spark.table(f"{db}.dw_pvs").count() == 1
    assert_same(report, duck(folder, S.WEBLOG_VISIT_DEPTH_SQL))
    detail = W.weblog_detail_job(spark, folder, db)
    assert_same(detail.select(*W.cs.detail(W._hits(spark, folder)).columns), duck(folder, S.WEBLOG_DETAIL_SQL))
    W.weblog_materialize(spark, folder, f"{db}.snap")
    snap = W.weblog_materialize(spark, folder, f"{db}.snap")
    assert snap.count() == duck(folder, S.WEBLOG_DETAIL_SQL).shape[0]


def test_delimited_round_trip(spark, tmp_path):
    folder = data_dir("odd")
    back = W.weblog_delimited_io(spark, folder, str(tmp_path / "pv"))
    assert_same(back, duck(folder, S.WEBLOG_PAGEVIEWS_SQL).assign(datestr=lambda d: d["datestr"]))
    # A line with a missing field is skipped on read.
    (tmp_path / "pv" / "part-extra.txt").write_text("a\u0001b\n")
    from eventlake.sinks.delimited import read_delimited

    assert read_delimited(spark, str(tmp_path / "pv"), back.schema).count() == back.count()


def test_reload_of_one_day_replaces_only_that_day(spark):
    folder = data_dir("sf0.001")
    db = "weblog_partition_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    hits = W._hits(spark, folder)
    pages = W._pages(spark, folder)
    W.preprocess(hits, pages, f"{db}.hits")
    one_day = hits.where(F.col("datestr") == "2024-03-05")
    table = W.preprocess(one_day, pages, f"{db}.hits")
    assert table.count() == hits.count()


def test_sessions_do_not_depend_on_input_partitioning(spark):
    folder = data_dir("odd")
    valid = W.weblog_valid_hits(spark, folder)
    base = cs.pageviews(valid)
    for n in (1, 5, 17):
        again = cs.pageviews(valid.repartition(n))
        assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_pageview_laws(spark):
    folder = data_dir("sf0.01")
    pv = W.weblog_pageviews(spark, folder)
    assert pv.count() == W.weblog_valid_hits(spark, folder).count()
    steps = pv.groupBy("session").agg(F.count("*").alias("n"), F.max("visit_step").alias("m"),
                                      F.countDistinct("visit_step").alias("d"))
    assert steps.where("n != m OR d != n").count() == 0
    visits = W.weblog_visits(spark, folder)
    assert visits.agg(F.sum("page_visits")).collect()[0][0] == pv.count()
    assert visits.where("in_time > out_time").count() == 0
