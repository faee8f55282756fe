"""CDN batch queries and heartbeat expiry against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.operators import liveness as L
from eventlake.operators import traffic as T
from eventlake.plans import traffic as P
from eventlake.plans import traffic_sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

SQL_EXPIRY = S.STREAM_HEARTBEAT_EXPIRY_SQL

CASES = [
    ("cdn_clean", S.CDN_CLEAN_SQL),
    ("cdn_watermark", S.CDN_WATERMARK_SQL),
    ("cdn_domain_traffic", S.CDN_DOMAIN_TRAFFIC_SQL),
    ("cdn_domain_traffic_batch", S.CDN_DOMAIN_TRAFFIC_BATCH_SQL),
    ("cdn_owner_jdbc", S.CDN_OWNER_JDBC_SQL),
    ("cdn_enrich_owner", S.CDN_ENRICH_OWNER_SQL),
    ("cdn_owner_traffic", S.CDN_OWNER_TRAFFIC_SQL),
    ("cdn_billing_job", S.CDN_BILLING_SQL),
    ("stream_heartbeat_expiry", S.STREAM_HEARTBEAT_EXPIRY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same(getattr(P, name)(spark, folder), duck(folder, sql))


def _records(spark, rows):
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    data = []
    for i, (sec, level, traffic) in enumerate(rows):
        t = base + dt.timedelta(seconds=sec)
        value = f"cdn\tCN\t{level}\t{t:%Y-%m-%d %H:%M:%S}\t10.0.0.1\td1.example\t{traffic}\t"
        data.append((i, 0, base + dt.timedelta(seconds=i), value))
    return spark.createDataFrame(data, "record_offset bigint, topic_partition int, arrival_ts timestamp, value string")


def test_late_rows_follow_the_per_record_rule(spark):
    # One row per arrival: 5, 50, 69 open minute 0; 30 is late but its window is open;
    # 70 closes minute 0; 20 is then dropped; a far-future M row never moves the watermark.
    rows = [(5, "E", 1), (50, "E", 1), (69, "E", 1), (30, "E", 1), (70, "E", 1), (20, "E", 1),
            (999999, "M", 1), (200, "E", 1)]
    events = T.clean(_records(spark, rows), keep_arrival=True)
    kept = sorted(r.ts.second + 60 * r.ts.minute for r in T.exact_watermark(events).collect())
    assert kept == [5, 30, 50, 69, 70, 200]
    out = {r.time: r.traffics for r in T.domain_traffic(T.exact_watermark(events), T.final_watermark(events)).collect()}
    assert out == {"2024-03-01 00:00": 3, "2024-03-01 00:01": 2}


def test_watermark_matches_a_running_maximum(spark):
    folder = data_dir("odd")
    events = P._clean_with_arrival(spark, folder)
    expected = duck(folder, S.CDN_WATERMARK_SQL)
    assert_same(T.exact_watermark(events).select(*T.EVENT_COLUMNS), expected)


def test_heartbeat_boundaries(spark):
    t0 = dt.datetime(2024, 3, 1)
    beats = spark.createDataFrame(
        [("a", t0), ("a", t0 + dt.timedelta(seconds=15)), ("a", t0 + dt.timedelta(seconds=31)),
         ("a", t0 + dt.timedelta(seconds=31)), ("b", t0 + dt.timedelta(seconds=40))],
        "node_id string, ts timestamp",
    )
    for bucket in (7, 10, 3600):
        got = sorted(
            (r.node_id, r.last_seen, r.next_seen)
            for r in L.expiries(beats, bucket_s=bucket).collect()
        )
        assert got == [("a", t0 + dt.timedelta(seconds=15), t0 + dt.timedelta(seconds=31))]
    alive = {r.node_id: r.alive for r in L.last_seen(beats, t0 + dt.timedelta(seconds=47)).collect()}
    assert alive == {"a": False, "b": True}


def test_heartbeat_buckets_do_not_change_the_result(spark):
    folder = data_dir("odd")
    beats = spark.read.parquet(folder + "/node_beats.parquet")
    expected = duck(folder, SQL_EXPIRY)
    assert_same(L.expiries(beats, bucket_s=13), expected)
