"""Visits kept up to date by daily runs, frequent paths and stored visitor summaries."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlake.operators import clickstream as cs
from eventlake.operators import daily_sessions as D
from eventlake.operators.paths import frequent_paths
from eventlake.plans import weblog as W
from eventlake.plans import weblog_sql as S
from eventlake.sinks.store import KeyedStore
from tests.conftest import data_dir
from tests.oracle import duck

SCHEMA = (
    "remote_addr string, remote_user string, time_local timestamp, request string, status int, "
    "body_bytes_sent bigint, http_referer string, http_user_agent string, datestr string"
)


def test_daily_runs_give_the_visits_of_all_files_at_once(spark, tmp_path):
    draw = random.Random(5)
    start = 1_709_251_200
    rows = []
    for file in range(4):
        for _ in range(60):
            # A third of the lines are up to two days late.
            day = max(0, file - draw.choice([0, 0, 0, 0, 1, 2]))
            time = start + 86_400 * day + 600 * draw.randrange(144)
            rows.append((f"192.0.2.{draw.randint(1, 4)}", "-", time, f"/p{draw.randint(1, 3)}", 200, 1, "-", "-", f"file {file}"))
    hits = spark.createDataFrame(rows, SCHEMA.replace("time_local timestamp", "time_local bigint")).selectExpr(
        *[f"timestamp_seconds({c}) AS {c}" if c == "time_local" else c for c in [part.split()[0] for part in SCHEMA.split(", ")]]
    )
    store = D.session_store(str(tmp_path / "sessions"))
    for file in range(4):
        own = hits.where(f"datestr = 'file {file}'")
        D.add_file(store, own, f"file {file}")
        D.add_file(store, own, f"file {file}")
        want = cs.visits(hits.where(f"datestr <= 'file {file}'"))
        got = D.stored_visits(store, spark).select(want.columns)
        assert sorted(got.collect()) == sorted(want.collect())


def test_a_run_reads_only_stored_sessions_near_its_hits(spark, tmp_path, monkeypatch):
    found, read = [], KeyedStore.read
    monkeypatch.setattr(KeyedStore, "read", lambda *args: found.append(read(*args)) or found[-1])
    store = D.session_store(str(tmp_path / "sessions"))
    # The third file has a late line that moves the start of the second file's session; the fourth has none.
    files = [["2024-03-01 12:00"], ["2024-03-05 12:00"], ["2024-03-05 11:50", "2024-03-06 09:00"], []]
    for n, times in enumerate(files):
        rows = [("192.0.2.1", "-", time, "/", 200, 1, "-", "-", f"file {n}") for time in times]
        hits = spark.createDataFrame(rows, SCHEMA.replace("time_local timestamp", "time_local string")).withColumn("time_local", F.col("time_local").cast("timestamp"))
        D.add_file(store, hits, f"file {n}")
    assert [frame.count() for frame in found] == [0, 0, 1, 0]
    visits = D.stored_visits(store, spark).orderBy("in_time").selectExpr("date_format(in_time, 'dd HH:mm')", "page_visits").collect()
    assert [tuple(v) for v in visits] == [("01 12:00", 1), ("05 11:50", 2), ("06 09:00", 1)]


def test_frequent_paths_equal_a_count_of_all_runs(spark):
    draw = random.Random(6)
    sessions = [[draw.choice(["/a", "/b", "/c", "/A"]) for _ in range(draw.randint(1, 9))] for _ in range(80)] + [["/long"] * 12] * 3
    views = spark.createDataFrame([(f"s{i}", n, page) for i, s in enumerate(sessions) for n, page in enumerate(s, 1)], "session string, visit_step int, request string")
    runs = Counter(run for s in sessions for run in {tuple(s[i:j]) for i in range(len(s)) for j in range(i + 2, len(s) + 1)})
    for share in (0.01, 0.2):
        want = {" ".join(run): (len(run), n, n / len(sessions)) for run, n in runs.items() if n >= 2 and n >= share * len(sessions)}
        assert {r.path: (r.pages, r.sessions, r.share) for r in frequent_paths(views, share).collect()} == want
    assert frequent_paths(views.limit(0)).count() == 0


def test_visitors_of_ranges_are_within_five_percent(spark):
    exact = duck(data_dir("sf0.1"), S.WEBLOG_VISITORS_BETWEEN_SQL)
    want = {(str(r.from_day)[:10], str(r.to_day)[:10], r.page): r.visitors for r in exact.itertuples()}
    got = {(str(r.from_day), str(r.to_day), r.page): r.visitors for r in W.weblog_visitors_between(spark, data_dir("sf0.1")).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
