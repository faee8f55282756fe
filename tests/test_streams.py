"""Streaming jobs: multi-batch input, restart from the checkpoint, replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.plans import streams as S
from eventlake.plans import traffic as P
from eventlake.plans.weblog_sql import WEBLOG_LIVE_STATUS_SQL
from eventlake.streaming import cdn, liveness, status
from eventlake.streaming.batches import start_batches
from eventlake.streaming.sources import record_stream
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from eventlake.plans import traffic_sql as SQL


def _land_in_parts(spark, folder, target, parts, upto=None):
    """Write the record table as ``parts`` files in arrival order (only the first ``upto``)."""
    recs = spark.read.parquet(os.path.join(folder, "cdn_records.parquet"))
    w = Window.orderBy("arrival_ts", "topic_partition", "record_offset")
    numbered = recs.withColumn("_part", F.ntile(parts).over(w)).toPandas()
    for p in range(1, (upto or parts) + 1):
        chunk = numbered[numbered["_part"] == p].drop(columns="_part")
        path = os.path.join(target, f"part-{p:03d}")
        if not os.path.exists(path):
            spark.createDataFrame(chunk, recs.schema).coalesce(1).write.parquet(path)


def test_restart_gives_the_same_store_as_one_run(spark, tmp_path):
    folder = data_dir("sf0.01")
    landing = tmp_path / "landing"
    landing.mkdir()
    expected = P.cdn_domain_traffic(spark, folder)
    _land_in_parts(spark, folder, str(landing), 4, upto=2)

    def run(store, checkpoint):
        records = record_stream(spark, "parquet", path=str(landing) + "/*", max_files_per_trigger=1)
        cdn.start_traffic_job(spark, records, store, checkpoint).awaitTermination()
        return cdn.read_store(spark, store)

    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "ckpt")
    run(store, checkpoint)
    _land_in_parts(spark, folder, str(landing), 4)
    after_restart = run(store, checkpoint)
    assert_same(after_restart.drop("id"), expected.toPandas().pipe(lambda d: d))
    ids = after_restart.select(F.concat("time", F.lit("-"), "domain").alias("id")).exceptAll(after_restart.select("id"))
    assert ids.count() == 0
    replay = sorted(run(store, checkpoint).collect())
    assert replay == sorted(after_restart.collect())


def test_status_counts_do_not_depend_on_stops_and_count_equal_lines(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('odd')}/access_log.parquet")
    store, checkpoint, landing = (str(tmp_path / name) for name in ("store", "ckpt", "landing"))
    for part in range(3):
        lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == part).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        status.start_status_job(stream, store, checkpoint).awaitTermination()
    assert_same(status.status_store(store).read(spark), duck(data_dir("odd"), WEBLOG_LIVE_STATUS_SQL))


def test_owner_job_matches_batch(spark):
    folder = data_dir("odd")
    assert_same(S.cdn_owner_traffic_job(spark, folder).drop("id"), duck(folder, SQL.CDN_OWNER_TRAFFIC_SQL))


def test_stream_lines_and_archive(spark):
    folder = data_dir("odd")
    assert_same(S.stream_lines(spark, folder), duck(folder, SQL.STREAM_LINES_SQL))
    archived = S.stream_minute_archive(spark, folder)
    expected = duck(
        folder,
        "SELECT strftime(arrival_ts, '%Y-%m-%d--%H%M') AS folder, value FROM "
        "(SELECT DISTINCT ON (topic_partition, record_offset) * FROM cdn_records)",
    )
    assert_same(archived, expected)


def test_minutes_are_archived_in_parallel_in_one_file_each(spark, tmp_path):
    minute = F.timestamp_seconds(F.lit(1709251200) + F.pmod("id", F.lit(60)) * 60)
    rows = spark.range(600).select(F.col("id").alias("record_offset"), F.lit(0).alias("topic_partition"), minute.alias("arrival_ts"), F.col("id").cast("string").alias("value"))
    rows.write.parquet(str(tmp_path / "cdn_records.parquet"))
    archived = S.stream_minute_archive(spark, str(tmp_path), str(tmp_path / "archive"), str(tmp_path / "ckpt"))
    assert archived.count() == 600
    files = [f for f in (tmp_path / "archive").rglob("part-*")]
    assert len(files) == len({f.parent.name for f in files}) == 60
    assert len({f.name.split("-")[1] for f in files}) > 4, "few tasks wrote all minutes"


def test_folders_of_the_archive_are_listed_by_few_tasks(spark, tmp_path):
    minute = F.timestamp_seconds(F.lit(1709251200) + F.col("id") * 60)
    rows = spark.range(60).select(F.col("id").alias("record_offset"), F.lit(0).alias("topic_partition"), minute.alias("arrival_ts"), F.lit("x").alias("value"))
    rows.write.parquet(str(tmp_path / "cdn_records.parquet"))
    context = spark.sparkContext
    context.setJobGroup("archive", "listing")
    try:
        archived = S.stream_minute_archive(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("archive") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert archived.count() == 60


def _beats(spark, rows):
    """Heartbeats made up for a test: offset, second of arrival, node and second of the beat."""
    start = dt.datetime(2024, 3, 1)
    rows = [(o, start + dt.timedelta(seconds=a), n, None if s is None else start + dt.timedelta(seconds=s)) for o, a, n, s in rows]
    return spark.createDataFrame(rows, liveness.BEAT_SCHEMA)


def _expiries(spark, source, target):
    stream = spark.readStream.schema(liveness.BEAT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(source / "*"))
    liveness.start_heartbeat_expiry(spark, stream, str(target / "store"), str(target / "ckpt")).awaitTermination()
    seconds = [F.date_diff(c, F.lit("2024-03-01")) * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c) for c in ("last_seen", "next_seen")]
    return sorted(tuple(r) for r in liveness.expiry_store(str(target / "store")).read(spark).select("node_id", *seconds).collect())


def test_silences_are_reported_once_certain_and_filled_in_on_return(spark, tmp_path):
    # 38 comes after 40, but in time; 5 comes after 60 and is too late; 0 is delivered twice.
    files = [[(0, 0, "a", 0), (1, 1, "b", 0), (2, 2, "a", 15), (3, 3, "a", 31), (4, 4, "a", 40)], [(5, 5, "a", 38), (0, 0, "a", 0), (6, 6, "a", 60), (7, 7, "b", 5)], [(8, 8, "a", 100), (9, 9, "b", 120), (10, 10, "c", None)]]
    want = [
        [("b", 0, None)],
        [("a", 15, 31), ("b", 0, None)],
        [("a", 15, 31), ("a", 40, 60), ("a", 60, 100), ("b", 0, 120)],
    ]
    for i, rows in enumerate(files):
        _beats(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"in/p{i}"))
        assert _expiries(spark, tmp_path / "in", tmp_path) == want[i]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_liveness_does_not_depend_on_batches_and_restarts(spark, tmp_path, folder):
    folder = data_dir(folder)
    expected = duck(folder, SQL.STREAM_HEARTBEAT_EXPIRY_STREAM_SQL)
    assert_same(S.stream_heartbeat_expiry_stream(spark, folder), expected)
    records = spark.read.parquet(os.path.join(folder, "node_beat_records.parquet"))
    parts = records.withColumn("part", F.ntile(5).over(Window.orderBy("arrival_ts", "record_offset"))).toPandas()
    for i in range(1, 6):
        chunk = parts[parts["part"] == i].drop(columns="part")
        spark.createDataFrame(chunk, records.schema).select("record_offset", "arrival_ts", "node_id", "ts").coalesce(1).write.parquet(str(tmp_path / f"in/p{i}"))
        if i in (2, 5):
            _expiries(spark, tmp_path / "in", tmp_path)
    assert_same(liveness.expiry_store(str(tmp_path / "store")).read(spark), expected)


def test_redelivered_records_count_once(spark, tmp_path):
    folder = data_dir("odd")
    recs = spark.read.parquet(os.path.join(folder, "cdn_records.parquet"))
    landing = tmp_path / "landing"
    recs.coalesce(1).write.parquet(str(landing / "part-001"))
    # The same records delivered a second time, in a later file and micro-batch.
    recs.limit(500).coalesce(1).write.parquet(str(landing / "part-002"))
    records = record_stream(spark, "parquet", path=str(landing) + "/*", max_files_per_trigger=1)
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "ckpt")
    cdn.start_traffic_job(spark, records, store, checkpoint).awaitTermination()
    assert_same(cdn.read_store(spark, store).drop("id"), duck(folder, SQL.CDN_DOMAIN_TRAFFIC_SQL))


def _records(spark, rows):
    """Records made up for a test: offset, partition, minutes of arrival after noon, and value."""
    import datetime as dt

    noon = dt.datetime(2024, 3, 1, 12)
    return spark.createDataFrame(
        [(o, p, noon + dt.timedelta(minutes=m), v) for o, p, m, v in rows], "record_offset bigint, topic_partition int, arrival_ts timestamp, value string"
    )


def test_late_partitions_keep_their_records_and_redeliveries_count_once(spark, tmp_path):
    files = [[(0, 0, 600, "a"), (1, 0, 601, "b")], [(0, 1, 0, "late")], [(1, 0, 3000, "b"), (2, 0, 3000, "c")]]
    for i, rows in enumerate(files):
        _records(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"in/p{i}"))
    seen = []
    records = record_stream(spark, "parquet", path=str(tmp_path / "in/*"), max_files_per_trigger=1)
    start_batches(records, str(tmp_path / "ckpt"), lambda batch, _: seen.extend(r.value for r in batch.collect())).awaitTermination()
    assert sorted(seen) == ["a", "b", "c", "late"]


def test_text_files_keep_equal_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text("x\nx\ny\n")
    seen = []
    records = record_stream(spark, "text", path=str(tmp_path / "in"))
    start_batches(records, str(tmp_path / "ckpt"), lambda batch, _: seen.extend(r.value for r in batch.collect())).awaitTermination()
    assert sorted(seen) == ["x", "x", "y"]


def test_a_stop_between_store_and_state_changes_nothing(spark, tmp_path, monkeypatch):
    lines = [[f"s\tc\tE\t2024-03-01 12:{m:02d}:05\tip\td{m % 2}\t{m}\t" for m in part] for part in (range(0, 4), range(4, 8), range(8, 12))]
    for i, part in enumerate(lines):
        _records(spark, [(i * 10 + k, 0, i * 10 + k, v) for k, v in enumerate(part)]).coalesce(1).write.parquet(str(tmp_path / f"in/p{i}"))

    def run(name):
        records = record_stream(spark, "parquet", path=str(tmp_path / "in/*"), max_files_per_trigger=1)
        cdn.start_traffic_job(spark, records, str(tmp_path / name / "store"), str(tmp_path / name / "ckpt")).awaitTermination()
        return sorted(cdn.read_store(spark, str(tmp_path / name / "store")).collect())

    whole = run("whole")
    create, calls = spark.createDataFrame, []

    def failing(data, schema=None, **options):
        if schema == cdn.META_SCHEMA and data:
            calls.append(1)
            if len(calls) == 2:
                raise OSError("stopped for the test")
        return create(data, schema, **options)

    monkeypatch.setattr(spark, "createDataFrame", failing)
    with pytest.raises(StreamingQueryException):
        run("stopped")
    assert run("stopped") == whole and len(whole) == 10


def test_a_stream_without_closed_windows_gives_no_rows(spark, tmp_path):
    _records(spark, [(0, 0, 0, "s\tc\tE\t2024-03-01 12:00:05\tip\td\t1\t")]).write.parquet(str(tmp_path / "in/p"))
    records = record_stream(spark, "parquet", path=str(tmp_path / "in/*"))
    cdn.start_traffic_job(spark, records, str(tmp_path / "store"), str(tmp_path / "ckpt")).awaitTermination()
    assert cdn.read_store(spark, str(tmp_path / "store")).count() == 0


def test_a_replay_with_a_new_checkpoint_changes_nothing_and_other_input_adds_rows(spark, tmp_path):
    def land(name, hour):
        lines = [f"s\tc\tE\t2024-03-01 {hour}:{m:02d}:05\tip\td{m % 2}\t{m}\t" for m in range(12)]
        _records(spark, [(k, 0, k, v) for k, v in enumerate(lines)]).coalesce(1).write.parquet(str(tmp_path / name / "p"))

    def run(source, checkpoint):
        records = record_stream(spark, "parquet", path=str(tmp_path / source / "*"))
        cdn.start_traffic_job(spark, records, str(tmp_path / "store"), str(tmp_path / checkpoint)).awaitTermination()
        return sorted(cdn.read_store(spark, str(tmp_path / "store")).collect())

    land("noon", 12)
    land("evening", 18)
    first = run("noon", "ckpt1")
    assert len(first) == 10 and run("noon", "ckpt2") == first
    both = run("evening", "ckpt3")
    assert len(both) == 20 and set(first) < set(both)


def test_no_batch_leaves_cached_rows_and_one_join_finds_all_earlier_ids(spark, tmp_path):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = cached().size()
    for i in range(3):
        _records(spark, [(k * 1_000_000 + i // 2, k % 50, k, "x") for k in range(300)]).coalesce(1).write.parquet(str(tmp_path / f"in/p{i}"))
    seen, plans = [], []

    def count(batch, _):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString().count("Join"))
        seen.append(batch.count())

    records = record_stream(spark, "parquet", path=str(tmp_path / "in/*"), max_files_per_trigger=1)
    start_batches(records, str(tmp_path / "ckpt"), count).awaitTermination()
    assert seen == [300, 0, 300] and max(plans) <= 1 and cached().size() == before
