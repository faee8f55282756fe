"""Streaming jobs over ``cdn_records``, ``domain_owners``, ``node_beat_records`` and ``access_log``.

Each function starts a Structured Streaming query over the record files in
``folder`` (in production: a Kafka topic, see
:func:`eventlake.streaming.sources.record_stream`), runs it until the
available input is processed, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import fresh_dir, read_table, use_utc
from eventlake.sinks.tables import few_listing_tasks, read_or_empty
from eventlake.streaming import archive, cdn, liveness, status
from eventlake.streaming.batches import start_batches
from eventlake.streaming.sources import record_stream


def _table(folder: str, name: str) -> str:
    """The path of a table, which is one file or a folder of files.

    It is a pattern because a stream takes a plain path for a folder.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def _records(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    return record_stream(spark, "parquet", path=_table(folder, "cdn_records"), max_files_per_trigger=max_files)


def run_domain_job(spark: SparkSession, records: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Run the per-domain traffic job to the end of the available input."""
    cdn.start_traffic_job(spark, records, store, checkpoint).awaitTermination()
    return cdn.read_store(spark, store, "domain")


def run_owner_job(spark: SparkSession, records: DataFrame, owners: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Run the per-owner traffic job to the end of the available input."""
    query = cdn.start_traffic_job(spark, records, store, checkpoint, key="userid", owners=owners)
    query.awaitTermination()
    return cdn.read_store(spark, store, "userid", with_domains=True)


def cdn_domain_traffic_job(spark: SparkSession, folder: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming per-domain minute traffic, upserted by id; survives restarts."""
    store = store or fresh_dir(spark, "domain-traffic-store")
    checkpoint = checkpoint or fresh_dir(spark, "domain-traffic-checkpoint")
    return run_domain_job(spark, _records(spark, folder), store, checkpoint)


def cdn_traffic_upsert(spark: SparkSession, folder: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The keyed store of closed minute windows after the whole stream."""
    return cdn_domain_traffic_job(spark, folder, store, checkpoint)


def cdn_owner_traffic_job(spark: SparkSession, folder: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming per-owner minute traffic with the owner's domains, upserted by id."""
    store = store or fresh_dir(spark, "owner-traffic-store")
    checkpoint = checkpoint or fresh_dir(spark, "owner-traffic-checkpoint")
    owners = read_table(spark, folder, "domain_owners")
    return run_owner_job(spark, _records(spark, folder), owners, store, checkpoint)


def stream_lines(spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Distinct records of the stream, landed as Parquet and read back."""
    path = path or fresh_dir(spark, "stream-lines")
    checkpoint = checkpoint or fresh_dir(spark, "stream-lines-checkpoint")
    columns = ["topic_partition", "record_offset", "value"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(columns).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    start_batches(_records(spark, folder), checkpoint, write).awaitTermination()
    return read_or_empty(spark, path, "topic_partition int, record_offset bigint, value string")


def stream_minute_archive(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, time_col: str = "arrival_ts"
) -> DataFrame:
    """Distinct records archived as text in per-minute folders, read back as (folder, value)."""
    path = path or fresh_dir(spark, "minute-archive")
    checkpoint = checkpoint or fresh_dir(spark, "minute-archive-checkpoint")
    archive.start_minute_archive(_records(spark, folder), path, checkpoint, time_col).awaitTermination()
    with few_listing_tasks(spark):
        return spark.read.option("lineSep", "\n").text(path).select("folder", "value")


def stream_heartbeat_expiry_stream(spark: SparkSession, folder: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every time a node fell silent for more than 15 seconds, from heartbeats as they arrive; survives restarts."""
    use_utc(spark)
    store = store or fresh_dir(spark, "expiry-store")
    checkpoint = checkpoint or fresh_dir(spark, "expiry-checkpoint")
    beats = spark.readStream.schema(liveness.BEAT_SCHEMA).parquet(_table(folder, "node_beat_records"))
    liveness.start_heartbeat_expiry(spark, beats, store, checkpoint).awaitTermination()
    return liveness.expiry_store(store).read(spark)


def weblog_live_status_job(spark: SparkSession, folder: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Hits and bytes per minute and response status, from the access log as it grows; survives restarts."""
    use_utc(spark)
    store = store or fresh_dir(spark, "status-store")
    checkpoint = checkpoint or fresh_dir(spark, "status-checkpoint")
    lines = spark.readStream.schema("line string, log_day string").parquet(_table(folder, "access_log"))
    status.start_status_job(lines, store, checkpoint).awaitTermination()
    return status.status_store(store).read(spark)
