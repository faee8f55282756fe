"""Streaming hits and bytes per minute and response status, from plain log lines.

Lines have no ids, so each one counts, equal ones too. What must not count
twice is a micro-batch that is repeated after a stop: the store adds the sums
of a batch together with the batch's number, and leaves a batch out whose
number it already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.sinks.store import KeyedStore
from eventlake.sources.access_log import parse_access_log
from eventlake.streaming.batches import start_batches


def status_store(path: str) -> KeyedStore:
    """The running table at ``path``: one row per minute and status."""
    return KeyedStore(path, "minute string, status int, hits bigint, bytes bigint", ("minute", "status"), sums=("hits", "bytes"))


def live_status(hits: DataFrame) -> DataFrame:
    """``(minute, status, hits, bytes)`` of parsed access log lines; missing sizes count as 0."""
    sums = [F.count("*").alias("hits"), F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).alias("bytes")]
    return hits.groupBy(F.date_format("time_local", "yyyy-MM-dd HH:mm").alias("minute"), "status").agg(*sums)


def start_status_job(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow ``lines`` (``line`` and ``log_day``) and keep the table at ``store`` up to date.

    The store knows the job by its checkpoint: a new checkpoint counts its
    lines anew. Lines that cannot be parsed are left out.
    """
    table = status_store(store)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(live_status(parse_access_log(batch)), checkpoint, batch_id)

    return start_batches(lines, checkpoint, add, available_now)
