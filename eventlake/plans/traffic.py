"""CDN traffic and node liveness over ``cdn_records``, ``domain_owners`` and
``node_beats`` (batch forms; the streaming jobs are in
:mod:`eventlake.streaming.cdn`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import liveness as L
from eventlake.operators import traffic as T
from eventlake.session import materialize, read_lines, read_table, use_utc
from eventlake.sinks.reports import read_jdbc


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_lines(spark, folder, "cdn_records")


def _clean_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean(T.distinct_records(_records(spark, folder)), keep_arrival=True)


def _stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events written once: the watermark reads them for block maxima,
    running maxima and the final watermark."""
    return materialize(_clean_with_arrival(spark, folder), "cdn-events")


def _owners(spark: SparkSession, folder: str) -> DataFrame:
    return T.latest_owners(read_table(spark, folder, "domain_owners"))


def cdn_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Level-E events with a valid time and numeric traffic, one per record."""
    return _clean_with_arrival(spark, folder).select(*T.EVENT_COLUMNS)


def cdn_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Events still inside an open window when they arrive (10 s watermark)."""
    return T.exact_watermark(_stored_events(spark, folder)).select(*T.EVENT_COLUMNS)


def cdn_domain_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per closed minute window and domain."""
    events = _stored_events(spark, folder)
    return T.domain_traffic(T.exact_watermark(events), T.final_watermark(events))


def cdn_domain_traffic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: traffic per minute and domain over every clean event, late ones included."""
    return T.domain_traffic(_clean_with_arrival(spark, folder))


def cdn_owner_jdbc(spark: SparkSession, folder: str, url: str | None = None, table: str = "domain_owners") -> DataFrame:
    """Current owner per domain, from a relational table (``url``) or the owner table in ``folder``."""
    raw = read_jdbc(spark, url, table) if url else read_table(spark, folder, table)
    return T.latest_owners(raw)


def cdn_enrich_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with their domain's owner."""
    return T.enrich_owner(cdn_clean(spark, folder), _owners(spark, folder))


def cdn_owner_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per closed minute window and owner, with the owner's domains."""
    events = _stored_events(spark, folder)
    kept = T.enrich_owner(T.exact_watermark(events), _owners(spark, folder))
    return T.owner_traffic(kept, T.final_watermark(events))


def cdn_billing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and customer: traffic, busiest five minutes and the 95th-percentile five minutes that are billed."""
    return T.billing(cdn_clean(spark, folder), _owners(spark, folder))


def stream_heartbeat_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a node fell silent for more than 15 seconds."""
    use_utc(spark)
    return L.expiries(read_table(spark, folder, "node_beats"))
