"""Ad jobs over the ``ad_log`` and ``tag_dictionary`` tables.

Regional reports and user tag profiles. The ``*_job`` functions also write
their outputs: the typed event table, report tables and the profile cell
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import ad_reports as R
from eventlake.operators import ad_tags as T
from eventlake.operators.attribution import attributed_clicks
from eventlake.session import fresh_database, fresh_dir, read_lines, read_table, use_utc
from eventlake.sinks.reports import append_report
from eventlake.sinks.store import KeyedStore
from eventlake.sources.ad_log import parse_ad_log, parse_tag_dictionary

CELL_KEY = ("row_key", "column_family", "qualifier")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return parse_ad_log(read_lines(spark, folder, "ad_log"))


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "tag_dictionary")
    ordered = raw.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_line_order"))
    return parse_tag_dictionary(ordered, order_col="_line_order")


# --------------------------------------------------------------------------- ETL


def ad_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The 88 typed ad event columns; bad lines become all-default events."""
    return _events(spark, folder)


def parquet_etl(events: DataFrame, path: str) -> DataFrame:
    """Overwrite the Snappy Parquet event table at ``path`` and read it back."""
    events.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return events.sparkSession.read.parquet(path)


def ad_parquet_etl(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the typed ad events as Parquet for the report jobs."""
    return parquet_etl(_events(spark, folder), path or fresh_dir(spark, "ad-events"))


# --------------------------------------------------------------------------- reports


def ad_region_counts(spark: SparkSession, folder: str, data_date: dt.date | str | None = None) -> DataFrame:
    """Events per province and city, stamped with the report date."""
    return R.region_counts(_events(spark, folder), data_date)


def ad_region_report(spark: SparkSession, folder: str, data_date: dt.date | str | None = None) -> DataFrame:
    """Eleven request, bid, impression, click and spend measures per province and city."""
    return R.region_report(_events(spark, folder), data_date)


def ad_region_rates(spark: SparkSession, folder: str, data_date: dt.date | str | None = None) -> DataFrame:
    """The regional report with win rate and click-through rate."""
    return R.with_rates(R.region_report(_events(spark, folder), data_date))


def ad_region_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The regional report per request day."""
    return R.region_report_daily(_events(spark, folder))


def ad_hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, impressions and clicks per request day and hour."""
    return R.hourly_requests(_events(spark, folder))


def ad_app_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click-through rate per app and request day."""
    return R.app_ctr(_events(spark, folder))


def ad_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reach and frequency: how many known users saw an advertiser's ads how often, and how many of them clicked."""
    use_utc(spark)
    events = parse_ad_log(read_table(spark, folder, "ad_log").select("line").distinct(), on_malformed="drop")
    known = events.withColumn("user", T.resolved_user()).where(F.col("user") != T.UNKNOWN_USER)
    return R.reach_by_frequency(known)


def ad_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """For every ad click the impression that led to it, the same user's latest one from the same advertiser."""
    use_utc(spark)
    return attributed_clicks(parse_ad_log(read_table(spark, folder, "ad_log").select("line").distinct(), on_malformed="drop"))


def ad_region_count_job(
    spark: SparkSession,
    folder: str,
    data_date: dt.date | str | None = None,
    table: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """ETL the log to Parquet, count per region from it, append to a report table."""
    events = ad_parquet_etl(spark, folder)
    counts = R.region_counts(events, data_date)
    table = table or f"{fresh_database(spark, 'ads')}.area_counts"
    append_report(counts, table, url)
    return counts


def ad_region_report_job(
    spark: SparkSession,
    folder: str,
    data_date: dt.date | str | None = None,
    table: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """ETL the log to Parquet, build the regional report from it, append it."""
    events = ad_parquet_etl(spark, folder)
    report = R.region_report(events, data_date)
    table = table or f"{fresh_database(spark, 'ads')}.area_report"
    append_report(report, table, url)
    return report


def ad_report_jdbc(
    spark: SparkSession,
    folder: str,
    data_date: dt.date | str | None = None,
    table: str | None = None,
    url: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Append the regional counts to a relational table and read the table back."""
    table = table or f"{fresh_database(spark, 'ads')}.area_counts"
    return append_report(R.region_counts(_events(spark, folder), data_date), table, url, properties)


# --------------------------------------------------------------------------- tags and profiles


def ad_user_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved user id per event."""
    return T.user_identity(_events(spark, folder))


def ad_tag_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Ad slot tag per event."""
    return T.tag_rows(_events(spark, folder), T.slot_tags())


def ad_tag_app(spark: SparkSession, folder: str) -> DataFrame:
    """App tag per event."""
    return T.tag_rows(_events(spark, folder), T.app_tags())


def ad_tag_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel tag per event."""
    return T.tag_rows(_events(spark, folder), T.channel_tags())


def ad_tag_device(spark: SparkSession, folder: str) -> DataFrame:
    """Client, network and carrier tags per event."""
    return T.tag_rows(_events(spark, folder), T.device_tags())


def ad_tag_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword tags per event."""
    return T.tag_rows(_events(spark, folder), T.keyword_tags())


def ad_tag_area(spark: SparkSession, folder: str) -> DataFrame:
    """Province and city tags per event."""
    return T.tag_rows(_events(spark, folder), T.area_tags())


def ad_event_tags(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct tags of every event with its user id."""
    return T.event_tags(_events(spark, folder))


def ad_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag counts per user."""
    return T.user_profiles(T.event_tags(_events(spark, folder)))


def ad_dictionary_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Device, network and carrier code books."""
    return _dictionary(spark, folder)


def ad_tag_decode(spark: SparkSession, folder: str) -> DataFrame:
    """User tag counts with device, network and carrier ids decoded."""
    return T.decoded_profiles(T.event_tags(_events(spark, folder)), _dictionary(spark, folder))


def ad_tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Users and events per decoded tag."""
    return T.tag_popularity(ad_tag_decode(spark, folder))


def upsert_profiles(decoded: DataFrame, path: str) -> DataFrame:
    """Upsert one cell per user and tag into the profile cell table at ``path``."""
    cells = KeyedStore(path, "row_key string, column_family string, qualifier string, value string", CELL_KEY)
    cells.write(T.profile_cells(decoded))
    return cells.read(decoded.sparkSession)


def ad_profile_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Profile cells after upserting the decoded tag counts."""
    return upsert_profiles(ad_tag_decode(spark, folder), path or fresh_dir(spark, "profile-cells"))


def ad_profile_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tag events, sum per user, decode, and upsert the profile cells."""
    return ad_profile_upsert(spark, folder, path)
