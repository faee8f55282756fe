"""Regional ad reports: requests, bids, impressions, clicks and spend.

All measures of a report come from one aggregation over the events with
conditional counts, so each report is a single scan and a single
partially-aggregated shuffle, however skewed the provinces are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import money_thousandths, safe_ratio

RTB_PROVIDER_MIN = 100000
DSP_ID_MIN = 200000
#: Prices beyond it fail the job; a sum of them has ten more digits.
MONEY = "decimal(28,9)"

REPORT_MEASURES = [
    "orginal_req",
    "valid_req",
    "ad_req",
    "tpi_bid_num",
    "win_bid_num",
    "show_ad_master_num",
    "click_ad_master_num",
    "show_ad_media_num",
    "click_ad_media_num",
    "dsp_ad_xf",
    "dsp_ad_cost",
]


def _c(name: str) -> Column:
    return F.col(name)


def _measures() -> list[Column]:
    mode = _c("requestmode")
    node = _c("processnode")
    billed = (_c("iseffective") == 1) & (_c("isbilling") == 1)
    rtb = billed & (_c("adplatformproviderid") >= RTB_PROVIDER_MIN)
    dsp = rtb & (_c("iswin") == 1) & (_c("adorderid") >= DSP_ID_MIN) & (_c("adcreativeid") >= DSP_ID_MIN)

    def count(cond: Column, name: str) -> Column:
        return F.count_if(cond).cast("bigint").alias(name)

    def spend(col: str, name: str) -> Column:
        total = F.coalesce(F.sum(F.when(dsp, _c(col).cast(MONEY))), F.lit(0).cast(MONEY))
        return money_thousandths(total).alias(name)

    return [
        count((mode == 1) & (node >= 1), "orginal_req"),
        count((mode == 1) & (node >= 2), "valid_req"),
        count((mode == 1) & (node == 3), "ad_req"),
        count(rtb & (_c("isbid") == 1) & (_c("adorderid") != 0), "tpi_bid_num"),
        count(rtb & (_c("iswin") == 1), "win_bid_num"),
        count((mode == 2) & (_c("iseffective") == 1), "show_ad_master_num"),
        count((mode == 3) & (_c("iseffective") == 1), "click_ad_master_num"),
        count((mode == 2) & billed, "show_ad_media_num"),
        count((mode == 3) & billed, "click_ad_media_num"),
        spend("winprice", "dsp_ad_xf"),
        spend("adpayment", "dsp_ad_cost"),
    ]


def _date(data_date: dt.date | str | None, days_back: int) -> Column:
    if data_date is None:
        return F.date_sub(F.current_date(), days_back)
    return F.lit(str(data_date)).cast("date")


def region_counts(events: DataFrame, data_date: dt.date | str | None = None) -> DataFrame:
    """Events per province and city, stamped with ``data_date`` (default: today)."""
    agg = events.groupBy(F.col("provincename").alias("province"), F.col("cityname").alias("city")).agg(
        F.count(F.lit(1)).alias("countz")
    )
    return agg.select(_date(data_date, 0).alias("data_date"), "province", "city", "countz")


def region_report(events: DataFrame, data_date: dt.date | str | None = None) -> DataFrame:
    """The 11 measures per province and city, stamped with ``data_date`` (default: yesterday)."""
    agg = events.groupBy(F.col("provincename").alias("province"), F.col("cityname").alias("city")).agg(
        *_measures()
    )
    return agg.select(_date(data_date, 1).alias("data_date"), "province", "city", *REPORT_MEASURES)


def region_report_daily(events: DataFrame) -> DataFrame:
    """The 11 measures per request day, province and city."""
    return events.groupBy(
        F.col("reqdate").alias("report_day"), F.col("provincename").alias("province"), F.col("cityname").alias("city")
    ).agg(*_measures())


def with_rates(report: DataFrame) -> DataFrame:
    """Add win rate (wins per bid) and click-through rate (clicks per impression)."""
    return report.select(
        "*",
        safe_ratio("win_bid_num", "tpi_bid_num").alias("win_rate"),
        safe_ratio("click_ad_master_num", "show_ad_master_num").alias("ctr"),
    )


def hourly_requests(events: DataFrame) -> DataFrame:
    """Events, requests, impressions and clicks per request day and hour."""
    mode = _c("requestmode")
    return events.groupBy("reqdate", "reqhour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(mode == 1).cast("bigint").alias("requests"),
        F.count_if(mode == 2).cast("bigint").alias("impressions"),
        F.count_if(mode == 3).cast("bigint").alias("clicks"),
    )


def app_ctr(events: DataFrame) -> DataFrame:
    """Per app and request day: effective impressions, effective clicks and click-through rate."""
    mode = _c("requestmode")
    effective = _c("iseffective") == 1
    agg = events.groupBy("appname", F.col("reqdate").alias("report_day")).agg(
        F.count_if((mode == 2) & effective).cast("bigint").alias("impressions"),
        F.count_if((mode == 3) & effective).cast("bigint").alias("clicks"),
    )
    return agg.select("appname", "report_day", "impressions", "clicks", safe_ratio("clicks", "impressions").alias("ctr"))


def reach_by_frequency(events: DataFrame) -> DataFrame:
    """Per advertiser and number of impressions: users who saw that many, and how many of them clicked.

    ``events`` need the resolved ``user``. Users are first summed up per
    advertiser, then counted by their number of impressions.
    """
    effective = events.where("iseffective = 1 AND requestmode IN (2, 3)")
    users = effective.groupBy("advertisersid", "user").agg(
        F.count_if(F.col("requestmode") == 2).alias("exposures"), F.max(F.col("requestmode") == 3).alias("clicked")
    )
    reach = users.where("exposures > 0").groupBy("advertisersid", "exposures").agg(F.count("*").alias("users"), F.count_if("clicked").alias("clickers"))
    return reach.withColumn("click_share", safe_ratio("clickers", "users"))
