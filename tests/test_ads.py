"""Ad ingest, reports and tag profiles against reference SQL and hand-made rows."""

from __future__ import annotations

import pytest

from eventlake.operators import ad_reports as R
from eventlake.plans import ads as A
from eventlake.plans import ads_sql as S
from eventlake.sources.ad_log import parse_ad_log
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

DAY = "2024-03-31"

CASES = [
    ("ad_ingest", lambda: S.AD_INGEST_SQL),
    ("ad_region_report_daily", lambda: S.AD_REGION_REPORT_DAILY_SQL),
    ("ad_hourly_requests", lambda: S.AD_HOURLY_REQUESTS_SQL),
    ("ad_frequency_job", lambda: S.AD_FREQUENCY_SQL),
    ("ad_click_attribution", lambda: S.AD_CLICK_ATTRIBUTION_SQL),
    ("ad_app_ctr", lambda: S.AD_APP_CTR_SQL),
    ("ad_user_identity", lambda: S.AD_USER_IDENTITY_SQL),
    ("ad_tag_slot", lambda: S.AD_TAG_SLOT_SQL),
    ("ad_tag_app", lambda: S.AD_TAG_APP_SQL),
    ("ad_tag_channel", lambda: S.AD_TAG_CHANNEL_SQL),
    ("ad_tag_device", lambda: S.AD_TAG_DEVICE_SQL),
    ("ad_tag_keyword", lambda: S.AD_TAG_KEYWORD_SQL),
    ("ad_tag_area", lambda: S.AD_TAG_AREA_SQL),
    ("ad_event_tags", lambda: S.AD_EVENT_TAGS_SQL),
    ("ad_user_profiles", lambda: S.AD_USER_PROFILES_SQL),
    ("ad_dictionary_ingest", lambda: S.AD_DICTIONARY_INGEST_SQL),
    ("ad_tag_decode", lambda: S.AD_TAG_DECODE_SQL),
    ("ad_tag_popularity", lambda: S.AD_TAG_POPULARITY_SQL),
    ("ad_profile_upsert", lambda: S.AD_PROFILE_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same(getattr(A, name)(spark, folder), duck(folder, sql()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dated_reports(spark, scale):
    folder = data_dir(scale)
    assert_same(A.ad_region_report(spark, folder, DAY), duck(folder, S.region_report_sql(DAY)))
    assert_same(A.ad_region_counts(spark, folder, DAY), duck(folder, S.region_counts_sql(DAY)))
    rates = A.ad_region_rates(spark, folder, DAY).collect()
    for r in rates:
        assert r.win_rate is None if r.tpi_bid_num == 0 else r.win_rate == r.win_bid_num / r.tpi_bid_num
        assert r.ctr is None if r.show_ad_master_num == 0 else r.ctr == r.click_ad_master_num / r.show_ad_master_num


def test_default_dates_match_sql(spark):
    folder = data_dir("odd")
    assert_same(A.ad_region_counts(spark, folder), duck(folder, S.AD_REGION_COUNTS_SQL))
    assert_same(A.ad_region_rates(spark, folder), duck(folder, S.AD_REGION_RATES_SQL))


def test_report_thresholds(spark):
    # Made-up billed, won bids around the provider and order/creative thresholds.
    def bid(provider, order, creative, win="100.5", pay="2000.004"):
        return _line({4: provider, 2: order, 3: creative, 30: "1", 31: "1", 39: "1", 42: "1", 41: win, 75: pay})

    rows = [bid("99999", "200000", "200000"), bid("100000", "200000", "200000"),
            bid("100000", "199999", "200000"), bid("100000", "200000", "199999"), bid("100000", "0", "200000")]
    events = parse_ad_log(spark.createDataFrame([(x,) for x in rows], "line string"))
    r = R.region_report(events, DAY).collect()[0]
    assert (r.tpi_bid_num, r.win_bid_num) == (3, 4)
    assert r.dsp_ad_xf == round(100.5 / 1000, 2) and r.dsp_ad_cost == 2.0


def test_measures_are_all_exercised(spark):
    report = A.ad_region_report(spark, data_dir("sf0.01"), DAY)
    totals = report.groupBy().sum(*R.REPORT_MEASURES).collect()[0]
    assert all(v > 0 for v in totals)


def test_jobs_append(spark):
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS ads_test")
    A.ad_report_jdbc(spark, folder, DAY, "ads_test.counts")
    twice = A.ad_report_jdbc(spark, folder, DAY, "ads_test.counts")
    once = A.ad_region_counts(spark, folder, DAY)
    assert twice.count() == 2 * once.count()
    appended = A.ad_region_report_job(spark, folder, DAY, "ads_test.report")
    assert_same(appended, duck(folder, S.region_report_sql(DAY)))
    assert spark.table("ads_test.report").count() == appended.count()


def test_profile_upsert_replay_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    path = str(tmp_path / "cells")
    first = A.ad_profile_job(spark, folder, path)
    rows = sorted(first.collect())
    again = sorted(A.ad_profile_job(spark, folder, path).collect())
    assert rows == again
    # A rewritten cell replaces the old one; other cells stay.
    one = rows[0]
    update = spark.createDataFrame([(one.row_key, "cf", one.qualifier, "999")], first.schema)
    decoded_like = update.selectExpr("row_key AS userid", "split_part(qualifier, '_', 1) AS family",
                                     "substr(qualifier, length(split_part(qualifier, '_', 1)) + 2) AS value",
                                     "CAST(value AS BIGINT) AS cnt")
    after = A.upsert_profiles(decoded_like, path)
    got = {(r.row_key, r.qualifier): r.value for r in after.collect()}
    assert got[(one.row_key, one.qualifier)] == "999"
    assert len(got) == len(rows)


def _line(overrides=None):
    fields = [""] * 85
    values = {
        0: "s1", 8: "1", 11: "2024-03-05 13:05:09", 14: "Maps", 17: "1", 24: "North", 25: "Oak",
        26: "4", 28: "3", 32: "2", 78: "0",
    }
    values.update(overrides or {})
    for i, v in values.items():
        fields[i] = v
    return ",".join(fields)
