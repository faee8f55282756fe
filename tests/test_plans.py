"""Physical plan checks: built-in expressions only, small dimensions broadcast,
no per-address window in sessionizing."""

from __future__ import annotations

import pytest

from eventlake.plans import ads, recommend, text, traffic, weblog
from tests.conftest import data_dir

BATCH_QUERIES = [
    weblog.weblog_visits,
    weblog.weblog_hourly_hits,
    weblog.weblog_detail,
    ads.ad_region_report_daily,
    ads.ad_tag_decode,
    recommend.rec_item_stats,
    recommend.rec_summary_approx,
    text.text_word_rank,
    traffic.cdn_owner_traffic,
    traffic.stream_heartbeat_expiry,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_joins_are_broadcast_at_this_size(spark):
    folder = data_dir("sf0.001")
    assert "BroadcastHashJoin" in _plan(ads.ad_tag_decode(spark, folder))
    assert "BroadcastHashJoin" in _plan(traffic.cdn_enrich_owner(spark, folder))
    assert "BroadcastHashJoin" in _plan(weblog.weblog_valid_hits(spark, folder))


def test_sessions_never_window_a_whole_address(spark):
    plan = _plan(weblog.weblog_pageviews(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "time_local" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert spec.split(",")[1].strip().startswith("_bucket"), line
