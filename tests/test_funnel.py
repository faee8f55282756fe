"""Funnel parsing and conversion."""

from __future__ import annotations

import pytest

from eventlake.operators.funnel import conversion
from eventlake.plans import funnel as P
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_conversion_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(P.funnel_ingest(spark, folder), duck(folder, P.FUNNEL_INGEST_SQL))
    assert_same(P.funnel_conversion(spark, folder), duck(folder, P.FUNNEL_CONVERSION_SQL))


def test_job_replaces_its_table(spark):
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS funnel_test")
    P.funnel_conversion_job(spark, folder, "funnel_test.steps")
    out = P.funnel_conversion_job(spark, folder, "funnel_test.steps")
    assert spark.table("funnel_test.steps").count() == P.funnel_ingest(spark, folder).count()
    assert_same(out, duck(folder, P.FUNNEL_CONVERSION_SQL))


def test_rates_of_falling_counts(spark):
    steps = spark.createDataFrame(
        [("f", 1, "a", 200), ("f", 2, "b", 50), ("f", 3, "c", 0), ("f", 4, "d", 0), ("f", 4, "d", 0)],
        "funnel_id string, step int, name string, pv bigint",
    )
    got = [r.rate for r in conversion(steps).orderBy("step").collect()]
    assert got == [1.0, 0.25, 0.0, None]
