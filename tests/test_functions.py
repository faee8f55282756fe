"""Shared helpers: global ranking, input spreading, parse-once filtering."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake.functions.columns import keep_parsed, money_thousandths, parse_int, parse_long, rstrip
from eventlake.functions.ranking import global_position
from eventlake.operators.clickstream import referrer_part_columns
from eventlake.session import spread


def test_global_position_on_empty_and_single_partition(spark):
    empty = spark.createDataFrame([], "word string, cnt bigint")
    assert global_position(empty, [F.col("cnt").desc(), F.col("word")]).count() == 0
    one = spark.createDataFrame([("b", 1), ("a", 1), ("c", 5)], "word string, cnt bigint").coalesce(1)
    got = [(r.word, r.position) for r in global_position(one, [F.col("cnt").desc(), F.col("word")]).orderBy("position").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_spread_leaves_wide_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2


def test_keep_parsed_keeps_only_good_rows(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "s string")
    value = F.col("s").try_cast("int")
    got = keep_parsed(df, value.isNotNull(), [value.alias("v")]).collect()
    assert [r.v for r in got] == [1]


def test_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("1005.000000",), ("1004.999999",)], "m string")
    got = [r.x for r in df.select(money_thousandths(F.col("m").cast("decimal(20,6)")).alias("x")).collect()]
    assert got == [1.01, 1.0]


def test_rstrip_only_given_characters(spark):
    df = spark.createDataFrame([("a, ,,",)], "s string")
    assert df.select(rstrip("s", ",").alias("x")).collect()[0].x == "a, "


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("10\r",), ("7\n",), ("7",)], "s string")
    assert [tuple(r) for r in df.select(parse_int("s"), parse_long("s")).collect()] == [(None, None), (None, None), (7, 7)]


def test_referrer_host_may_hold_a_line_separator(spark):
    df = spark.createDataFrame([("http://a\u2028b.com/x\u0085?id=1",)], "r string")
    parts = referrer_part_columns(F.col("r"))
    assert df.select(parts["ref_host"], parts["ref_query_id"]).first()[:] == ("a\u2028b.com", "1")


def test_positions_do_not_depend_on_reused_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("x"))
        ranked = global_position(rows, [F.col("x")]).agg(F.count_distinct("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranked) == (200_000, 200_000)
