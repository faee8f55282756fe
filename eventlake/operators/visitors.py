"""Unique visitors of any range of days, from one small summary per day and page.

A summary is a HyperLogLog sketch of the day's addresses. Its size does not
grow with the visitors, and sketches merge: an address that comes on several
days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers; 14 give a standard error of 0.8 %.
PRECISION = 14
#: Lengths in days of the ranges that end on each day.
SPANS = (1, 7, 30)


def daily_visitors(hits: DataFrame) -> DataFrame:
    """``(day, page, visitors)``: a sketch of the addresses that hit each page on each day (UTC)."""
    day = F.to_date("time_local").alias("day")
    return hits.groupBy(day, F.col("request").alias("page")).agg(F.hll_sketch_agg("remote_addr", F.lit(PRECISION)).alias("visitors"))


def trailing_ranges(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``(from_day, to_day)``: for each day with a visitor, the ranges of ``spans`` days that end on it."""
    span = F.explode(F.array(*[F.lit(n) for n in spans]))
    return summaries.select(F.col("day").alias("to_day")).distinct().select("to_day", span.alias("n")).select(F.date_add("to_day", 1 - F.col("n")).alias("from_day"), "to_day")


def visitors_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(from_day, to_day, page, visitors)``: estimated different addresses per range of days and page."""
    days = ranges.distinct().select("from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("day"))
    merged = summaries.join(days, "day").groupBy("from_day", "to_day", "page").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("from_day", "to_day", "page", F.hll_sketch_estimate("visitors").alias("visitors"))
