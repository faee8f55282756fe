"""Funnel step counts as ``step,name,pv`` text lines, one file per funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import keep_parsed, parse_int, parse_long


def _trim_blank(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def parse_funnel_lines(lines: DataFrame, line_col: str = "line", funnel_col: str = "funnel_id") -> DataFrame:
    """Typed ``(funnel_id, step, name, pv)`` rows.

    A line must split on ``,`` into exactly three fields; spaces and tabs
    around each are removed. Lines whose step or count is not an integer are
    dropped, and so are empty lines.
    """
    parts = F.split(F.col(line_col), ",", -1)
    f = F.col("_f")
    step = parse_int(_trim_blank(F.get(f, 0)))
    pv = parse_long(_trim_blank(F.get(f, 2)))
    split = lines.select(F.col(funnel_col).alias("funnel_id"), parts.alias("_f"))
    ok = (F.size(f) == 3) & step.isNotNull() & pv.isNotNull()
    return keep_parsed(
        split,
        ok,
        [F.col("funnel_id"), step.alias("step"), _trim_blank(F.get(f, 1)).alias("name"), pv.alias("pv")],
    )
