"""Funnel conversion: each step's count over the previous step's count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import safe_ratio


def conversion(steps: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``rate`` = pv over the previous row's pv within each funnel.

    Rows are ordered by step, name and count; the first row divides by
    itself, a missing step number simply makes the previous present step the
    divisor, and a zero divisor gives NULL. Loading the same file twice
    counts once, so duplicate rows are removed first. A funnel has a handful
    of steps, so the per-funnel window is small whatever the data size.
    """
    by = by if by is not None else ["funnel_id"]
    w = Window.partitionBy(*by).orderBy("step", "name", "pv")
    prev = F.lag("pv", 1).over(w)
    distinct = steps.select(*by, "step", "name", "pv").distinct()
    return distinct.select(
        *by, "step", "name", "pv", safe_ratio(F.col("pv"), F.coalesce(prev, F.col("pv"))).alias("rate")
    )
