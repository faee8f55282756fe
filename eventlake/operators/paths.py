"""Frequent paths: runs of pages that many sessions walk.

Paths grow page by page. A path can only be frequent if it is frequent
without its last page and without its first, so a longer one is looked for
only where two frequent ones overlap. Places are joined by session and step:
a session of any length is spread over all tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize


def _frequent(places: DataFrame, parts: list[str], least: int) -> DataFrame:
    """What stands in at least ``least`` sessions, with a number ``id``."""
    counts = places.groupBy(*parts).agg(F.count_distinct("session").alias("sessions")).where(F.col("sessions") >= least)
    return materialize(counts.withColumn("id", F.monotonically_increasing_id()), "paths")


def frequent_paths(views: DataFrame, min_share: float = 0.01, min_sessions: int = 2) -> DataFrame:
    """``(path, pages, sessions, share)`` of the paths of two or more pages that enough sessions hold.

    ``views`` has ``session``, ``visit_step`` and ``request``. A path needs
    ``min_sessions`` and the share ``min_share`` of all sessions, which is
    compared exactly. A session counts once for a path. ``path`` joins the
    pages by single spaces.
    """
    views = materialize(views.select("session", F.col("visit_step").alias("step"), "request"), "views")
    total = views.where("step = 1").count()
    least = max(min_sessions, math.ceil(Fraction(str(min_share)) * total))

    known = _frequent(views, ["request"], least).select("id", F.col("request").alias("path"), F.col("request").alias("last"), "sessions")
    places = views.join(known.select("id", F.col("path").alias("request")), "request").select("session", "step", "id")
    found, pages = [], 1
    while not known.isEmpty():
        pages += 1
        after = places.select("session", (F.col("step") - 1).alias("step"), F.col("id").alias("second"))
        longer = materialize(places.withColumnRenamed("id", "first").join(after, ["session", "step"]), "places")
        pairs = _frequent(longer, ["first", "second"], least)
        places = longer.join(pairs.select("first", "second", "id"), ["first", "second"]).select("session", "step", "id")
        start, end = known.select(F.col("id").alias("first"), "path"), known.select(F.col("id").alias("second"), "last")
        known = materialize(pairs.join(start, "first").join(end, "second").select("id", F.concat_ws(" ", "path", "last").alias("path"), "last", "sessions"), "paths")
        found.append(known.select("path", F.lit(pages).alias("pages"), "sessions", (F.col("sessions") / total).alias("share")))
    if not found:
        return views.sparkSession.createDataFrame([], "path string, pages int, sessions bigint, share double")
    return _together(found)


def _together(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
