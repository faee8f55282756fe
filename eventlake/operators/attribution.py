"""Attribute ad clicks to the impressions that led to them.

Finding the latest earlier row of the same key is an as-of join. A plain
window puts all events of a very active user into one task. Here events are
compared within time buckets, and what a bucket cannot answer comes from the
last impression of the buckets before it, of which each has one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import keep_parsed, parse_utc
from eventlake.operators.ad_tags import UNKNOWN_USER, resolved_user
from eventlake.session import materialize

BUCKET_S = 3600
KEY = ["userid", "advertisersid"]


def attributed_clicks(events: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Every effective click with the user's latest impression from the same advertiser at or before it.

    Of several impressions in one second, the smallest session id counts.
    Clicks without an impression have NULLs. Events of unknown users, or
    without a valid time, are left out.
    """
    columns = [
        resolved_user().alias("userid"), F.col("advertisersid"), F.col("sessionid"), parse_utc("requestdate", "yyyy-MM-dd HH:mm:ss").alias("time"),
        (F.col("requestmode") == 3).alias("click"),
    ]
    timed = keep_parsed(events, (F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3), columns)
    known = timed.where((F.col("userid") != UNKNOWN_USER) & F.col("time").isNotNull())
    known = materialize(known.withColumn("_bucket", F.floor(F.unix_seconds("time") / bucket_s)), "attribution")

    shown = known.where("not click").groupBy(*KEY, "_bucket", "time").agg(F.min("sessionid").alias("sessionid"))
    shown = shown.select(*KEY, "_bucket", "time", F.struct("time", "sessionid").alias("_shown"))
    rows = known.where("click").withColumn("_shown", F.lit(None).cast(shown.schema["_shown"].dataType)).unionByName(shown, allowMissingColumns=True)
    # Rows of the same second see each other.
    upto = Window.partitionBy(*KEY, "_bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("_near", F.max("_shown").over(upto)).where("click")

    before = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*KEY, "_bucket").agg(F.max("_shown").alias("_last")).select(*KEY, "_bucket", F.max("_last").over(before).alias("_far"))
    found = near.join(last, [*KEY, "_bucket"]).withColumn("_imp", F.coalesce("_near", "_far"))
    return found.select(
        *KEY, F.col("sessionid").alias("click_session"), F.col("time").alias("click_time"), F.col("_imp.sessionid").alias("imp_session"),
        F.col("_imp.time").alias("imp_time"), (F.unix_seconds("time") - F.unix_seconds("_imp.time")).alias("delay_s"),
    )
