"""CDN traffic per minute: cleaning, exact watermarking, windowed sums.

The watermark rule is per record: before each record, in arrival order, the
watermark is the highest event time seen so far minus a delay, and a record
whose one-minute window already ended at or before it is dropped. So a window
closes when the first record arrives whose time is its end plus the delay, or
later. The first arrival of each minute is a partially aggregated grouping; a
running minimum over the minutes, latest first, gives each window's close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import keep_parsed, parse_long, parse_utc, rstrip

DELAY_S = 10
WINDOW_S = 60
TIME_LABEL = "yyyy-MM-dd HH:mm"
EVENT_COLUMNS = ["topic_partition", "record_offset", "ts", "domain", "traffic"]
ARRIVAL_ORDER = ["arrival_ts", "topic_partition", "record_offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id ``(topic_partition, record_offset)``; redeliveries are copies."""
    return records.dropDuplicates(["topic_partition", "record_offset"])


def clean(records: DataFrame, level: str = "E", keep_arrival: bool = False) -> DataFrame:
    """Tab-separated records as events ``(ts, domain, traffic)``.

    Keeps records of the given level with a readable, possible
    ``yyyy-MM-dd HH:mm:ss`` time (UTC) and an integer traffic. Works on a
    batch or a streaming DataFrame alike.
    """
    f = F.split(rstrip(F.col("value"), "\t"), "\t", -1)
    keys = ["topic_partition", "record_offset"] + (["arrival_ts"] if keep_arrival else [])
    split = records.select(*keys, f.alias("_f"))
    g = F.col("_f")
    ts = parse_utc(F.get(g, 3), "yyyy-MM-dd HH:mm:ss")
    traffic = parse_long(F.get(g, 6))
    ok = (F.size(g) >= 7) & (F.get(g, 2) == level) & ts.isNotNull() & traffic.isNotNull()
    columns = [F.col(k) for k in keys] + [ts.alias("ts"), F.get(g, 5).alias("domain"), traffic.alias("traffic")]
    return keep_parsed(split, ok, columns)


def window_start(ts_col: str = "ts", window_s: int = WINDOW_S):
    secs = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(window_s)))


def exact_watermark(events: DataFrame, delay_s: int = DELAY_S, window_s: int = WINDOW_S, prior_max_ts=None) -> DataFrame:
    """Keep the events whose window is still open when they arrive.

    ``events`` need ``arrival_ts``, ``topic_partition``, ``record_offset`` and
    ``ts``. ``prior_max_ts`` is the highest event time of earlier input (a
    previous micro-batch), or None.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    end = F.floor(F.unix_seconds("ts") / window_s) + 1
    closes = F.floor((F.unix_seconds("ts") - delay_s) / window_s)
    marks = F.array(F.struct(closes.alias("_end"), arrival.alias("_at")), F.struct(end.alias("_end"), F.lit(None).alias("_at")))
    first = events.select(F.inline(marks)).groupBy("_end").agg(F.min("_at").alias("_at"))
    later = Window.orderBy(F.desc("_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = first.select("_end", F.min("_at").over(later).alias("_closed"))
    keep = F.col("_closed").isNull() | (arrival <= F.col("_closed"))
    if prior_max_ts is not None:
        keep &= F.col("_end") * window_s > int(prior_max_ts.timestamp()) - delay_s
    return events.withColumn("_end", end).join(closing, "_end").where(keep).select(events.columns)


def final_watermark(events: DataFrame, delay_s: int = DELAY_S):
    """Highest event time minus the delay (a scalar), or None without events."""
    top = events.agg(F.max("ts")).collect()[0][0]
    return None if top is None else top.timestamp() - delay_s


def domain_traffic(events: DataFrame, closed_before=None, window_s: int = WINDOW_S) -> DataFrame:
    """``(time, domain, traffics)`` per minute window and domain.

    With ``closed_before`` (epoch seconds), only windows ending at or before
    it are kept.
    """
    start = window_start("ts", window_s)
    agg = events.groupBy(start.alias("_start"), "domain").agg(F.sum("traffic").cast("bigint").alias("traffics"))
    if closed_before is not None:
        agg = agg.where(F.unix_seconds("_start") + F.lit(window_s) <= F.lit(closed_before))
    return agg.select(F.date_format("_start", TIME_LABEL).alias("time"), "domain", "traffics")


def latest_owners(owners: DataFrame) -> DataFrame:
    """One owner per domain: the row with the highest id is the current assignment."""
    return owners.groupBy("domain").agg(F.max_by("user_id", "id").alias("user_id"))


def enrich_owner(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``userid``, the domain's owner, ``''`` when nobody owns it.

    The owner table is a small static dimension; the planner broadcasts it
    when its measured size allows and shuffles otherwise.
    """
    o = owners.select(F.col("domain").alias("_d"), F.col("user_id").alias("_u"))
    joined = events.join(o, events["domain"] == o["_d"], "left")
    return joined.select(*events.columns, F.coalesce("_u", F.lit("")).alias("userid"))


def owner_traffic(events: DataFrame, closed_before=None, window_s: int = WINDOW_S) -> DataFrame:
    """``(time, userid, domains, traffics)`` per minute window and owner."""
    start = window_start("ts", window_s)
    agg = events.groupBy(start.alias("_start"), "userid").agg(
        F.sort_array(F.collect_set("domain")).alias("domains"), F.sum("traffic").cast("bigint").alias("traffics")
    )
    if closed_before is not None:
        agg = agg.where(F.unix_seconds("_start") + F.lit(window_s) <= F.lit(closed_before))
    return agg.select(F.date_format("_start", TIME_LABEL).alias("time"), "userid", "domains", "traffics")


def billing(events: DataFrame, owners: DataFrame, slot_s: int = 300, free_share: float = 0.05) -> DataFrame:
    """``(month, userid, traffics, peak, p95)``: each owner's traffic in a month, and its busiest and billed time slot.

    The billed slot is the highest that is left without the highest
    ``free_share`` of all slots of the month, rounded down. Slots without
    traffic count as 0; they stand before slots of negative traffic. Domains
    without an owner are billed together as ``''``.
    """
    start = F.floor(F.unix_seconds("ts") / slot_s).alias("_slot")
    by_domain = events.groupBy("domain", start).agg(F.sum("traffic").alias("_traffic"))
    slots = enrich_owner(by_domain, owners).groupBy("userid", "_slot").agg(F.sum("_traffic").alias("_traffic"))
    day = F.timestamp_seconds(F.col("_slot") * slot_s)
    dated = slots.withColumn("month", F.date_format(day, "yyyy-MM")).withColumn("_all", F.dayofmonth(F.last_day(day)) * (86400 // slot_s))
    owner_month = Window.partitionBy("month", "userid")
    empty = F.col("_all") - F.count("*").over(owner_month)
    place = F.row_number().over(owner_month.orderBy(F.desc("_traffic"))) + F.when(F.col("_traffic") < 0, F.col("_empty")).otherwise(0)
    billed = F.col("_place") == F.floor(F.col("_all") * free_share) + 1
    agg = dated.withColumn("_empty", empty).withColumn("_place", place).groupBy("month", "userid").agg(
        F.sum("_traffic").cast("bigint").alias("traffics"),
        F.max(F.greatest("_traffic", F.when(F.col("_empty") > 0, 0))).cast("bigint").alias("peak"),
        F.coalesce(F.max(F.when(billed, F.col("_traffic"))), F.lit(0)).cast("bigint").alias("p95"),
    )
    return agg
