"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of each ``node`` in ``links``, whose columns are ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows. Each step is
    one grouping and one join, the number of links never grows, and the
    number of rounds grows with the logarithm of the largest component.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, seen = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while (now := links.select(state).first()[0]) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = materialize(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        lower = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(lower.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
