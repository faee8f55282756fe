"""Global positions in a total order without a single-task window.

``Window.orderBy`` with no partitioning moves every row into one task. Here
the rows are range-partitioned by a distributed sort, numbered within each
partition, and shifted by the sizes of the partitions before them. The sorted
rows are stored once, so all steps see the same partitions. The
offset table has one row per partition, so broadcasting it is bounded by
the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be total)."""
    tagged = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "sorted")
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_offset")
