"""Writing results as catalog tables and plain Parquet folders.

These helpers are thin on purpose: Spark's own writers do the work. They
cover the table lifecycles the jobs need: replace a table, and replace only
the day partitions present in the input.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Drop ``table`` if it exists, then create it from ``df`` (a CTAS).

    Running it twice leaves one copy. Rows are gathered by partition first, so
    the number of files follows the size of each partition, not the number of
    tasks. Returns the table read back.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.format("parquet").mode("overwrite")
    writer.saveAsTable(table)
    return spark.table(table)


def overwrite_partitions(df: DataFrame, table: str, partition_col: str = "datestr") -> DataFrame:
    """Create ``table`` partitioned by ``partition_col`` if missing, then replace
    exactly the partitions present in ``df``; other partitions stay.

    One dynamic-partition-overwrite write loads every day of the input in
    parallel. Rows are gathered by day first; Spark splits large days, so files
    follow the size of a day. Returns the whole table read back.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c != partition_col] + [partition_col]
    ordered = df.select(*cols)
    if not spark.catalog.tableExists(table):
        ordered.limit(0).write.format("parquet").partitionBy(partition_col).mode("ignore").saveAsTable(table)
    with dynamic_partition_overwrite(spark):
        ordered.hint("rebalance", partition_col).write.insertInto(table, overwrite=True)
    return spark.table(table)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def many_partitions(spark: SparkSession):
    """Within the block, shuffles keep all their partitions, also small ones.

    For writes whose cost is the number of files, not the size of the rows.
    """
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def few_listing_tasks(spark: SparkSession):
    """Within the block, folders are listed by as many tasks as a shuffle has.

    Spark would start a task for each of up to 10,000 folders, which costs
    more than the listing.
    """
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.conf.get("spark.sql.shuffle.partitions"))


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table``, creating it when absent; earlier rows stay."""
    df.write.format("parquet").mode("append").saveAsTable(table)
    return df.sparkSession.table(table)


def read_or_empty(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame:
    """The Parquet rows at ``path``, none if nothing was written there yet.

    Partition columns come from the names of the folders below ``base``
    (default: below ``path``).
    """
    empty = spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path).select(empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
