"""Report sinks: append rows to a relational table.

With a JDBC ``url`` the rows go to that database over Spark's JDBC writer
(one connection per partition, batched inserts). Without one they go to a
Spark catalog table, which is how the jobs run where no database is
reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.sinks.tables import append_table


def append_report(df: DataFrame, table: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Append ``df`` to ``table`` (created when absent) and return the table read back."""
    if url is None:
        return append_table(df, table)
    props = dict(properties or {})
    props.setdefault("batchsize", "1000")
    df.write.jdbc(url, table, mode="append", properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=props)


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
