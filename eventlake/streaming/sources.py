"""Unbounded record sources as streams of ``(topic_partition, record_offset, arrival_ts, value)``.

``kafka`` maps the topic's partition, offset and broker timestamp; ``socket``
and ``text`` (plain text files) have no record ids, so partition and offset
are null; ``parquet`` reads record files landed in a folder (one table of
records per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "record_offset bigint, topic_partition int, arrival_ts timestamp, value string"
RECORD_COLUMNS = ["topic_partition", "record_offset", "arrival_ts", "value"]


def record_stream(
    spark: SparkSession,
    source: str,
    options: dict | None = None,
    path: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of text records from a message queue, a socket or a folder."""
    options = dict(options or {})
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if source == "socket":
        raw = spark.readStream.format("socket").options(includeTimestamp="true", **options).load()
        return raw.select(
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("bigint").alias("record_offset"),
            F.col("timestamp").alias("arrival_ts"),
            "value",
        )
    reader = spark.readStream.options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source == "parquet":
        return reader.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
    if source == "text":
        raw = reader.text(path)
        return raw.select(
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("bigint").alias("record_offset"),
            F.current_timestamp().alias("arrival_ts"),
            "value",
        )
    raise ValueError(f"unknown source {source!r}")
