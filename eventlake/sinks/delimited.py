"""\\001-delimited text files, the exchange format of the clickstream tables.

Each row is one line, its columns joined by the byte 0x01, timestamps written
as ``yyyy-MM-dd HH:mm:ss`` (UTC) and NULL as ``\\N``. Reading splits each line
on 0x01, keeping empty trailing fields, and skips lines without exactly one
field per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.columns import parse_utc

SEP = "\u0001"
NULL_TEXT = "\\N"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _to_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        c = F.date_format(c, TIME_PATTERN)
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(NULL_TEXT))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as \\001-delimited text lines under ``path`` (replaced)."""
    line = F.concat_ws(SEP, *[_to_text(f) for f in df.schema.fields])
    df.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def _from_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return parse_utc(c, TIME_PATTERN)
    return c.try_cast(dtype)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read \\001-delimited lines with ``schema``; lines with the wrong field count are skipped."""
    n = len(schema.fields)
    parts = F.split(F.col("value"), SEP, -1)
    rows = spark.read.option("lineSep", "\n").text(path).select(parts.alias("_f")).where(F.size("_f") == n)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        cols.append(F.when(raw != NULL_TEXT, _from_text(raw, f.dataType)).alias(f.name))
    return rows.select(*cols)
