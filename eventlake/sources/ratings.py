"""``::``-separated rating, catalogue and member files.

Lines are stripped of surrounding white space (carriage returns included)
and split on ``::``; a line must have exactly the expected number of
fields, with integer ids, or it is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import keep_parsed, parse_int, parse_long, strip_ws

SEP = "::"


def _parsed(lines: DataFrame, line_col: str, n: int, columns: list, required: list) -> DataFrame:
    """Rows of exactly ``n`` fields whose ``required`` columns parse."""
    parts = F.split(strip_ws(F.col(line_col)), SEP, -1)
    ok = F.size("_f") == n
    for c in required:
        ok = ok & c.isNotNull()
    return keep_parsed(lines.select(parts.alias("_f")), ok, columns)


def parse_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``user::item::rating::epoch`` lines as ``(user, item, rating, epoch)``."""
    f = F.col("_f")
    cols = [parse_int(F.get(f, 0)), parse_int(F.get(f, 1)), parse_int(F.get(f, 2)), parse_long(F.get(f, 3))]
    named = [cols[0].alias("user"), cols[1].alias("item"), cols[2].cast("double").alias("rating"), cols[3].alias("epoch")]
    return _parsed(lines, line_col, 4, named, cols)


def parse_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id::title::genre|genre`` lines as ``(item, title, genres)``."""
    f = F.col("_f")
    item = parse_int(F.get(f, 0))
    named = [item.alias("item"), F.get(f, 1).alias("title"), F.split(F.get(f, 2), r"\|", -1).alias("genres")]
    return _parsed(lines, line_col, 3, named, [item])


def parse_users(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id::gender::age::occupation::zip`` lines; the zip code stays text."""
    f = F.col("_f")
    user, age, occupation = parse_int(F.get(f, 0)), parse_int(F.get(f, 2)), parse_int(F.get(f, 3))
    named = [
        user.alias("user"),
        F.get(f, 1).alias("gender"),
        age.alias("age"),
        occupation.alias("occupation"),
        F.get(f, 4).alias("zip"),
    ]
    return _parsed(lines, line_col, 5, named, [user, age, occupation])
