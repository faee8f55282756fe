"""Word counts over text, split on single spaces, case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import rstrip
from eventlake.functions.ranking import global_position


def line_tokens(line: Column) -> Column:
    """Tokens of one line: an empty line is one empty token; a line of spaces has none.

    Trailing spaces are dropped, then the line is split on each single space,
    so two spaces in a row give an empty token between them.
    """
    trimmed = rstrip(line, " ")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def text_lines(text: Column) -> Column:
    """The lines of a text; a final newline does not start another line."""
    return F.split(F.regexp_replace(text, "\n\\z", ""), "\n", -1)


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, cnt)`` over every line of every document.

    Tokens are generated inside one projection and counted with map-side
    partial aggregation, so frequent words never pile up in one task.
    """
    tokens = F.flatten(F.transform(text_lines(F.col(text_col)), line_tokens))
    words = docs.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_rank(counts: DataFrame) -> DataFrame:
    """Counts with ``rank``: position by count descending, then word; delivered in rank order."""
    order = [F.col("cnt").desc(), F.col("word").asc()]
    ranked = global_position(counts, order, "rank")
    return ranked.select("word", "cnt", "rank").orderBy("rank")


def count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, words written as they are."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("value"))
