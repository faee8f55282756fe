"""Word-count jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import text as X
from eventlake.session import fresh_dir, materialize, read_lines

TEXT_WORD_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(regexp_replace(text, '\n$', ''), chr(10))) AS line FROM documents),
t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM l
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word"""

TEXT_WORD_RANK_SQL = f"""WITH c AS ({TEXT_WORD_COUNT_SQL})
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM c ORDER BY rank"""


TEXT_COUNTS_WRITE_SQL = f"""WITH c AS ({TEXT_WORD_COUNT_SQL})
SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value FROM c"""


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.word_count(read_lines(spark, folder, "documents").select("text"))


def text_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive counts of space-separated tokens."""
    return _counts(spark, folder)


def _stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written once: ranking reads them twice (partition sizes, then rows)."""
    return materialize(_counts(spark, folder), "word-counts")


def text_word_rank(spark: SparkSession, folder: str) -> DataFrame:
    """All words ranked by descending count."""
    return X.word_rank(_stored_counts(spark, folder))


def write_counts(counts: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``(word,count)`` lines and read them back."""
    X.count_lines(counts).write.mode("overwrite").option("lineSep", "\n").text(path)
    return counts.sparkSession.read.option("lineSep", "\n").text(path)


def text_counts_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save word counts as ``(word,count)`` lines."""
    return write_counts(_counts(spark, folder), path or fresh_dir(spark, "word-counts"))


def text_word_count_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count words, write the lines in rank order, return the ranking."""
    ranked = X.word_rank(_stored_counts(spark, folder))
    write_counts(ranked, path or fresh_dir(spark, "word-counts"))
    return ranked
