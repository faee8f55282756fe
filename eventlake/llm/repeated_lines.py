"""Remove lines that many documents share: menus, notices, licence headers.

Lines are compared without surrounding white space and without regard to the
case of A to Z. They are exploded with their positions and hashed, the
documents of each hash are counted, and the frequent lines leave every
document. Only hashes and positions are shuffled for this; each text moves
once, when it meets the positions that it loses.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize, read_table

#: A line goes when it stands in at least this many documents.
DOCUMENTS = 10
#: White space that does not count at the ends of a line.
BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), string.ascii_uppercase, string.ascii_lowercase)


def remove_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, shortest: int = 1, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that stand in ``documents`` or more of them, with ``n_lines`` (before) and ``n_dropped``.

    Lines whose key has fewer than ``shortest`` characters stay. A document
    counts once for a line, however often it holds it, and so do rows with
    the same ``key``; rows without a key count as one per text. An empty text
    is one empty line. A null text stays null and has one line, too. A text
    that loses all its lines is empty. Texts of any length are handled alike.
    Columns that bear one of the new names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    body, name = F.col(f"`{text}`"), F.col(f"`{key}`")
    # Rows with equal key and text lose the same lines, so these two name a row.
    row = [F.xxhash64(name, body).alias("_row"), F.xxhash64(body, name, F.lit(1)).alias("_row2")]
    owner = F.when(name.isNull(), F.xxhash64(body)).otherwise(F.xxhash64(name)).alias("_owner")
    lines = docs.where(body.isNotNull()).select(*row, owner, F.posexplode(F.split(body, "\n", -1)).alias("_at", "_line"))
    keyed = lines.withColumn("_line", line_key(F.col("_line"))).where(F.length("_line") >= max(shortest, 0))
    hashed = materialize(keyed.select("_row", "_row2", "_owner", "_at", F.xxhash64("_line").alias("_h"), F.xxhash64(F.lit(1), "_line").alias("_h2")), "lines")

    # Stored, so that the join can split the rows of a line that very many documents hold.
    frequent = materialize(hashed.groupBy("_h", "_h2").agg(F.count_distinct("_owner").alias("_n")).where(F.col("_n") >= documents), "frequent-lines")
    lost = hashed.join(frequent, ["_h", "_h2"], "left_semi").groupBy("_row", "_row2").agg(F.collect_set("_at").alias("_lost"))

    found = docs.select("*", *row).join(lost, ["_row", "_row2"], "left").withColumn("_lines", F.split(F.coalesce(body, F.lit("")), "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_lost")
    kept = F.when(F.col("_lost").isNull(), body).otherwise(F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n"))
    return found.select(
        *[kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.size("_lines").cast("bigint").alias("n_lines"), F.coalesce(F.size("_lost"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def document_lines(spark, folder: str) -> DataFrame:
    """How many lines every document has and loses because ten or more documents hold them, and the hash of what is left."""
    docs = remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
