"""Removing lines that many documents share, against a count in plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlake.llm.repeated_lines import remove_repeated_lines

LINES = ["Home", " home\t", "HOME", "Ünder", "ünder", "", "  ", "Accept all", "x", "unique {}", "\r", "a  b", "a b"]


def plain(rows: list[tuple], documents: int, shortest: int) -> dict:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in (text or "").split("\n")] for i, text in rows}
    counts = Counter(k for own in keys.values() for k in set(own))
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, keys[i]) if len(k) < shortest or counts[k] < documents]
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_leave_every_document(spark):
    random = np.random.default_rng(2)
    rows = [(i, "\n".join(LINES[k].format(i) for k in random.integers(0, len(LINES), random.integers(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "Home"), (103, "\n".join(["home", "row"] * 30_000))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_lines", F.lit("x"))
    for documents, shortest in ((10, 1), (20, 2), (3, 5)):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in remove_repeated_lines(docs, documents, shortest).collect()}
        assert got == plain(rows, documents, shortest)


def test_rows_of_one_document_count_once(spark):
    rows = [(1, "same\nold")] * 5 + [(None, "other"), (None, "other"), (2, "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs, documents=2).collect())
    assert got == [(0, "other"), (0, "other")] + [(1, "old")] * 5 + [(2, "")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
