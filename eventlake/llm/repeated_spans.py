"""Remove passages that repeat across or within documents.

A span is a run of consecutive sentences: from each sentence, the shortest
run forwards, and the shortest run backwards, that has ``WORDS`` words; one
sentence can be enough. Whatever surrounds a repeated passage, both directions
together cover all its complete sentences if these have ``WORDS`` words. All
spans are hashed and compared over all documents; sentences covered by any
occurrence of a span but its first are removed.

Sentences end at ``.``, ``!`` or ``?`` before white space, at the full stops
of other scripts, and at line ends. Thai and its neighbours have no full stop
or seldom use it; there, white space ends a sentence. In scripts that put no
spaces between words, each character counts as a word. Sentences compare by
their letters and digits, without case.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.workers import add_columns
from eventlake.session import materialize, read_table

#: Words that a span has at least.
WORDS = 20

#: Full stops that need no white space after them: Chinese and Japanese, Indic, Arabic and Urdu, Armenian, Ethiopic, Burmese, Khmer, Tibetan.
_STOPS = "。．！？｡।॥؟۔։።፧။។៕།༎"
#: Thai, Lao, Tibetan, Burmese and Khmer.
_UNSTOPPED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
_END = re.compile(r"[.!?]+\s+|[\n\r]\s*").finditer
_ANY_END = re.compile(rf"[.!?]+\s+|[\n\r]\s*|[{_STOPS}]+[”’」』）》〉】]*\s*|[{_UNSTOPPED}]\s+").finditer
_WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Tibetan}\p{Myanmar}\p{Khmer}"
_CHARACTERS = regex.compile(rf"(?V1)[[{_UNSPACED}]&&[\p{{L}}\p{{N}}]]\p{{M}}*|[[\p{{L}}\p{{M}}\p{{N}}]--[[{_UNSPACED}]&&[\p{{L}}\p{{N}}]]]+").findall
#: Finds characters of scripts other than Latin, Greek and Cyrillic; most texts have none and take the faster patterns.
_other_script = re.compile("[\u0530-\u1dff\u3000-\uffef\U00020000-\U0003ffff]").search


def sentences(text: str) -> list[str]:
    """``text`` cut after its sentences; joined, they are ``text`` again."""
    ends = [m.end() for m in (_ANY_END if _other_script(text) else _END)(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def spans(text: str) -> list[tuple[int, int, int]]:
    """Hash, first sentence and end of each span of ``text``."""
    split = _CHARACTERS if _other_script(text) else _WORDS
    words = [split(s.lower()) for s in sentences(text)]
    filled = [i for i, w in enumerate(words) if w]
    keys = [xxhash.xxh3_64_intdigest(" ".join(words[i])) for i in filled]
    before = list(accumulate((len(words[i]) for i in filled), initial=0))
    runs, end, start = set(), 0, 0
    for i in range(len(filled)):
        while end <= len(filled) and before[end] - before[i] < WORDS:
            end += 1
        if end <= len(filled):
            runs.add((i, end))
        while start < i and before[i + 1] - before[start + 1] >= WORDS:
            start += 1
        if before[i + 1] - before[start] >= WORDS:
            runs.add((start, i + 1))
    out = []
    for a, b in runs:
        joined = b"".join(k.to_bytes(8, "little") for k in keys[a:b])
        out.append((xxhash.xxh3_64_intdigest(joined) - (1 << 63), filled[a], filled[b - 1] + 1))
    return out


def repeated_places(docs: DataFrame, text: str, key: str) -> DataFrame:
    """For each ``_key`` and ``_version`` (hash of the text), the sentence ranges ``_cut`` of its repeated spans.

    Each range is one number: the first sentence times 2^32, plus the end.
    """
    kind = pa.struct([("h", pa.int64()), ("at", pa.int64())])

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"h": h, "at": a << 32 | b} for h, a, b in spans(t)] for t in texts.to_pylist()], pa.list_(kind))]

    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.xxhash64(text).alias("_version"), F.col(text).alias("_text"))
    found = add_columns(rows, "_text", ["_key", "_version"], {"_spans": "array<struct<h: bigint, at: bigint>>"}, make)
    places = materialize(found.select("_key", "_version", F.inline("_spans")), "spans")
    often = places.groupBy("h").count().where("count > 1").select("h")
    hits = materialize(places.join(often, "h"), "repeated-spans")
    place = F.struct("_key", "_version", "at")
    first = materialize(hits.groupBy("h").agg(F.min(place).alias("first")), "first-spans")
    later = hits.join(first, "h").where(~F.col("first").eqNullSafe(place))
    return later.groupBy("_key", "_version").agg(F.collect_set("at").alias("_cut"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated sentences cut from ``text``, and ``n_removed``, how many were cut.

    The first occurrence of a span, by ``key`` and place, stays. A text may
    end up empty; a null text stays null and loses nothing. Rows alike in key
    and text are one document. A column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")

    @F.pandas_udf("struct<text: string, n: int>")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for body, ranges in zip(texts, cuts):
            if ranges is None:
                out.append((None, 0))
                continue
            parts = sentences(body)
            gone = {i for r in ranges.tolist() for i in range(r >> 32, r & 0xFFFFFFFF)}
            out.append(("".join(s for i, s in enumerate(parts) if i not in gone), len(gone)))
        return pd.DataFrame(out, columns=["text", "n"])

    cut = repeated_places(docs, text, key).withColumnsRenamed({"_key": "_k", "_version": "_v"})
    same = F.col(key).eqNullSafe(F.col("_k")) & (F.xxhash64(text) == F.col("_v"))
    joined = docs.join(cut, same, "left").withColumn("_left", without(F.col(text), F.col("_cut")))
    columns = [F.coalesce("_left.text", text).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.col("_left.n").alias("n_removed"))


def document_repeats(spark, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or it itself, already has."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
