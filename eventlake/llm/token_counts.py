"""Exact token counts of byte-pair vocabularies, without producing token ids.

Each word starts as a linked list of symbols. A heap holds its adjacent pairs
by merge rank; the lowest is popped and merged until no known pair is left.
Every merge removes one symbol, so a word has as many tokens as it had
symbols, less the merges. Frequent words are counted once per task.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from eventlake.llm.workers import add_columns
from eventlake.session import read_table

#: Words whose counts a Python worker keeps.
KEPT_WORDS = 1 << 19
#: Texts with more tokens are over the limit of the model's context.
CONTEXT = 2048


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def merges_needed(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding applies to ``symbols``, lowest rank first, then leftmost."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if j >= end or symbols[i] != left or symbols[j] != right:
            continue
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            pair = (symbols[i], symbols[k])
            if (rank := ranks.get(pair)) is not None:
                heapq.heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0:
            pair = (symbols[h], symbols[i])
            if (rank := ranks.get(pair)) is not None:
                heapq.heappush(heap, (rank, h, pair))
    return merges


class TokenCounter(dict):
    """Counts tokens of texts; as a dict, it keeps the counts of words seen."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        if model["type"] != "BPE" or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path}: expected byte-pair merges over lower-case NFC text")
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.end = model["end_of_word_suffix"] or ""
        self.bytes = byte_symbols()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special, self.split = special, regex.compile("|".join(map(regex.escape, special))).split

    def __missing__(self, word: str) -> int:
        symbols = [self.bytes[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.end
        n = len(symbols) - merges_needed(symbols, self.ranks)
        if len(self) < KEPT_WORDS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; the strings of special tokens count as one each."""
        parts = self.split(text) if any(s in text for s in self.special) else [text]
        total = len(parts) - 1
        for part in parts:
            low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, self.words(low)))
        return total


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = CONTEXT) -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a vocabulary file on the driver; Spark ships
    it to the executors. A null text counts as empty. Columns that bear one
    of the new names are replaced.
    """
    added = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}
    name = os.path.basename(tokenizer)
    docs.sparkSession.sparkContext.addFile(tokenizer)

    def make(texts: pa.Array) -> list[pa.Array]:
        if name not in _COUNTERS:
            _COUNTERS[name] = TokenCounter(SparkFiles.get(name))
        texts = texts.fill_null("")
        tokens = pa.array(map(_COUNTERS[name].count, texts.to_pylist()), pa.int64())
        return [pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)]

    return add_columns(docs, text, [c for c in docs.columns if c != text], added, make)


def document_token_counts(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
