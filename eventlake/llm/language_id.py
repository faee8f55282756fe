"""Language identification with interpolated Kneser-Ney character models.

One model is fitted per language on a bounded sample of labelled documents.
All models share one sorted array of n-gram hashes; each n-gram has a row of
log-probabilities, one per language, so one search scores a character under
every language. A document gets the language with the lowest cross-entropy
per character. Documents whose cross-entropy is above what labelled
documents of that language show are rejected.

Texts are folded first: lower case, and every run of other characters than
letters and combining marks is one space.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import code_points, scramble, slices
from eventlake.llm.workers import add_columns
from eventlake.session import read_table

ORDER = 4
#: Labelled documents of each language that a model is fitted on, about; as many calibrate it.
SAMPLE_TEXTS = 400
#: Parts in which the drawn texts reach the driver.
FETCHED = 8
#: Share of labelled calibration documents that may be rejected.
REJECTED_SHARE = 0.001
#: Bits per character above that quantile before a document is rejected.
REJECTION_MARGIN = 0.5
#: Longer texts are scored in pieces of this many characters.
PIECE = 1 << 20

_SPACE, _START = np.uint32(32), np.uint32(1)
_PAD = "\x01" * (ORDER - 1)
_FOLD: list[np.ndarray] = []


def _fold_one(c: str) -> int:
    if c.isalpha():
        low = c.lower()
        return ord(low[0])
    return ord(c) if unicodedata.category(c)[0] == "M" else 32


def _fold(codes: np.ndarray) -> np.ndarray:
    if not _FOLD:
        table = np.array([_fold_one(chr(i)) for i in range(0x10000)], np.uint32)
        table[1] = _START
        _FOLD.append(table)
    high = codes > 0xFFFF
    if not high.any():
        return _FOLD[0][codes]
    out = _FOLD[0][np.where(high, 32, codes)]
    for code in np.unique(codes[high]):
        out[codes == code] = _fold_one(chr(code))
    return out


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded symbols of all texts, each after start marks, and the first symbol's index of each text."""
    folded = _fold(code_points("".join(_PAD + t.replace("\x01", " ") for t in texts)))
    blank = folded == _SPACE
    keep = np.ones(len(folded), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    ends = np.cumsum([len(t) + len(_PAD) for t in texts])
    before = np.concatenate([[0], np.cumsum(keep)])
    return folded[keep], before[np.concatenate([[0], ends[:-1]])]


def _hashes(symbols: np.ndarray) -> list[np.ndarray]:
    """For each order n, the hash of the n symbols that end at each position."""
    s = symbols.astype(np.uint64)
    out = [np.full(len(s), 0x9E37, np.uint64)]
    for n in range(ORDER):
        shifted = np.zeros(len(s), np.uint64)
        shifted[n:] = s[: len(s) - n]
        out.append(out[-1] * np.uint64(0x100000001B3) + shifted + np.uint64(1))
    return [scramble(h) for h in out]


class HashTable:
    """Sorted 64-bit keys, found by their leading bits and a few comparisons."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))
        bits = max(1, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        edges = np.arange((1 << bits) + 1, dtype=np.uint64)
        self.first = np.searchsorted(keys, edges[:-1] << self.shift).astype(np.int32)
        self.steps = int(np.diff(np.append(self.first, len(keys))).max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        at = self.first[(keys >> self.shift).astype(np.int64)]
        for _ in range(self.steps):
            at += self.keys[at] < keys
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class LanguageModels:
    """The fitted models. ``log_p`` and ``back_off`` have one row per n-gram and one column per language."""

    languages: list[str]
    tables: list[HashTable]
    log_p: list[np.ndarray]
    back_off: list[np.ndarray]
    unseen: np.ndarray
    temperature: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text under each language."""
        pieces = [(i, t[k : k + PIECE]) for i, t in enumerate(texts) for k in range(0, max(1, len(t)), PIECE)]
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for a, b in slices([p for _, p in pieces], 1 << 18):
            owners = np.array([i for i, _ in pieces[a:b]])
            symbols, starts = _symbols([p for _, p in pieces[a:b]])
            scored = symbols != _START
            np.add.at(total, owners, np.add.reduceat(np.where(scored[:, None], self._log_p(_hashes(symbols)), 0), starts))
            np.add.at(count, owners, np.add.reduceat(scored.astype(np.int64), starts))
        return -total / np.maximum(count, 1)[:, None] / np.log(2)

    def _log_p(self, hashes: list[np.ndarray]) -> np.ndarray:
        found = self.tables[ORDER].find(hashes[ORDER])
        out = self.log_p[ORDER][found]
        rest = np.flatnonzero(found < 0)
        weight = np.zeros((len(rest), len(self.languages)), np.float32)
        for n in range(ORDER - 1, -1, -1):
            if not len(rest):
                break
            context = self.tables[n].find(hashes[n][rest - 1])
            weight += np.where((context >= 0)[:, None], self.back_off[n][context], 0)
            if n == 0:
                out[rest] = weight + self.unseen
                break
            found = self.tables[n].find(hashes[n][rest])
            hit = found >= 0
            out[rest[hit]] = weight[hit] + self.log_p[n][found[hit]]
            rest, weight = rest[~hit], weight[~hit]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, bits per character and whether it is rejected, for each text."""
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        names, score = ["und"] * len(texts), np.zeros(len(texts))
        bits, rejected = np.full(len(texts), np.nan), np.ones(len(texts), bool)
        if known and self.languages:
            h = self.cross_entropy([texts[i] for i in known])
            best = h.argmin(1)
            lowest = h[np.arange(len(h)), best]
            bits[known] = lowest
            score[known] = 1 / np.exp((lowest[:, None] - h) / self.temperature).sum(1)
            for i, k, low in zip(known, best, lowest):
                names[i] = self.languages[k]
                rejected[i] = low > self.limits.get(names[i], np.inf)
        return names, score, bits, rejected


def _count(texts: list[str]) -> list[tuple[np.ndarray, ...]]:
    """For each order: n-gram, its context, its shorter n-gram, and its count (below the top: of different predecessors)."""
    symbols, _ = _symbols(texts)
    hashes, ends = _hashes(symbols), np.flatnonzero(symbols != _START)
    grams: list[tuple[np.ndarray, ...]] = [()] * (ORDER + 1)
    for n in range(ORDER, 0, -1):
        keys, first, counts = np.unique(hashes[n][ends], return_index=True, return_counts=True)
        if n < ORDER:
            longer, seen = np.unique(grams[n + 1][2], return_counts=True)
            counts = seen[np.searchsorted(longer, keys)]
        at = ends[first]
        grams[n] = keys, hashes[n - 1][at - 1], hashes[n - 1][at], counts
    return grams


def fit(samples: dict[str, list[str]]) -> LanguageModels:
    """Fit interpolated Kneser-Ney models on the texts of each language."""
    languages = sorted(k for k, texts in samples.items() if any(map(has_letter, texts)))
    counted = [_count([t for t in samples[k] if has_letter(t)]) for k in languages]
    symbols = len(np.unique(np.concatenate([c[1][0] for c in counted]))) + 1 if counted else 1
    root = _hashes(np.array([_START]))[0]
    unseen = np.zeros(len(languages), np.float32)
    tables, log_p, back_off = [HashTable(root)], [np.zeros((1, len(languages)), np.float32)], []
    tables += [HashTable(np.unique(np.concatenate([c[n][0] for c in counted] or [root]))) for n in range(1, ORDER + 1)]
    lower = np.full((1, len(languages)), 1 / symbols)
    for n in range(1, ORDER + 1):
        keys = tables[n].keys[:-1]
        p = np.zeros((len(keys), len(languages)))
        weights = np.zeros((len(tables[n - 1].keys) - 1, len(languages)), np.float32)
        contexts, shorter = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for c in counted:
            at = tables[n].find(c[n][0])
            contexts[at], shorter[at] = tables[n - 1].find(c[n][1]), tables[n - 1].find(c[n][2])
        for k, c in enumerate(counted):
            gram, context, _, counts = c[n]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            known, group = np.unique(tables[n - 1].find(context), return_inverse=True)
            total = np.bincount(group, counts)
            left = discount * np.bincount(group) / total
            share = np.ones(len(weights))
            ok = known >= 0
            share[known[ok]] = left[ok]
            weights[:, k] = np.log(share)
            p[tables[n].find(gram), k] = (counts - discount) / total[group]
            p[:, k] += np.where(contexts >= 0, share[contexts], 1) * lower[shorter if n > 1 else np.zeros(len(keys), np.int64), k]
        back_off.append(weights)
        log_p.append(np.log(p).astype(np.float32))
        lower = p
    return LanguageModels(languages, tables, log_p, back_off, unseen - np.float32(np.log(symbols)))


def calibrate(models: LanguageModels, samples: dict[str, list[str]]) -> LanguageModels:
    """Set the rejection limit of each language and the temperature of the scores from labelled texts."""
    right: list[np.ndarray] = []
    for k, name in enumerate(models.languages):
        texts = [t for t in samples.get(name, []) if has_letter(t)]
        if texts:
            h = models.cross_entropy(texts)
            models.limits[name] = float(np.quantile(h[:, k], 1 - REJECTED_SHARE)) + REJECTION_MARGIN
            right.append(h - h[:, [k]])
    if right:
        gaps = np.concatenate(right)
        loss = {t: np.log(np.exp(-gaps / t).sum(1)).mean() for t in (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)}
        models.temperature = min(loss, key=loss.get)
    return models


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModels:
    """Fit and calibrate on ``labelled`` rows with text and language.

    About twice ``SAMPLE_TEXTS`` documents of each language are drawn by the
    hash of their key; half of them calibrate.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("language")), F.lit(1 << 40)) / float(1 << 40)
    drawn = F.lit(False)
    for name, n in sizes.items():
        drawn = drawn | ((F.col(lang) == name) & (draw < 2 * SAMPLE_TEXTS / n))
    fitting: dict[str, list[str]] = {}
    checking: dict[str, list[str]] = {}
    chosen = rows.where(drawn).select(lang, text, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(2)))
    # One job draws the texts, however many partitions the table has; the driver then fetches a few parts, one at a time.
    for name, body, half in chosen.repartition(FETCHED, F.xxhash64(text)).toLocalIterator():
        (checking if half else fitting).setdefault(name, []).append(body)
    for name in set(checking) - set(fitting):
        fitting[name] = checking[name]
    return calibrate(fit(fitting), checking)


def identify(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected``.

    Null texts and texts without a letter get ``und``, score 0, and are
    rejected. Kept columns that bear one of the new names are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "bits_per_char": "double", "rejected": "boolean"}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make(texts: pa.Array) -> list[pa.Array]:
        names, score, bits, rejected = shared.value.predict(texts.to_pylist())
        return [pa.array(names, pa.string()), pa.array(score), pa.array(bits, from_pandas=True), pa.array(rejected)]

    return add_columns(docs, text, docs.columns if keep is None else keep, added, make)


def held_out(key: str = "doc_id") -> Column:
    """Documents that no model is fitted on: a quarter, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, by models learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    models = learn(docs.where(~held_out()))
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    return identify(rows, models, keep=["doc_id", "held_out"])
