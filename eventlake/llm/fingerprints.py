"""Document fingerprints from prefix polynomial hashes.

A prefix array holds, for every position, the sum of code point times power
of the base up to there, modulo a prime. The difference of two entries,
divided by the power at the start, is the hash of the span between them, so
any span is hashed in constant time, and the longest common extension of two
positions is found by binary search over span lengths.

A fingerprint is the hash of the whole text and the 64 smallest hashes of
its spans of 24 characters. The likeness of two fingerprints estimates the
share of such spans that their texts have in common. Short texts, such as
titles, have few spans of this length: their fingerprints also hold spans of
three characters, by which two short texts are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import code_points, scramble
from eventlake.llm.workers import map_batches
from eventlake.session import read_table

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 748_932_582)
#: Characters of the spans that a fingerprint samples, and how many hashes it keeps.
SPAN, KEPT = 24, 64
#: Texts of fewer characters are short, and the spans that short texts are compared by.
SHORT, SHORT_SPAN = 8 * SPAN, 3
#: Ranges of ids that the documents are dealt to, at least, and documents in one; each is one sort in one task.
RANGES, RANGE_ROWS = 1024, 1 << 20


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, for x below 2^62; changes ``x``."""
    x = (x & _P) + (x >> _BITS)
    high = x >> _BITS
    x &= _P
    x += high
    x[x == _P] = 0
    return x


_P, _BITS = np.uint64(PRIME), np.uint64(31)


class Powers:
    """Powers of both bases (rows) or of their inverses, made as far as texts need them."""

    def __init__(self, steps: list[int]):
        self.steps = steps
        self.table = np.ones((len(steps), 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.table.shape[1] < n:
            size = self.table.shape[1]
            more = np.array([[pow(step, size, PRIME)] for step in self.steps], np.uint64)
            self.table = np.concatenate([self.table, _modulo(self.table * more)], axis=1)
        return self.table[:, :n]


_UP, _DOWN = Powers(list(BASES)), Powers([pow(base, -1, PRIME) for base in BASES])


class PrefixHashes:
    """The prefix arrays of one text, one row for each base."""

    def __init__(self, text: str):
        codes = code_points(text) + np.uint64(1)
        self.size = len(codes)
        self.sums = np.zeros((len(BASES), self.size + 1), np.uint64)
        np.cumsum(_modulo(codes * _UP.upto(self.size)), axis=1, out=self.sums[:, 1:])
        self.sums = _modulo(self.sums)

    def spans(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` characters, by start."""
        gap = self.sums[:, length:] + _P
        gap -= self.sums[:, : self.size + 1 - length]
        first, second = _modulo(_modulo(gap) * _DOWN.upto(gap.shape[1]))
        return (first << _BITS) | second

    def span(self, start: int, length: int) -> int:
        """The hash of one span; equal spans of any two texts have equal hashes."""
        ends, starts = self.sums[:, start + length].tolist(), self.sums[:, start].tolist()
        first, second = ((e - s) * d % PRIME for e, s, d in zip(ends, starts, _DOWN.upto(start + 1)[:, start].tolist()))
        return first << 31 | second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def samples(self, length: int = SPAN) -> np.ndarray:
        """The scrambled hashes of its spans, of which a sketch keeps the smallest."""
        return scramble(self.spans(min(length, self.size))) >> np.uint64(16)

    def sketch(self) -> tuple[str, Sketch]:
        """The fingerprint of the whole text, and its span hashes."""
        return sketch(self.size, self.span(0, self.size), self.samples(), self.samples(SHORT_SPAN) if self.size < SHORT else None)


#: The smallest hashes of a text's spans, and of its short spans if the text is short.
Sketch = tuple[set[int], set[int] | None]


def sketch(size: int, whole: int, samples: np.ndarray, short: np.ndarray | None = None) -> tuple[str, Sketch]:
    """A fingerprint as text, and its span hashes."""
    parts = [smallest(s) for s in (samples, short) if s is not None]
    name = "-".join([f"{size:x}", f"{whole:016x}", *(part.astype(">u8").tobytes().hex() for part in parts)])
    return name, (set(parts[0].tolist()), None if short is None else set(parts[1].tolist()))


def smallest(samples: np.ndarray) -> np.ndarray:
    """The smallest different hashes, as many as a fingerprint keeps."""
    least = samples
    if len(samples) > 8 * KEPT:
        least = samples[samples < np.uint64((1 << 48) // len(samples) * 4 * KEPT)]
    least = np.unique(least)
    if len(least) < KEPT:
        least = np.unique(samples)
    return least[:KEPT]


class Fingerprint:
    """The fingerprint of one text, with what comparing and editing it needs."""

    def __init__(self, text: str):
        self.text, self.hashes = text, PrefixHashes(text)
        self.samples = self.hashes.samples()
        self.name, self.least = self.hashes.sketch()

    def edited(self, following: Fingerprint) -> tuple[str, str, Sketch]:
        """The edited text and its sketch.

        Its spans are those of the two kept parts, taken as they are, and the
        few that cross the seam; its prefix hash joins those of the parts.
        """
        text = edited(self.text, following.text)
        kept = len(self.text) - len(self.text) // 2
        taken = len(text) - kept
        if min(kept, taken) < SPAN or len(text) < SHORT:
            return text, *PrefixHashes(text).sketch()
        seam = PrefixHashes(text[kept - SPAN + 1 : kept + SPAN - 1]).samples()
        samples = np.concatenate([self.samples[: kept - SPAN + 1], seam, following.samples[: taken - SPAN + 1]])
        first, second = (
            (a + b * up) % PRIME
            for a, b, up in zip(self.hashes.sums[:, kept].tolist(), following.hashes.sums[:, taken].tolist(), _UP.upto(kept + 1)[:, kept].tolist())
        )
        return text, *sketch(len(text), first << 31 | second, samples)


def likeness(x: Sketch, y: Sketch) -> float:
    """Estimated share, from 0 to 1, of the spans of two sketched texts that both have."""
    a, b = (x[0], y[0]) if x[1] is None or y[1] is None else (x[1], y[1])
    both, either = a & b, a | b
    if not both:
        return 0.0
    least = sorted(either)[:KEPT]
    jaccard = len(both.intersection(least)) / len(least)
    return 2 * jaccard / (1 + jaccard)


def fingerprint_likeness(a: str, b: str) -> float:
    """The likeness of two fingerprints given as text."""
    sketches = [[set(np.frombuffer(bytes.fromhex(part), ">u8").tolist()) for part in f.split("-")[2:]] + [None] for f in (a, b)]
    return 1.0 if a == b else likeness(*((s[0], s[1]) for s in sketches))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal ``key`` and ``text`` to ranges in ascending order, each followed by the first row of the next range.

    Adds ``_range`` and ``_borrowed``, which marks the copied rows; the last
    range borrows the first row of all. Null keys come last. Only the least
    row of each range is looked up separately, so one text of each range
    travels twice. The number of ranges grows with the table.
    """
    ranges = max(RANGES, docs.count() // RANGE_ROWS)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    edges = rows.agg(F.percentile_approx("_key", F.lit([i / ranges for i in range(1, ranges)]), 20 * ranges)).first()[0] or []
    cuts = [-math.inf, *sorted({float(e) for e in edges}), math.inf]
    dealer = Bucketizer(splits=cuts if len(cuts) > 2 else [-math.inf, 0.0, math.inf], inputCol="_id", outputCol="_at", handleInvalid="keep")
    placed = dealer.transform(rows.withColumn("_id", F.col("_key").cast("double"))).withColumn("_range", F.coalesce("_at", F.lit(len(cuts))).cast("int")).drop("_id", "_at")
    text_id = F.xxhash64("_text")
    least = placed.groupBy("_range").agg(F.min(F.struct("_key", text_id.alias("h"))).alias("first")).orderBy("_range").collect()
    if not least:
        return placed.withColumn("_borrowed", F.lit(False))
    lender = {r["_range"]: least[i - 1]["_range"] for i, r in enumerate(least)}
    firsts = docs.sparkSession.createDataFrame(
        [(r["_range"], r["first"]["_key"], r["first"]["h"], lender[r["_range"]]) for r in least], "_range int, k bigint, h bigint, _to int"
    )
    found = placed.join(F.broadcast(firsts), "_range", "left")
    is_first = F.col("_key").eqNullSafe(F.col("k")) & (text_id == F.col("h"))
    own = F.struct(F.col("_range").alias("_range"), F.lit(False).alias("_borrowed"))
    lent = F.struct(F.col("_to").alias("_range"), F.lit(True).alias("_borrowed"))
    return found.select("_key", "_text", F.explode(F.when(is_first, F.array(own, lent)).otherwise(F.array(own))).alias("_at")).select("_key", "_text", "_at.*")


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likeness.

    The edited text takes its second half from the next document by
    ascending key (equal keys: by the hash of the text; null keys last). A
    null text counts as empty. Two empty texts are alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_place = last = None
        for batch in batches:
            out: list[tuple] = []
            for key_, body, place, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                now = Fingerprint(body)
                if last and last_place == place:
                    out.append((last_key, *compare(last, now)))
                last_key, last_place, last = key_, place, None if borrowed else now
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    def compare(own: Fingerprint, following: Fingerprint) -> tuple:
        changed, name, least = own.edited(following)
        return (
            len(own.text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), own.name, name,
            1.0 if own.name == name else likeness(own.least, least),
            1.0 if own.name == following.name else likeness(own.least, following.least),
            own.hashes.common_extension(0, following.hashes, 0),
        )

    schema = pa.schema([
        (key, pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("next_common_prefix", pa.int64()),
    ])
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.float64(): "double"}
    dealt = with_next(docs, key, text).repartition("_range")
    order = ["_range", "_borrowed", F.col("_key").asc_nulls_last(), F.xxhash64("_text")]
    ranges = dealt.sortWithinPartitions(*order).select("_key", "_text", "_range", "_borrowed")
    return map_batches(ranges, run, ", ".join(f"`{f.name}` {kinds[f.type]}" for f in schema))


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness to each other and to the next document."""
    return fingerprint(read_table(spark, folder, "documents"))
