"""Find collocations: phrases of two to four words that stand together more often than their parts suggest.

Texts are read once and stored as word numbers, in blocks that each bring a
small vocabulary. Joining these vocabularies with the counts of all words
gives the frequent words common numbers, so no task ever holds the vocabulary
of the whole corpus.

Phrases are counted in quotient filters. The numbers of a phrase's words are
packed into one key, and the key is permuted by a function that has an
inverse. Its leading bits, the quotient, pick a slot; the other bits, the
full remainder, are stored there with a count. Since no bit gets lost, the
counts are exact and the phrases can be read back from them. Filters are
sorted by quotient, so those of different shards merge range by range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.ranking import global_position
from eventlake.llm.arrays import scramble, unscramble
from eventlake.llm.workers import map_batches
from eventlake.session import materialize, read_table

#: Most words of a phrase.
LONGEST = 4
#: A phrase counts from this many occurrences on.
LEAST = 30
#: A phrase goes when a longer one around it has this share of its occurrences, in percent.
COVERED = 80
#: Phrases that each language keeps.
BEST = 2000
#: Words of a block of stored texts; a longer text is a block of its own.
BLOCK = 1 << 17
#: Phrases that a task counts before it sends its filter on, and most phrases in one range of all filters.
ENTRIES = 1 << 20
#: Bits of the map of frequent word pairs, which keeps most rare phrases out of the filters. Its size is fixed.
MAP_BITS = 26

BREAKS = ".,;:!?\n\x0b\x0c\r"
_TOKENS = re.compile(rf"[^ \t{BREAKS}]+|[{BREAKS}]+")
_LOW = np.uint64(32)


class Vocabulary(dict):
    """Numbers the words of one language as they come; punctuation is 0."""

    def __init__(self, lang: str, words: list[tuple[str, str]]):
        self.lang, self.words = lang, words

    def __missing__(self, word: str) -> int:
        code = 0
        if word[0] not in BREAKS:
            self.words.append((self.lang, word))
            code = len(self.words)
        self[word] = code
        return code


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of word numbers, with the words and how often each occurs."""
    number, codes, words, known = TaskContext.get().partitionId() << 32, [], [], {}

    def block() -> pa.RecordBatch:
        joined = np.concatenate(codes)
        langs, names = zip(*words) if words else ((), ())
        counts = np.bincount(joined, minlength=len(words) + 1)[1:]
        entries = pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["lang", "word", "n"])
        lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in (entries, pa.array(joined, pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], ["block", "words", "codes"])

    size = 0
    for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            if lang not in known:
                known[lang] = Vocabulary(lang, words)
            found = _TOKENS.findall(text.encode().lower().decode())
            codes.append(np.fromiter(map(known[lang].__getitem__, found), np.int32, len(found)))
            codes.append(np.zeros(1, np.int32))
            size += len(found)
            if size >= BLOCK:
                yield block()
                number, size, codes, words, known = number + 1, 0, [], [], {}
    if codes:
        yield block()


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the common numbers of frequent words; 0 for all that ends a phrase."""
    for batch in batches:
        for codes, common in zip(batch.column(0), batch.column(1)):
            codes = codes.values.to_numpy()
            numbers = np.zeros(int(codes.max()) + 1, np.int32)
            if common.is_valid:
                pairs = common.values
                numbers[pairs.field("code").to_numpy()] = pairs.field("id").to_numpy()
            found = numbers[codes]
            ends = found == 0
            found = found[~(ends & np.append(ends[1:], True))]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(found)], pa.array(found, pa.int32()))], ["ids"])


def permute(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The first half of each key, mixed with the second so that all keys spread evenly."""
    return scramble(first ^ scramble(second))


def restore(mixed: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What :func:`permute` was given."""
    return unscramble(mixed) ^ scramble(second)


class CountingFilter:
    """Counts of packed phrases in the order of their permuted keys, each phrase once."""

    def __init__(self, mixed: np.ndarray, second: np.ndarray, counts: np.ndarray):
        order = np.argsort(mixed, kind="stable")
        same = mixed[order[1:]] == mixed[order[:-1]]
        if (same & (second[order[1:]] != second[order[:-1]])).any():
            order = np.lexsort((second, mixed))
            same = (mixed[order[1:]] == mixed[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
        starts = np.flatnonzero(np.append(True, ~same)) if len(order) else np.zeros(0, int)
        self.mixed, self.second = mixed[order[starts]], second[order[starts]]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else np.zeros(0, np.int64)

    @classmethod
    def of_phrases(cls, first: np.ndarray, second: np.ndarray) -> CountingFilter:
        return cls(permute(first, second), second, np.ones(len(first), np.int64))

    def slices(self, bits: int) -> Iterator[dict]:
        """The filter in compact form, one row for each range of the leading ``bits``.

        ``runs`` has the number of entries of each quotient, ``rest`` the
        remainders in whole bytes, ``second`` and ``counts`` what belongs to
        them, each in the narrowest type that holds its largest value.
        """
        span = np.uint64(64 - bits)
        parts = self.mixed >> span if bits else np.zeros(len(self.mixed), np.uint64)
        edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist() if len(parts) else []
        for start, end in zip(edges, [*edges[1:], len(parts)]):
            width = min(-(-(64 - bits - (end - start).bit_length()) // 8), (64 - bits) // 8)
            low = self.mixed[start:end] & np.uint64((1 << 64 - bits) - 1)
            quotients = (low >> np.uint64(8 * width)).astype(np.int64)
            runs = np.bincount(quotients, minlength=1 << 64 - bits - 8 * width)
            rest = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            yield {
                "range": int(parts[start]), "size": end - start, "runs": _narrow(runs), "rest": rest.tobytes(),
                "second": _narrow(self.second[start:end]), "counts": _narrow(self.counts[start:end]),
            }

    @classmethod
    def merged(cls, rows: list[dict], bits: int) -> CountingFilter:
        """One filter from slices of the same range."""
        mixed, second, counts = [], [], []
        for row in rows:
            size, width = row["size"], len(row["rest"]) // row["size"]
            low = np.zeros((size, 8), np.uint8)
            low[:, :width] = np.frombuffer(row["rest"], np.uint8).reshape(size, width)
            slots = 1 << 64 - bits - 8 * width
            quotients = np.repeat(np.arange(slots, dtype=np.uint64), _wide(row["runs"], slots).astype(np.int64))
            lead = np.uint64(row["range"] << 64 - bits if bits else 0)
            mixed.append(low.view("<u8").ravel() | quotients << np.uint64(8 * width) | lead)
            second.append(_wide(row["second"], size))
            counts.append(_wide(row["counts"], size).astype(np.int64))
        return cls(np.concatenate(mixed), np.concatenate(second), np.concatenate(counts))


def _narrow(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // size}").astype(np.uint64)


def slot(pairs: np.ndarray) -> np.ndarray:
    """The place of word pairs in the map of frequent ones."""
    return scramble(pairs) >> np.uint64(64 - MAP_BITS)


def phrases_of(ids: np.ndarray, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The packed keys of all word pairs in ``ids``, or, with a map of frequent pairs, of the longer phrases made of these only."""
    words = ids.astype(np.uint64)
    pair = words[:-1] << _LOW | words[1:]
    held = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is None:
        return pair[held], np.zeros(int(held.sum()), np.uint64)
    at = slot(pair)
    held &= (pairs[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    three = held[:-1] & held[1:]
    four = three[:-1] & three[1:]
    first = np.concatenate([pair[:-1][three], pair[:-2][four]])
    return first, np.concatenate([words[2:][three] << _LOW, pair[2:][four]])


def count_phrases(texts: DataFrame, least: int, bits: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``ids`` and occurrences ``a`` of the phrases in ``texts`` found ``least`` times: word pairs, or longer ones by the map ``pairs``."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        size = 0
        for batch in batches:
            for ids in batch.column(0):
                kept.append(phrases_of(ids.values.to_numpy(), pairs))
                size += len(kept[-1][0])
                if size >= ENTRIES:
                    yield from send(kept)
                    kept, size = [], 0
        if size:
            yield from send(kept)

    def send(kept: list[tuple]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        found = CountingFilter.of_phrases(*(np.concatenate(k) for k in zip(*kept)))
        yield pa.RecordBatch.from_pylist(list(found.slices(bits)), schema)

    def merge(rows: pa.Table) -> pa.Table:
        found = CountingFilter.merged(rows.to_pylist(), bits)
        often = found.counts >= least
        second = found.second[often]
        first = restore(found.mixed[often], second)
        words = np.stack([first >> _LOW, first & np.uint64(0xFFFFFFFF), second >> _LOW, second & np.uint64(0xFFFFFFFF)], 1)
        held = words > 0
        ends = np.append(0, np.cumsum(held.sum(1))).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[held].astype(np.int32)))
        return pa.table({"ids": ids, "a": pa.array(found.counts[often]), "slot": pa.array(slot(first).astype(np.int64))})

    schema = pa.schema([("range", pa.int32()), ("size", pa.int32()), ("runs", pa.binary()), ("rest", pa.binary()), ("second", pa.binary()), ("counts", pa.binary())])
    filters = map_batches(texts, shard, "range int, size int, runs binary, rest binary, second binary, counts binary", __name__)
    return materialize(filters.groupBy("range").applyInArrow(merge, "ids array<int>, a bigint, slot bigint"), "phrases")


def pair_map(pairs: DataFrame) -> np.ndarray:
    """A map of fixed size with the bits of all ``pairs`` set."""
    place = F.col("slot") + 1
    found = pairs.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for bucket, part in found.collect():
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def collocations(
    docs: DataFrame, least: int = LEAST, covered: int = COVERED, best: int = BEST, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words
    of the language. ``score`` is two million times ``a / (l + r)``, rounded
    down, for the cut into parts where it is lowest (ties: the first part
    with fewest words). Phrases found less than ``least`` times do not count;
    those that stand within a longer phrase with ``covered`` percent of their
    occurrences are dropped. Ties go to the more frequent phrase, then to the
    smaller one by bytes.

    A to Z are lower-cased; phrases do not cross punctuation or line ends. A
    null text is empty, a null language is ``und``. Repeated rows count each
    time. A very long text is stored as one row.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")).where("text != ''")
    blocks = materialize(map_batches(texts, _blocks, "block bigint, words array<struct<lang:string,word:string,n:bigint>>, codes array<int>"), "blocks")
    seen = blocks.select("block", F.posexplode("words").alias("code", "w")).select("block", (F.col("code") + 1).alias("code"), "w.*")
    words = materialize(seen.groupBy("lang", "word").agg(F.sum("n").alias("a")), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    common = materialize(global_position(words.where(F.col("a") >= least), [F.col("lang"), F.col("word")], "id"), "common")

    shared = seen.join(common.select("lang", "word", F.col("id").cast("int").alias("id")), ["lang", "word"])
    own = shared.groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("common"))
    ids = materialize(map_batches(blocks.select("block", "codes").join(own, "block", "left").select("codes", "common"), _renumber, "ids array<int>"), "ids")
    bits = int((ids.agg(F.sum(F.size("ids"))).first()[0] or 0) // ENTRIES).bit_length()
    pairs = count_phrases(ids, least, bits)
    longer = count_phrases(ids, least, bits + 1, pair_map(pairs))

    spelled = pairs.unionByName(longer).select("ids", "a", F.posexplode("ids").alias("at", "id")).join(common.select("id", "lang", "word"), "id")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda p: p["word"])
    phrases = spelled.groupBy("ids", "a").agg(F.first("lang").alias("lang"), parts.alias("words")).drop("ids")
    phrases = materialize(phrases.withColumn("phrase", F.array_join("words", " ")), "phrases")
    return rank(phrases, common.select("lang", F.col("word").alias("phrase"), "a"), covered, best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def rank(phrases: DataFrame, words: DataFrame, covered: int, best: int) -> DataFrame:
    """The ``best`` of ``phrases`` in each language, from the counts of all phrases and words."""

    def part(start: str, length: str, name: str) -> Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')").alias(name)

    size = F.size("words")
    counts = phrases.select("lang", "phrase", "a").unionByName(words)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k", "left"), part("k + 1", "size(words) - k", "right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # The product may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (l + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    around = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(F.col("_around").isNull() | (F.col("_around") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def document_phrases(spark, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
