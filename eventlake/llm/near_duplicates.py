"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is the set of its runs of five words, weighted by how often they
occur. Each run sends arrivals of a Poisson process, at a rate of its weight,
to random slots of the signature; a slot belongs to its earliest arrival. Two
texts agree in a slot with the probability Jaccard similarity of their sets.
Arrivals later than every slot's first cannot matter, so runs stop there.

A second signature gives all runs the same weight. It estimates the similarity
of the plain sets, which decides in the end, so texts that repeat the same
passages a different number of times find each other too.

Texts that agree in all slots of a band of either signature are candidates.
Within each band's group, only the most similar links are kept; they hold
together whatever the whole group would. These links are verified on the
complete sets. Where one fails, the next ones between the same two parts of
the group are tried until one holds or none is left. Groups of duplicates are
the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import code_points, scramble, slices
from eventlake.llm.components import components
from eventlake.llm.workers import add_columns, map_batches
from eventlake.session import materialize, read_table

SHINGLE, SIMILARITY = 5, 0.8
#: At similarity 0.8, a pair misses all bands once in 20,000 times.
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
#: Estimated similarity from which a candidate is verified: over three standard errors below 0.8.
CANDIDATE = 0.68
#: Larger groups are compared in pairs of blocks of about this many texts and shingles.
GROUP, GROUP_SHINGLES = 2048, 1 << 24

_ODD = 0x9E3779B97F4A7C15
_TABLES: dict[str, np.ndarray] = {}


def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which characters form words, and powers of an odd base and its inverse modulo 2^64."""
    if len(_TABLES.get("up", ())) < size:
        _TABLES["word"] = np.array([chr(i).isalnum() for i in range(0x10000)] + [True])
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            factors = np.full(max(size, 1 << 17), base, np.uint64)
            factors[0] = 1
            _TABLES[name] = np.cumprod(factors)
    return _TABLES["word"], _TABLES["up"], _TABLES["down"]


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the runs of five words of each text, in order; a shorter text is one run, one without words none."""
    out = []
    for a, b in slices(texts, 1 << 17):
        codes = code_points("\n".join(t.lower() for t in texts[a:b]) + "\n")
        word, up, down = _tables(len(codes) + 1)
        inside = word[np.minimum(codes, 0x10000)]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[: len(codes)])])
        words = scramble((sums[ends] - sums[starts]) * down[starts])
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t.lower()) + 1 for t in texts[a:b]]))
        padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
        runs = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE):
            runs = runs * np.uint64(_ODD) + padded[k : k + len(words)]
        runs = scramble(runs)
        for i, j in zip(bounds, bounds[1:]):
            short = words[i:j].tolist()
            out.append(runs[i : j - SHINGLE + 1] if j - i >= SHINGLE else np.array([hash(tuple(short)) & (1 << 63) - 1] * bool(short), np.uint64))
    return out


def signature(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The key that arrives first in each slot; ``keys`` must not be empty."""
    first, owner = np.full(SLOTS, np.inf), np.zeros(SLOTS, np.uint64)
    clock, turn, block = np.zeros(len(keys)), 0, max(1, 6 * SLOTS // len(keys))
    while len(keys):
        turns = np.arange(turn + 1, turn + block + 1, dtype=np.uint64) * np.uint64(_ODD)
        random = scramble(keys[:, None] + turns)
        gaps = -np.log(((random >> np.uint64(20)) + np.uint64(1)) * 2.0**-44)
        times = clock[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        row, column = np.nonzero(times < first.max())
        at = times[row, column]
        order = np.argsort(-at)
        slot = ((random[row, column] & np.uint64(0xFFFFF)) % np.uint64(SLOTS)).astype(np.int64)[order]
        new, name = np.full(SLOTS, np.inf), np.zeros(SLOTS, np.uint64)
        new[slot], name[slot] = at[order], keys[row][order]
        earlier = new < first
        first[earlier], owner[earlier] = new[earlier], name[earlier]
        going = times[:, -1] < first.max()
        keys, weights, clock, turn = keys[going], weights[going], times[going, -1], turn + block
    return owner


def sketch(texts: pa.Array) -> list[pa.Array]:
    """For each text: its checksum, distinct shingles (32 bits each), their number, slots of equal weights (8 bits each) and band keys of both signatures."""
    bodies = ["" if t is None else t for t in texts.to_pylist()]
    copies, sets, slots, bands = [], [], [], []
    mix = np.arange(1, 2 * BANDS + 1, dtype=np.uint64)
    for text, body, found in zip(texts, bodies, shingles(bodies)):
        copies.append(xxhash.xxh3_128_digest(body.encode("utf-8", "replace")) if text.is_valid else None)
        keys, counts = np.unique(found, return_counts=True)
        sets.append(np.unique((keys >> np.uint64(32)).astype(np.uint32)).tobytes())
        if not len(keys):
            slots.append(None), bands.append(None)
            continue
        equal = signature(keys, np.ones(len(keys)))
        weighted = signature(keys, 1 + np.log(counts)) if counts.max() > 1 else equal
        slots.append((equal >> np.uint64(24)).astype(np.uint8).tobytes())
        band = mix
        for row in np.concatenate([weighted, equal]).reshape(2 * BANDS, ROWS).T:
            band = scramble(band * np.uint64(_ODD) + row)
        bands.append(band.view(np.int64))
    sizes = pa.array([len(s) // 4 for s in sets], pa.int64())
    return [pa.array(copies, pa.binary()), pa.array(sets, pa.binary()), sizes, pa.array(slots, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


def among(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``texts`` whose ``row`` is one of ``rows``.

    Only a bitmap of the rows is sent around, so texts that are not among them
    are dropped where they are read and never shuffled.
    """
    bucket, place = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    bits = rows.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return texts.join(F.broadcast(bits), bucket == F.col("_bucket")).where(is_set).select(texts.columns)


def alike(slots: np.ndarray, i: int) -> np.ndarray:
    """Estimated similarity of text ``i`` to each text, from slots of equal weights."""
    return ((slots == slots[i]).mean(1) - 1 / 256) / (1 - 1 / 256)


def strongest_links(names: tuple[int, ...], slots: tuple[bytes, ...]) -> list[tuple[int, int]]:
    """The fewest and most similar links that join a group as all its candidates would: a maximum spanning forest."""
    table = np.frombuffer(b"".join(slots), np.uint8).reshape(-1, SLOTS)
    n, links, i = len(names), [], 0
    outside = np.ones(n, bool)
    best, to = np.full(n, -1.0), np.zeros(n, np.int64)
    for step in range(n):
        if step:
            i = int(np.where(outside, best, -2).argmax())
            if best[i] >= CANDIDATE:
                links.append((names[i], names[to[i]]))
        outside[i] = False
        near = alike(table, i)
        closer = near > best
        best[closer], to[closer] = near[closer], i
    return links


def similar(x: bytes, y: bytes) -> bool:
    """Whether two complete sets of shingles are similar enough."""
    x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= SIMILARITY * (len(x) + len(y) - both)


def missing_links(names: tuple[int, ...], slots: tuple[bytes, ...], sets: tuple[bytes, ...], parts: tuple[int, ...]) -> list[tuple[int, int]]:
    """True links between ``parts`` of a group that are still apart: candidates are compared until one holds or none is left."""
    table, own, links = np.frombuffer(b"".join(slots), np.uint8).reshape(-1, SLOTS), np.array(parts), []
    for i in range(len(names)):
        if (own == own[i]).all():
            break
        near = alike(table, i)
        near[own == own[i]] = -1
        for j in np.argsort(-near)[: int((near >= CANDIDATE).sum())]:
            if own[j] != own[i] and similar(sets[i], sets[j]):
                links.append((names[i], names[j]))
                own[own == own[j]] = own[i]
    return links


def groups(texts: DataFrame) -> DataFrame:
    """The texts (``row``) that share a band, in groups ``band, i, j`` of bounded size; ``n`` share the band in all.

    Texts that share several bands with the same others meet once. Large
    groups are dealt to blocks, and each two blocks are a group of their own.
    """
    entries = texts.select("row", "size", F.explode("bands").alias("band"))
    found = entries.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("who"), F.min("row").alias("least"), F.sum("size").alias("size")
    )
    blocks = F.ceil(F.greatest(F.col("n") / GROUP, F.col("size") / GROUP_SHINGLES)).alias("blocks")
    once = found.where("n > 1").groupBy("n", "who", "least", "size").agg(F.min("band").alias("band")).select("band", "n", blocks)
    own = F.pmod(F.xxhash64("row", F.lit("block")), "blocks")
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    return materialize(entries.select("row", "band").join(once, "band").select("band", "n", "row", pair.alias("p")).select("band", "p.i", "p.j", "n", "row"), "groups")


def links_within(members: DataFrame, find: Callable[..., list[tuple[int, int]]]) -> DataFrame:
    """The links ``a``, ``b`` that ``find`` makes from the columns after ``band, i, j`` of each group in ``members``."""
    names = ["band", "i", "j", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []

        def close() -> list[tuple]:
            return [(*last, *link) for link in find(*zip(*held))] if len(held) > 1 else []

        def packed(links: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else [[]] * 5)], names)

        for batch in batches:
            links = []
            for band, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (band, i, j) != last:
                    links += close()
                    last, held = (band, i, j), []
                held.append(row)
            yield packed(links)
        yield packed(close())

    dealt = members.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return map_batches(dealt, run, "band bigint, i bigint, j bigint, a bigint, b bigint")


def verified(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links whose complete sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = links.select(F.explode(F.array("a", "b")).alias("row"))
    sets = among(texts.select("row", "shingles"), ends)
    pairs = links.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return map_batches(pairs, run, "a bigint, b bigint")


def classes(texts: DataFrame) -> DataFrame:
    """The class (``component``) of each text (``node``) that has a near duplicate.

    The strongest links of each group are verified first. Where one fails,
    weaker ones between the same two parts may still hold: they are looked
    for in groups of three or more whose failed links left them in parts.
    """
    members = groups(texts)
    tried = materialize(links_within(members.join(texts.select("row", "slots"), "row").select("band", "i", "j", "row", "slots"), strongest_links), "candidates")
    edge = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    held = materialize(verified(tried.select(*edge).distinct(), texts), "links")
    found = materialize(components(held), "components")
    part = [found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab"]
    apart = tried.join(part[0], "a", "left").join(part[1], "b", "left").where("coalesce(of_a, a) != coalesce(of_b, b)")
    torn = materialize(members.where("n > 2").join(apart.select("band", "i", "j").distinct(), ["band", "i", "j"], "left_semi"), "groups")
    parted = torn.join(found.withColumnRenamed("node", "row"), "row", "left").join(among(texts.select("row", "slots", "shingles"), torn), "row")
    more = links_within(parted.select("band", "i", "j", "row", "slots", "shingles", F.coalesce("component", "row").alias("part")), missing_links)
    more = materialize(more.select("a", "b"), "links")
    return found if more.isEmpty() else components(held.unionByName(more))


def group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``class_id`` (the smallest key of its group) and ``stays``, true for one row of a group.

    Equal texts are always in one group, also empty ones. Texts without words
    have no near duplicates. A null text is alone. ``_version``, the hash of
    the text, tells rows with equal keys apart.
    """
    kinds = {"copy": "binary", "shingles": "binary", "size": "bigint", "slots": "binary", "bands": "array<bigint>"}
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_version"), F.col(text).alias("_text"))
    sketches = add_columns(rows, "_text", ["_key", "_version"], kinds, sketch).withColumn("row", F.monotonically_increasing_id())
    sketches = materialize(sketches, "sketches")
    names = materialize(sketches.where("copy is not null").groupBy("copy").agg(F.min("row").alias("text_row")), "texts")
    texts = among(sketches.where("slots is not null"), names.select(F.col("text_row").alias("row")))
    found = classes(texts)
    member = sketches.select("_key", "_version", "row", "copy").join(names, "copy", "left").join(found.withColumnRenamed("node", "text_row"), "text_row", "left")
    classed = materialize(member.select("_key", "_version", "row", F.coalesce("component", "text_row", "row").alias("class")), "classes")
    first = classed.groupBy("class").agg(F.min(F.struct(F.col("_key").isNull(), F.col("_key").alias("k"), F.col("row").alias("r"))).alias("first"))
    return classed.join(first, "class").select(F.col("_key").alias(key), F.col("first.k").alias("class_id"), (F.col("row") == F.col("first.r")).alias("stays"), "_version")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group; among equal rows, one stays."""
    # Both steps go by one column of one type (a hash is never null), so the texts are shuffled once.
    name = lambda key, version: F.struct(F.col(key).alias("key"), version.alias("version")).alias("_row")
    stays = group(docs, text, key).where("stays").select(name(key, F.coalesce("_version", F.lit(0))))
    return docs.withColumn("_row", name(key, F.xxhash64(text))).join(stays, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def document_groups(spark, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group(read_table(spark, folder, "documents").select("doc_id", "text")).drop("_version")
