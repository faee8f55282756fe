"""Mix sources to target weights by proportionate-fair scheduling.

Documents of a source form blocks of equal size. Block j of a source with
weight w may start at slot floor(j / w) and is due by slot ceil((j + 1) / w);
each slot takes the released block that is due first. At every slot, each
source has then had its target share of slots to within one block, until it
runs out.

Blocks are so large that a mix of any size has a bounded number of them. The
schedule of all blocks is made at once, from the weights as they are.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import read_table

#: Documents in a block, at least.
BLOCK = 16
#: Blocks of a mix, at most, besides one for each source; larger mixes have larger blocks.
BLOCKS = 1 << 20
#: A source is numbered in parts of about this many documents, so that no task holds a whole source.
PART = 4096
#: Without target weights, a source counts with this power of its number of documents.
TEMPER = 0.7


def schedule(blocks: list[int], weights: list[float]) -> list[tuple[int, int, int]]:
    """Source, number and slot of every block, by earliest deadline among released blocks.

    A slot stays empty when no block is released, as happens once other
    sources have run out.
    """
    if not all(0 < w < float("inf") for w in weights):
        raise ValueError("weights must be positive and finite")
    exact = [Fraction(float(w)) for w in weights]
    unit = max((w.denominator for w in exact), default=1)  # the denominators are powers of two
    shares = [int(w * unit) for w in exact]
    total = sum(shares)
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    found, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // shares[k]), k, j))
        _, k, j = heapq.heappop(ready)
        found.append((k, j, slot))
        slot += 1
        if j + 1 < blocks[k]:
            heapq.heappush(waiting, ((j + 1) * total // shares[k], k, j + 1))
    return found


def mix(docs: DataFrame, weights: dict | None = None, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``block`` (its number within the source), ``slot`` and ``position`` in the mix.

    Ordering by ``position`` gives the mix. No document is dropped or
    repeated: when a source runs out, its later slots go to others or stay
    empty, and the others go on in proportion. A null source is a source of
    its own. Sources that ``weights`` does not name get its smallest weight.
    Within a source, documents follow the hash of their key. Texts play no
    part. Columns that bear one of the new names are replaced.
    """
    docs = docs.drop("block", "slot", "position")
    sizes = {r[0]: r[1] for r in docs.groupBy(F.col(source)).count().collect()}
    if weights is None:
        weights = {k: n**TEMPER for k, n in sizes.items()}
    spark, order = docs.sparkSession, sorted(sizes, key=lambda k: (k is not None, str(k)))
    size = max(BLOCK, -(-sum(sizes.values()) // BLOCKS))
    slots = schedule([-(-sizes[k] // size) for k in order], [weights.get(k, min(weights.values())) for k in order])
    columns = [pa.array(c, pa.int64()) for c in zip(*slots)] or [pa.array([], pa.int64())] * 3
    times = spark.createDataFrame(pa.table(columns, names=["_source", "block", "slot"]))
    parts = [1 + sizes[k] // PART for k in order]
    kind = docs.schema[source].dataType.simpleString()
    known = spark.createDataFrame(list(zip(order, range(len(order)), accumulate([0, *parts]), parts)), f"_name {kind}, _source bigint, _first bigint, _parts bigint")

    dealt = F.xxhash64(F.col(key).cast("string"), F.lit("mix"))
    parted = (
        docs.join(F.broadcast(known), F.col(source).eqNullSafe(F.col("_name")))
        .withColumn("_hash", dealt)
        .withColumn("_part", F.col("_first") + F.pmod("_hash", "_parts"))
    )
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("_source", "_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    row = F.col("_start") + F.row_number().over(Window.partitionBy("_part").orderBy("_hash", key)) - 1
    numbered = parted.join(starts, "_part").withColumn("_row", row).withColumn("block", F.floor(F.col("_row") / size))
    return numbered.join(F.broadcast(times), ["_source", "block"]).select(
        *[F.col(f"`{c}`") for c in docs.columns], "block", "slot", (F.col("slot") * size + F.col("_row") % size).alias("position")
    )


def document_mix(spark, folder: str) -> DataFrame:
    """Where every document stands in a mix of its sources, tempered so that large sources dominate less."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "source"))
