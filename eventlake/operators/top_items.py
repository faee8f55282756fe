"""The best items of every user by inner product, without scoring all pairs.

Items are ordered by the length of their vectors. No product is larger than
the lengths of its two vectors multiplied, so a user is done with all further
items once that bound falls below the last score of its list. Items travel to
the tasks in chunks of fixed size, and only users who are not done meet the
next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.ranking import global_position
from eventlake.session import materialize, ship_package

#: Items that are sent to all tasks at once.
CHUNK = 1 << 16
#: Items that are scored or skipped together.
BLOCK = 256
#: Users whose lists grow together.
USERS = 1024
#: Rounding of a product, relative to its bound.
ROUNDING = 1e-9

STATE = "user int, features array<float>, seen array<int>, items array<int>, scores array<double>, blocks bigint"


def extend(
    users: np.ndarray, items: np.ndarray, scores: np.ndarray, seen: np.ndarray, ids: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Put items into the lists of the users they are best for; returns how many blocks each user was scored with.

    ``items`` and ``scores`` hold a list per user, best first, and are changed
    in place; free places have the score minus infinity. ``factors`` are
    ordered by length, longest first. ``seen`` has the pairs to leave out, as
    ``row << 32 | item``, ascending. Ties go to the smaller item.
    """
    size, blocks = scores.shape[1], np.zeros(len(users), np.int64)
    lengths, reach = np.linalg.norm(users, axis=1), np.linalg.norm(factors, axis=1)
    for start in range(0, len(ids), BLOCK):
        bound = lengths * reach[start]
        rows = np.flatnonzero(scores[:, -1] <= bound * (1 + ROUNDING))
        if not len(rows):
            break
        blocks[rows] += 1
        part = factors[start : start + BLOCK]
        least = scores[rows, -1] - bound[rows] * ROUNDING
        row, column = np.nonzero(users[rows] @ part.T >= least[:, None])
        row, item = rows[row], ids[start : start + BLOCK][column]
        if len(seen):
            pair = row << 32 | item
            new = seen[np.minimum(np.searchsorted(seen, pair), len(seen) - 1)] != pair
            row, column, item = row[new], column[new], item[new]
        # Summed for each pair alone, so that equal vectors have equal scores.
        score = (users[row] * part[column]).sum(1)
        touched = np.unique(row)
        row = np.append(np.repeat(touched, size), row)
        item = np.append(items[touched].ravel(), item)
        score = np.append(scores[touched].ravel(), score)
        order = np.lexsort((item, -score, row))
        first = np.searchsorted(row[order], touched)
        best = order[(first[:, None] + np.arange(size)).ravel()]
        items[touched], scores[touched] = item[best].reshape(-1, size), score[best].reshape(-1, size)
    return blocks


def _meet(state: DataFrame, ids: np.ndarray, factors: np.ndarray, k: int) -> DataFrame:
    """The lists of all users in ``state`` after they met a chunk of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, USERS):
                batch = whole.slice(at, USERS)
                n = batch.num_rows
                users = np.array(batch.column("features").to_pylist(), np.float64)
                items, scores = np.full((n, k), -1, np.int64), np.full((n, k), -np.inf)
                for i, (own, values) in enumerate(zip(batch.column("items").to_pylist(), batch.column("scores").to_pylist())):
                    items[i, : len(own)], scores[i, : len(own)] = own, values
                seen = np.concatenate([np.zeros(0, np.int64), *(i << 32 | np.sort(np.array(own or [], np.int64)) for i, own in enumerate(batch.column("seen").to_pylist()))])
                blocks = extend(users, items, scores, seen, ids, factors) + batch.column("blocks").to_numpy()
                full = scores > -np.inf
                ends = pa.array(np.append(0, np.cumsum(full.sum(1))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(items[full].astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(scores[full]))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists, pa.array(blocks)], batch.schema.names)

    return materialize(state.mapInArrow(run, STATE), "lists")


def top_items(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None) -> DataFrame:
    """The ``k`` items with the largest product for every user: ``user, rank, item, score, blocks``.

    ``users`` and ``items`` have ``id`` and ``features``. Pairs ``(user,
    item)`` in ``seen`` are left out. Ties go to the smaller item; ``blocks``
    counts the blocks of ``BLOCK`` items that the user was scored with.
    """
    ship_package(users.sparkSession)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ordered = materialize(global_position(items.select("id", "features", length.alias("length")), [F.desc("length"), F.col("id")]), "items")
    kept = F.lit(None).cast("array<int>").alias("seen")
    state = users.select(F.col("id").alias("user"), "features")
    if seen is not None:
        state, kept = state.join(seen.groupBy("user").agg(F.collect_set("item").alias("seen")), "user", "left"), F.col("seen")
    state = state.select("user", "features", kept, F.expr("cast(array() as array<int>) items"), F.expr("cast(array() as array<double>) scores"), F.lit(0).cast("bigint").alias("blocks"))
    done, total = None, ordered.count()
    for start in range(0, total, CHUNK):
        chunk = ordered.where(F.col("position").between(start + 1, start + CHUNK)).orderBy("position").select("id", "features").toArrow()
        factors = np.array(chunk.column("features").to_pylist(), np.float64)
        state = _meet(state, chunk.column("id").to_numpy(), factors, k)
        if start + CHUNK < total:
            # The next chunk's items are no longer than the last of this one.
            reach = float(np.linalg.norm(factors[-1])) * (1 + ROUNDING)
            own = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
            over = (F.size("scores") >= k) & (F.element_at("scores", -1) > own * reach)
            closed = state.where(over)
            done, state = closed if done is None else done.unionByName(closed), state.where(~over)
    lists = state if done is None else done.unionByName(state)
    pairs = lists.select("user", "blocks", F.posexplode(F.arrays_zip("items", "scores")).alias("at", "pair"))
    return pairs.select("user", (F.col("at") + 1).alias("rank"), F.col("pair.items").alias("item"), F.col("pair.scores").alias("score"), "blocks")
