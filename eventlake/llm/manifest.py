"""A manifest that proves what a dataset holds: one hash tree per source, and one over the sources.

Documents are the leaves, in the order of their keys. Every ``ARITY``
consecutive nodes have a parent, whose hash covers theirs, up to one root.
The proof of a document holds the nodes beside its way to the root: whoever
has the root can check the document with nothing else.

The trees are persistent. A document that was tampered with gives a new
version of its tree that shares every node but those on the way to the root.
The versions are cut into aligned blocks of a few levels: within its block,
a leaf's version copies its ancestors; the levels above, built from the
blocks' roots in the same way, continue it. No task sees more than a block,
and texts never leave the task that reads them.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.workers import ship_package
from eventlake.session import materialize, read_table

#: Nodes that share a parent.
ARITY = 3
#: Levels of a block, which has up to ARITY ** LEVELS leaves.
LEVELS = 7
#: What a document's leaf covers, in this order.
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: In a path, where the node itself stands among its siblings, and what ends a level.
SELF, END = "*", "|"

Node = tuple[str, tuple]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    """A node over its children: their joint hash, and they themselves."""
    return digest("".join(h for h, _ in children)), children


def levels(size: int) -> int:
    """Levels above ``size`` nodes until one is left, or those of a block."""
    height = 0
    while size > 1 and height < LEVELS:
        size, height = -(-size // ARITY), height + 1
    return height


def grow(hashes: list[str], height: int) -> Node:
    """The tree over the leaves of one block."""
    nodes: list[Node] = [(h, ()) for h in hashes]
    for _ in range(height):
        nodes = [parent(tuple(nodes[i : i + ARITY])) for i in range(0, len(nodes), ARITY)]
    return nodes[0]


def way(index: int, height: int) -> list[int]:
    """Which child to take at each level from the root to a leaf."""
    return [index // ARITY**level % ARITY for level in reversed(range(height))]


def path(tree: Node, turns: list[int]) -> str:
    """The siblings beside the way to a leaf, from the leaf up."""
    found = []
    for k in turns:
        children = tree[1]
        found.append("".join(SELF if i == k else h for i, (h, _) in enumerate(children)) + END)
        tree = children[k]
    return "".join(reversed(found))


def replace(tree: Node, turns: list[int], leaf: str) -> Node:
    """The version of ``tree`` with another leaf: copies the nodes on the way and shares all others."""
    if not turns:
        return leaf, ()
    k, children = turns[0], tree[1]
    return parent((*children[:k], replace(children[k], turns[1:], leaf), *children[k + 1 :]))


def fold(node: str, steps: str) -> str:
    """The root that ``node`` leads to by a path."""
    for siblings in steps.split(END)[:-1]:
        node = digest(siblings.replace(SELF, node))
    return node


def proof(steps: str) -> str:
    """The hash of all siblings of a path."""
    return digest(steps.replace(SELF, "").replace(END, ""))


def leaf(columns: list[Column]) -> Column:
    """The hash of a row: of each value its length in bytes and itself, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``index``, the place of each in its ``tree`` by ``order``, and ``size``, the number of rows of the tree.

    The rows are stored in order. Places then follow from the few runs of
    equal ``tree`` in each stored part, so a tree may be larger than a task.
    """
    stored = materialize(rows.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()), "leaves")
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    runs = stored.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return stored.join(starts, ["tree", "_part"]).withColumn("index", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("index") / ARITY**LEVELS))


def block_tree(rows: pa.Table) -> tuple[Node, int, list[int]]:
    """The tree over one block, its height, and the order of its rows."""
    places = rows.column("index").to_pylist()
    order = sorted(range(len(places)), key=places.__getitem__)
    height, hashes = levels(rows.column("size")[0].as_py()), rows.column("node").to_pylist()
    return grow([hashes[i] for i in order], height), height, order


def lift(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, which are the nodes of the blocks above."""

    def climb(rows: pa.Table) -> pa.Table:
        first = {c: rows.column(c)[0].as_py() for c in ("tree", "block", "size")}
        size = -(-first["size"] // ARITY**LEVELS)
        return pa.table({"tree": [first["tree"]], "index": [first["block"]], "size": [size], "node": [block_tree(rows)[0][0]]})

    own = blocks(nodes.select("tree", "index", "size", "node"))
    return materialize(own.groupBy("tree", "block").applyInArrow(climb, "tree string, index bigint, size bigint, node string"), "nodes")


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes that begin a block, from the leaves up, and last the roots of all trees."""
    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 1) > 1:
        found.append(lift(found[-1]))
    return found


def trace(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of every node to the root of its tree; ``above`` has those of the blocks' roots."""

    def descend(rows: pa.Table, parents: pa.Table) -> pa.Table:
        tree, height, order = block_tree(rows)
        upper = parents.column("path")[0].as_py()
        steps = [path(tree, way(i, height)) + upper for i in range(len(order))]
        return pa.table({"tree": rows.column("tree").take(order), "index": rows.column("index").take(order), "path": pa.array(steps, pa.string())})

    own = blocks(nodes.select("tree", "index", "size", "node")).groupBy("tree", "block")
    found = own.cogroup(above.withColumnRenamed("index", "block").groupBy("tree", "block")).applyInArrow(descend, "tree string, index bigint, path string")
    return materialize(found, "paths")


def paths(found: list[DataFrame]) -> DataFrame:
    """The paths of the nodes in ``found[0]``, whose tiers ``found`` holds."""
    steps = found[-1].select("tree", "index", F.lit("").alias("path"))
    for nodes in reversed(found[:-1]):
        steps = trace(nodes, steps)
    return steps


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Roots and proofs of all ``leaves``, and the root of each leaf's version.

    ``leaves`` has ``tree`` (text, may be null), ``leaf`` (its hash),
    ``version`` (the hash of the leaf as found later, null if unchanged) and
    the columns ``order``, by which the leaves of a tree ascend, nulls first
    and equal ones by their hash. Adds ``subroot``, ``root``,
    ``proof_sha256`` and ``folded_root``, the root with ``version`` in the
    place of ``leaf``. Trees ascend by name, null first.
    """
    ship_package(leaves.sparkSession)
    # A null tree is "-", which sorts before all "=name".
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))).withColumnRenamed("leaf", "node")
    found = tiers(numbered(named, [F.col(f"`{c}`").asc_nulls_first() for c in order] + [F.col("node"), F.col("version")]))
    roots = numbered(found[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), [F.col("name")])
    outer = paths(tiers(roots)).join(roots.select("tree", "index", "name"), ["tree", "index"]).select(F.col("name").alias("tree"), F.col("path").alias("outer"))
    # Where all trees have one leaf, there are no blocks above.
    inner = paths(found[1:]) if found[1:] else found[0].select(F.col("tree").alias("tree"), F.col("index").alias("index"), F.lit("").alias("path"))
    above = inner.join(outer, "tree").withColumnRenamed("index", "block")

    added = ["subroot", "root", "proof_sha256", "folded_root"]
    kinds = {f.name: f.dataType.simpleString() for f in found[0].schema.fields if f.name in order}
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in order] + [f"{c} string" for c in ["leaf", *added]])

    def finish(rows: pa.Table, parents: pa.Table) -> pa.Table:
        tree, height, places = block_tree(rows)
        inner, outer = (parents.column(c)[0].as_py() for c in ("path", "outer"))
        subroot = fold(tree[0], inner)
        root, out = fold(subroot, outer), []
        rows = rows.take(places)
        for i, version in enumerate(rows.column("version").to_pylist()):
            turns = way(i, height)
            folded = root if version is None else fold(replace(tree, turns, version)[0], inner + outer)
            out.append((subroot, root, proof(path(tree, turns) + inner + outer), folded))
        columns = [pa.array(c, pa.string()) for c in zip(*out)]
        return pa.table([rows.column(c) for c in order] + [rows.column("node"), *columns], names=[*order, "leaf", *added])

    return blocks(found[0]).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(finish, schema)


def document_manifest(spark, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the document still leads to the root after lost line ends.

    For every second document, by the checksum of its id, the later state
    has lost its line ends; where it had any, ``verified`` is false.
    """
    docs = read_table(spark, folder, "documents")
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = [F.replace(F.col(c), F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in COLUMNS]
    leaves = docs.select("doc_id", F.col("source").alias("tree"), leaf([F.col(c) for c in COLUMNS]).alias("leaf"), F.when(lost, leaf(changed)).alias("version"))
    found = prove(materialize(leaves, "leaves"), ["doc_id"])
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
