"""Hash trees over documents, against trees built one hash at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventlake.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def joint(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joint(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in tree[:-1]:
        start = i // 3 * 3
        found.append((level[start:i], level[i + 1 : start + 3]))
        i //= 3
    return found


def test_leaves_tell_null_from_text_and_count_bytes(spark):
    rows = spark.createDataFrame([(7, None, "é", 3, "")], SCHEMA)
    assert rows.select(manifest.leaf([F.col(c) for c in manifest.COLUMNS])).first()[0] == joint("1:7", "-", "2:é", "1:3", "0:")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5000, None: 3, "ab": 1, "Z": 28, "é": 9}])
def test_roots_and_proofs_equal_those_of_plain_trees(spark, sizes):
    rows = [(name, i * 2 - 5, joint(str(name), str(i)), joint("new", str(i)) if i % 3 == 0 else None) for name, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, doc_id bigint, leaf string, version string").repartition(7)
    got = {r.leaf: r for r in manifest.prove(leaves, ["doc_id"]).collect()}
    assert len(got) == len(rows)
    names = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: plain_tree([leaf for name, _, leaf, _ in rows if name == k]) for k in names}
    top = plain_tree([trees[k][-1][0] for k in names])
    places = dict.fromkeys(names, 0)
    for name, key, leaf, version in rows:
        beside = siblings(trees[name], places[name]) + siblings(top, names.index(name))
        places[name] += 1
        folded = version or leaf
        for left, right in beside:
            folded = joint(*left, folded, *right)
        row = got[leaf]
        assert (row.doc_id, row.subroot, row.root, row.folded_root) == (key, trees[name][-1][0], top[-1][0], folded)
        assert row.proof_sha256 == joint(*[h for left, right in beside for h in left + right])
        assert (folded == top[-1][0]) == (version is None)


def test_a_version_copies_only_the_way_to_the_root():
    tree = manifest.grow([joint(str(i)) for i in range(27)], 3)
    turns = manifest.way(14, 3)
    changed = manifest.replace(tree, turns, joint("x"))
    assert changed[0] == manifest.grow([joint("x" if i == 14 else str(i)) for i in range(27)], 3)[0]
    shared = [manifest.replace(tree, turns, joint("x"))[1][i] is tree[1][i] for i in range(3)]
    assert shared == [True, False, True] and manifest.fold(joint("x"), manifest.path(tree, turns)) == changed[0]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [("s", None, joint("a"), None), ("s", 3, joint("b"), None), ("s", 3, joint("b"), None)]
    leaves = spark.createDataFrame(rows, "tree string, doc_id bigint, leaf string, version string")
    got = manifest.prove(leaves, ["doc_id"]).collect()
    assert {r.root for r in got} == {r.folded_root for r in got} == {joint(joint("a"), joint("b"), joint("b"))} and len(got) == 3
    assert manifest.prove(leaves.limit(0), ["doc_id"]).count() == 0
