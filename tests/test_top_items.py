"""Pruned recommendation lists against scores of all pairs."""

from __future__ import annotations

import numpy as np

from eventlake.operators import top_items as T


def _vectors(n, seed):
    draw = np.random.default_rng(seed)
    # Lengths differ widely, as those of popular and rare items do; some vectors are equal or zero.
    vectors = (draw.normal(size=(n, 6)) * draw.pareto(2, size=(n, 1))).astype(np.float32)
    vectors[n // 2 : n // 2 + 5] = vectors[0]
    vectors[-1] = 0
    return vectors


def _all_pairs(users, items, k, seen=frozenset()):
    scores = (users[:, None].astype(float) * items).sum(2)
    return {
        (u, rank): item
        for u in range(len(users))
        for rank, item in enumerate([i for i in np.lexsort((np.arange(len(items)), -scores[u])).tolist() if (u, i) not in seen][:k], 1)
    }


def test_lists_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(T, "CHUNK", 300)
    users, items = _vectors(40, 1), _vectors(1000, 2)
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(part)], "id int, features array<float>") for part in (users, items)]
    seen = {(u, i) for u in range(0, 40, 3) for i in range(0, 1000, 7)}
    for left_out in (set(), seen):
        pairs = spark.createDataFrame(sorted(left_out), "user int, item int") if left_out else None
        rows = T.top_items(*frames, 10, pairs).collect()
        assert {(r.user, r["rank"]): r.item for r in rows} == _all_pairs(users, items, 10, left_out)


def test_a_list_longer_than_the_catalogue_holds_all_of_it(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    assert sorted((r.user, r["rank"], r.item) for r in T.top_items(frame, frame, 5).collect()) == [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 1)]
    assert T.top_items(frame, frame.limit(0), 5).count() == 0


def test_most_blocks_are_skipped():
    users, items = _vectors(200, 3).astype(float), _vectors(50_000, 4).astype(float)
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    found, scores = np.full((200, 10), -1), np.full((200, 10), -np.inf)
    blocks = T.extend(users, found, scores, np.zeros(0, np.int64), np.arange(50_000), items)
    assert np.allclose(scores, np.sort(users @ items.T)[:, ::-1][:, :10])
    assert blocks.mean() < 0.2 * 50_000 / T.BLOCK
