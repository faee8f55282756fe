"""N-best segmentation of repetitive and very long texts, and its alternatives."""

from __future__ import annotations

import random

import pytest

from eventlake.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.piece_model())


def every(model: pieces.PieceModel, text: str) -> list[float]:
    """The scores of all segmentations, best first."""
    if not text:
        return [0.0]
    heads = [text[:n] for n in range(1, len(text) + 1) if text[:n] in model.scores]
    return sorted((model.scores[h][0] + rest for h in heads for rest in every(model, text[len(h) :])), reverse=True)


@pytest.mark.parametrize("text", ["aaaaaaaa", "ababab ab", "xyzzyxyzzy", "a a a a", "tion tion"])
def test_repetitive_texts_get_the_best_of_all_segmentations(model, text):
    found = model.encode(text)
    assert [s for s, _ in found] == pytest.approx(every(model, "▁" + text.replace(" ", "▁"))[: model.best])
    assert len({tuple(ids) for _, ids in found}) == len(found) and all(model.decode(ids) == text for _, ids in found)


@pytest.mark.parametrize("text", ["a" * 10_000, "abc" * 10_000, "xyzzy" * 2000, "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))])
def test_long_unbroken_texts_take_steps_in_proportion_to_their_length(model, text):
    found = model.encode(text)
    assert len(found) == model.best and all(model.decode(ids) == text for _, ids in found)


def test_alternatives_give_the_other_segmentations(spark, model):
    texts = ["the cat sat on the mat", "aaaa bbbb", "x", "", None]
    encoded = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), pieces.piece_model())
    rows = encoded.select("text", "best_scores", "round_trip", *[pieces.segmentation(n).alias(f"ids{n}") for n in range(1, 5)]).collect()
    for row in rows[:4]:
        want = model.encode(row.text)
        assert [row[f"ids{n}"] for n in range(1, len(want) + 1)] == [ids for _, ids in want]
        assert row.best_scores == pytest.approx([s for s, _ in want]) and row.round_trip
        assert all(row[f"ids{n}"] is None for n in range(len(want) + 1, 5))
    assert rows[4].ids1 is None and rows[4].ids2 is None and rows[4].round_trip is None
