"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import phrases

WORDS = ["the", "new", "york", "times", "of", "IS", "é", "x"]


def plain(rows: list[tuple], least: int, covered: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + n] for q, a in often.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * a >= covered * own[q[i : i + n]]}
        found = []
        for p in often.keys() - inner:
            score, k = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(1)

    def text(size: int) -> str:
        return "".join(WORDS[k] + stop for k, stop in zip(random.choice(8, size, p=[0.3, 0.2, 0.2, 0.1, 0.1, 0.04, 0.03, 0.03]), random.choice([" ", "  ", "\t", ". ", "\n"], size, p=[0.8, 0.05, 0.05, 0.05, 0.05])))

    return [(lang, text(int(n))) for lang in ("en", "de", None) for n in random.integers(0, 60, 80)] + [("en", None), ("en", ""), ("fr", ".,"), ("en", text(20_000)), ("en", "New York Times " * 500)]


@pytest.mark.parametrize("least,covered,best", [(30, 80, 2000), (3, 40, 7)])
def test_collocations_equal_a_plain_count(spark, rows, least, covered, best):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, least, covered, best).collect())) == plain(rows, least, covered, best)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_filters_lose_nothing_when_cut_and_merged():
    random = np.random.default_rng(3)
    shards = [random.integers(0, 50, (2, size)).astype(np.uint64) << np.uint64(30) for size in (1, 900, 3000)]
    exact = Counter(zip(*(np.concatenate(part).tolist() for part in zip(*shards))))
    for bits in (0, 3):
        slices = defaultdict(list)
        for first, second in shards:
            for row in phrases.CountingFilter.of_phrases(first, second).slices(bits):
                slices[row["range"]].append(row)
        found = {}
        for own in slices.values():
            merged = phrases.CountingFilter.merged(own, bits)
            keys = zip(phrases.restore(merged.mixed, merged.second).tolist(), merged.second.tolist())
            found.update(zip(keys, merged.counts.tolist()))
        assert found == exact


def test_scores_may_pass_64_bits(spark):
    many = 10**13
    pairs = spark.createDataFrame([("en", "a b", ["a", "b"], many)], "lang string, phrase string, words array<string>, a bigint")
    words = spark.createDataFrame([("en", "a", many), ("en", "b", many + 1)], "lang string, phrase string, a bigint")
    assert phrases.rank(pairs, words, 80, 10).first().score == 2_000_000 * many // (2 * many + 1)
