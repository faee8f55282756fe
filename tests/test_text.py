"""Word counts against reference SQL and hand-made lines."""

from __future__ import annotations

import pytest

from eventlake.operators import text as X
from eventlake.plans import text as P
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_rank_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(P.text_word_count(spark, folder), duck(folder, P.TEXT_WORD_COUNT_SQL))
    assert_same(P.text_word_rank(spark, folder), duck(folder, P.TEXT_WORD_RANK_SQL), ordered=True)


def test_count_lines_match_sql(spark, tmp_path):
    folder = data_dir("odd")
    assert_same(P.text_counts_write(spark, folder, str(tmp_path / "lines")), duck(folder, P.TEXT_COUNTS_WRITE_SQL))


def test_tokens_of_odd_lines(spark):
    docs = spark.createDataFrame([("a  b a \n\n   \nx\ty",), ("tail\n",)], "text string")
    got = {r.word: r.cnt for r in X.word_count(docs).collect()}
    assert got == {"a": 2, "b": 1, "": 2, "x\ty": 1, "tail": 1}


def test_rank_is_global_over_many_partitions(spark):
    counts = spark.createDataFrame([(f"w{i:04d}", i % 37) for i in range(2000)], "word string, cnt bigint").repartition(13)
    ranked = X.word_rank(counts).collect()
    expected = sorted(((-r[1], r[0]) for r in counts.collect()))
    assert [(-r.cnt, r.word) for r in ranked] == expected
    assert [r.rank for r in ranked] == list(range(1, 2001))


def test_written_lines(spark, tmp_path):
    counts = spark.createDataFrame([("a", 2), ("", 1), ("x,(y)", 3), ("cr\r", 1)], "word string, cnt bigint")
    P.write_counts(counts, str(tmp_path / "out"))
    back = P.write_counts(counts, str(tmp_path / "out"))
    assert sorted(r.value for r in back.collect()) == sorted(["(a,2)", "(,1)", "(x,(y),3)", "(cr\r,1)"])
    job = P.text_word_count_job(spark, data_dir("sf0.001"), str(tmp_path / "job"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "job")).collect()]
    assert len(lines) == job.count()


def test_only_one_final_newline_and_only_trailing_spaces_go(spark):
    docs = spark.createDataFrame([("a\n\n",), ("foo \r",)], "text string")
    assert {r.word: r.cnt for r in X.word_count(docs).collect()} == {"a": 1, "": 1, "foo": 1, "\r": 1}
