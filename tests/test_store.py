"""The keyed store: upserts, sums, merging, replays and stopped writes."""

from __future__ import annotations

import pytest

from eventlake.sinks import store
from eventlake.sinks.store import KeyedStore


def _rows(spark, values: dict, schema: str):
    return spark.createDataFrame([(k, v) for k, v in values.items()], schema)


def test_newer_rows_replace_older_ones_through_many_writes(spark, tmp_path):
    table = KeyedStore(str(tmp_path / "t"), "id string, n int", ("id",))
    want: dict = {}
    assert table.read(spark).count() == 0
    for i in range(2 * store.MERGE + 3):
        new = {f"k{i % 3}": i, f"k{10 + i}": None}
        table.write(_rows(spark, new, table.schema))
        want |= new
    assert dict(table.read(spark).collect()) == want
    assert [level for _, level in table._manifest(spark)[1]] == [1, 1, 0, 0, 0]


def test_sums_count_each_batch_once(spark, tmp_path):
    table = KeyedStore(str(tmp_path / "t"), "id string, n bigint", ("id",), sums=("n",))
    for batch in (0, 1, 1, 0, 2, 2):
        table.write(_rows(spark, {"a": 1, f"b{batch}": 5}, table.schema), "job", batch)
    table.write(_rows(spark, {"a": 10}, table.schema), "other job", 0)
    assert dict(table.read(spark).collect()) == {"a": 13, "b0": 5, "b1": 5, "b2": 5}


@pytest.mark.parametrize("stop_at", ["rows", "manifest"])
def test_a_stopped_write_leaves_the_old_rows(spark, tmp_path, monkeypatch, stop_at):
    table = KeyedStore(str(tmp_path / "t"), "id string, n int", ("id",))
    table.write(_rows(spark, {"a": 1}, table.schema))
    table.write(_rows(spark, {"a": 2}, table.schema))
    held = table.read(spark)
    with monkeypatch.context() as patch:
        if stop_at == "rows":
            bad = _rows(spark, {"a": 3}, table.schema).selectExpr("id", "int(raise_error('stopped for the test')) AS n")
        else:
            # The older of the two manifests is gone, and the new one is not there yet.
            (tmp_path / "t/manifest/1").rename(tmp_path / "gone")
            bad = _rows(spark, {"a": 3}, table.schema)
            create = spark.createDataFrame
            patch.setattr(spark, "createDataFrame", lambda data, schema=None: create(data, schema) if schema != store.MANIFEST or not data else 1 / 0)
        with pytest.raises(Exception):
            table.write(bad)
    assert dict(held.collect()) == dict(table.read(spark).collect()) == {"a": 2}
    table.write(_rows(spark, {"b": 4}, table.schema))
    assert dict(table.read(spark).collect()) == {"a": 2, "b": 4}
