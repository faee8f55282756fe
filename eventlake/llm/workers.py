"""Run a function over Arrow batches in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()
#: What each operator keeps in this Python worker from one task to the next.
_KEPT: dict[str, dict[str, object]] = {}


def kept(operator: str, name: str, make: Callable[[], object]) -> object:
    """``make()``, made once and kept in this Python worker until a task of another operator runs there."""
    own = _KEPT.setdefault(operator, {})
    if name not in own:
        own[name] = make()
    return own[name]


def release_others(operator: str) -> None:
    """Free what operators other than this one keep in this Python worker."""
    others = _KEPT.keys() - {operator}
    for other in others:
        del _KEPT[other]
    if others:
        pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in package.rglob("*.py"):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def map_batches(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, operator: str | None = None
) -> DataFrame:
    """``rows.mapInArrow`` with this package importable in the workers, which keep things of one ``operator`` (module) at a time."""
    ship_package(rows.sparkSession)
    operator = operator or run.__module__

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_others(operator)
        yield from run(batches)

    return rows.mapInArrow(alone, schema)


def add_columns(docs: DataFrame, text: str, kept: list[str], added: dict[str, str], make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Columns ``kept`` of ``docs`` and the columns ``added``, which ``make`` computes from batches of ``text``.

    Kept columns that bear the name of an added one are left out.
    """
    kept = [c for c in kept if c not in added]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + make(batch.column(len(kept))), kept + list(added))

    old = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[: len(kept)]]
    return map_batches(source, run, ", ".join(old + [f"{name} {kind}" for name, kind in added.items()]), make.__module__)
