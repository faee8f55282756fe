"""A keyed table for jobs that write again and again: upserts and running sums.

Each write adds its rows as a new folder, which never changes again. A small
manifest names the folders that make up the table; it is replaced last, so a
write that stops halfway leaves the table as it was. Reading brings the rows
of a key together: the newest one, or their sums. When several folders of
about the same size have gathered, they are merged into one, so the number of
folders grows with the logarithm of the number of writes.

The manifest alternates between two places. While one is replaced, the other
still holds. There may be one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sinks.tables import read_or_empty

#: Folders of one level that are merged into one of the next.
MERGE = 8
MANIFEST = "version bigint, folders array<struct<name:string,level:int>>, done map<string,bigint>"


@dataclass(frozen=True)
class KeyedStore:
    """The table at ``path`` with the columns of ``schema`` and one row for each ``key``.

    Columns in ``sums`` add up over all writes; without any, a row replaces
    the one with the same key.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    sums: tuple[str, ...] = ()

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """The table as it is now; later writes do not change what was read.

        ``where`` leaves out rows before those of a key are brought together,
        so files without such rows are skipped. Once it holds for a row of a
        key, it must hold for all newer ones.
        """
        names = [name for name, _ in self._manifest(spark)[1]]
        return self._merged(spark, names, where).drop("_version")

    def write(self, rows: DataFrame, writer: str = "", batch: int | None = None) -> None:
        """Upsert ``rows``, or add them to the sums.

        ``rows`` have one row for each key. With ``batch``, a number that
        ``writer`` counts up, a batch that is already in the table is left out.
        """
        spark = rows.sparkSession
        version, folders, done = self._manifest(spark)
        if batch is not None and done.get(writer, -1) >= batch:
            return
        version += 1
        folders = [*folders, (self._put(rows.withColumn("_version", F.lit(version).cast("bigint"))), 0)]
        while len(folders) >= MERGE and len({level for _, level in folders[-MERGE:]}) == 1:
            level = folders[-1][1] + 1
            folders[-MERGE:] = [(self._put(self._merged(spark, [name for name, _ in folders[-MERGE:]])), level)]
        if batch is not None:
            done = done | {writer: batch}
        manifest = spark.createDataFrame([(version, folders, done)], MANIFEST)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/{version % 2}")

    def _manifest(self, spark: SparkSession) -> tuple[int, list[tuple[str, int]], dict[str, int]]:
        found = [row for place in (0, 1) for row in read_or_empty(spark, f"{self.path}/manifest/{place}", MANIFEST).collect()]
        if not found:
            return 0, [], {}
        newest = max(found, key=lambda row: row["version"])
        return newest["version"], [(f["name"], f["level"]) for f in newest["folders"]], newest["done"]

    def _put(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/rows/{name}")
        return name

    def _merged(self, spark: SparkSession, names: list[str], where: Column | None = None) -> DataFrame:
        """The rows of some folders, one for each key."""
        columns = spark.createDataFrame([], self.schema).columns
        if not names:
            return spark.createDataFrame([], f"{self.schema}, _version bigint")
        rows = spark.read.schema(f"{self.schema}, _version bigint").parquet(*[f"{self.path}/rows/{name}" for name in names])
        rows = rows if where is None else rows.where(where)
        if len(names) == 1:
            return rows
        others = [c for c in columns if c not in self.key]
        if self.sums:
            found = [F.sum(c).cast(dict(rows.dtypes)[c]).alias(c) for c in others] + [F.max("_version").alias("_version")]
            return rows.groupBy(*self.key).agg(*found).select(*columns, "_version")
        newest = F.max_by(F.struct(*others, "_version"), "_version").alias("_new")
        return rows.groupBy(*self.key).agg(newest).select(*self.key, "_new.*").select(*columns, "_version")
