"""Session helpers: time zone, scratch locations and table loading."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


#: Applications whose executors have this package.
_SHIPPED: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """All wall-clock times in the logs are read and printed as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, checkpoints and stream state.

    Uses the cluster's ``spark.checkpoint.dir``. Only when that is unset does
    it set one under the SQL warehouse, which is shared storage on a cluster.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a client session without a SparkContext (Spark Connect)
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_eventlake_work").rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_eventlake_work"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database located in a fresh shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = fresh_dir(spark, prefix)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A few large unsplittable files (one Parquet row group each) would
    otherwise parse in a handful of tasks. Inputs with enough splits are
    returned unchanged, so large inputs never pay for the extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a client session without a SparkContext (Spark Connect)
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw-text table, spread over the cluster's cores when it has few splits."""
    return spread(read_table(spark, folder, name))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Used where a plan reads the same expensive intermediate result twice:
    later branches scan only the columns they need instead of recomputing it,
    and a lost executor recomputes from these files, not from the raw input.
    """
    path = fresh_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in package.rglob("*.py"):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)
