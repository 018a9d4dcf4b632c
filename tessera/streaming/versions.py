"""Per-batch versions of a stored table: ``<root>/v=<batch_id>``, committed when
its ``_SUCCESS`` marker exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a committed version under ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            out.append(int(name[2:]))
    return sorted(out)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest committed version older than ``batch_id``, if any."""
    older = [v for v in committed_versions(spark, root) if v < batch_id]
    return older[-1] if older else None


def latest(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or, on replay, overwrite) the version of ``batch_id``."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


#: Changes that are read one by one before their total is stored.
MERGED = 16


def read_total(spark: SparkSession, root: str, before: int, keys: list[str], schema: str) -> DataFrame:
    """Counts by ``keys``, summed over the changes that batches older than ``before`` have made."""
    merged = latest_before(spark, f"{root}/totals", before)
    changes = [v for v in committed_versions(spark, f"{root}/changes") if (merged is None or v > merged) and v < before]
    paths = [version_path(f"{root}/changes", v) for v in changes]
    paths += [] if merged is None else [version_path(f"{root}/totals", merged)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def write_changes(df: DataFrame, root: str, batch_id: int, keys: list[str], schema: str) -> None:
    """Write what a batch adds to the counts; now and then also their total, so that few tables are read.

    What a batch writes depends on itself and older batches only, so it can be replayed.
    """
    write_version(df, f"{root}/changes", batch_id)
    if batch_id % MERGED == MERGED - 1:
        write_version(read_total(df.sparkSession, root, batch_id + 1, keys, schema), f"{root}/totals", batch_id)
