"""Session-level helpers: table loading, a shared folder for lineage cuts and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  When the setting is absent
    and Spark runs in local mode, a fresh private folder is made and registered;
    on a cluster a missing setting is an error, because a machine-local folder is
    not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one job's stored tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tessera-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The result has no lineage, survives the loss of any executor, and carries
    real size statistics for the optimiser.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "state")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_own_table(spark: SparkSession, path: str) -> None:
    """Delete a table this job wrote earlier in the same run."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


class IterationStore:
    """Keeps the state of an iterative job between iterations.

    Each iteration's state is written as a table in the shared folder (see
    :func:`cut_lineage`), so plans stay one iteration deep and a lost executor
    costs nothing but the running task.  The table of the iteration before is
    removed once the new one is written.
    """

    def __init__(self) -> None:
        self._paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(spark, "iteration")
        df.write.mode("overwrite").parquet(path)
        out = spark.read.parquet(path)
        if len(self._paths) >= 2:
            remove_own_table(spark, self._paths.pop(0))
        self._paths.append(path)
        return out

    def final(self, df: DataFrame) -> DataFrame:
        return df
