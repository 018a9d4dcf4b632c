"""Saving computed tables so that later jobs load them instead of recomputing them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet table (with its ``_SUCCESS`` marker) is at ``path``."""
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def load_or_compute(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    overwrite: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Return the table stored at ``path``; compute and store it first when it is
    missing or when ``overwrite`` is set.  A present table is never appended to."""
    if overwrite or not table_exists(spark, path):
        writer = compute().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)
