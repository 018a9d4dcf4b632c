"""Text-line output and the phrase-score line reader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, value: Column | str = "value") -> None:
    """Write one text line per row of ``df`` at ``path``, replacing what is there, in no given order."""
    line = F.col(value) if isinstance(value, str) else value
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_single_text_file(df: DataFrame, path: str, order_by: list) -> None:
    """Write a small, already bounded result (a top-k report) as one ordered text file."""
    df.coalesce(1).sortWithinPartitions(*order_by).select("value").write.mode(
        "overwrite"
    ).text(path)


def write_keyed_lines(df: DataFrame, path: str, key: str, n_files: int) -> None:
    """Write ``value`` lines hash-partitioned by ``key`` into exactly ``n_files``
    files, so every key lives in exactly one file."""
    (
        df.repartition(n_files, key)
        .select("value")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
    _pad_empty_files(df.sparkSession, path, n_files)


def _pad_empty_files(spark: SparkSession, path: str, n_files: int) -> None:
    """Spark writes no file for an empty partition; add empty part files so the
    folder always holds exactly ``n_files`` files."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [
        s.getPath().getName()
        for s in fs.listStatus(hadoop_path)
        if s.getPath().getName().startswith("part-")
    ]
    for i in range(len(parts), n_files):
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/part-empty-{i:05d}.txt")).close()


def read_phrase_scores(spark: SparkSession, path: str) -> DataFrame:
    """``phrase, score`` from ``phrase:score`` lines, split at the last colon.

    Blank lines, lines without a colon and unreadable numbers are dropped.
    """
    lines = spark.read.text(path)
    parts = lines.select(
        F.regexp_extract("value", r"^(.*):([^:]*)$", 1).alias("phrase"),
        F.regexp_extract("value", r"^(.*):([^:]*)$", 2).alias("raw"),
        F.col("value").contains(":").alias("has_colon"),
    )
    return parts.where("has_colon").select(
        "phrase", F.expr("try_cast(trim(raw) AS DOUBLE)").alias("score")
    ).where(F.col("score").isNotNull())
