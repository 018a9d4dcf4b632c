"""Labelled-document lines: ``doc_id TAB label,label,... TAB text``.

A line is judged once, by :func:`classify_doc_lines`; valid documents and the
quarantine of rejected lines are two filters over that one judgement, so every
non-blank line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_line, is_blank, trim_ws

DOC_COLUMNS = ["line_id", "file_no", "source", "doc_id", "labels", "text"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the UTF-8 text files under ``path``, column ``value``.

    Lines are split on LF with one trailing CR removed; blank lines are rows and
    characters are kept exactly.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def parse_labels(field: Column) -> Column:
    """Comma-separated labels: entries trimmed, empty ones dropped, later repeats
    dropped, written order kept."""
    entries = F.transform(F.split(field, ",", -1), trim_ws)
    return F.array_distinct(F.filter(entries, lambda x: x != F.lit("")))


def classify_doc_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``status`` ('blank', 'fields', 'no_id' or 'valid') and the parsed
    ``doc_id``, ``labels`` and ``text`` of valid lines to every input row."""
    clean = clean_line(line_col)
    fields = F.split(clean, "\t", -1)
    status = (
        F.when(is_blank(clean), F.lit("blank"))
        .when(F.size(fields) != 3, F.lit("fields"))
        .when(F.get(fields, 0) == F.lit(""), F.lit("no_id"))
        .otherwise(F.lit("valid"))
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumn("status", status)
        .withColumn("doc_id", F.get("_fields", 0))
        .withColumn("labels", parse_labels(F.get("_fields", 1)))
        .withColumn("text", F.get("_fields", 2))
        .drop("_fields")
    )


def read_labeled_docs(lines: DataFrame) -> DataFrame:
    """Valid document lines as ``line_id, file_no, source, doc_id, labels, text``.

    Repeated lines and repeated ``doc_id`` values stay separate rows.
    """
    return classify_doc_lines(lines).where(F.col("status") == "valid").select(*DOC_COLUMNS)


def doc_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid documents, with the line as stored and a
    reason: 'fields' (not exactly three TAB fields) or 'no_id' (empty id)."""
    return (
        classify_doc_lines(lines)
        .where(F.col("status").isin("fields", "no_id"))
        .select("line_id", "file_no", "source", "line", F.col("status").alias("reason"))
    )
