import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources.documents import classify_doc_lines, doc_line_rejects, read_labeled_docs, read_lines
from tessera.sources.ngrams import read_bigram_counts
from tessera.sources.sinks import read_phrase_scores, write_keyed_lines
from tessera.sources.store import load_or_compute

# Made-up document lines covering the malformed shapes the parser must judge.
LINES = [
    (1, 0, "train", "d1\tA, B ,A,,\tsome text\r\n"),
    (2, 0, "train", "   \r"),
    (3, 0, "test", "d2\tPlant"),
    (4, 1, "test", "\tPlant\ttext"),
    (5, 1, "train", "d3\t\t"),
    (6, 1, "train", "d4\tA\ttext\twith tab"),
    (7, 2, "train", "d5\tplant ,Plant\tcafé — 42"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, file_no int, source string, line string")


def test_every_non_blank_line_is_valid_or_rejected(spark):
    docs = {r.line_id: r for r in read_labeled_docs(_lines(spark)).collect()}
    rejects = {r.line_id: r.reason for r in doc_line_rejects(_lines(spark)).collect()}
    assert docs[1].labels == ["A", "B"] and docs[1].text == "some text"
    assert docs[5].labels == [] and docs[5].text == ""
    assert docs[7].labels == ["plant", "Plant"]
    assert rejects == {3: "fields", 4: "no_id", 6: "fields"}
    statuses = {r.line_id: r.status for r in classify_doc_lines(_lines(spark)).collect()}
    assert statuses[2] == "blank"


def test_read_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    path = os.path.join(folder, "part-0.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("a\r\n\n  \ncafé\nlast\n")
    got = sorted(r.value for r in read_lines(spark, folder).collect())
    assert got == sorted(["a", "", "  ", "café", "last"])


def test_bigram_parsing_drops_unreadable_rows(spark):
    rows = [(" red  apple ", 1960, 3), ("one", 1960, 1), ("a b c", 1970, 2), ("x y", None, 1), ("x y", 1960, None), ('"Kalo kalo', 1980, 4)]
    df = spark.createDataFrame(rows, "ngram string, year int, n long")
    got = sorted(tuple(r) for r in read_bigram_counts(df).collect())
    assert got == sorted([("red", "apple", 1960, 3), ("a", "b", 1970, 2), ('"Kalo', "kalo", 1980, 4)])


def test_keyed_lines_fill_exactly_n_files(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "out")
    df = spark.createDataFrame([(f"k{i}", f"k{i}\t{i}") for i in range(3)], "key string, value string")
    write_keyed_lines(df, folder, "key", 5)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 5
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(r.value for r in df.collect())


def test_store_reads_back_without_recomputing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5)

    assert load_or_compute(spark, path, compute).count() == 5
    assert load_or_compute(spark, path, compute).count() == 5
    assert len(calls) == 1
    load_or_compute(spark, path, compute, overwrite=True)
    assert len(calls) == 2 and spark.read.parquet(path).count() == 5


def test_phrase_score_lines(spark):
    folder = tempfile.mkdtemp(prefix="scores-")
    with open(os.path.join(folder, "p.txt"), "w") as f:
        f.write("red-apple:62.401028\nx:y-z:1.5e-05\n\nnocolon\nbad:zz\n")
    got = sorted((r.phrase, r.score) for r in read_phrase_scores(spark, folder).collect())
    assert got == [("red-apple", 62.401028), ("x:y-z", 1.5e-05)]


def test_only_one_trailing_cr_is_removed(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"abc\r\r\nabc\r\nabc\n")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == ["abc\r", "abc", "abc"]
