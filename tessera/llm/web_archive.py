"""WARC archives of web pages with a two-level capture index.

Each record is a gzip member of its own, so that one can be read without the rest of its archive.  The
index has the reversed-host keys of all captures in order, in compressed blocks, and a sparse directory
with the first key of each block.  A look-up searches a small part of the directory, reads one or a few
blocks, and then only the bytes of the records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, load_table, scratch_path

#: Payloads of at least so many bytes are stored once; further captures refer to the first.
REVISIT_BYTES = 1000
#: Compressed bytes after which a new archive file begins, always between records.
FILE_BYTES = 64_000_000
#: Captures in a block of the index, and blocks for each key that a look-up begins with.
BLOCK_CAPTURES, STRIDE = 2000, 1000
#: Bytes before compression in a gzip member.  Below 16 MiB the last byte of a member, the top of its
#: length field, is zero; that of a record is written as the line separator of Spark's text files.
MEMBER_BYTES = 8_000_000
_READ_BYTES = 4096
_DATE = "1970-01-01T00:00:00Z"
_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CAPTURE = f"key string, path string, offset long, size long, {_FIELDS}"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host names reversed, then the rest, in lower case; without scheme and fragment."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(plain, r"^[^/?:]*", ""))


def _record(page_id: int | None, url: str | None, html: str, digest: str, owner: int | None) -> bytes:
    """A WARC record; the payload of a revisit is left out."""
    payload = html.encode()
    body = b"" if owner is not None else payload
    lines = {
        "WARC-Type": "response" if owner is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Payload-Length": len(payload),
    }
    if owner is not None:
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines["WARC-Refers-To"] = f"<urn:page:{owner}>"
    lines["Content-Length"] = len(body)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``(page_id, url, html)`` below the new folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest page_id is
    stored; the others are revisits of it.  Null html is empty.  If the largest page_id is repeated, all
    its rows are responses.
    """
    html = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = read.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    owners = large.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
    owners = cut_lineage(owners.where("n > 1").drop("n"))
    marked = read.join(owners, "digest", "left")
    owner = F.when(F.col("owner") != F.col("page_id"), F.col("owner"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = size = 0
        for batch in batches:
            for first in range(0, len(batch), 200):
                records, files = [], []
                for row in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns)):
                    record = _record(*row)
                    parts = [gzip.compress(record[k : k + MEMBER_BYTES], 4, mtime=0) for k in range(0, len(record), MEMBER_BYTES)]
                    records.append(b"".join(parts)[:-1])
                    if size and size + len(records[-1]) > FILE_BYTES:
                        file, size = file + 1, 0
                    size += len(records[-1]) + 1
                    files.append(file)
                yield pa.record_batch([pa.array(records, pa.binary()), pa.array(files)], ["record", "file"])

    records = marked.select("page_id", "url", "html", "digest", owner.alias("owner")).mapInArrow(compress, "record binary, file long")
    text = records.select(F.col("record").cast("string").alias("value"), "file")
    text.write.option("lineSep", "\0").partitionBy("file").text(path)


def _records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, size, header, payload) of each record of an archive."""
    at = 0
    while at < len(data):
        start, content, wanted, header = at, b"", None, {}
        while wanted is None or len(content) < wanted:
            member = zlib.decompressobj(31)
            while not member.eof:
                part = data[at : at + _READ_BYTES]
                if not part:
                    raise ValueError(f"archive ends within the record at {start}")
                content += member.decompress(part)
                at += len(part)
            at -= len(member.unused_data)
            if wanted is None and (end := content.find(b"\r\n\r\n")) >= 0:
                header = dict(line.split(": ", 1) for line in content[:end].decode().split("\r\n")[1:])
                wanted = end + 8 + int(header["Content-Length"])
        yield start, at - start, header, content[end + 4 : wanted - 4]


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``: its place, its URL and what its header says.

    The digest of each response is computed from the payload as read; one that doesn't agree with its
    header raises an error.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["url", "path", "offset", "size", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for file, data in zip(*batch.columns):
                rows = []
                for offset, size, header, payload in _records(data.as_buffer().to_pybytes()):
                    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                    if header["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} of {file}")
                    rows.append((
                        header["WARC-Target-URI"], file.as_py(), offset, size, _number(header["WARC-Record-ID"]),
                        int(header["Payload-Length"]), digest, header["WARC-Type"], _number(header.get("WARC-Refers-To")),
                    ))
                    if len(rows) == 5000:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = files.mapInArrow(scan, _CAPTURE.replace("key ", "url ", 1))
    return found.select(url_key(F.col("url")).alias("key"), *found.columns[1:])


def write_index(captures: DataFrame, path: str) -> None:
    """Sort captures by key into compressed blocks ``path/blocks``, with ``path/directory`` for their first keys."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            lines = "\n".join(json.dumps(row, ensure_ascii=False) for row in rows)
            columns = [[rows[0][0]], [rows[-1][0]], [zlib.compress(lines.encode(), 6)]]
            return pa.record_batch([pa.array(c) for c in columns], ["first_key", "last_key", "lines"])

        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                if len(rows) == BLOCK_CAPTURES:
                    yield block()
                    rows = []
        if rows:
            yield block()

    captures = cut_lineage(captures)  # the sort reads it twice
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(blocks, "first_key string, last_key string, lines binary").write.parquet(f"{path}/blocks")
    written = captures.sparkSession.read.parquet(f"{path}/blocks")
    written.select("first_key", "last_key").orderBy("first_key", "last_key").write.parquet(f"{path}/directory")

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = 0
        for batch in batches:
            yield batch.take(pa.array(range(-passed % STRIDE, len(batch), STRIDE), pa.int64()))
            passed += len(batch)

    directory = captures.sparkSession.read.parquet(f"{path}/directory")
    directory.select("first_key").mapInArrow(some, "first_key string").write.parquet(f"{path}/top")


def read_index(blocks: DataFrame) -> DataFrame:
    """The captures in some blocks of an index."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _CAPTURE.split(", ")]
        kinds = [pa.int64() if field.endswith("long") else pa.string() for field in _CAPTURE.split(", ")]
        for batch in batches:
            for lines in batch.column(0).to_pylist():
                rows = [json.loads(line) for line in zlib.decompress(lines).decode().split("\n")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return blocks.select("lines").mapInArrow(unpack, _CAPTURE)


def find_captures(spark: SparkSession, index: str, url: str) -> list[tuple[dict, bytes]]:
    """All captures of a URL with their payloads; that of a revisit is empty.

    Every ``STRIDE``-th key of the directory says which part of it to read, and both are searched by
    bisection.  Of the archives only the bytes of the records are read.
    """
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    top = sorted((row[0] for row in spark.read.parquet(f"{index}/top").collect()), key=str.encode)
    before = bisect_left(top, key.encode(), key=str.encode)
    part = spark.read.parquet(f"{index}/directory").where(F.col("first_key") <= key)
    if before:
        part = part.where(F.col("first_key") >= top[before - 1])
    directory = part.orderBy("first_key", "last_key").collect()
    last = bisect_right(directory, key, key=lambda row: row["first_key"])
    first = bisect_left(directory, key, hi=last, key=lambda row: row["last_key"])
    keys = [row["first_key"] for row in directory[first:last]]
    blocks = spark.read.parquet(f"{index}/blocks").where(F.col("first_key").isin(keys))
    found = []
    for row in read_index(blocks).where(F.col("key") == key).orderBy("page_id").collect():
        place = spark._jvm.org.apache.hadoop.fs.Path(row["path"])
        stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
        try:
            stream.seek(row["offset"])
            data = bytes(stream.readNBytes(row["size"]))
        finally:
            stream.close()
        found.append((row.asDict(), next(_records(data))[3]))
    return found


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write the archives of ``pages`` and their index below the new folder ``path``, and read the index back."""
    spark = pages.sparkSession
    write_archives(pages, f"{path}/archives")
    write_index(read_archives(spark, f"{path}/archives"), f"{path}/index")
    return read_index(spark.read.parquet(f"{path}/index/blocks"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The archived record of every page, as read back."""
    captures = archive_pages(load_table(spark, root, "pages"), scratch_path(spark, "archive"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path", "offset", "size")
