"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as gzipped records, one gzip member each, so that a record
can be read by its byte range. The capture index is sorted by reversed-host
URL keys and stored as compressed blocks of lines; beside each index file lies
a sparse directory with the first key of every block. A look-up searches the
directory by halving, reads one block, and then only the records it names.

Files are reached through pyarrow's file systems, from the task that writes or
reads them: local folders, hdfs://, gs:// and s3://, also written s3a:// as in
Spark. Credentials come from the environment, not from Spark's settings. A repeated task writes new files; only files named by a finished
task are listed in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.grouped import stored
from creditflow.session import work_dir

LINES_PER_BLOCK = 3000
FILE_BYTES = 1 << 30
# Compressed bytes of records that one task reads.
READ_BYTES = 1 << 24
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def reach(folder: str) -> tuple[fs.FileSystem, str]:
    """File system of a folder, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; a null URL has an empty key."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # no URL at all
        return quote(url, safe="/?&=,")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/?&=,()%:+;@!*'~")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(value: int | None) -> str:
    return "none" if value is None else str(value)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit names the page with the same payload and leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{_number(page_id)}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, "WARC-Target-URI: " + quote(url, safe="/?&=,()%:+;@!*'~#$[]"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(raw: bytes) -> dict:
    """Fields of one record; the payload of a response is checked against its digest."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "none>").rpartition(":")[2].rstrip(">")
        return None if number == "none" else int(number)

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b": ")[2]),
            "payload_digest": digest, "payload": None if revisit else payload}


@dataclass(frozen=True)
class Archive:
    """Folder of the archives, and its captures and index files as tables."""

    folder: str
    captures: DataFrame
    parts: DataFrame


def write_archive(pages: DataFrame, date: str, folder: str | None = None) -> Archive:
    """Write a record for each row of `pages` (page_id, url, html) and index them.

    Of rows with equal html, the one with the largest page_id is a response
    and the others revisit it. Null html is an empty page. Rows that repeat a
    page_id are written as often; if all ids of equal pages are null, each is a
    response. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "archives")
    store, path = reach(folder)
    store.create_dir(path)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    equal = (pages.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    pages = pages.join(equal, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = reach(folder)
        file = name = None
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None or file.tell() > FILE_BYTES:
                    if file:
                        file.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, url, payload, refers_to, date)
                rows.append({"key": url_key(url), "page_id": page_id, "file": name, "offset": file.tell(), "length": len(data)})
                file.write(data)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                                                              ("offset", pa.int64()), ("length", pa.int64())]))
        if file:
            file.close()

    captures = stored(pages.mapInArrow(write, CAPTURE), spark, "captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = reach(folder)
        name, first, held, offset = uuid.uuid4().hex, None, [], 0
        with (store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None) as lines,
              store.open_output_stream(f"{path}/{name}.idx", compression=None) as directory):
            def close_block() -> None:
                nonlocal offset
                data = gzip.compress("".join(held).encode(), 6, mtime=0)
                directory.write(f"{held[0].partition(chr(9))[0]}\t{offset}\t{len(data)}\n".encode())
                lines.write(data)
                offset += len(data)
                held.clear()

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    first = row[0] if first is None else first
                    held.append("\t".join([row[0], _number(row[1]), *map(str, row[2:])]) + "\n")
                    if len(held) == LINES_PER_BLOCK:
                        close_block()
            if held:
                close_block()
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"first": first, "name": name}])

    ordered = captures.repartitionByRange("key", "page_id", "offset").sortWithinPartitions("key", "page_id", "offset")
    return Archive(folder, captures, stored(ordered.mapInArrow(index, "first string, name string"), spark, "index-parts"))


def _block_before(file: BufferedReader, size: int, key: bytes) -> int:
    """Start of the last directory line whose key is below `key`, by halving; else 0."""
    def line_at(offset: int) -> tuple[int, bytes]:
        file.seek(max(offset - 1, 0))
        if offset:
            offset += len(file.readline()) - 1
        return offset, file.readline()

    low, high, found = 0, size, 0
    while low < high:
        middle = (low + high) // 2
        start, line = line_at(middle)
        if line and line.partition(b"\t")[0] < key:
            found, low = start, start + len(line)
        else:
            high = middle
    return found


def look_up(archive: Archive, url: str) -> list[dict]:
    """All records of a URL, read by their byte ranges."""
    key, out = url_key(url), []
    parts = sorted(tuple(r) for r in archive.parts.collect())
    store, path = reach(archive.folder)
    for first, name in parts[max(bisect_left(parts, (key, "")) - 1, 0):]:
        if first > key:
            break
        size = store.get_file_info(f"{path}/{name}.idx").size
        with BufferedReader(store.open_input_file(f"{path}/{name}.idx")) as directory, store.open_input_file(f"{path}/{name}.cdx.gz") as lines:
            directory.seek(_block_before(directory, size, key.encode()))
            while entry := directory.readline():
                start, offset, length = entry.rstrip(b"\n").split(b"\t")
                if start > key.encode():
                    break
                block = gzip.decompress(lines.read_at(int(length), int(offset))).decode().splitlines()
                for line in block[bisect_left(block, key + "\t"):]:
                    found, _, file, at, size_ = line.split("\t")
                    if found != key:
                        break
                    with store.open_input_file(f"{path}/{file}") as data:
                        out.append(parse_record(data.read_at(int(size_), int(at))))
    return out


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record of the archive, found through the index and read file by file."""
    folder = archive.folder

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = reach(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with BufferedReader(store.open_input_file(f"{path}/{name}.idx")) as directory, store.open_input_file(f"{path}/{name}.cdx.gz") as lines:
                    while entry := directory.readline():
                        _, offset, length = entry.rstrip(b"\n").split(b"\t")
                        block = gzip.decompress(lines.read_at(int(length), int(offset))).decode().splitlines()
                        yield pa.RecordBatch.from_pylist([
                            {"file": f, "offset": int(at), "length": int(n)} for _, _, f, at, n in (x.split("\t") for x in block)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = reach(folder)
        opened, file = None, None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != opened:
                    if file:
                        file.close()
                    opened, file = name, store.open_input_file(f"{path}/{name}")
                rows.append(parse_record(file.read_at(length, offset)))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    # Places are small and records are not, so the records' bytes decide how many tasks read them.
    blocks, size = archive.parts.count(), archive.captures.agg(F.sum("length")).first()[0] or 0
    places = (archive.parts.select("name").repartition(max(blocks, 1), "name")
              .mapInArrow(captures, "file string, offset long, length long"))
    return (places.repartitionByRange(size // READ_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD))
