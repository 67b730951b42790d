"""WARC archives of web pages with a two-level capture index.

Archives are standard .warc.gz files, one gzip member per record, in the folder `archive`. Every task
writes files under names of its own and reports them with its rows; a task that is run again leaves a
file that no index names.

The index sorts captures by key (reversed host, path, page id) and packs them in compressed blocks.
A sparse directory holds the first key of each block. A lookup searches the directory, reads one
block, and then only the bytes of its record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.scratch import partitions
from marketfold.llm.urls import with_host_and_path

BLOCK_LINES = 1000
CAPTURES = "key string, file string, start bigint, length bigint"
PART = "first string, file string, directory string"


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path and the path in it; a path without a scheme is local."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def capture_key() -> Column:
    """Reversed host and the rest of the URL, then the page id, for rows with host, path, url and page_id."""
    host = F.array_join(F.reverse(F.split("host", r"\.")), ",")
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    plain = F.regexp_replace(F.concat(host, F.lit(")"), "path", query), r"[\x00-\x20\x7f]", "+")
    return F.concat_ws(" ", plain, F.expr("lpad(cast(cast(page_id AS decimal(20, 0)) + 9223372036854775808 AS string), 20, '0')"))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page `original` that has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
    ]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Headers of a record, its HTTP headers and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return {"warc": fields, "http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        try:
            for batch in batches:
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                rows = []
                for key, page, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
                    member = gzip.compress(record(page, url, (html or "").encode(), original, date), 5, mtime=0)
                    out.write(member)
                    rows.append((key, name, at, len(member)))
                    at += len(member)
                yield _table(rows, CAPTURES)
        finally:
            if out is not None:
                out.close()

    return run


def _table(rows: list[tuple], kind: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in kind.split(", ")))
    types = [{"string": pa.string(), "bigint": pa.int64()}[t] for t in types]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _pack_index(folder: str) -> Callable:
    """Write sorted captures as compressed blocks, and the directory of the part beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, at, directory, lines, out = uuid.uuid4().hex, 0, [], [], None

        def flush() -> None:
            nonlocal at, lines
            block = gzip.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), mtime=0)
            out.write(block)
            directory.append((lines[0][0], at, len(block)))
            at, lines = at + len(block), []

        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}.cdx.gz", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.close()
            with system.open_output_stream(f"{path}/{name}.json", compression=None) as f:
                f.write(json.dumps(directory).encode())
            yield _table([(directory[0][0], f"{name}.cdx.gz", f"{name}.json")], PART)

    return run


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write every page as a record under `folder`, with its index.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with the largest id is a
    response and the others revisit it. A null page is an empty payload. Rows without an id are left
    out; ids that repeat must be told apart by the caller.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    rows = rows.where("page_id is not null")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    prints = rows.select("page_id", F.sha1(payload).alias("sha1")).where(F.octet_length(payload) >= revisit_from)
    newest = prints.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = prints.join(newest, "sha1").where("page_id != original").select("page_id", "original")
    rows = with_host_and_path(rows.join(revisits, "page_id", "left"))
    rows = rows.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = rows.select(capture_key().alias("key"), "page_id", "url", "html", "original").mapInArrow(_write(f"{folder}/archive", date), CAPTURES)
    captures.write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange(partitions(spark), "key").sortWithinPartitions("key")
    captures.mapInArrow(_pack_index(f"{folder}/index"), PART).write.parquet(f"{folder}/parts")


class Reader:
    """Finds captures by key: two searches in memory, one block of the index, one record."""

    def __init__(self, folder: str, parts: list[tuple[str, str, str]]):
        self.system, self.path = file_system(folder)
        self.parts, self.firsts = parts, [p[0] for p in parts]
        self.part = self.block = self.archive = None

    def _bytes(self, name: str, start: int, length: int) -> bytes:
        if not self.archive or self.archive[0] != name:
            self.archive = (name, self.system.open_input_file(f"{self.path}/{name}"))
        self.archive[1].seek(start)
        return self.archive[1].read(length)

    def place(self, key: str) -> tuple[str, int, int] | None:
        """File, start and length of a capture's record."""
        i = bisect_right(self.firsts, key) - 1
        if i < 0:
            return None
        if not self.part or self.part[0] != i:
            with self.system.open_input_stream(f"{self.path}/index/{self.parts[i][2]}", compression=None) as f:
                directory = json.loads(f.read())
            self.part = (i, directory, [d[0] for d in directory])
        _, start, length = self.part[1][b := bisect_right(self.part[2], key) - 1]
        if not self.block or self.block[0] != (i, b):
            text = gzip.decompress(self._bytes(f"index/{self.parts[i][1]}", start, length)).decode()
            self.block = ((i, b), {line[0]: line[1:] for line in (x.split("\t") for x in text.split("\n"))})
        found = self.block[1].get(key)
        return found and (found[0], int(found[1]), int(found[2]))

    def read(self, place: tuple[str, int, int]) -> dict:
        return parse_record(gzip.decompress(self._bytes(f"archive/{place[0]}", *place[1:])))


def _read(folder: str, parts: list[tuple[str, str, str]]) -> Callable:
    kind = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder, parts)
        number = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">"))
        for batch in batches:
            places = sorted(p for key in batch.column("key").to_pylist() if (p := reader.place(key)))
            rows = []
            for place in places:
                r = reader.read(place)
                warc, size = r["warc"], int(r["http"]["Content-Length"])
                told = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and (len(r["payload"]) != size or digest(r["payload"]) != told):
                    raise ValueError(f"damaged record at {place}")
                original = warc.get("WARC-Refers-To")
                rows.append((number(warc["WARC-Record-ID"]), size, told, warc["WARC-Type"], original and number(original)))
            yield _table(rows, kind)

    return run


def read_captures(spark: SparkSession, folder: str, pages: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Look pages up by URL and id, read their records and check each payload against its digest.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to; pages that the archive
    lacks give no row.
    """
    parts = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/parts").collect())  # one row per partition of the index
    wanted = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url")).where("page_id is not null")
    wanted = with_host_and_path(wanted)
    wanted = wanted.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))}).select(capture_key().alias("key"))
    wanted = wanted.repartitionByRange(partitions(spark), "key").sortWithinPartitions("key")
    return wanted.mapInArrow(
        _read(folder, parts), "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )
