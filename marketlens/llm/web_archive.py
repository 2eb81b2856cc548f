"""Write pages to WARC archives packaged as ZIP files, and read single records back.

An archive is a ZIP file with two stored (not deflated) members: ``archive/data.warc.gz``
holds one gzip member per record, and ``indexes/index.jsonl`` the place of every
record. Since members are stored, a record is a byte range of the ZIP file. The reader
parses the ZIP directory from the end of the file, ZIP64 fields included, finds where
the members lie, and reads index entries and records by range. Nothing is extracted.

Of pages with equal payloads of at least ``least_bytes`` the one with the smallest
``page_id`` is written in full and the others refer to it; smaller payloads are always
written in full. Null pages have an empty payload, null URLs an empty target. Rows that
repeat a ``page_id`` are written each; extra columns are ignored. Archives are opened
through ``pyarrow.fs``, so they may lie in any store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_TASKS = 10_000
ARCHIVE_BYTES = 64 << 20  # payload bytes after which a task starts its next archive


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record with its HTTP headers; a revisit holds the headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record, its HTTP headers and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {**fields, "http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


class ArchiveWriter:
    """Writes records and their index into one ZIP file, as a stream."""

    def __init__(self, out: BinaryIO):
        self.zip = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index, self.at = [], 0

    def add(self, record: bytes, page_id: int) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.member.write(packed)
        self.index.append(json.dumps({"page_id": page_id, "offset": self.at, "length": len(packed)}))
        self.at += len(packed)

    def close(self) -> None:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member, from the ZIP file's directories."""
    tail_at = max(0, size - 65_557 - 20)  # longest comment, end record and ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, e = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while e + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, e)
            if tag == 1:  # ZIP64: only the fields that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            e += 4 + n
        if method == 0:
            file.seek(header)
            members[name] = header + 30 + sum(struct.unpack_from("<HH", file.read(30), 26)), packed
        at += 46 + n_name + n_extra + n_note
    return members


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``. Returns one row
    per archive, ``path`` and ``records``; store it, since every evaluation writes anew.
    A task that is run again writes new files, and only those it returns count."""
    payload = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    firsts = (pages.where(F.octet_length(payload) >= least_bytes).groupBy(F.sha1(payload.cast("binary")).alias("digest"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    long_enough = F.octet_length(payload) >= least_bytes
    refers = F.when(long_enough & (F.col("first") != F.col("page_id")), F.col("first"))
    rows = marked.join(firsts, "digest", "left").select("page_id", "url", "html", refers.cast("string").alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        writer = out = path = None
        done, size = [], 0

        def finish() -> None:
            writer.close()
            out.close()
            done.append((f"{folder}/{path}", len(writer.index)))

        for batch in batches:
            for page, url, html, first in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if writer is None:
                    path, size = f"{uuid.uuid4().hex}.wacz", 0
                    out = store.open_output_stream(f"{root}/{path}")
                    writer = ArchiveWriter(out)
                body = (html or "").encode()
                writer.add(warc_record(int(page), url, body, int(first) if first else None), int(page))
                size += len(body)
                if size >= ARCHIVE_BYTES:
                    finish()
                    writer = None
        if writer is not None:
            finish()
        yield pd.DataFrame(done, columns=["path", "records"])

    return rows.mapInPandas(run, "path string, records long")


def archive_index(archives: DataFrame) -> DataFrame:
    """Byte ranges of all records in the archives at ``path``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = stored_members(file, file.size())
                base, (start, length) = members[RECORDS][0], members[INDEX]
                file.seek(start)
                entries = pd.read_json(io.BytesIO(file.read(length)), lines=True, dtype="int64") if length else None
            if entries is not None:
                yield pd.DataFrame({"path": path, "start": base + entries["offset"], "length": entries["length"]})

    return archives.select("path").mapInPandas(run, "path string, start long, length long")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records at ``path``, ``start``, ``length`` by range. The digest of a
    response is taken from what was read and must equal the recorded one. Without
    ``payloads``, ``html`` is null."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, ranges in batch.groupby("path"):
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(name) as file:
                    for start, length in zip(ranges["start"], ranges["length"]):
                        record = parse_record(gzip.decompress(file.read_at(int(length), int(start))))
                        digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                        response = record["WARC-Type"] == "response"
                        if response and payload_digest(record["payload"]) != digest:
                            raise ValueError(f"damaged record at {start} in {path}")
                        number = lambda field: int(record[field][len("<urn:page:"):-1])
                        rows.append((number("WARC-Record-ID"), record["WARC-Target-URI"], int(record["http"]["Content-Length"]),
                                     digest, record["WARC-Type"], None if response else number("WARC-Refers-To"),
                                     record["payload"].decode() if response and payloads else None))
                out = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"], dtype=object)
                yield out.astype({"page_id": "int64", "payload_bytes": "int64", "refers_to": "Int64"})

    return index.mapInPandas(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, html string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back record by record."""
    work = Workspace(spark, "web-archive")
    written = work.save(write_archives(spark.read.parquet(table_file(folder, "pages")), work.uri("archives")), "written")
    tasks = min(max(written.count(), 1), MOST_TASKS)  # stated, since adaptive execution merges short lists of paths
    return read_records(archive_index(written.repartition(tasks)), payloads=False).drop("url", "html")
