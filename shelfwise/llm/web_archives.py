"""Web pages as WARC records inside ZIP packages, read by range without unpacking.

A package is a ZIP file whose members are stored as they are: an archive of
gzipped WARC records and an index that says where each record lies. Readers
take the file's central directory (with its ZIP64 extension where counts or
offsets need it), find the members, and read only the bytes of each record.
Pages whose payload another page already has become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import store
from shelfwise.session import run_dir, ship_code

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed when its records reach this many bytes.
PACKAGE_BYTES = 16 << 20
#: Shorter payloads are stored with every page.
LEAST_REVISIT_BYTES = 100


@dataclass(frozen=True)
class Member:
    """Where the bytes of a stored member lie in its package."""

    offset: int
    size: int


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pa.fs.LocalFileSystem(), path)


def _central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Offset and size of the central directory, from the records at the end of the file."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, offset = struct.unpack_from("<10xHII", tail, end)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 end record is missing")
        (end64,) = struct.unpack_from("<8xQ", locator)
        length, offset = struct.unpack_from("<40xQQ", file.read_at(56, end64))
    return offset, length


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file that are stored without compression, by name."""
    offset, length = _central_directory(file)
    entries, at, members = file.read_at(length, offset), 0, {}
    while at < length:
        (method, packed, size, name_size, extra_size, comment_size, start) = struct.unpack_from("<4x6xH8xIIHHH8xI", entries, at)
        name = entries[at + 46 : at + 46 + name_size].decode()
        extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the values that didn't fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                size = next(wide) if size == 0xFFFFFFFF else size
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                start = next(wide) if start == 0xFFFFFFFF else start
            extra = extra[4 + width :]
        if method == 0:
            local = struct.unpack_from("<26xHH", file.read_at(30, start))
            members[name] = Member(start + 30 + sum(local), size)
        at += 46 + name_size + extra_size + comment_size
    return members


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode() if row["refers_to"] is None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    url = None if row["url"] is None else row["url"].replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": None if row["page_id"] is None else f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:page:{row['refers_to']}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + http.encode() + payload + b"\r\n\r\n", compresslevel=1, mtime=0)


def _parsed(record: bytes, payloads: bool) -> dict:
    raw = gzip.decompress(record)
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {
        "page_id": _page_of(fields.get("WARC-Record-ID")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": payload.decode() if payloads and not revisit else None,
    }


def _page_of(urn: str | None) -> str | None:
    return urn and urn.removeprefix("<urn:page:").removesuffix(">")


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages`` with payload size and digest, and in ``refers_to`` the page that has the payload already.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one of
    smallest page_id keeps it. Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")
    )
    long = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    firsts = long.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = long.join(firsts.drop("n"), "payload_digest").where("page_id != refers_to").distinct()
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``with_revisits(pages)`` into packages below ``folder``.

    Returns the ``path`` and ``records`` of each package. Every attempt of a
    task writes files of its own, so those that a lost task leaves behind are
    in no list and do no harm.
    """
    ship_code(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        files.create_dir(base, recursive=True)
        records, index, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{base}/{name}") as out:
                packed = io.BytesIO()
                with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as package:
                    package.writestr(ARCHIVE, b"".join(records))
                    package.writestr(INDEX, "\n".join(index))
                out.write(packed.getbuffer())
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                records.append(_record(row, date))
                index.append(json.dumps({"page": row["page_id"], "offset": size, "length": len(records[-1])}))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield close()
                    records, index, size = [], [], 0
        if index:
            yield close()

    return store(pages.mapInArrow(write, "path string, records bigint"), "web_packages")


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages at ``path``, each read by its range.

    Returns ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload``, which is null for revisits and where ``payloads`` is off.
    Line breaks in a URL come back percent-encoded.
    """
    ship_code(packages.sparkSession)
    schema = pa.schema(
        [(n, pa.string()) for n in ("page_id", "url", "record_type", "refers_to")]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch["path"]):
            files, name = _file_system(path)
            with files.open_input_file(name) as file:
                members = stored_members(file)
                archive, index = members[ARCHIVE], members[INDEX]
                lines = file.read_at(index.size, index.offset).decode().splitlines()
                for at in range(0, len(lines), 500):
                    places = [json.loads(line) for line in lines[at : at + 500]]
                    rows = [_parsed(file.read_at(p["length"], archive.offset + p["offset"]), payloads) for p in places]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    columns = "page_id string, url string, record_type string, refers_to string"
    # a task for each package; without their number, tasks would follow the size of the list of paths
    spread = packages.select("path").repartition(max(1, packages.count()))
    return spread.mapInArrow(read, f"{columns}, payload_bytes bigint, payload_digest string, payload string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) as packages in the shared work folder; returns their list."""
    return write_packages(with_revisits(pages), run_dir(pages.sparkSession, "web_archives"))
