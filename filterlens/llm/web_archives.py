"""Web archives in ZIP packages: writing them, and reading single records without unpacking.

A package holds the records as one stored member, each record compressed by itself, and an
index of their places as another. A reader finds both members through the archive's
central directory, ZIP64 extensions included, and then fetches the byte range of each
record that it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import read, store
from filterlens.session import work_dir

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
LEAST_REVISIT = 1000
PACKAGE_BYTES = 64 << 20
STRETCH_BYTES = 1 << 18
DATE = "2000-01-01T00:00:00Z"
READ_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response, or a revisit of the record ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{quote(record_id, safe='')}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "") + "%")
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:record:{quote(refers_to, safe='')}>"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``READ_SCHEMA`` from an uncompressed record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    lengths = [int(v) for k, _, v in (line.partition(":") for line in http.decode("latin-1").split("\r\n")) if k.lower() == "content-length"]
    revisit = fields["warc-type"] == "revisit"

    def name(value: str | None) -> str | None:
        return None if value is None else unquote(value.removeprefix("<urn:record:").removesuffix(">"))

    return {
        "record_id": name(fields["warc-record-id"]),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": name(fields.get("warc-refers-to")),
        "payload_bytes": lengths[0] if revisit else len(payload),
        "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


class Package:
    """Writes records and their index into one archive file."""

    def __init__(self, path: str) -> None:
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.path, self.size, self.index = path, 0, []
        self.file = system.open_output_stream(name)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record_id: str, data: bytes) -> None:
        packed = gzip.compress(data, 6, mtime=0)
        self.index.append(json.dumps({"id": record_id, "offset": self.size, "length": len(packed)}))
        self.member.write(packed)
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member lies: offset and length, from the central directory."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, k = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, size_ = struct.unpack_from("<HH", extra, k)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{size_ // 8}Q", extra, k + 4))
                whole, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (whole, packed, offset))
            k += 4 + size_
        if method == 0:
            file.seek(offset)
            local = struct.unpack("<HH", file.read(30)[26:30])
            found[name] = (offset + 30 + sum(local), packed)
        at += 46 + name_size + extra_size + note_size
    return found


def _writer(folder: str, package_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt writes new files; only those of the one that ends are listed.
                package = package or Package(f"{folder}/{uuid4().hex}.wacz")
                package.add(row["record_id"], record(**row))
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str = "url", payload_col: str = "html", least_revisit: int = LEAST_REVISIT, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for every row into packages under ``folder``; returns their ``path`` and ``records``.

    Payloads are the texts in UTF-8 (null is empty). Of rows with equal payloads of at
    least ``least_revisit`` bytes the one with the largest id is a response and the others
    refer to it; rows that repeat the largest id are responses too. A null id is the
    smallest and is written as an empty one. ``folder`` must be open to all executors.
    """
    id_ = F.col(f"`{id_col}`")
    payload = F.encode(F.coalesce(F.col(f"`{payload_col}`"), F.lit("")), "UTF-8")
    rows = pages.select(id_.alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.filter(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    joined = rows.join(first, "digest", "left")
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    records = joined.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "url", "payload", "digest", refers.alias("refers_to"))
    return store(records.mapInArrow(_writer(folder, package_bytes), "path string, records long"), "packages")


def indexed_records(file: BinaryIO, found: dict[str, tuple[int, int]]) -> list[tuple[int, int]]:
    """Offset and length of every record, from all indexes of a package.

    An index line ends in a JSON object with the record's place and, if there are several
    archives, the name of the one that it is in. Indexes may be compressed.
    """
    archives = {name.removeprefix("archive/"): start for name, (start, _) in found.items() if name.startswith("archive/")}
    places = []
    for name, (start, size) in sorted(found.items()):
        if name.startswith("indexes/"):
            file.seek(start)
            data = file.read(size)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).decode().splitlines():
                if "{" in line:
                    entry = json.loads(line[line.index("{") :])
                    if "offset" in entry:
                        archive = archives[entry["filename"]] if "filename" in entry else min(archives.values())
                        places.append((archive + int(entry["offset"]), int(entry["length"])))
    return places


def _read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = _open(path)
            with system.open_input_file(name) as file:
                places = indexed_records(file, members(file, file.size()))
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(places)), *[pa.array([p[k] for p in places], pa.int64()) for k in (0, 1)]], ["path", "offset", "length"])


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = file = None
    names = [f.split()[0] for f in READ_SCHEMA.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    for batch in batches:
        rows, held = [], 0
        for place in batch.to_pylist():
            if place["path"] != path:
                path = place["path"]
                system, name = _open(path)
                file = system.open_input_file(name)
            file.seek(place["offset"])
            rows.append(parse_record(gzip.decompress(file.read(place["length"]))))
            held += len(rows[-1]["payload"] or b"")
            if held > 16 << 20:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types, strict=True))))
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types, strict=True))))


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in ``path``: id, type, url, what it refers to, and its payload.

    Length and digest are those of the full payload, also for revisits, whose payload is
    null. Records are spread over tasks by their place, so one large package is read by many.
    """
    places = store(packages.select("path").mapInArrow(_read_index, "path string, offset long, length long"), "record_places")
    # The list of places is small, so the number of tasks must follow what they will read.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(size // PACKAGE_BYTES, packages.sparkSession.sparkContext.defaultParallelism)
    spread = places.repartition(tasks, F.col("path"), F.floor(F.col("offset") / STRETCH_BYTES)).sortWithinPartitions("path", "offset")
    return spread.mapInArrow(_read_records, READ_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record says after writing all pages to archives and reading them back."""
    folder = f"{work_dir(spark, 'llm')}/archives-{uuid4().hex}"
    packages = write_archives(read(spark, root, "pages"), folder, "page_id")
    rows = read_archives(packages)
    return rows.select(F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
