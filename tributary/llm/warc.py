"""Web archives: pages as WARC records inside ZIP packages, and record-wise reading without extraction."""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.batches import slices
from tributary.session import new_run_dir, reliable
from tributary.sources.tables import read_table

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdx"
MAX_ARCHIVE_BYTES = 256 << 20
# Tasks that may share the pages of one payload.
PAYLOAD_PARTS = 1024
RECORD_SCHEMA = ("record_id string, target_uri string, record_type string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


class ZipPackage:
    """The members of a ZIP file in any storage, found through its directory and read by byte range."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.members = source, {}
        size = source.size()
        tail_at = max(0, size - 66_000)  # the longest comment and the records before it
        tail = self.at(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no ZIP directory found")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        locator = end - 20
        if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
            record = self.at(struct.unpack_from("<Q", tail, locator + 8)[0], 56)
            if record[:4] != b"PK\x06\x06":
                raise ValueError("the ZIP64 directory is not where its locator points")
            count, length, start = struct.unpack_from("<QQQ", record, 32)
        self.parse(self.at(start, length), count)

    def at(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def parse(self, directory: bytes, count: int) -> None:
        at = 0
        for _ in range(count):
            flags, method = struct.unpack_from("<HH", directory, at + 8)
            packed, size = struct.unpack_from("<II", directory, at + 20)
            n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
            header = struct.unpack_from("<I", directory, at + 42)[0]
            name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
            extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
            while len(extra) >= 4:
                kind, length = struct.unpack_from("<HH", extra)
                if kind == 1:  # 64-bit values for the fields that are full, in this order
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                extra = extra[4 + length:]
            self.members[name] = (header, packed, method)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a stored member from ``offset`` on, all of it by default."""
        header, size, method = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        n_name, n_extra = struct.unpack_from("<HH", self.at(header + 26, 4))
        length = size - offset if length is None else min(length, size - offset)
        return self.at(header + 30 + n_name + n_extra + offset, length)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit record that keeps the headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(uri, safe='%/:?#[]@!$&()*+,;=~') if uri else f'urn:page:{record_id}'}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of RECORD_SCHEMA; a revisit has no payload, so its digest and length come from its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    name = lambda key: fields[key][len("<urn:page:"):-1] if key in fields else None
    if fields["WARC-Type"] == "revisit":
        length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        return (name("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", name("WARC-Refers-To"),
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, None)
    return (name("WARC-Record-ID"), fields["WARC-Target-URI"], "response", None, digest(payload), len(payload), payload)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record for every page into ZIP packages below ``folder``; returns their ``path`` and ``records``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id
    is a response record and the others are revisit records that refer to it.  A null payload is an
    empty one; rows repeated with the largest id are all responses; rows without an id are records
    named ``None`` that no record refers to.  Other columns are left out.

    Every task writes its own files under names used once, so a task that runs again leaves the
    archives of the first try aside: only those in the result count.  ``folder`` must be shared.
    """
    key, part = F.sha1(F.encode("payload", "utf-8")).alias("key"), F.pmod(F.xxhash64("id"), F.lit(PAYLOAD_PARTS)).alias("part")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    # The pages of a very common payload, such as the empty one, are dealt into parts, and only digests and the
    # largest ids of the parts meet in one place.
    parts = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(key, part).agg(F.max("id").alias("latest"), F.count("*").alias("n"))
    same = Window.partitionBy("key")
    repeated = (parts.select("key", "part", F.max("latest").over(same).alias("latest"), F.sum("n").over(same).alias("n"))
                .where("n > 1 and latest is not null").drop("n"))
    marked = (rows.select("*", key, part).join(repeated, ["key", "part"], "left")
              .select(F.col("id").cast("string").alias("id"), "url", "payload",
                      F.when(~F.col("latest").eqNullSafe(F.col("id")), F.col("latest")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        row = next(rows, None)
        while row:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA_MEMBER, "w", force_zip64=True) as data:
                    while row and at < MAX_ARCHIVE_BYTES:
                        record = gzip.compress(record_bytes(
                            str(row["id"]), row["url"], row["refers_to"], row["payload"].encode(), date), 1)
                        data.write(record)
                        index.append(f"{at} {len(record)}")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return reliable(marked.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the ZIP packages named in column ``path``, with the columns of RECORD_SCHEMA.

    The index member of a package says where each record lies; records are read by their range and
    nothing is extracted.  With ``payloads`` off, the payload column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                package, rows, held = ZipPackage(source), [], 0
                for line in io.BytesIO(package.read(INDEX_MEMBER)):
                    offset, length = map(int, line.split())
                    row = parse_record(gzip.decompress(package.read(DATA_MEMBER, offset, length)))
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(row[-1] or b"") if payloads else 100
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    return archives.select("path").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page below the shared work folder and list its record as read back from there."""
    folder = new_run_dir(spark, "warc")
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(archives, payloads=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
