"""Web archives (WARC 1.1): writing pages with revisit records, and reading damaged archives.

The reader checks every record. After a failed check it looks for the next gzip member or version
line that begins a valid record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.tables import open_store, stored

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = (
    "archive string, offset bigint, length bigint, damage string, record_id string, record_type string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)
#: Where a record may begin: a gzip member, or a version line of an uncompressed archive.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
BLOCK = 4 << 20
LONGEST_HEADER = 1 << 20


class Damaged(Exception):
    """A record failed a check."""


class Record(NamedTuple):
    """Named fields of a record (lower-case names), its block, and where it ends in the file."""

    fields: dict[str, str]
    block: bytes
    end: int


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own; fields without a value are left out."""
    lines = [f"{k}: {re.sub('[\\x00-\\x1f]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A page as a response, or as a revisit of page ``first`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT}
    return format_record(fields, http.encode() + (payload if first is None else b""))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write every page to archives in a new ``folder`` and return the table of archives.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is a response and the others revisit it. A null payload is empty, a null url is left out, a
    page without an id is always a response, and rows that repeat the smallest id are responses
    too. Each task writes archives of about ``archive_bytes``; a retried task writes new ones, and
    only those in the returned table count.
    """
    spark = pages.sparkSession
    payload = F.coalesce(pages[html_column], F.lit(""))
    rows = pages.select(
        pages[id_column].alias("page_id"), pages[url_column].alias("url"), payload.alias("html")
    ).withColumn("digest", F.sha1("html"))
    # Only digests that occur again are joined. They are stored first, because adaptive execution
    # splits a frequent digest only if neither side of the join is an aggregate.
    repeated = stored(
        rows.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1"),
        "repeated-payloads",
    )
    first = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    roles = rows.join(repeated, "digest", "left").select("page_id", "url", "html", first.alias("first_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, done = None, []
        for batch in batches:
            for page_id, url, html, first_id in zip(*(batch[c].astype(object) for c in batch)):
                if out is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, path = open_store(name)
                    out = store.open_output_stream(path, compression=None)
                    out.write(format_record({"WARC-Type": "warcinfo", "WARC-Date": date}, b"format: WARC/1.1\r\n"))
                numbers = [None if pd.isna(x) else int(x) for x in (page_id, first_id)]
                out.write(page_record(numbers[0], url, html.encode(), numbers[1], date))
                if out.tell() >= archive_bytes:
                    out.close()
                    done, out = [*done, name], None
        if out is not None:
            out.close()
            done.append(name)
        yield pd.DataFrame({"archive": done}, dtype=object)

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    roles.mapInPandas(write, "archive string").write.parquet(f"{folder}/archives")
    return spark.read.schema("archive string").parquet(f"{folder}/archives")


class Archive:
    """Reads records at any place of a file, a few MB at a time."""

    def __init__(self, source: BinaryIO):
        self.source, self.size = source, source.seek(0, 2)
        self.start, self.data = 0, b""

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``at``."""
        if at < self.start or at + n > self.start + len(self.data):
            self.source.seek(at)
            self.start, self.data = at, self.source.read(max(n, BLOCK))
        return self.data[at - self.start : at - self.start + n]

    def member(self, at: int) -> tuple[bytes, int]:
        """The content of the gzip member at ``at`` and the member's end."""
        unpack, parts, end = zlib.decompressobj(31), [], at
        while not unpack.eof:
            if not (data := self.read(end, 1 << 14)):
                raise Damaged("cut off in a gzip member")
            try:
                parts.append(unpack.decompress(data))
            except zlib.error as error:
                raise Damaged("bad gzip member") from error
            end += len(data)
            if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                raise Damaged("no version line")
        return b"".join(parts), end - len(unpack.unused_data)

    def record(self, at: int) -> Record:
        """The record that begins at ``at``; Damaged if any check fails."""
        packed = self.read(at, 2) == b"\x1f\x8b"
        text, end = self.member(at) if packed else (self.read(at, LONGEST_HEADER), at)
        head, blank, block = text.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/") or not blank:
            raise Damaged("no version line or no end of the header")
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        if not fields.get("content-length", "").isdecimal():
            raise Damaged("no content length")
        n = int(fields["content-length"])
        if not packed:
            begin = at + len(head) + 4
            if begin + n + 4 > self.size:
                raise Damaged("cut off in a record")
            block, end = self.read(begin, n + 4), begin + n + 4
        if len(block) != n + 4 or not block.endswith(b"\r\n\r\n"):
            raise Damaged("wrong content length")
        found = Record(fields, block[:-4], end)
        digest = fields.get("warc-payload-digest", "")
        if fields.get("warc-type") == "response" and digest.startswith("sha1:"):
            if payload_digest(payload_of(found)[0]) != digest[5:]:
                raise Damaged("wrong payload digest")
        return found

    def next_start(self, after: int) -> int:
        """Where the next valid record begins, or the file's end."""
        at = after
        while at < self.size:
            data = self.read(at, BLOCK)
            for found in START.finditer(data):
                try:
                    self.record(at + found.start())
                    return at + found.start()
                except Damaged:
                    continue
            at += max(1, len(data) - 9)  # a start may lie across two blocks
            if len(data) < 10:
                break
        return self.size

    def records(self) -> Iterator[tuple[int, int, Record | str]]:
        """Offset, length and record, or the reason of a gap, over the whole file."""
        at = 0
        while at < self.size:
            try:
                found = self.record(at)
                end = found.end
            except Damaged as damage:
                found, end = str(damage), self.next_start(at + 1)
            yield at, end - at, found
            at = end


def payload_of(record: Record) -> tuple[bytes, int]:
    """A record's payload and the length of the full payload, which a revisit only states."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return record.block, len(record.block)
    head, _, body = record.block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    revisit = record.fields.get("warc-type") == "revisit"
    return body, int(stated[1]) if revisit and stated else len(body)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives named in the column ``archive``, damaged stretches included.

    A row with ``damage`` is a gap: bytes from ``offset`` on that hold no valid record, and why the
    record there failed. The other columns are null in it. One task reads one archive as a stream,
    one record in memory at a time.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ.split(", ")]
        for archive in (a for batch in batches for a in batch["archive"]):
            store, path = open_store(archive)
            with store.open_input_file(path) as source:
                rows, held = [], 0
                for offset, length, found in Archive(source).records():
                    if isinstance(found, str):
                        rows.append((archive, offset, length, found, *[None] * 7))
                    else:
                        get, (payload, n) = found.fields.get, payload_of(found)
                        digest = get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload)
                        told = (get("warc-record-id"), get("warc-type"), get("warc-refers-to"), get("warc-target-uri"))
                        kept = payload if with_payload and get("warc-type") != "revisit" else None
                        rows.append((archive, offset, length, None, *told, digest, n, kept))
                        held += len(kept or b"")
                    if len(rows) >= 5_000 or held > BLOCK:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return archives.select("archive").repartition(max(1, archives.count())).mapInPandas(read, READ)
