"""Web archives: write pages as WARC files, and normalise archives compressed as one stream.

An archive that is a single gzip stream can only be read from its start.  The normaliser
inflates such a stream once, writes every record as a gzip member of its own and keeps
their offsets in an index beside the archive, so that any record can be read alone.
Records whose payload an earlier page already has become revisits, which hold no payload.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.llm.shared_files import new_file, new_folder, open_file
from access_ledger.llm.words import slices

#: Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 256 << 20
_READ = 1 << 20
_RECORDS = "archive string, position long, page_id long, payload_digest string, payload_bytes long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out, line breaks in values are escaped."""
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', lambda c: f'%{ord(c[0]):02X}', v)}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def _http_head(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def read_record(read) -> tuple[dict[str, str], bytes] | None:
    """The next record's fields and block; ``read(n)`` and ``read(None)`` give n bytes and a line."""
    while (line := read(None)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    fields = {}
    while (line := read(None).rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields, read(int(fields["content-length"]))


class Inflated:
    """Bytes and lines of a gzip file of any number of members, inflated as they are asked for."""

    def __init__(self, source) -> None:
        self.source, self.left, self.at, self.zip = source, b"", 0, zlib.decompressobj(31)

    def _more(self) -> bool:
        packed = self.zip.unconsumed_tail or self.zip.unused_data or self.source.read(_READ)
        if self.zip.eof:
            self.zip = zlib.decompressobj(31)
        if not packed:
            return False
        self.left, self.at = self.left[self.at :] + self.zip.decompress(packed, 4 * _READ), 0
        return True

    def __call__(self, size: int | None) -> bytes:
        while size is None and self.left.find(b"\n", self.at) < 0 or size is not None and len(self.left) - self.at < size:
            if not self._more():
                break
        end = self.at + size if size is not None else self.left.find(b"\n", self.at) + 1 or len(self.left)
        found, self.at = self.left[self.at : end], end
        return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives of one gzip stream each.

    Returns a row per record: ``archive``, ``position`` in it, ``page_id``,
    ``payload_digest`` and ``payload_bytes``.  A null text is an empty payload.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = slices(batches, "html")
        piece = next(pieces, None)
        while piece is not None:
            written, position, rows = 0, 0, []
            with new_file(folder, ".warc.gz") as (out, path):
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                while piece is not None and written < ARCHIVE_BYTES:
                    for page, url, html in zip(*(piece.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                        payload = (html or "").encode()
                        digest = b32encode(sha1(payload).digest()).decode()
                        fields = {
                            "WARC-Type": "response",
                            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                            "WARC-Date": date,
                            "WARC-Target-URI": url,
                            "WARC-Payload-Digest": f"sha1:{digest}",
                            "Content-Type": "application/http; msgtype=response",
                            "Page-ID": None if page is None else str(page),
                        }
                        out.write(packer.compress(record(fields, _http_head(len(payload)) + payload)))
                        rows.append((path, position, page, digest, len(payload)))
                        position, written = position + 1, written + len(payload)
                    piece = next(pieces, None)
                out.write(packer.flush())
            columns = zip(*rows, strict=True)
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _RECORDS.split(", ")])

    return pages.select("page_id", "url", "html").mapInArrow(write, _RECORDS)


def repeated_payloads(records: DataFrame, least_bytes: int) -> DataFrame:
    """The records that repeat a payload: ``archive``, ``position`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes``, the record with the smallest page id (nulls
    last, then the first written) keeps its payload, and the others refer to its page.
    """
    row = F.struct(F.col("page_id").isNull().alias("missing"), "page_id", "archive", "position")
    large = records.filter(F.col("payload_bytes") >= least_bytes)
    first = large.groupBy("payload_digest").agg(F.min(row).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = large.join(first, "payload_digest").filter("archive != first.archive OR position != first.position")
    return again.select("archive", "position", F.col("first.page_id").alias("refers_to"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record; returns ``archive`` and ``index``, the paths of the new files.

    ``archives`` has a path in ``archive`` and in ``revisits`` an array of (``position``,
    ``refers_to``) for the records that become revisits, or null.  The index has a JSON line per
    record: offset, length, type and page id.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                revisits = {x["position"]: x["refers_to"] for x in row["revisits"] or []}
                with open_file(row["archive"]) as source, new_file(folder, ".warc.gz") as (out, archive):
                    with new_file(folder, ".index") as (lines, index):
                        for line in _members(Inflated(source), revisits, out):
                            lines.write(line)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [index]})

    return archives.select("archive", "revisits").mapInArrow(rewrite, "archive string, index string")


def _members(read: Inflated, revisits: dict[int, int | None], out) -> Iterator[bytes]:
    offset = position = 0
    while found := read_record(read):
        fields, block = found
        kept = {k: v for k, v in fields.items() if k not in ("content-length", "warc-block-digest")}
        if position in revisits:
            target = revisits[position]
            kept |= {"warc-type": "revisit", "warc-profile": _PROFILE, "refers-to-page-id": None if target is None else str(target)}
            block = block[: block.index(b"\r\n\r\n") + 4]
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record(kept, block)) + packer.flush()
        out.write(member)
        entry = {"offset": offset, "length": len(member), "type": kept.get("warc-type"), "page_id": kept.get("page-id")}
        yield json.dumps(entry).encode() + b"\n"
        offset, position = offset + len(member), position + 1


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each inflated alone at the offset its index gives.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.
    A revisit's size and digest are those of the payload it refers to.  A payload that does
    not match its digest is an error.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["index"]) as lines, open_file(row["archive"]) as source:
                    entries = map(json.loads, lines.read().splitlines())
                    found = [_digest_row(zlib.decompress(source.read_at(x["length"], x["offset"]), 31)) for x in entries]
                yield pa.RecordBatch.from_pylist(found, schema)

    names = (("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()))
    schema = pa.schema(names)
    return archives.mapInArrow(each, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _digest_row(member: bytes) -> dict:
    at = 0

    def read(size: int | None) -> bytes:
        nonlocal at
        end = member.find(b"\n", at) + 1 if size is None else at + size
        found, at = member[at:end], end
        return found

    fields, block = read_record(read)
    head, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of page {fields.get('page-id')} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": number("refers-to-page-id"),
    }


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages``, normalise the archives and read every record back."""
    folder = new_folder(spark, "warc")
    records = write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/streams").checkpoint()
    again = repeated_payloads(records, least_bytes=0)
    revisits = again.groupBy("archive").agg(F.collect_list(F.struct("position", "refers_to")).alias("revisits"))
    archives = records.select("archive").distinct().join(revisits, "archive", "left")
    archives = archives.repartition(max(1, 2 * archives.count()), "archive")  # a task for each archive or few
    return read_archives(normalise(archives, f"{folder}/records").checkpoint())
