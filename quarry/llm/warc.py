"""WARC archives: writing, normalising whole-file gzip streams, and reading by offset index.

Some crawlers compress an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a file once, as a stream, writes every record as a gzip member of its own and
puts a sidecar index of member offsets beside it; any record can then be read alone.

Files are reached through Arrow's file systems, so a folder may be on local disk or in an object store.
A task writes under a name of its own, and only the names of finished tasks are passed on: a task that
runs again leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedIOBase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize, shuffle_partitions

ARCHIVE_BYTES = 32 << 20
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response, or a revisit of page ``refers_to`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    fields["WARC-Payload-Digest"] = _digest(payload)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def _header(stream: BufferedIOBase) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header block and its fields, or None at the end of the archive."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {first[:40]!r}")
    raw, fields = [first], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw.append(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` rows as whole-file gzip archives; returns their paths.

    An archive is closed once it holds ``ARCHIVE_BYTES``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, size = None, "", 0

        def finished() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

        for batch in batches:
            for page, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                if out is None:
                    name, size, packer = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(6, wbits=31)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                out.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return records.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "archive string")


def normalise_archive(store: fs.FileSystem, source: str, target: str) -> int:
    """Rewrite one gzipped archive with a member per record, and ``target``.idx with a line per member.

    An index line is a JSON object with offset, length, type and record id. The archive is inflated once and
    never held as a whole; an archive that has members already comes out the same. Returns the records written.
    """
    count = offset = 0
    with (gzip.GzipFile(fileobj=store.open_input_stream(source, compression=None)) as stream,
          store.open_output_stream(target, compression=None) as out, store.open_output_stream(f"{target}.idx") as index):
        while head := _header(stream):
            raw, fields = head
            packer, left = zlib.compressobj(6, wbits=31), int(fields["content-length"])
            out.write(packer.compress(raw))
            while left:
                if not (data := stream.read(min(CHUNK, left))):
                    raise EOFError(f"{source} ends within a record")
                left -= len(data)
                out.write(packer.compress(data))
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            end = out.tell()
            line = {"offset": offset, "length": end - offset, "type": fields.get("warc-type"), "id": fields.get("warc-record-id")}
            index.write(json.dumps(line).encode() + b"\n")
            offset, count = end, count + 1
    return count


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise the ``archive`` files of folder ``source`` into ``target``; returns new names and record counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(source)
        out = fs.FileSystem.from_uri(target)[1]
        store.create_dir(out, recursive=True)
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                count = normalise_archive(store, f"{root}/{archive}", f"{out}/{name}")
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["archive", "records"])

    return archives.mapInArrow(run, "archive string, records long")


def read_member(data: bytes) -> dict:
    """Fields and payload of one gzip member: what an index entry's offset and length select."""
    raw = zlib.decompress(data, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return fields | {"payload": payload, "payload-length": length}


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, member by member along the index.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``. Length and digest are
    those of the full payload, also for revisits, whose ``payload`` is null. A response that does not match
    its digest is an error.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with store.open_input_stream(f"{root}/{name}.idx") as stream:
                    entries = [json.loads(x) for x in stream.read().splitlines()]
                rows, size = [], 0
                with store.open_input_file(f"{root}/{name}") as archive:
                    for entry in entries:
                        found = read_member(archive.read_at(entry["length"], entry["offset"]))
                        revisit, digest = found["warc-type"] == "revisit", found["warc-payload-digest"]
                        if not revisit and _digest(found["payload"]) != digest:
                            raise ValueError(f"damaged payload in {name} at {entry['offset']}")
                        rows.append((_page(found["warc-record-id"]), found.get("warc-target-uri"), found["warc-type"],
                                     _page(found.get("warc-refers-to")), found["payload-length"],
                                     base64.b32decode(digest.removeprefix("sha1:")).hex(), None if revisit else found["payload"]))
                        size += len(found["payload"])
                        if size > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds.values())], list(kinds))
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds.values())], list(kinds))

    return archives.select("archive").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, refers_to`` of pages with ``html``; a null page is an empty payload.

    Of equal payloads of at least ``min_bytes``, that with the largest ``page_id`` is kept, and the others refer
    to it. Rows that repeat this id are all kept; a null id never refers or is referred to.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= min_bytes)
    copied = digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("page_id").alias("n")).where("n > 1").drop("n")
    digest = F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload"))
    return rows.withColumn("digest", digest).join(copied, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("first"), F.col("first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to WARC archives under ``folder``, normalise these, and return all records read back.

    Without ``folder``, a new one is made under the shared checkpoint folder. See ``with_revisits`` for nulls,
    copies and ties, and ``read_records`` for the columns. An empty table gives no archive and no rows.
    """
    spark = pages.sparkSession
    folder = folder or fresh_path(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    whole, single = f"{folder}/whole", f"{folder}/records"
    tasks = shuffle_partitions(spark)
    written = materialize(write_archives(with_revisits(pages), whole), "archive-names")
    normal = materialize(normalise(written.repartition(tasks), whole, single), "record-archives")
    return read_records(normal.repartition(tasks), single)
