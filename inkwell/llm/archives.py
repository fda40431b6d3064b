"""Web archives (WARC 1.1): writing pages as records and reading them in sequence.

Each record is a gzip member of its own.  Pages with equal payloads are stored
once; the others become revisit records that refer to it.  The reader inflates a
member piece by piece, follows the declared content length and verifies the
digests, so no more than one record is in memory.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import split_by_ids, stored, table
from inkwell.session import work_dir

# An archive is closed once it is this large.
ARCHIVE_BYTES = 1 << 30
_READ_BYTES = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else _record_id(page_id)),
              ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"), ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _SAME_PAYLOAD)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, name, count = [], None, "", 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    # A repeated task writes other files; only the listed ones count.
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["path", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write a record for each page into archives under ``folder``; returns their ``path`` and ``records``.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``, the payload in
    UTF-8 (null: empty).  Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest ``page_id`` is a response and
    the others are revisits of it.  Rows that repeat its ``page_id`` are responses
    too, as are rows without a ``page_id``.  ``folder`` is a path or URI that
    every executor reaches.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    html = F.coalesce("html", F.lit(""))
    known = stored(pages.where("page_id IS NOT NULL").where(F.octet_length(html) >= least_bytes)
                   .select("page_id", F.sha1(html).alias("digest")), "payloads")
    first = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")) \
        .where("least < refers_to").drop("least")
    revisits = stored(known.join(first, "digest").where("page_id < refers_to")
                      .select("page_id", "digest", "refers_to").distinct(), "revisits")
    some, others = split_by_ids(pages, revisits, "page_id")
    some = some.withColumn("digest", F.sha1(html)).join(revisits, ["page_id", "digest"], "left").drop("digest")
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(some.unionByName(others.withColumn("refers_to", F.lit(None).cast("long")))
                  .mapInArrow(_write(folder, when), "path string, records long"), "archives")


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn; each must be used up before the next."""
    rest = stream.read(_READ_BYTES)
    while rest:
        unpacker = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not unpacker.eof:
                if not rest and not (rest := stream.read(_READ_BYTES)):
                    raise EOFError("the archive ends inside a record")
                yield unpacker.decompress(rest, _READ_BYTES * 16)
                rest = unpacker.unconsumed_tail or unpacker.unused_data

        yield pieces()
        rest = rest or stream.read(_READ_BYTES)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def read_records(stream, payloads: bool = True) -> Iterator[dict]:
    """Read an archive's records in sequence; ``stream`` is a binary file.

    Each has ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits), ``valid`` (whether length and digests are right) and
    ``payload`` unless that is not asked for.  An archive that ends inside a
    record raises an EOFError.
    """
    for member in _members(stream):
        data = b""
        while b"\r\n\r\n" not in data:
            data += next(member)
        head, _, data = data.partition(b"\r\n\r\n")
        warc = _headers(head)
        left = int(warc["content-length"])
        block, body, http, kept, size = hashlib.sha1(), hashlib.sha1(), None, [], 0
        start = b""
        while True:
            part, data = data[:left], data[left:]
            left -= len(part)
            block.update(part)
            if http is None:
                start += part
                if b"\r\n\r\n" in start:
                    lines, _, part = start.partition(b"\r\n\r\n")
                    http = _headers(lines)
            if http is not None:
                body.update(part)
                size += len(part)
                if payloads:
                    kept.append(part)
            if not left:
                break
            data = next(member, b"")
            if not data:
                break
        tail = data + b"".join(member)
        revisit = warc["warc-type"] == "revisit"
        digest = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        told = lambda h: base64.b32encode(h.digest()).decode()
        length = int((http or {}).get("content-length", size))
        valid = not left and tail == b"\r\n\r\n" and warc.get("warc-block-digest", "").removeprefix("sha1:") == told(block) \
            and (revisit or (digest == told(body) and length == size))
        yield {"page_id": _page_id(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
               "record_type": warc["warc-type"], "refers_to": _page_id(warc.get("warc-refers-to")),
               "payload_bytes": length, "payload_digest": digest, "valid": valid} | (
                   {"payload": b"".join(kept)} if payloads else {})


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("valid", pa.bool_()), ("payload", pa.binary())])


def _read(payloads: bool):
    schema = _RECORD if payloads else _RECORD.remove(len(_RECORD) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, own = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(own, compression=None) as stream:
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        size += len(row.get("payload", b"")) + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records of the archives in column ``path``, each archive in one task; see ``read_records``."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, " \
             "payload_digest string, valid boolean" + ", payload binary" * payloads
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(_read(payloads), schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    archives = write_archives(table(spark, data_dir, "pages"), work_dir(spark, "page-archives"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "valid")
