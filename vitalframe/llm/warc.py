"""Web archives (WARC) in which each payload is stored once and repeated captures refer to it."""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.storage import open_store, saved
from vitalframe.session import read_table, work_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = re.compile(r"<urn:x-page:(-?\d+)>")


def _record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", compresslevel=6)


def _name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid4()}>" if page_id is None else f"<urn:x-page:{page_id}>"


def write_archives(pages: DataFrame, folder: str, min_payload_bytes: int = 0) -> list[str]:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``folder``.

    Only payload digests are grouped: of the pages with equal payloads of at least ``min_payload_bytes`` bytes, the one
    with the largest ``page_id`` becomes a response and all others become revisit records that refer to it and carry no
    payload. Smaller payloads are all responses. All headers are written anew. Null ``html`` is an empty payload. A page
    without an id gets a random record name; rows that repeat a page are written alike; a page without a ``url`` has its
    record name as target. Other columns are ignored.

    Returns the names of the files. Each attempt of a task writes a file of its own, and only files of finished tasks
    are returned. An empty table gives none.
    """
    store, path = open_store(folder)
    store.create_dir(path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = digested.where(F.octet_length("payload") >= min_payload_bytes)
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    # Saved, so that Spark knows its size: while it is small, the payloads needn't be moved to join it.
    originals = saved(originals.where("copies > 1").drop("copies"), "repeated-payloads")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, out = f"{uuid4().hex}.warc.gz", None
        for batch in batches:
            for page_id, url, body, digest, original in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "original")), strict=True):
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": _name(None), "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                page_id, url, body, original = page_id.as_py(), url.as_py(), body.as_py(), original.as_py()
                headers = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": _name(page_id),
                    "WARC-Date": date,
                    "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url) if url else _name(page_id).strip("<>"),
                    "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest.as_py())).decode(),
                    "Content-Type": "application/http; msgtype=response",
                }
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                if original is None or original == page_id:
                    block += body
                else:
                    headers |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": _name(original)}
                out.write(_record(headers, block))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return [r["name"] for r in digested.join(originals, "digest", "left").mapInArrow(write, "name string").collect()]


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open, decompressed archive."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = source.read(int(headers["content-length"]))
        if source.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record breaks off")
        yield headers, block


def read_archives(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The captures in the named WARC files: a row for each response and revisit record.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1 in base32; checked against the payload where
    the record has one), ``record_type`` and ``refers_to`` (page id; null for responses).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(f"{path}/{names[number]}", compression=None) as raw, gzip.open(raw) as source:
                for headers, block in read_records(source):
                    kind = headers["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
                    size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)[1])
                    page, original = _NAME.fullmatch(headers["warc-record-id"]), _NAME.fullmatch(headers.get("warc-refers-to", ""))
                    rows.append((int(page[1]) if page else None, headers["warc-target-uri"], size, digest, kind, int(original[1]) if original else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=columns)

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(read, schema)


def write_and_read_archives_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in ``folder`` without repeated payloads and list the records from the archives."""
    out = work_dir(spark, "archives")
    names = write_archives(read_table(spark, folder, "pages"), out)
    return read_archives(spark, out, names).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
