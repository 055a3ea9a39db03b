"""Web archives in WARC format, with an index written before anything is read.

Writers put one compressed member per record into archives below a shared
folder and return, for each record, its file, offset, length, URL and digest.
Readers take any selection of that index, sort it by place, join neighbouring
byte ranges into few large reads and cut the records out of them.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage import snapshot

INDEX = "file string, offset bigint, length bigint, url string, digest string, record_id string"
_ARCHIVE_BYTES = 1 << 30
_READ_BYTES = 8 << 20
_GAP_BYTES = 64 << 10
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_STRETCH = 64 << 20  # bytes of an archive that one task reads


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_bytes(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP head and leaves its payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers of a record, with `payload` (None for a revisit) and `payload_bytes`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    record = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(record["Content-Length"])].partition(b"\r\n\r\n")
    record["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    record["payload"] = None if record["WARC-Type"] == "revisit" else payload
    return record


def _written_to(folder: str, date: str):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _opened(folder)
        archive, path, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page, url, payload, refers_to in zip(*(batch[c] for c in ("page", "url", "payload", "refers_to"))):
                    if archive is None or offset > _ARCHIVE_BYTES:
                        if archive is not None:
                            archive.close()
                        # A new name for each attempt: the index only lists files of tasks that finished.
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        path = f"{folder}/{name}"
                        archive = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = bytes(payload)
                    member = gzip.compress(record_bytes(page, url, payload, refers_to, date), 6, mtime=0)
                    archive.write(member)
                    rows.append((path, offset, len(member), url, hashlib.sha1(payload).hexdigest(), page))
                    offset += len(member)
                if rows:
                    yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest", "record_id"])
        finally:
            if archive is not None:
                archive.close()

    return each


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit: int = 1000,
) -> DataFrame:
    """Write a record for each page below `folder` and return the index.

    `folder` must be new and reachable by every worker. Of pages with equal
    payloads of at least `least_revisit` bytes, the one with the largest id is a
    response and the others revisit it; all else is written in full, pages
    without an id included. A null payload is empty. Pages that repeat an id get
    a record each. The index is stored beside the archives. Other columns are
    ignored.
    """
    store, root = _opened(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    large = rows.where(F.octet_length("payload") >= least_revisit).select("id", F.sha1("payload").alias("digest"))
    kept = large.groupBy("digest").agg(F.max("id").alias("kept"))
    revisits = large.join(kept, "digest").where("id <> kept").groupBy("id", "digest").agg(F.max("kept").alias("kept"))
    written = (
        rows.withColumn("digest", F.sha1("payload"))
        .join(revisits, ["id", "digest"], "left")
        .select(
            F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"),
            "url",
            "payload",
            F.col("kept").cast("string").alias("refers_to"),
        )
        .mapInPandas(_written_to(folder, dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), INDEX)
    )
    return snapshot(written)


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, places in batch.groupby("file"):
            store, name = _opened(path)
            with store.open_input_file(name) as archive:
                places = places.sort_values("offset")
                spans = list(zip(places["offset"], places["length"], strict=True))
                at = 0
                while at < len(spans):
                    start, end, first = spans[at][0], sum(spans[at]), at
                    while at < len(spans) and spans[at][0] - end <= _GAP_BYTES and max(end, sum(spans[at])) - start <= max(_READ_BYTES, spans[first][1]):
                        end = max(end, sum(spans[at]))
                        at += 1
                    data = archive.read_at(int(end - start), int(start))
                    yield _records(data[o - start : o - start + n] for o, n in spans[first:at])


def _records(members: Iterator[bytes]) -> pd.DataFrame:
    rows = []
    for member in members:
        record = parse_record(gzip.decompress(member))
        stated = base64.b32decode(record["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        payload = record["payload"]
        if payload is not None and hashlib.sha1(payload).hexdigest() != stated:
            raise ValueError(f"payload of record {record['WARC-Record-ID']} doesn't match its digest")
        named = [record.get(k, "")[len("<urn:page:") : -1] or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        rows.append((named[0], record.get("WARC-Target-URI"), record["WARC-Type"], named[1], stated, record["payload_bytes"], payload))
    return pd.DataFrame(rows, columns=["page", "url", "record_type", "refers_to", "digest", "payload_bytes", "payload"])


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given rows of an index name, each checked against its digest.

    Returns `page` and `refers_to` (ids as text), `url`, `record_type`, `digest`
    (hex SHA-1 of the full payload), `payload_bytes` and `payload`, null for a
    revisit. Any subset of an index will do; an empty one gives no rows.
    """
    stretch = F.expr(f"offset div {_STRETCH}")
    # The index is tiny beside the archives, so the number of tasks follows from their length, not from its own.
    total = index.agg(F.sum("length")).first()[0] or 0
    return (
        index.select("file", "offset", "length")
        .repartition(1 + total // _STRETCH * 2, "file", stretch)
        .sortWithinPartitions("file", "offset")
        .mapInPandas(
            _cut_out,
            "page string, url string, record_type string, refers_to string, digest string, payload_bytes bigint, payload binary",
        )
    )
