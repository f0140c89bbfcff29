"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own, frames into bundle
files that end with a seek table in Zstandard's seekable format, so one record is
read by decompressing one frame.  An index maps each record id to its bundle,
frame and offset within the frame.

Pages with the same payload are stored once: one of them is a ``response`` record,
the others are ``revisit`` records that refer to it.

Defined cases: a NULL payload is empty; control characters in a URL are percent
encoded and a NULL URL becomes ``about:blank``; rows that repeat an id are written
each; an empty table gives no bundle and an empty index; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 26
#: Magic numbers of the seekable format: the skippable frame and the end of its table.
_TABLE_FRAME, _TABLE_END = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id long, bundle string, frame int, offset long, length long"
RECORDS = "id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class BundleWriter:
    """Writes frames to one file and its seek table at the end."""

    def __init__(self, path: str) -> None:
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.file = files.open_output_stream(name, compression=None)  # the name would turn it on
        self.frames: list[tuple[int, int]] = []
        self.bytes = 0

    def add(self, frame: bytes) -> None:
        packed = pa.compress(frame, "zstd", asbytes=True)
        self.file.write(packed)
        self.frames.append((len(packed), len(frame)))
        self.bytes += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _TABLE_END)
        self.file.write(struct.pack("<II", _TABLE_FRAME, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str) -> None:
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _TABLE_END:
            raise ValueError(f"{path} has no seek table")
        table = struct.unpack(f"<{2 * frames}I", self.file.read_at(8 * frames, size - 9 - 8 * frames))
        self.sizes = list(zip(table[::2], table[1::2], strict=True))
        self.starts = [sum(s for s, _ in self.sizes[:n]) for n in range(frames)]

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return pa.decompress(self.file.read_at(packed, self.starts[number]), size, "zstd", asbytes=True)


def format_record(page: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which has the payload's size, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple]:
    """Records of a frame as rows of ``RECORDS``; a response's payload must match its digest."""
    at = 0
    while at < len(frame):
        start = frame.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in frame[at:start - 4].decode().split("\r\n")[1:])
        block = frame[start:start + int(head["Content-Length"])]
        at = start + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        refers_to = head.get("WARC-Refers-To")
        if refers_to is None and (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"damaged payload of record {head['WARC-Record-ID']}")
        page = [int(u[len("<urn:page:"):-1]) if u else None for u in (head["WARC-Record-ID"], refers_to)]
        yield page[0], head["WARC-Type"], page[1], size, digest, head["WARC-Target-URI"], payload if refers_to is None else None


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(id, refers_to)`` for every page whose payload another page of a larger id has too.

    Only ids and digests are shuffled; the payloads stay where they are.
    """
    digests = pages.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).filter(
        F.col("size") >= least_bytes)
    shared = digests.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(shared, ["digest", "size"]).filter("id <> refers_to").select("id", "refers_to")


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Writes ``pages(id, url, payload)`` to bundles in ``folder`` and returns their index.

    The index is written beside the bundles and lists complete ones only; a task
    that runs again writes new files, and what its first run left is in no index.
    ``date`` is the capture time of all records.
    """
    pages = pages.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    revisits = find_revisits(pages, least_bytes).distinct()

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, path, frame, rows = None, "", bytearray(), []
        for batch in batches:
            for page, url, payload, refers_to in zip(*[batch[c] for c in ("id", "url", "payload", "refers_to")], strict=True):
                if bundle is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(path)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                record = format_record(page, url, payload, payload_digest(payload), len(payload), refers_to, date)
                rows.append((page, path, len(bundle.frames), len(frame), len(record)))
                frame += record
                if len(frame) >= frame_bytes:
                    bundle.add(bytes(frame))
                    frame.clear()
                if bundle.bytes >= bundle_bytes:
                    bundle.close()
                    yield _index(rows)
                    bundle, rows = None, []
        if bundle:
            if frame:
                bundle.add(bytes(frame))
            bundle.close()
            yield _index(rows)

    pages.join(revisits, "id", "left").mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _index(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["id", "bundle", "frame", "offset", "length"])


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the indexed bundles, read frame by frame."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split(" ")[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for path, rows in batch.groupby("bundle"):
                reader = BundleReader(path)
                for number in rows["frame"]:
                    yield pd.DataFrame(parse_records(reader.frame(number)), columns=names).astype({"refers_to": "Int64"})

    frames = index.select("bundle", "frame").distinct()
    return frames.repartition(-(-frames.count() // 16) or 1).mapInPandas(read, RECORDS)


def read_record(index: DataFrame, page: int) -> bytes:
    """One record as it was written, from the one frame that holds it."""
    row = index.filter(F.col("id") == page).first()
    return BundleReader(row["bundle"]).frame(row["frame"])[row["offset"]:row["offset"] + row["length"]]
