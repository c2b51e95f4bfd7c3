"""Web pages as compressed archives: WARC records, each a Zstandard frame that shares a dictionary.

Every file stands alone. Its first frame is skippable and holds a dictionary
built from records of that very file; each record follows as a frame of its
own, so a reader can begin at any record once it has the dictionary. A payload
that occurs on several pages is stored once, and the other pages refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import fresh_dir
from ..sources.tables import read

# Payloads of fewer bytes are stored again each time.
REVISIT_BYTES = 100

# A dictionary of this size is built from the records that first fill the sample of a file.
DICTIONARY_BYTES, SAMPLE_BYTES = 32_768, 4_000_000
LEVEL = 3

# The skippable frame that holds a dictionary, and an empty one. The writer of text files puts the
# empty one after each row in place of a line end, and readers pass over it.
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
SKIPPABLE = range(0x184D2A50, 0x184D2A60)

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
URL_MARKS = "%/:?#[]@!$&'()*+,;=~"

OUT_BYTES = 4_000_000


def http_head(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page: a response, or a revisit that leaves its payload out."""
    block = http_head(len(payload)) + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url or "about:blank", safe=URL_MARKS)),
              ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest())]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def trained(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from these records, or None where they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def frames(records: Iterable[bytes]) -> Iterator[bytes]:
    """The frames of an archive file: the dictionary, then each record."""
    records, first, size = iter(records), [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    shared = trained(first)
    if shared is not None:
        raw = shared.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
    compress = zstandard.ZstdCompressor(LEVEL, dict_data=shared, write_checksum=True).compress
    for held in (first, records):
        yield from map(compress, held)


def unpacked(file: bytes) -> Iterator[bytes]:
    """The records of an archive file, in order."""
    shared, at, view = None, 0, memoryview(file)
    while at < len(file):
        magic, size = struct.unpack_from("<II", file, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC:
                shared = zstandard.ZstdCompressionDict(file[at + 8:at + 8 + size])
            at += 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        record = []
        while not frame.eof:
            piece = view[at:at + 65_536]
            if not piece:
                raise ValueError("the archive ends inside a record")
            record.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(record)


def parsed(record: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest of a record.

    The digest of a response is taken anew from its payload, and has to agree with the stored one.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page = lambda name: int(value) if (value := fields.get(name, "").strip("<>").removeprefix(PAGE)) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest}


def in_batches(rows: Iterable, size_of, batch_of) -> Iterator[pa.RecordBatch]:
    """Batches of about ``OUT_BYTES``, so that memory follows the longest row and not their number."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= OUT_BYTES:
            yield batch_of(held)
            held, size = [], 0
    if held:
        yield batch_of(held)


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page whose record holds the same payload.

    That is the one with the smallest id; it has NULL itself, as have small payloads. The payloads
    do not move for this: only ids meet by digest, and only those of pages that refer to another.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = pages.where((F.octet_length(payload) >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
        "page_id", F.unhex(F.sha2(payload, 256)).alias("digest"))
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files to the new ``folder``, one file per task.

    Each row gives one record. A NULL html is an empty payload, a NULL url is
    ``about:blank``, and a row without an id is never referred to nor refers to another. Rows that
    repeat an id are all stored, those with the smallest id of a payload as responses.
    ``date`` is the WARC-Date of all records, the current time by default.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                   for batch in batches for page_id, url, html, refers_to in zip(*batch.columns))
        return in_batches(frames(records), len, lambda held: pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"]))

    framed = with_originals(pages).select("page_id", "url", "html", "refers_to").mapInArrow(run, "value binary")
    framed.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


ARCHIVED = ("page_id long, url string, record_type string, refers_to long, payload binary, "
            "payload_bytes long, payload_digest string")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; ``payloads`` False leaves the payloads out once checked."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (parsed(record) for batch in batches for file in batch.column(0) for record in unpacked(file.as_py()))
        rows = (row if payloads else row | {"payload": None} for row in found)
        return in_batches(rows, lambda row: 200 + len(row["payload"] or b""),
                          lambda held: pa.RecordBatch.from_pylist(held, schema))

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, ARCHIVED)


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archives all pages and tells, from the archives, how each one is stored."""
    folder = folder or fresh_dir(spark, "web-archives")
    write_archives(read(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
