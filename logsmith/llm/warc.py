"""Web archives: dictionary-compressed WARC files written and read by Spark.

Each file starts with a Zstandard dictionary in a skippable frame; every
record follows as a frame of its own, compressed with that dictionary.  The
dictionary is trained on the first records of the file.  Spark's text writer
puts the frames into the files, so a repeated task leaves no half-written
archive; the line separator it needs is an empty skippable frame, which
Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
LEVEL = 3


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit holds the HTTP header of its page alone, with the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload if refers_to is None else http
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then a frame per record.

    Up to 4 MB of first records train the dictionary; with too few to train
    on, they serve as the dictionary themselves.
    """
    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [one[:DICTIONARY_BYTES] for one in first], k=200, d=8)
    except zstandard.ZstdError:
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for one in first:
        yield compressor.compress(one)
    first.clear()
    for one in records:
        yield compressor.compress(one)


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``; others are ignored) to new files in ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of rows with
    equal payloads of at least ``min_revisit_bytes``, those with the largest
    page_id are responses and the others revisits that name it; all other
    rows are responses.  ``date`` is the crawl time (ISO 8601).  An empty
    table gives archives without records.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    latest = pages.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    pages = pages.join(latest.filter("n > 1").select("digest", "latest"), "digest", "left")
    rows = pages.select("page_id", "url", "payload", F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*(v.as_py() for v in row), date) for batch in batches for row in zip(*batch.columns))
        for frame in frames(records):
            yield pa.record_batch([pa.array([frame], pa.binary())], ["frame"])

    rows.mapInArrow(written, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of one archive."""
    if not archive:
        return
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no leading dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size])).stream_reader(memoryview(archive)[8 + size:], read_across_frames=True)
    held = bytearray()

    def upto(wanted: int) -> None:
        while len(held) < wanted:
            if not (more := reader.read(max(1 << 16, wanted - len(held)))):
                raise ValueError("the archive ends inside a record")
            held.extend(more)

    while True:
        if not held and not (more := reader.read(1 << 16)):
            return
        elif not held:
            held.extend(more)
        while (end := held.find(b"\r\n\r\n")) < 0:
            upto(len(held) + 1)
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        last = end + 4 + int(fields["content-length"])
        upto(last + 4)
        yield fields, bytes(held[end + 4:last])
        del held[:last + 4]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, in the columns of ``RECORD``.

    A response's payload is held against its digest; a mismatch raises.  A
    revisit has a null payload and the length and digest of the full one.
    Without ``payloads`` that column is null throughout.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        number = lambda urn: int(urn[10:-1]) if urn and len(urn) > 11 else None
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for fields, block in records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload of record {fields['warc-record-id']}")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    kept = payload if payloads and kind == "response" else None
                    rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, number(fields.get("warc-refers-to")), length, digest, kept))
                    size += len(kept or b"") + 200
                    if size > 1 << 24:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)
