"""Write crawled pages as WARC archives and read them back, long records cut into segments.

Every record is compressed on its own, as readers that jump to a record expect. Spark's text writer joins
the records' bytes, so the archive can lie on any file system that Spark can write.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table

END = b"\r\n\r\n"
#: A block longer than this continues in further records. With the number of records in a file it
#: bounds the file's size, and so the memory of the task that reads it.
SEGMENT_BYTES = 32 * 1024
RECORDS_PER_FILE = 1500
CHUNK_BYTES = 8 * 1024
#: Shorter payloads are always stored, since a reference would save little.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int, copy: int = 0, segment: int = 1) -> str:
    """A record's name, made from the page's number, which of its copies it is, and the segment's number."""
    return f"<urn:uuid:{UUID(int=copy << 96 | (segment - 1) << 64 | (page_id & (2**64 - 1)))}>"


def _page_and_copy(record_id: str) -> tuple[int, int]:
    number = UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    low = number & (2**64 - 1)
    return low - 2**64 if low >= 2**63 else low, number >> 96


def _member(record: bytes) -> bytes:
    """A record as a gzip member without its last byte.

    That byte is the highest one of the record's size and so always zero; the text writer adds it as its line end.
    """
    return gzip.compress(record + END, 6, mtime=0)[:-1]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; a body that breaks off or holds more is an error."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size + 2
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than it says")
        if not size:
            break
        out.append(body[line + 2:at - 2])
    if at != len(body):
        raise ValueError("bytes follow the last chunk")
    return b"".join(out)


def warc_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str, copy: int = 0) -> Iterator[bytes]:
    """The page's records without their closing line ends: one, or as many as its segments."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
    common = [f"WARC-Date: {date}"]
    if url:
        common.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"
    if refers_to is None:
        kind, block = ["WARC-Type: response", digest], http + chunked(payload)
    else:
        kind, block = ["WARC-Type: revisit", f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}", digest], http
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        head = ["WARC/1.1", f"WARC-Record-ID: {_record_id(page_id, copy, number)}", *common]
        if number == 1:
            head += [*kind, "Content-Type: application/http; msgtype=response"]
        else:
            head += ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: {_record_id(page_id, copy)}"]
        if len(parts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
            if number == len(parts):
                head.append(f"WARC-Segment-Total-Length: {len(block)}")
        head.append(f"Content-Length: {len(part)}")
        yield "\r\n".join(head).encode() + END + part


def write_archive(pages: DataFrame, path: str, *, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as gzip-compressed WARC files into the new folder ``path``.

    Of the pages with equal payloads of at least 1000 bytes, the one with the largest id is stored, and
    the others become revisit records that refer to it. A null ``html`` is an empty payload, a null
    ``url`` leaves its header out. Pages without an id are an error, since nothing could refer to them.
    Rows that repeat an id are all written, under names of their own; a reference names the first of them.
    Other columns are ignored. An empty table gives an archive without records.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    long = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    stored = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to").drop("low")
    revisits = long.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    revisits = revisits.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("digest", "refers_to"))).alias("stored"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for page in part.to_pylist():
                if page["page_id"] is None:
                    raise ValueError("a page has no page_id")
                payload = page["html"].encode()
                refers_to = dict(page["stored"]).get(hashlib.sha1(payload).hexdigest()) if page["stored"] else None
                records = warc_records(page["page_id"], page["url"], payload, refers_to, date, page["copy"])
                yield pa.RecordBatch.from_arrays([pa.array([_member(r) for r in records], pa.binary())], ["record"])

    copy = F.row_number().over(Window.partitionBy("page_id").orderBy("page_id")) - 1  # in the order that the join leaves
    records = pages.join(revisits, "page_id", "left").withColumn("copy", copy).mapInArrow(batches, "record binary")
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        split = data.index(END, at)
        version, *lines = data[at:split].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = split + len(END) + int(head["content-length"])
        if data[at:at + len(END)] != END:
            raise ValueError("a record is longer or shorter than it says")
        yield head, data[split + len(END):at]
        at += len(END)


def _decompressed(data: memoryview) -> Iterator[bytes]:
    """Each gzip member's content. The data is fed in small pieces, since what follows a member is copied."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            piece = data[at:at + 4096]
            if not len(piece):
                raise ValueError("the archive breaks off inside a record")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


_SEGMENT = "page_id long, copy long, record_type string, refers_to long, digest string, segment int, total long, block binary"


def _read_segments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _SEGMENT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    for part in parts:
        for content in part.column("content"):
            rows = []
            for head, block in chain.from_iterable(map(parse_records, _decompressed(memoryview(content.as_buffer())))):
                refers, total = head.get("warc-refers-to"), head.get("warc-segment-total-length")
                rows.append((*_page_and_copy(head.get("warc-segment-origin-id") or head["warc-record-id"]), head["warc-type"],
                             refers and _page_and_copy(refers)[0], head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                             int(head.get("warc-segment-number", 0)), total and int(total), block))
                if len(rows) == 200:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        payloads = []
        for row in part.select(["page_id", "record_type", "digest", "total", "blocks"]).to_pylist():
            block = b"".join(x["block"] for x in row["blocks"])
            if row["total"] is not None and row["total"] != len(block):
                raise ValueError(f"page {row['page_id']} has {len(block)} bytes of {row['total']}")
            payload = dechunked(block[block.index(END) + len(END):]) if row["record_type"] == "response" else None
            if payload is not None and hashlib.sha1(payload).hexdigest() != row["digest"]:
                raise ValueError(f"the payload of page {row['page_id']} does not have its digest")
            payloads.append(payload)
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("page_id", "record_type", "refers_to", "digest")), pa.array(payloads, pa.binary())],
                                         ["page_id", "record_type", "refers_to", "digest", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, digest, payload`` of every page in the archive; revisits have no payload.

    Continuation records are grouped by the record they continue, put in the order of their segment
    numbers and checked against the total length. A missing segment, broken framing or a payload that
    does not match its digest fails the read.
    """
    segments = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_segments, _SEGMENT)
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    whole = segments.where("segment = 0").withColumn("blocks", F.array(F.struct("segment", "block"))).drop("segment", "block")
    cut = segments.where("segment > 0").groupBy("page_id", "copy").agg(
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.coalesce(F.max("total"), F.lit(-1).cast("long")).alias("total"), parts.alias("blocks"))
    columns = ["page_id", "record_type", "refers_to", "digest", "total", "blocks"]
    return whole.select(columns).union(cut.select(columns)).mapInArrow(_decode, "page_id long, record_type string, refers_to long, digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as an archive, read it back, and tell each page's payload by size and digest."""
    scratch = Scratch(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), f"{scratch.root}/archive")
    read = read_archive(spark, f"{scratch.root}/archive").select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    read = scratch.write(read, "read")
    scratch.drop("archive")
    stored = read.where("record_type = 'response'")
    sizes = stored.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, "payload_digest")
    return stored.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
