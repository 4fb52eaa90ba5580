"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

A dictionary is trained on some of the records and stands in a skippable frame at the head of
every archive file; each record after it is a frame of its own.  So small pages compress nearly
as well as one long stream, while any record can be read alone.

Files are written by Spark's text writer: one frame to a line, with an empty skippable frame as the line
separator, which decoders pass over.  Any store that Spark can write to will do, and a task that is
lost or repeated leaves no half-written archive.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator as Rows

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import small_side, written

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS, SAMPLE_BYTES = 2_000, 16_384
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else "%" + "%".join(f"{b:02X}" for b in c.encode()) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORDS``; raises ``ValueError`` if a payload does not have its digest."""
    head, rest = _headers(record)
    http, payload = _headers(rest[: int(head["Content-Length"])])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = head["WARC-Type"] == "response"
    if whole and payload_digest(payload) != digest:
        raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page_id(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
        "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _page_id(head.get("WARC-Refers-To")), "payload": payload if whole else None,
    }


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary, or a plain prefix of the samples if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"WARC/1.1\r\n"


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_frames(archive: bytes) -> Rows[bytes]:
    """Records of one archive file, in order."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with its dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
    at, view = 8 + size, memoryview(archive)
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & ~0xF == 0x184D2A50:
            at += 8 + size
            continue
        frame = reader.decompressobj()
        parts = []
        while not frame.eof:
            parts.append(frame.decompress(view[at : at + 65_536]))
            at += min(65_536, len(archive) - at)
            if at == len(archive) and not frame.eof:
                raise ValueError("the archive ends within a record")
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archive files in ``folder``.

    The payload is the html in UTF-8 (null: empty).  Of equal payloads of at least ``least_bytes``, the row with the smallest
    ``page_id`` is a response and rows with other ids revisit it.  A repeated row is archived again; a null id is never
    referred to.  Other columns are ignored.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("sha1", F.unhex(F.sha1("payload")))
    long_enough = F.octet_length("payload") >= least_bytes
    groups = rows.where(long_enough).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    groups = written(groups, "payloads")
    spot = F.pmod(F.xxhash64("sha1"), F.lit(1_000_000))
    rate = 1_000_000 * SAMPLE_RECORDS / max(1, groups.count())
    # One row of each payload can be drawn, so copies do not crowd the sample.
    drawn = rows.where(spot < rate).groupBy("sha1").agg(F.first(F.substring("payload", 1, SAMPLE_BYTES)).alias("part")).orderBy("sha1").collect()
    samples = [build_record(i, "http://example.com/", bytes(r["part"]), payload_digest(r["part"]), None, date) for i, r in enumerate(drawn)]
    dictionary = train_dictionary(samples)

    def frames(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        # One thread and one compressor for the whole file.
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        begun = False
        for batch in batches:
            found = [] if begun or not len(batch) else [dictionary_frame(dictionary)]
            begun = begun or bool(len(batch))
            columns = (batch.column(c) for c in ("page_id", "url", "payload", "sha1", "refers_to"))
            for page_id, url, payload, sha1, refers_to in zip(*columns):
                record = build_record(page_id.as_py(), url.as_py(), payload.as_py(), base64.b32encode(sha1.as_py()).decode(), refers_to.as_py(), date)
                found.append(packer.compress(record))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])

    shared = groups.where("copies > 1 and first is not null").select("sha1", "first")
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()) & long_enough, F.col("first"))
    archived = rows.join(small_side(shared), "sha1", "left").select("page_id", "url", "payload", "sha1", refers.alias("refers_to"))
    lines = archived.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    lines.write.option("lineSep", SEPARATOR.decode()).text(folder)


def read_archives(spark, folder: str) -> DataFrame:
    """All records of the archive files in ``folder``, with the columns of ``RECORDS``; a revisit has a null payload."""

    def records(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in RECORDS.split(", ")])
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for record in read_frames(archive.as_py()):
                    held.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).where("length > 0").select("content").mapInArrow(records, RECORDS)
