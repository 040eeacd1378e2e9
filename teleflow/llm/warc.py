"""Web archives in WARC form, compressed record by record with a shared dictionary.

Each task writes one archive.  It builds a Zstandard dictionary from the first
records it is given, puts it into a skippable frame at the start of the file
and compresses every record as a frame of its own, so a reader can start at
any record.  Spark's text writer puts the frames into files and commits them,
so a lost task leaves no half-written archive.  Its line separator is an empty
skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import pages, stage_table
from teleflow.session import scratch_path

# Payloads from this size on are stored once; records that repeat one refer to it.
LEAST_REVISIT_BYTES = 0
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_SAMPLE_BYTES = 4 * 1024 * 1024

SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

RECORDS_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def archive_rows(page_table: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages with their payload, its digest and the page that holds the payload first.

    ``refers_to`` is null in the one record of a payload that stores it: the
    one with the smallest page id (null ids count as largest, and of rows with
    the same id one is taken).  ``is_revisit`` tells the others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = stage_table(
        page_table.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
            F.sha1(payload).alias("sha1"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "archive-rows",
    )
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")
    stored = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("sha1", F.col("first.page_id").alias("first_page"), F.col("first.row").alias("first_row"))
    )
    revisit = F.coalesce(F.col("first_row") != F.col("row"), F.lit(False))
    return rows.join(stored, "sha1", "left").select(
        "page_id",
        "url",
        "payload",
        "sha1",
        "row",
        revisit.alias("is_revisit"),
        F.when(revisit, F.col("first_page")).alias("refers_to"),
        F.when(revisit, F.col("first_row")).alias("refers_to_row"),
    )


def _record(row: dict, archive: str, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""

    def record_id(number: int) -> str:
        return uuid.uuid5(uuid.NAMESPACE_OID, f"{archive}/{number}").urn

    payload = row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if row["is_revisit"] else payload)
    fields = {
        "WARC-Type": "revisit" if row["is_revisit"] else "response",
        "WARC-Record-ID": f"<{record_id(row['row'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
    }
    if row["is_revisit"]:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{record_id(row['refers_to_row'])}>"
        fields["Refers-To-Page-ID"] = row["refers_to"]
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Dictionary for records like these; none if they are too few to learn from."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= DICTIONARY_SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return None


def write_archives(rows: DataFrame, path: str) -> None:
    """Write the output of :func:`archive_rows` as one archive per partition under ``path``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            records = [_record(row, path, date) for row in batch.to_pylist()]
            out = []
            if compressor is None and records:
                dictionary = _dictionary(records)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
                if dictionary:
                    content = dictionary.as_bytes()
                    out.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            out += [compressor.compress(record) for record in records]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    written = rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("lineSep", SEPARATOR).text(path)


def _frame_end(data: memoryview, start: int) -> int:
    """End of the Zstandard frame at ``start``: its blocks follow the header one by one."""
    end = start + zstandard.frame_header_size(data[start : start + 18])
    has_checksum = data[start + 4] & 4
    last = False
    while not last:
        block = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + (4 if has_checksum else 0)


def archive_records(data: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic in SKIPPABLE_FRAMES:
            if magic == DICTIONARY_FRAME:
                content = zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=content)
            at += 8 + size
            continue
        end = _frame_end(view, at)
        yield decompressor.decompress(view[at:end])
        at = end


def parse_record(record: bytes) -> dict:
    """Fields of one record; a stored payload is checked against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        stored = base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode()
        if stored != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = {name: int(fields[name]) if name in fields else None for name in ("Page-ID", "Refers-To-Page-ID")}
    return {
        "page_id": number["Page-ID"],
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number["Refers-To-Page-ID"],
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [parse_record(record) for record in archive_records(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORDS_SCHEMA)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = scratch_path(spark, "archives")
    write_archives(archive_rows(pages(spark, tables_dir)), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
