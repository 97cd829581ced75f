"""Zstandard-compressed WARC archives: one frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Every record
is a frame of its own, so that it can be read without those before it. Pages
with equal content are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import text_pieces
from clickscope.llm.files import deal_files, new_file, open_input, open_output
from clickscope.session import materialize, work_folder

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
FILE_BYTES = 32 << 20
CHUNK = 1 << 16
PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """The upper-case base32 SHA-1 that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; line breaks inside a value, which would forge a header, are percent-encoded."""
    clean = (f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items())
    return "\r\n".join([first, *clean, "", ""]).encode()


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that has the headers of the response but not its content."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields: dict[str, object] = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = url
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _head("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"record starts with {lines[0][:40]!r}")
    pairs = (line.decode().split(": ", 1) for line in lines[1:])
    return {name.lower(): value for name, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """Check a record's headers, lengths and digest, and return what it says about its page."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    length = int(fields["content-length"])
    if not found or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('warc-record-id')}: the record's length is not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http, b"HTTP/")["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the content does not match its length or digest")
    number = lambda urn: int(urn.strip("<>").removeprefix(PAGE_URN))
    return {
        "page_id": number(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
        "payload": payload if kind == "response" else None,
    }


def train_dictionary(samples: list[bytes], size: int = 16 << 10) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or none where they are too few or too small for one."""
    if len(samples) < 8 or sum(map(len, samples)) < 8 * size:
        return None
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def read_archive(path: str) -> Iterator[bytes]:
    """Yield the records of an archive, holding one record and one chunk of the file at a time."""
    with open_input(path) as stream:
        data = stream.read(8)
        dictionary = None
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
            content = stream.read(struct.unpack("<I", data[4:])[0])
            if content.startswith(ZSTD_FRAME):
                content = zstandard.ZstdDecompressor().decompress(content)
            dictionary, data = zstandard.ZstdCompressionDict(content), b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while data := data or stream.read(CHUNK):
            frame, parts = decompressor.decompressobj(), []
            while data:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = stream.read(CHUNK)
            if not frame.eof:
                raise ValueError(f"{path} ends inside a record")
            data = frame.unused_data
            yield b"".join(parts)


def link_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal content of ``min_bytes`` or more, the one with the largest id.

    It is null for that page itself and for pages of unique content. A null
    ``html`` is empty content.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    digests = materialize(
        pages.where(F.length(content) >= min_bytes).select("page_id", F.sha1(content).alias("digest")), "page-digests"
    )
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(kept, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    return pages.drop("refers_to").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages with ``refers_to`` as archives of about ``FILE_BYTES``; returns one row per file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = compressor = None
        written = 0
        for batch in batches:
            for rows, _, _ in text_pieces(batch, "html"):
                columns = (rows.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
                records = [build_record(i, u, (h or "").encode(), r) for i, u, h, r in zip(*columns, strict=True)]
                if out is None:
                    path = new_file(folder, ".warc.zst")
                    out, written = open_output(path), 0
                    dictionary = train_dictionary(records)
                    if dictionary:
                        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
                for record in records:
                    written += out.write(compressor.compress(record))
                if written >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives named by ``path``: one row per record, every record checked."""
    schema = RECORD if with_payload else RECORD.remove(RECORD.get_field_index("payload"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in read_archive(path):
                    rows.append(parse_record(record))
                    held += len(record) if with_payload else 1 << 10
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return deal_files(files).mapInArrow(read, columns + ", payload binary" * with_payload)


def archive_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    folder = work_folder(spark, "archives")
    files = materialize(write_archives(link_revisits(pages), folder), "archive-list")
    return read_archives(files, with_payload=False)
