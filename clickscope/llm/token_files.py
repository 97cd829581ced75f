"""Token files: the ids of many documents on end, with Elias-Fano coded boundaries.

A file is a header, the document ids, the places where documents start, and the
token ids as one array. Both ascending lists are Elias-Fano coded: about two bits
and the logarithm of the mean gap per entry, and any entry can be read without
decoding the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.arrow import text_pieces
from clickscope.llm.files import deal_files, new_file, open_input, open_output
from clickscope.llm.tokenization import default_vocabulary, word_encoder
from clickscope.session import materialize, work_folder

MAGIC = b"TOKENS01"
FILE_BYTES = 32 << 20


class EliasFano:
    """An ascending list of integers from 0 up, each split into low bits and a unary coded rest."""

    BLOCK = 512  # bits between entries of the select directory

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.uint32)
        step = self.BLOCK // 8
        sums = np.add.reduceat(ones, np.arange(0, len(ones), step)) if len(ones) else ones
        self._before = np.concatenate([[0], np.cumsum(sums)]).astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        if count == 0:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(count, low_bits, low, np.packbits(high, bitorder="little"))

    def _low(self, index: np.ndarray) -> np.ndarray:
        bits = index[:, None] * self.low_bits + np.arange(self.low_bits)
        set_bits = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        return (set_bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def __getitem__(self, index: int) -> int:
        """Entry ``index``: the directory gives the block that holds its bit, and only that block is read."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        block = int(np.searchsorted(self._before, index, side="right")) - 1
        first = block * self.BLOCK // 8
        bits = np.unpackbits(self.high[first : first + self.BLOCK // 8], bitorder="little")
        place = first * 8 + int(np.flatnonzero(bits)[index - int(self._before[block])])
        return (place - index << self.low_bits) + int(self._low(np.array([index]))[0])

    def decode(self) -> np.ndarray:
        """All entries."""
        index = np.arange(self.count)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - index).astype(np.uint64) << np.uint64(self.low_bits)) + self._low(index)

    def to_bytes(self) -> bytes:
        head = struct.pack("<QBQQ", self.count, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, stream) -> EliasFano:
        count, low_bits, low, high = struct.unpack("<QBQQ", stream.read(25))
        return cls(
            count, low_bits, np.frombuffer(stream.read(low), np.uint8), np.frombuffer(stream.read(high), np.uint8)
        )


def write_token_file(path: str, doc_ids: np.ndarray, ids: list[bytes], width: int) -> None:
    """Write documents in ascending order of ``doc_ids``; ``ids`` are packed ``width`` bytes each."""
    ends = np.cumsum([len(i) // width for i in ids])
    with open_output(path) as out:
        out.write(MAGIC + struct.pack("<Bq", width, int(doc_ids[0])))
        out.write(EliasFano.encode(doc_ids - doc_ids[0]).to_bytes())
        out.write(EliasFano.encode(np.concatenate([[0], ends])).to_bytes())
        for packed in ids:
            out.write(packed)


def read_token_file(path: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each document's id, its place in the file's id array, and its token ids."""
    with open_input(path) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        width, first = struct.unpack("<Bq", stream.read(9))
        doc_ids = EliasFano.read(stream).decode().astype(np.int64) + first
        bounds = EliasFano.read(stream).decode().astype(np.int64).tolist()
        for doc_id, start, end in zip(doc_ids.tolist(), bounds[:-1], bounds[1:], strict=True):
            packed = stream.read((end - start) * width)
            if len(packed) != (end - start) * width:
                raise ValueError(f"{path} ends early")
            yield doc_id, start, np.frombuffer(packed, f"<u{width}")


def write_tokens(documents: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode documents into token files in ascending order of ``doc_id``; returns one row per file.

    Documents are dealt by ranges of ``doc_id``, so files follow each other by
    (``task``, ``part``). A null text is empty; each document ends with its end id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        width, task, part = encoder.dtype.itemsize, TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []
        held = 0

        def finish() -> pa.RecordBatch:
            path = new_file(folder, ".tokens")
            write_token_file(path, np.array(doc_ids, np.int64), ids, width)
            row = {"path": path, "task": task, "part": part, "n_tokens": held // width}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("path", pa.string()), ("task", pa.int32()), ("part", pa.int32()), ("n_tokens", pa.int64())]
            ))

        for batch in batches:
            for rows, _, _ in text_pieces(batch, "text"):
                new = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                doc_ids += rows.column("doc_id").to_pylist()
                ids += new
                held += sum(map(len, new))
                if held >= FILE_BYTES:
                    yield finish()
                    doc_ids, ids, held, part = [], [], 0, part + 1
        if doc_ids:
            yield finish()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "path string, task int, part int, n_tokens long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read token files back: per document its id, the ids of all documents before it, count and checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                rows = [
                    (doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in read_token_file(path)
                ]
                columns = zip(*rows)
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    # One row per file, so this running total is short at any size of input.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return deal_files(placed).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back, and describe every document in them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_folder(spark, "token-files")
    files = materialize(write_tokens(documents, folder, vocabulary or default_vocabulary()), "token-file-list")
    return read_tokens(files)
