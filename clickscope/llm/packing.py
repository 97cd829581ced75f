"""Packing of tokenised documents into training sequences: concatenate and cut.

All documents are laid on end and cut every ``SEQUENCE`` tokens. The place of a
document in that line follows from two sums: a running total inside the task
that tokenised it, and the totals of the tasks before it. No document moves for
it, and only one number per task is gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import text_pieces
from clickscope.llm.tokenization import default_vocabulary, word_encoder
from clickscope.session import materialize

SEQUENCE = 2048

PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every document once: ``doc_id``, packed ``ids``, ``n_tokens``, and its place in its task.

    ``task`` numbers the task and ``before`` the tokens that it wrote before
    this document. A null text is empty; each document ends with its end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, _, _ in text_pieces(batch, "text"):
                ids = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                counts = np.fromiter((len(i) // encoder.dtype.itemsize for i in ids), np.int64, len(ids))
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows.column("doc_id"),
                        "ids": pa.array(ids, pa.binary()),
                        "n_tokens": counts,
                        "task": pa.array([task] * len(ids), pa.int32()),
                        "before": starts,
                    }
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids binary, n_tokens long, task int, before long"
    )


def sequence_cuts(total: int, size: int = SEQUENCE) -> np.ndarray:
    """Where the line's last stretch, shorter than ``size``, is cut: into lengths that are powers of two.

    Such sequences need no padding. Returns their start places, then ``total``.
    """
    place, cuts = total - total % size, []
    for power in reversed(range(size.bit_length())):
        if (total - place) >> power:
            cuts.append(place)
            place += 1 << power
    return np.array([*cuts, total], np.int64)


def pack(tokens: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Cut stored output of :func:`tokenize` into sequences of ``size`` tokens; one row per piece.

    ``start`` and ``length`` place the piece in its document, ``sequence_id`` and
    ``offset`` in its sequence. Every token lies in exactly one piece. The last
    stretch becomes shorter sequences whose lengths are powers of two, so no
    sequence is padded.
    """
    # One row per task of the tokenising stage: small at any size of input.
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("in_task")).collect()
    bases, total = {}, 0
    for row in sorted(totals):
        bases[row["task"]] = total
        total += row["in_task"]
    tail = sequence_cuts(total, size)
    first_tail = int(tail[0]) // size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in PIECE}
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "ids", "n_tokens", "task", "before"))
            for doc_id, packed, count, task, before in zip(*columns, strict=True):
                ids = np.frombuffer(packed, f"<u{len(packed) // count}").astype("<u4")
                place = bases[task] + before
                end = place + count
                inner = np.arange((place // size + 1) * size, min(end, int(tail[0]) + 1), size)
                cuts = np.unique(np.concatenate([[place, end], inner, tail[(tail > place) & (tail < end)]]))
                for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                    if a < tail[0]:
                        sequence, first = a // size, a - a % size
                    else:
                        k = int(np.searchsorted(tail, a, side="right")) - 1
                        sequence, first = first_tail + k, int(tail[k])
                    piece = ids[a - place : b - place]
                    values = (doc_id, a - place, b - a, zlib.crc32(piece.tobytes()), count, sequence, a - first)
                    for column, value in zip(out.values(), values):
                        column.append(value)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return tokens.mapInArrow(cut, ", ".join(f"{column} long" for column in PIECE))


def pack_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; one row per piece of a document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    tokens = materialize(tokenize(documents, vocabulary or default_vocabulary()), "packing-tokens")
    return pack(tokens)
