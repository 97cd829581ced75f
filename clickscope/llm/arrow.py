"""Helpers for tasks that work on Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in pieces of about this many bytes, so that working arrays stay small
# whatever the size of a record batch.
PIECE_BYTES = 1 << 20


def text_pieces(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``PIECE_BYTES`` of text each.

    Yields the rows, the UTF-8 bytes of their texts on end, and the offsets at
    which each text starts (with the end as last entry). A null text is empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="left"))
        stop = min(max(stop, row + 1), len(texts))
        part = offsets[row : stop + 1]
        yield batch.slice(row, stop - row), data[part[0] : part[-1]], part - part[0]
        row = stop


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key from batches that are sorted by ``keys`` (integers, no nulls).

    Only one group is held at a time, so callers bound the size of a group,
    not of a partition.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys], axis=1)
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for start, stop in zip(starts, starts[1:]):
            key = tuple(values[start].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
