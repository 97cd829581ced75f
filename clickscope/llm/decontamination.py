"""Finds passages of benchmark items in documents.

A document is compared with an item in windows as long as the item. Windows with
enough word runs known from the benchmark to reach the similarity get a SimHash
fingerprint of their runs; a multi-index finds all items whose fingerprints lie
within ``RADIUS`` bits; and those are compared exactly, run by run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import text_pieces
from clickscope.llm.words import mix, shingles_by_text, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BITS = 256
# Fingerprints of texts at the similarity threshold differ in 39 bits on average, with a
# standard deviation of 6. Of 32 blocks of eight bits, one differs in a single bit at most
# whenever no more than 63 bits differ in total, so the index misses nothing within the radius.
RADIUS = 63
BLOCKS = BITS // 8
# Windows are fingerprinted in stretches of so many words, so that memory does not grow with a document.
STRETCH = 1_024
# Benchmarks are searched in parts of so many items, each small enough to send to every task.
ITEMS_AT_A_TIME = 2_000

_SEEDS = mix(np.arange(1, BITS // 64 + 1, dtype=np.uint64))


def votes(shingles: np.ndarray) -> np.ndarray:
    """Per shingle, +1 or -1 for every bit of the fingerprint."""
    words = mix(shingles[:, None] ^ _SEEDS)
    return np.unpackbits(words.view(np.uint8).reshape(len(shingles), -1), axis=1).astype(np.int32) * 2 - 1


def fingerprints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the ``width`` shingles from each of ``starts``, as ``BLOCKS`` bytes."""
    first, last = int(starts.min()), int(starts.max()) + width
    sums = np.zeros((last - first + 1, BITS), np.int32)
    np.cumsum(votes(shingles[first:last]), axis=0, out=sums[1:])
    places = starts - first
    return np.packbits(sums[places + width] > sums[places], axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two lists of shingles, each weighted by how often it occurs."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    return (left & right).total() / (left | right).total()


class BenchmarkIndex:
    """Benchmark items, by word run and by blocks of their fingerprints."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        encoded = [text.encode() for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)
        sets = shingles_by_text(*word_hashes(np.frombuffer(b"".join(encoded), np.uint8), offsets), SHINGLE)
        kept = [(item, s) for item, s in zip(item_ids, sets) if len(s)]
        self.item_ids = [item for item, _ in kept]
        self.shingles = [s for _, s in kept]
        widths = np.array([len(s) for s in self.shingles], np.int64)
        self._by_width = {width: np.flatnonzero(widths == width) for width in np.unique(widths).tolist()}
        self._known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        self._seen = np.zeros(1 << 22, bool)
        self._seen[self._known & np.uint64(len(self._seen) - 1)] = True
        zero = np.zeros(1, np.int64)
        self.prints = np.concatenate(
            [np.zeros((0, BLOCKS), np.uint8), *[fingerprints(s, zero, len(s)) for s in self.shingles]]
        )
        # near[b, v]: the items whose block b differs from v in one bit at most.
        values = np.arange(256, dtype=np.uint8)
        self._near = np.bitwise_count(values[None, :, None] ^ self.prints.T[:, None, :]) <= 1

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Places of shingles that some item has."""
        places = np.flatnonzero(self._seen[shingles & np.uint64(len(self._seen) - 1)])
        nearest = np.searchsorted(self._known, shingles[places]).clip(max=len(self._known) - 1)
        return places[self._known[nearest] == shingles[places]]

    def _within_radius(self, prints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (print, one of ``items``) that differ in ``RADIUS`` bits at most, the closest first."""
        found = np.zeros((len(prints), len(items)), bool)
        for block in range(BLOCKS):
            found |= self._near[block, prints[:, block, None], items]
        rows, columns = np.nonzero(found)
        items = items[columns]
        distance = np.bitwise_count(prints[rows] ^ self.prints[items]).sum(axis=1)
        close = np.flatnonzero(distance <= RADIUS)
        close = close[np.argsort(distance[close], kind="stable")]
        return rows[close], items[close]

    def search(self, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items found in a document: per item number, the similarity and the window's first word.

        Texts of a and b runs are similar only if they share ``SIMILARITY * (a + b) / (1 + SIMILARITY)``.
        """
        known = np.zeros(len(shingles) + 1, np.int64)
        known[hits + 1] = 1
        known = np.cumsum(known)
        found: dict[int, tuple[float, int]] = {}
        for wanted, same_width in self._by_width.items():
            width = min(wanted, len(shingles))
            needed = SIMILARITY * (width + wanted) / (1 + SIMILARITY) - 1e-6
            if len(hits) < needed:
                break
            starts = np.flatnonzero(known[width:] - known[: len(known) - width] >= needed)
            for part in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1) if len(starts) else ():
                rows, items = self._within_radius(fingerprints(shingles, part, width), same_width)
                for row, item in zip(rows.tolist(), items.tolist()):
                    if item in found:
                        continue
                    start = int(part[row])
                    similarity = weighted_similarity(shingles[start : start + width], self.shingles[item])
                    if similarity >= SIMILARITY:
                        found[item] = (similarity, start)
        return found


def _search_documents(documents: DataFrame, items: list) -> DataFrame:
    item_ids, texts = [row["item_id"] for row in items], [row["text"] for row in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(item_ids, texts)
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                out = []
                sets = shingles_by_text(*word_hashes(data, offsets), SHINGLE)
                for doc_id, shingles in zip(rows.column("doc_id").to_pylist(), sets):
                    hits = index.hits(shingles)
                    for item, (similarity, start) in index.search(shingles, hits).items() if len(hits) else ():
                        out.append((doc_id, index.item_ids[item], similarity, start))
                if out:
                    names = ["doc_id", "item_id", "similarity", "first_word"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double, first_word long"
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, or a passage at least ``SIMILARITY`` like it.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``similarity``,
    and ``first_word``, where the passage starts. An item of one to four words is
    found only in documents that consist of these words; null and blank items and
    documents are never found. A benchmark of any size works: its items are
    searched ``ITEMS_AT_A_TIME``, each time in all documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    parts = -(-items.count() // ITEMS_AT_A_TIME) or 1
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        matches = _search_documents(documents, rows)
        found = matches if found is None else found.unionByName(matches)
    return found


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold passages of the benchmark table's items."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return find_benchmark_passages(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
