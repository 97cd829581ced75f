"""Removal of passages that occur more than once in a collection of documents.

Every stretch of ``LENGTH`` bytes is represented by one of its short grams: the
one with the smallest hash. Equal stretches choose equal grams, so only the
surroundings of grams that occur twice or more can hold a repeated stretch. The
different surroundings of one gram are gathered, and a suffix array over them
puts equal stretches next to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import groups, text_pieces
from clickscope.llm.suffix_array import suffix_array
from clickscope.llm.words import mix, powers
from clickscope.session import materialize, scratch

LENGTH = 200
GRAM = 64
BLOCK = 1 << 20  # stretches handled at a time; their places fit the low bits of a packed hash
# Grams whose different surroundings have more bytes than this in total are not sorted in one
# task: their stretches are counted one by one, which spreads over all tasks.
GROUP_BYTES = 1 << 20
_PLACE = np.uint64(BLOCK * 2 - 1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` bytes; ``size`` is a power of two."""
    total, width = mix(data.astype(np.uint64)), 1
    factors = powers(size)
    while width < size:
        total = total[:-width] * factors[width] + total[width:]
        width *= 2
    return mix(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def surroundings(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a text's stretches into runs that choose the same gram.

    Yields, per block of the text, the place of each run's first stretch, the
    number of its stretches, and the hash of its gram.
    """
    for first in range(0, len(data) - length + 1, BLOCK):
        hashes = gram_hashes(data[first : first + BLOCK + length - 1], GRAM)
        packed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        chosen = _smallest(packed, length - GRAM + 1)
        starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        counts = np.diff(np.append(starts, len(chosen)))
        yield first + starts, counts, hashes[(chosen[starts] & _PLACE).astype(np.int64)]


def find_surroundings(documents: DataFrame, length: int) -> DataFrame:
    """All runs of :func:`surroundings`, with a hash of the bytes that the run covers."""
    schema = "doc_id long, start long, stretches int, gram long, context long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                content, parts = memoryview(data), []
                for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    for starts, counts, grams in surroundings(data[a:b], length) if b - a >= length else ():
                        ends = starts + counts + (length - 1)
                        context = [
                            xxhash.xxh3_64_intdigest(content[a + s : a + e])
                            for s, e in zip(starts.tolist(), ends.tolist())
                        ]
                        parts.append((np.full(len(starts), doc_id), starts, counts, grams, np.array(context, np.uint64)))
                if parts:
                    ids, starts, counts, grams, contexts = map(np.concatenate, zip(*parts))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": ids.astype(np.int64),
                            "start": starts,
                            "stretches": counts.astype(np.int32),
                            "gram": grams.view(np.int64),
                            "context": contexts.view(np.int64),
                        }
                    )

    return documents.select("doc_id", "text").mapInArrow(find, schema)


def repeated_in_group(contexts: list[bytes], copies: list[int], length: int) -> list[list[dict[str, int]]]:
    """Per context, the spans covered by stretches that occur anywhere else in the group.

    ``copies`` says how often each context occurs in the documents.
    """
    text: list[int] = []
    owner: dict[int, tuple[int, int]] = {}
    for k, context in enumerate(contexts):
        for i in range(len(context) - length + 1):
            owner[len(text) + i] = (k, i)
        text += context
        text.append(256)  # a separator that equals no byte
    marks = [bytearray([n > 1]) * (len(c) - length + 1) for c, n in zip(contexts, copies)]
    last, before = None, (0, 0)
    for place in suffix_array(text):
        if place in owner:
            k, i = owner[place]
            stretch = contexts[k][i : i + length]
            if stretch == last:
                marks[k][i] = marks[before[0]][before[1]] = 1
            last, before = stretch, (k, i)
    return [_spans(np.flatnonzero(np.frombuffer(m, np.uint8)), length) for m in marks]


def _spans(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """The bytes covered by stretches at ``starts``, which ascend, as spans apart from each other."""
    if len(starts) == 0:
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
    return [{"first": a, "end": b + length} for a, b in zip(firsts.tolist(), lasts.tolist())]


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
SPANS_SQL = "array<struct<first: bigint, end: bigint>>"


def _read_contexts(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes of one occurrence of each context."""
    by_document = places.groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "context", "copies", "crowded", "start", "stretches")).alias("places")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                out = []
                for places, offset in zip(rows.column("places").to_pylist(), offsets.tolist()):
                    for p in places:
                        first = offset + p.pop("start")
                        out.append(p | {"bytes": data[first : first + p.pop("stretches") + length - 1].tobytes()})
                yield pa.RecordBatch.from_pylist(out)

    return (
        documents.select("doc_id", "text")
        .join(by_document, "doc_id")
        .mapInArrow(read, "gram long, context long, copies long, crowded boolean, bytes binary")
    )


def _sort_groups(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated stretches per context, by one suffix array for each gram."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["gram"]):
            spans = repeated_in_group(group["bytes"].to_pylist(), group["copies"].to_pylist(), length)
            columns = {c: group[c].combine_chunks() for c in ("gram", "context")}
            yield pa.RecordBatch.from_pydict(columns | {"spans": pa.array(spans, SPANS)})

    dealt = contexts.select("gram", "context", "copies", "bytes").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(sort, f"gram long, context long, spans {SPANS_SQL}")


def _count_stretches(contexts: DataFrame, length: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The same spans for grams with very many surroundings: every stretch is counted by its digest."""
    places = F.sequence(F.lit(1), F.length("bytes") - (length - 1))
    stretches = contexts.select("gram", "context", "copies", "bytes", F.explode(places).alias("place")).select(
        "gram", "context", "copies", "place", F.md5(F.substring("bytes", F.col("place"), F.lit(length))).alias("digest")
    )
    stretches = store(stretches, "stretches")
    repeated = stretches.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    span = F.struct((F.col("place") - 1).cast("long").alias("first"), (F.col("place") - 1 + length).cast("long").alias("end"))
    return stretches.join(repeated, "digest").groupBy("gram", "context").agg(F.collect_list(span).alias("spans"))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeated stretches: ``spans`` of bytes they cover, in no order, which may overlap."""
    with scratch(documents.sparkSession, "repeated-passages") as store:
        runs = store(find_surroundings(documents, length), "surroundings")
        grams = runs.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
        # Stored before the join, so that adaptive execution can split a very common gram between tasks.
        grams = store(grams.where("n > 1").select("gram", (F.col("a") != F.col("b")).alias("differ")), "grams")
        runs = store(runs.join(grams, "gram"), "repeated-grams")

        one = F.min(F.struct("doc_id", "start", "stretches"))
        places = runs.where("differ").groupBy("gram", "context").agg(one.alias("one"), F.count("*").alias("copies"))
        places = store(places.select("gram", "context", "copies", "one.*"), "contexts")
        sizes = places.groupBy("gram").agg(F.sum(F.col("stretches") + length).alias("size"))
        crowded = store(sizes.where(F.col("size") > GROUP_BYTES).select("gram", F.lit(True).alias("crowded")), "crowded")
        places = places.join(crowded, "gram", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        contexts = store(_read_contexts(documents, places, length), "context-bytes")
        sorted_spans = _sort_groups(contexts.where("not crowded"), length)
        counted_spans = _count_stretches(contexts.where("crowded"), length, store)
        spans = store(sorted_spans.unionByName(counted_spans), "context-spans")

        start, end = F.col("start"), F.col("start") + F.col("stretches") + (length - 1)
        whole = F.array(F.struct(start.alias("first"), end.alias("end")))
        moved = F.transform("spans", lambda s: F.struct((s["first"] + start).alias("first"), (s["end"] + start).alias("end")))
        found = runs.join(spans, ["gram", "context"], "left").select(
            "doc_id", F.when(F.col("differ"), moved).otherwise(whole).alias("spans")
        )
        spans = found.where("size(spans) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
        return materialize(spans, "repeated-spans")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a stretch of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 (null: empty); stretches never cross documents, may
    overlap, and are judged on the input. Returns per document ``doc_id``,
    ``n_bytes``, ``removed`` (spans of bytes apart from each other, in order),
    ``kept`` (the other bytes on end) and ``text`` (the same as text, without
    characters of which a part was removed).
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                removed, kept = [], []
                for spans, a, b in zip(rows.column("spans").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    own, runs = data[a:b], []
                    if spans:
                        steps = np.zeros(b - a + 1, np.int64)
                        np.add.at(steps, [s["first"] for s in spans], 1)
                        np.add.at(steps, [s["end"] for s in spans], -1)
                        covered = np.cumsum(steps) > 0
                        edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
                        runs = [{"first": first, "end": end} for first, end in edges]
                        own = own[~covered[:-1]]
                    removed.append(runs)
                    kept.append(own.tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows.column("doc_id"),
                        "n_bytes": np.diff(offsets),
                        "removed": pa.array(removed, SPANS),
                        "kept": pa.array(kept, pa.binary()),
                        "text": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                    }
                )

    spans = repeated_spans(documents, length)
    return (
        documents.select("doc_id", "text")
        .join(spans, "doc_id", "left")
        .mapInArrow(remove, f"doc_id long, n_bytes long, removed {SPANS_SQL}, kept binary, text string")
    )


def repeated_passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document once passages of 200 bytes that occur elsewhere are gone."""
    cut = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
