"""Near-duplicate documents by HyperMinHash sketches, verified on full shingle sets.

Each distinct text gets a sketch of 512 registers. A register holds, for its
share of the text's shingle hashes, the smallest hash in 16 bits: its number of
leading zeros and ten bits of mantissa. Runs of registers (bands) bring similar
texts together; inside such a group the registers estimate the similarity,
corrected for registers that agree by chance, and pairs that may reach the
threshold are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import groups, text_pieces
from clickscope.llm.words import mix, powers, shingles_by_text, word_hashes
from clickscope.operators import bipartite_components
from clickscope.session import materialize, scratch

SHINGLE = 5
REGISTER_BITS = 9
REGISTERS = 1 << REGISTER_BITS
BAND = 8  # registers per band: all but one in 100,000 pairs of similarity 0.80 share one of 64 bands
MANTISSA = 10
# Estimates have a standard deviation of about 0.02, so none that matters lies this far below the true
# similarity; texts with fewer shingles than SMALL, whose estimates are coarse, are always compared in full.
MARGIN = 0.2
SMALL = 64
# Groups whose texts have more shingles than this in total are compared in blocks.
BLOCK_SHINGLES = 4_000_000

_ORDERS = np.argsort(
    mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, REGISTERS), axis=1
)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of shingle hashes, given in ascending order and not empty.

    The first nine bits of a hash choose its register, so the first hash of each
    stretch is the register's smallest. A register without hashes takes the value
    of the first filled one in an order of its own, the same for every text.
    """
    shift = np.uint64(64 - REGISTER_BITS)
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << shift)
    own = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (own >> shift == np.arange(REGISTERS)) & (first < len(shingles))
    rest = (own << np.uint64(REGISTER_BITS)).astype(np.float64) + 1
    mantissa, exponent = np.frexp(rest)
    packed = ((65 - exponent) << MANTISSA) | ((mantissa - 0.5) * (2 << MANTISSA)).astype(np.int64).clip(0, 1023)
    empty = np.flatnonzero(~filled)
    for tried in (16, REGISTERS):  # the first few places of the order are enough for most
        order = _ORDERS[empty, :tried]
        source = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
        packed[empty] = packed[source]
        empty = empty[~filled[source]]
    return packed.astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One key per run of ``BAND`` registers."""
    parts = sketch.reshape(-1, BAND).astype(np.uint64) + np.uint64(1)
    keys = (parts * powers(BAND + 1)[1:]).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(len(keys), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def chance_agreement(size_a: np.ndarray, size_b: int) -> np.ndarray:
    """The probability that a register of two texts without common shingles agrees.

    Smallest values are about exponentially distributed; the sum runs over the
    numbers of leading zeros, each with ``2**MANTISSA`` cells of equal width.
    """
    a, b = np.asarray(size_a, float)[:, None] / REGISTERS, size_b / REGISTERS
    top = 2.0 ** -np.arange(0, 48)
    cell = top / (2 << MANTISSA)
    both = a + b
    return (cell * a * b / both * (np.exp(-both * top / 2) - np.exp(-both * top))).sum(axis=1)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Per document: a key of its word sequence, its number of distinct shingles, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                hashes, bounds = word_hashes(data, offsets)
                sets = [np.unique(s) for s in shingles_by_text(hashes, bounds, SHINGLE)]
                keys = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows.column("doc_id"),
                        "text_key": pa.array(keys, pa.binary()),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "bands": pa.array([bands(registers(s)) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    }
                )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, text_key binary, n_shingles long, bands array<long>"
    )


def _similar(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    """Whether the sets share at least ``threshold`` percent of their union."""
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= threshold * (len(a) + len(b) - common)


def link_group(doc_ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, threshold: int) -> np.ndarray:
    """The smallest document linked to each document, directly or through others of the group.

    Documents already connected are not compared again. With two blocks, only
    documents of different blocks are: each block is compared within itself elsewhere.
    """
    order = np.argsort(doc_ids)
    label = doc_ids.copy()
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    two = block.min() != block.max()
    for k, i in enumerate(order[1:].tolist(), 1):
        others = order[:k]
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        open_ = (label[others] != label[i]) & (100 * least >= threshold * most)
        if two:
            open_ &= block[others] != block[i]
        others = others[open_]
        if len(others) == 0:
            continue
        agree = (sketches[others] == sketches[i]).mean(axis=1)
        chance = chance_agreement(sizes[others], sizes[i])
        estimate = (agree - chance) / (1 - chance)
        likely = (estimate >= threshold / 100 - MARGIN) | (np.minimum(sizes[others], sizes[i]) < SMALL)
        for j in others[likely][np.argsort(-estimate[likely], kind="stable")].tolist():
            if label[j] != label[i] and _similar(sets[i], sets[j], threshold):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return label


def link_candidates(candidates: DataFrame, threshold: int) -> DataFrame:
    """Verify groups of candidate texts (``bucket``, ``low``, ``high``); returns (``doc_id``, ``linked_to``)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket", "low", "high"]):
            ids, block, sets = [], [], []
            for batch in group.to_batches():
                for rows, data, offsets in text_pieces(batch, "text"):
                    sets += [np.unique(s) for s in shingles_by_text(*word_hashes(data, offsets), SHINGLE)]
                    ids.append(rows.column("doc_id").to_numpy())
                    block.append(rows.column("part").to_numpy())
            ids = np.concatenate(ids)
            label = link_group(ids, sets, np.concatenate(block), threshold)
            linked = np.isin(label, label[label != ids])
            if linked.any():
                yield pa.RecordBatch.from_pydict({"doc_id": ids[linked], "linked_to": label[linked]})

    keys = ["bucket", "low", "high"]
    dealt = candidates.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(link, "doc_id long, linked_to long")


def _shared_bands(sketches: DataFrame, texts: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The bands (``bucket``) that several texts have, one row per text.

    Most bands belong to one text only. They are found by their number alone, and everything
    else is worked out for the few that are left.
    """
    banded = sketches.join(texts.select("doc_id"), "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = store(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared-bands")
    return store(banded.join(shared, "bucket"), "band-members")


def _candidate_groups(banded: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The groups of texts to compare (``bucket``, ``low``, ``high``), one row per text of a group."""
    same_texts = ["n", "first", "last", "mixed", "shingles"]
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.bit_xor(F.xxhash64("doc_id")).alias("mixed"),
            F.sum("n_shingles").alias("shingles"),
        )
        .groupBy(*same_texts)
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    return (
        banded.join(store(buckets, "buckets"), "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bucket", "doc_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )


def find_near_duplicates(documents: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by a shingle similarity of ``threshold`` percent.

    Returns per document ``n_shingles``, ``component_id`` (the smallest document
    id of its group) and ``kept`` (whether it is that document). A text of one to
    four words is one shingle; a null, empty or blank text is linked with nothing.

    Equal word sequences are one text from the start, so thousands of copies cost
    no more than one. Groups that hold the same texts are compared once; groups
    too large for one task are compared block by block.
    """
    with scratch(documents.sparkSession, "near-duplicates") as store:
        with scratch(documents.sparkSession, "sketches") as store_sketches:  # large, and gone before texts move
            banded = store_sketches(sketch_documents(documents), "sketches")
            sketches = store(banded.drop("bands"), "text-keys")
            texts = (
                sketches.where("n_shingles > 0")
                .groupBy("text_key")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
            )
            texts = store(texts, "distinct-texts")
            members = _shared_bands(banded, texts, store)
        candidates = _candidate_groups(members, store).join(documents.select("doc_id", "text"), "doc_id")
        links = link_candidates(candidates, threshold)
        components = bipartite_components(links, "doc_id", "linked_to", "component_id")
        classes = store(
            texts.select("text_key", "doc_id")
            .join(components, "doc_id", "left")
            .select("text_key", F.coalesce("component_id", "doc_id").alias("component_id")),
            "text-classes",
        )
        found = sketches.select("doc_id", "text_key", "n_shingles").join(classes, "text_key", "left")
        component = F.coalesce("component_id", "doc_id")
        kept = (component == F.col("doc_id")).alias("kept")
        return materialize(found.select("doc_id", "n_shingles", component.alias("component_id"), kept), "near-duplicates")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near duplicates at a similarity of 85 percent."""
    return find_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), threshold=85)
