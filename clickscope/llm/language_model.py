"""How likely texts are, by a byte model and a word model learned from the whole corpus.

The byte model predicts each byte from up to five before it (see ``byte_contexts``). Its trie of
contexts and the table of word counts grow with the corpus, so neither is ever in one place:
Spark counts them by key, and each block of documents gets the entries that its texts need.

An entry's key is a gram or, from ``WORD`` on, a hash of a word. The hash has 62 bits, so even
among a billion different words two will hardly share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.blocks import in_blocks
from clickscope.llm.byte_contexts import ORDER, grams, log_probabilities
from clickscope.llm.tally import Tally
from clickscope.llm.words import word_hashes
from clickscope.session import materialize, scratch

WORD = 1 << 62
END = np.uint64(2 * WORD - 1)  # counts as the last word of every text
# Texts are worked on in pieces of about so many bytes, and no more texts than 16 bits can number.
PIECE_BYTES = 1 << 19
PIECE_TEXTS = 1 << 16
SCORES = "doc_id long, n_tokens long, n_known long, base_sum double, score double"


def _lines(texts: pa.ChunkedArray) -> Iterator[tuple[slice, list[bytes]]]:
    """Texts as the models see them: lower-cased words with one space between them, and an end.

    Yields about ``PIECE_BYTES`` of text at a time, with its place.
    """
    texts = texts.cast(pa.large_binary())
    piece = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // PIECE_BYTES
    edges = sorted({*range(0, len(texts), PIECE_TEXTS), *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)})
    for first, last in zip(edges, edges[1:]):
        yield slice(first, last), [b" ".join((text or b"").lower().split()) + b"\n" for text in texts[first:last].to_pylist()]


def _words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words of some texts and their ends, and the text of each."""
    offsets = np.cumsum([0, *map(len, lines)])
    hashes, bounds = word_hashes(np.frombuffer(b"".join(lines), np.uint8), offsets)
    texts = np.arange(len(lines))
    keys = np.append(hashes >> np.uint64(2) | np.uint64(WORD), np.full(len(lines), END))
    return keys, np.append(np.repeat(texts, np.diff(bounds)), texts)


def count_block(texts: pa.Table) -> pa.Table:
    """The different entries that a block's texts need, with how often its training texts have each."""
    tally = Tally()
    training = texts["training"].to_numpy().astype(np.uint64)
    for place, lines in _lines(texts["text"]):
        words, text = _words(lines)
        learned = training[place]
        for keys, learn in ((grams(lines), np.repeat(learned, [len(line) for line in lines])), (words, learned[text])):
            own, n = np.unique(keys << np.uint64(1) | learn, return_counts=True)
            tally.add(own >> np.uint64(1), n * (own & np.uint64(1)).astype(np.int64))
    keys, counts = tally.total()
    return pa.table({"block": pa.repeat(texts["block"][0], len(keys)), "entry": keys.view(np.int64), "n": counts})


def score_block(entries: pa.Table, texts: pa.Table) -> pa.Table:
    """Score a block's texts; ``entries`` has the ``value`` of each of their words and grams.

    The value of a word is its count, that of a gram its log10 probability.
    """
    known, values = entries["entry"].to_numpy().view(np.uint64), entries["value"].to_numpy()
    order = np.argsort(known)
    known, values = known[order], values[order]
    parts = []
    for _, lines in _lines(texts["text"]):
        words, text = _words(lines)
        times = values[np.searchsorted(known, words)]
        owner = np.repeat(np.arange(len(lines), dtype=np.uint64), [len(line) for line in lines])
        each = np.sort(grams(lines) << np.uint64(16) | owner)  # equal grams side by side are looked up once
        keys = each >> np.uint64(16)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        value = np.repeat(values[np.searchsorted(known, keys[starts])], np.diff(starts, append=len(keys)))
        owner = (each & np.uint64(PIECE_TEXTS - 1)).astype(np.int64)
        count = lambda of, weights=None: np.bincount(of, weights, len(lines))
        parts.append((count(text), count(text[times > 0]), count(text, np.log10(times + 1)), count(owner, value)))
    columns = map(np.concatenate, zip(*parts))
    return pa.table({"doc_id": texts["doc_id"]} | dict(zip(("n_tokens", "n_known", "base_sum", "score"), columns)))


def _predict(counts: DataFrame) -> DataFrame:
    """The log10 probability (``value``) of every gram.

    Contexts with the same nearest two bytes form a task of their own. It holds different
    grams only, so its size follows the variety of the language and not the size of the corpus.
    """
    context = F.shiftright("entry", 8 * ORDER)
    after = counts.groupBy(context.alias("byte"), F.col("entry").bitwiseAND(255).alias("next")).agg(F.sum("n").alias("n"))
    followers = np.zeros((256, 256))
    for row in after.where("n > 0").toLocalIterator():  # 65,536 rows at most
        followers[row["byte"], row["next"]] = row["n"]

    def predict(own: pa.Table) -> pa.Table:
        values = log_probabilities(own["entry"].to_numpy().view(np.uint64), own["n"].to_numpy(), followers)
        return pa.table({"entry": own["entry"], "value": values})

    return counts.groupBy(F.shiftright("entry", 8 * (ORDER - 1))).applyInArrow(predict, "entry long, value double")


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text by models learned from those for which ``training`` holds.

    A-Z count as a-z, and any white space as one space. Returns per document ``n_tokens``
    (its words and an end), ``n_known`` (those that a training text has), ``train_tokens`` (of
    all training texts), and two log10 probabilities: ``base_score`` from word counts, each one
    higher than found and one more for unknown words, and ``score`` from the byte model. A null
    or blank text is an end only. Without training texts all bytes are equally likely.
    """
    texts = in_blocks(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))
    with scratch(documents.sparkSession, "language-model") as store:
        needed = texts.groupBy("block").applyInArrow(count_block, "block int, entry long, n long")
        # An entry has a row for each block at most, whatever its number of occurrences.
        entries = store(needed.groupBy("entry").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "entries")
        words, trie = entries.where(F.col("entry") >= WORD), entries.where(F.col("entry") < WORD)
        predictions = store(_predict(trie.select("entry", "n")), "predictions")
        train_tokens, variety = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        values = words.select("entry", "blocks", F.col("n").cast("double").alias("value")).unionByName(
            trie.select("entry", "blocks").join(predictions, "entry")
        )
        found = values.select(F.explode("blocks").alias("block"), "entry", "value")
        scores = found.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(score_block, SCORES)
        scores = materialize(scores, "language-model-scores")
    unknown = float(np.log10(train_tokens + variety + 1))
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_sum") - F.col("n_tokens") * F.lit(unknown)).alias("base_score"),
        "score",
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the models, to measure them on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document's text is, given all documents that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    scores = score_documents(documents, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
