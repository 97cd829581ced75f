"""Phrases whose words keep company more often than chance has it, per language.

Only a phrase that is frequent can be the beginning of a longer one that is. So frequent
phrases, one symbol longer each time, go to all tasks as tries; these count what follows each of
them in all texts, and Spark adds the counts up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.blocks import in_blocks
from clickscope.llm.phrase_trie import PhraseTrie, join_words, split_words
from clickscope.llm.tally import Tally
from clickscope.operators import assign_new_ids
from clickscope.session import materialize, work_folder

LONGEST = 5
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes over these
PATHS = 1_000_000  # in a trie
BLOCK_BYTES = 4 << 20  # of text; a task holds all different words of a block
BATCH_WORDS = 1 << 18
PLACES = 1 << 17  # in texts, looked at together
HELD = 1 << 19  # counts that a task holds before it passes them on
_TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))


def _texts(table: pa.Table) -> Iterator[tuple[str, bytes]]:
    """The language and the lower-cased text of each row, with a full stop for every break."""
    for start in range(0, table.num_rows, 1_000):
        part = table.slice(start, 1_000)
        for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
            yield lang, (text or "").encode().lower().translate(_TO_BREAK)


def count_words(texts: pa.Table) -> pa.Table:
    """How often each language of a block has each word."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for lang, text in _texts(texts):
        counts[lang].update(text.replace(b".", b" ").split())
    parts = [
        pa.table({"lang": pa.repeat(lang, len(own)), "word": pa.array(own, pa.binary()), "n": pa.array(own.values(), pa.int64())})
        for lang, own in counts.items()
    ]
    words = pa.concat_tables(parts)
    words = words.add_column(0, "block", pa.repeat(texts["block"][0], len(words)))
    return pa.Table.from_batches(words.to_batches(PLACES // 2), words.schema)  # Spark takes one batch at a time


def number_words(entries: pa.Table, texts: pa.Table) -> pa.Table:
    """A block's texts as numbers of words, with 0 for breaks and for words that have no number."""
    numbers: defaultdict[str, dict[bytes, int]] = defaultdict(dict)
    for lang, word, number in zip(*(entries[c].to_pylist() for c in ("lang", "word", "number"))):
        numbers[lang][word] = number
    out, held, size = [], [], 0
    for lang, text in _texts(texts):
        words = text.replace(b".", b" . ").split()
        own = numbers[lang]
        held.append(np.fromiter((own.get(word, 0) for word in words), np.int32, len(words)))
        held.append(np.zeros(1, np.int32))
        size += len(words)
        if size > BATCH_WORDS:
            out.append(np.concatenate(held).tobytes())
            held, size = [], 0
    out.append(np.concatenate([*held, np.zeros(0, np.int32)]).tobytes())
    return pa.table({"words": pa.chunked_array([[row] for row in out], pa.binary())})  # Spark takes one row at a time


def count_next(batches: Iterator[pa.RecordBatch], trie: PhraseTrie) -> Iterator[pa.RecordBatch]:
    """How often each path of ``trie`` goes on with each symbol in numbered texts; a key may come more than once.

    Memory depends neither on the length of the texts nor on how many different keys there are.
    """
    tally = Tally(np.int64)
    for batch in batches:
        for row in batch.column("words"):
            words = np.frombuffer(row.as_buffer(), np.int32)
            for start in range(0, len(words), PLACES):
                tally.add(*trie.count_next(words[start : start + PLACES + LONGEST], PLACES))
                if len(tally) > HELD:
                    yield from _counted(tally)
                    tally = Tally(np.int64)
    yield from _counted(tally)


def _counted(tally: Tally) -> Iterator[pa.RecordBatch]:
    keys, counts = tally.total()
    for start in range(0, len(keys), PLACES):
        yield pa.RecordBatch.from_arrays([pa.array(column[start : start + PLACES]) for column in (keys, counts)], ["key", "n"])


def _count_next(texts: DataFrame, trie: PhraseTrie) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(trie)  # PATHS phrases at most
    counts = texts.mapInArrow(lambda batches: count_next(batches, shared.value), "key long, n long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _in_parts(rows: DataFrame, by: str, size: int) -> Iterator[pa.Table]:
    """Fetch rows about ``size`` at a time."""
    parts = rows.count() // size + 1
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64(by), F.lit(parts)) == part).toArrow()


def frequent_phrases(texts: DataFrame, vocabulary: DataFrame, least: int, paths: int = PATHS) -> DataFrame:
    """All phrases of two to ``LONGEST`` words that occur ``least`` times: ``words`` (their numbers) and ``n``."""
    spark = texts.sparkSession
    folder = f"{work_folder(spark, 'phrases')}/table"
    schema = "words array<long>, n long"
    spark.createDataFrame([], schema).write.parquet(folder)
    bits = max(1, -(-int(vocabulary.agg(F.coalesce(F.max("number"), F.lit(1))).first()[0]).bit_length() // 2))
    for words in _in_parts(vocabulary.select("number"), "number", paths):
        waiting = [split_words(words["number"].to_numpy(), bits)] if words.num_rows else []
        while waiting:
            trie = PhraseTrie(waiting.pop(), bits)
            counts = materialize(_count_next(texts, trie).where(F.col("n") >= least), "phrase-counts")
            for found in _in_parts(counts, "key", paths):
                if found.num_rows:
                    longer = trie.extend(found["key"].to_numpy())
                    if longer.shape[1] % 2 == 0:
                        phrases = pa.table({"words": pa.array(list(join_words(longer, bits))), "n": found["n"]})
                        spark.createDataFrame(phrases, schema).write.mode("append").parquet(folder)
                    if longer.shape[1] < 2 * LONGEST:
                        waiting.append(longer)
    return spark.read.schema(schema).parquet(folder)


def _with_words(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Phrases as text (``lang``, ``phrase``, ``n``), the single words among them."""
    key = F.array_join(F.col("words").cast("array<string>"), " ").alias("key")
    each = phrases.select(key, "n", F.posexplode("words").alias("place", "number")).join(vocabulary.drop("n"), "number")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word"))))
    text = F.array_join(F.transform(in_order, lambda w: w["word"]), " ")
    texts = each.groupBy("key").agg(F.first("lang").alias("lang"), text.alias("phrase"), F.first("n").alias("n"))
    return texts.drop("key").unionByName(vocabulary.select("lang", F.col("word").cast("string").alias("phrase"), "n"))


def score_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Score phrases against their weakest cut, and drop those that a longer one always goes with.

    ``frequent`` has every frequent phrase and word (``lang``, ``phrase``, ``n``), ``totals`` the
    number of words of each language.
    """
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("size(words) > 1")
    part = lambda first, count: F.array_join(F.slice("words", first, count), " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut",
        part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"),
    )
    sides = [frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]
    exact = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"(1000 * ({exact('a')} * {exact('n')})) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("weakest")
    scored = (
        cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a").agg(weakest)
    )
    inner = F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1)))
    longer = phrases.where("size(words) > 2").select("lang", "a", inner.alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
    return free.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score")


def mine_phrases(documents: DataFrame, least: int = 100, top: int = 2_000, paths: int = PATHS) -> DataFrame:
    """The ``top`` phrases of each language (null: ``und``) by how much more often they occur than chance has it.

    A-Z count as a-z. Words lie between spaces, tabs and breaks (``. , ; : ! ?`` and line ends),
    and no phrase goes over a break. A phrase of two to five words that occurs ``a >= least`` times,
    overlaps included, scores ``1000 * a * n / (l * r)``, rounded down: ``l`` and ``r`` count the
    parts before and after the cut that gives the lowest score, ``n`` all words of the language.
    Phrases that a longer one contains as often as they occur are left out. Null and blank texts
    have no words.
    """
    rows = documents.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = in_blocks(rows, BLOCK_BYTES)
    entries = materialize(texts.groupBy("block").applyInArrow(count_words, "block int, lang string, word binary, n long"), "block-words")
    counts = materialize(entries.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    known = counts.where(F.col("n") >= least)
    vocabulary = materialize(assign_new_ids(known, ["lang", "word"], F.lit(0), "number"), "vocabulary")
    numbered = entries.select("block", "lang", "word").join(vocabulary.drop("n"), ["lang", "word"])
    numbers = numbered.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(number_words, "words binary")
    phrases = frequent_phrases(materialize(numbers, "numbered-texts"), vocabulary, least, paths)
    frequent = materialize(_with_words(phrases, vocabulary), "frequent-phrases")
    scored = score_phrases(frequent, counts.groupBy("lang").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The leading phrases of every language of the documents."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
