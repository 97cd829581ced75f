"""The language model against the same rules written out one byte at a time."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickscope.llm import blocks, language_model

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcé", k=DRAW.randint(1, 6))) for _ in range(60)]
PROSE = [" ".join(DRAW.choices(WORDS, k=DRAW.randint(1, 90))) for _ in range(25)]
TEXTS = [None, "", " \n\t ", "Abc  abc\x0bABC", PROSE[0], PROSE[0], "never zxq seen", "a" * 3_000, *PROSE]
LEARNED = [i % 4 != 2 for i in range(len(TEXTS))]


def line(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


class PlainModel:
    """Counts of what followed each context of up to five bytes."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            data = bytes(5) + line(text)
            for i in range(5, len(data)):
                for order in range(6):
                    self.after[data[i - order : i]][data[i]] += 1

    def chances(self, context):
        """The probability of every next byte: longest context first, without what a longer one has seen."""
        out, left, seen = {}, 1.0, set()
        for order in range(5, -1, -1):
            counts = {b: n for b, n in self.after.get(context[5 - order :], {}).items() if b not in seen}
            if counts:
                total = sum(counts.values())
                out |= {b: left * (n - 0.5) / total for b, n in counts.items()}
                left *= len(counts) / 2 / total
                seen |= counts.keys()
        return out | {b: left / (256 - len(seen)) for b in range(256) if b not in seen}

    def score(self, text):
        data = bytes(5) + line(text)
        return sum(math.log10(self.chances(data[i - 5 : i])[data[i]]) for i in range(5, len(data)))


def test_plain_model_is_a_distribution():
    model = PlainModel(PROSE)
    for context in (bytes(5), b"a b c", b"zzzzz", b"\0\0abc"):
        assert sum(model.chances(context).values()) == pytest.approx(1)


@pytest.mark.parametrize("block_bytes", [1 << 26, 500])
def test_scores_equal_the_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rows = [(i, text, learned, 1, "x") for i, (text, learned) in enumerate(zip(TEXTS, LEARNED))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, block int, gram string")
    found = {r["doc_id"]: r for r in language_model.score_documents(documents, F.col("learned")).collect()}
    training = [text for text, learned in zip(TEXTS, LEARNED) if learned]
    model, counts = PlainModel(training), Counter(w for text in training for w in [*line(text).split(), b""])
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        tokens, row = [*line(text).split(), b""], found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(t in counts for t in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert row["score"] == pytest.approx(model.score(text))


def test_without_rows_and_without_training_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = language_model.score_documents(one, F.lit(None).cast("boolean")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (2, 0, 0, 0)
    assert row["score"] == pytest.approx(3 * -math.log10(256))


def test_held_out_documents_are_likelier_than_by_word_counts(spark):
    rows = [(i, " ".join(DRAW.choices(WORDS, weights=range(1, 61), k=200))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.score_documents(documents, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0")
    shuffled = spark.createDataFrame([(i, t[::-1]) for i, t in rows], "doc_id long, text string")
    both = documents.unionByName(shuffled.withColumn("doc_id", F.col("doc_id") + 1_000))
    reverse = language_model.score_documents(both, (F.col("doc_id") % 5 > 0) & (F.col("doc_id") < 1_000)).where("doc_id >= 1000")
    assert scores.agg(F.avg("score")).first()[0] > reverse.agg(F.avg("score")).first()[0]


def test_working_memory_of_a_block():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(2_000)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(2_000)]
    block = pa.table({"doc_id": range(2_000), "text": texts, "training": [True] * 2_000, "block": [0] * 2_000})
    tracemalloc.start()
    try:
        entries = language_model.count_block(block)
        language_model.score_block(pa.table({"entry": entries["entry"], "value": entries["n"].cast(pa.float64())}), block)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
