"""Toxicity scores from a small convolutional network, trained here on Spark.

A word is the sum of three hashed embeddings: of the word and of its first four
and five bytes, so that unseen forms of a known stem still count. Filters one,
two and three words wide slide over the whole text, the strongest response of
each is kept, and a logistic layer turns these into a score.

All labelled texts are learned from, where they lie: in each round every task
improves the network on its own texts, and Spark averages what the tasks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.arrow import text_pieces
from clickscope.llm.words import word_hashes
from clickscope.session import scratch

BUCKETS = 1 << 18
PREFIXES = (None, 4, 5)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREDICT_FROM = 0.7
ROUNDS = 3
BATCH = 32
STEPS = 1_500  # batches that each task learns from at least; few texts are gone through several times
TASK_BYTES = 64 << 20  # of text, for a task to learn from
_OUTPUT = len(WIDTHS) * FILTERS + 1
_OTHERS = sum(WIDTHS) * SIZE * FILTERS + _OUTPUT


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of every word, and per text the index of its first word."""
    columns = []
    for salt, prefix in enumerate(PREFIXES):
        hashes, bounds = word_hashes(data, offsets, prefix)
        columns.append(((hashes >> np.uint64(8 * salt + 3)) % np.uint64(BUCKETS)).astype(np.int32))
    return np.stack(columns, axis=1), bounds


@dataclass
class TextNetwork:
    """``values`` has all that is learned in rows of ``SIZE``: the embeddings, then the filters and the logistic layer."""

    values: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS - -_OTHERS // SIZE, SIZE), np.float32))
    thresholds: dict[str, float] = field(default_factory=dict)

    @property
    def embeddings(self) -> np.ndarray:
        return self.values[:BUCKETS]

    @property
    def filters(self) -> list[np.ndarray]:
        edges = np.cumsum([0, *WIDTHS]) * SIZE * FILTERS
        others = self.values[BUCKETS:].reshape(-1)
        return [others[a:b].reshape(-1, SIZE, FILTERS) for a, b in zip(edges, edges[1:])]

    @property
    def output(self) -> np.ndarray:
        """The weight of each filter, and the bias."""
        return self.values[BUCKETS:].reshape(-1)[_OTHERS - _OUTPUT : _OTHERS]

    def responses(self, buckets: np.ndarray) -> list[np.ndarray]:
        """For each filter width, the response of every filter at every place."""
        words = self.embeddings[buckets].sum(axis=1)
        out = []
        for width, filters in zip(WIDTHS, self.filters):
            count = max(len(words) - width + 1, 0)
            out.append(sum(words[k : k + count] @ filters[k] for k in range(width)))
        return out

    def pool(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter, the strongest positive response (else 0) and its place (else -1)."""
        shape = (len(bounds) - 1, len(WIDTHS), FILTERS)
        best, where = np.zeros(shape, np.float32), np.full(shape, -1)
        for w, (width, response) in enumerate(zip(WIDTHS, self.responses(buckets))):
            for text, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if last - first >= width:
                    own = response[first : last - width + 1]
                    place = own.argmax(axis=0)
                    top = own[place, np.arange(FILTERS)]
                    best[text, w] = np.maximum(top, 0)
                    where[text, w] = np.where(top > 0, place + first, -1)
        return best.reshape(len(best), -1), where.reshape(len(where), -1)

    def score(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled, _ = self.pool(buckets, bounds)
        return 1 / (1 + np.exp(-(pooled @ self.output[:-1] + self.output[-1])))


def learn(net: TextNetwork, buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rate: float, rng) -> None:
    """Go once through some texts by gradient descent on the logistic loss."""
    order = rng.permutation(len(labels))
    embeddings, filters, weights, bias = net.embeddings, net.filters, net.output[:-1], net.output[-1:]
    for chosen in np.split(order, range(BATCH, len(order), BATCH)):
        own = np.concatenate([buckets[bounds[i] : bounds[i + 1]] for i in chosen])
        edges = np.concatenate([[0], np.cumsum(bounds[chosen + 1] - bounds[chosen])])
        pooled, where = net.pool(own, edges)
        error = 1 / (1 + np.exp(-(pooled @ weights + bias))) - labels[chosen]
        back = error[:, None] * weights
        weights -= rate * (pooled.T @ error / len(chosen)).astype(np.float32)
        bias -= rate * 4 * float(error.mean())
        for w, width in enumerate(WIDTHS):
            units = slice(w * FILTERS, (w + 1) * FILTERS)
            texts, column = np.nonzero(where[:, units] >= 0)
            slope = (rate * back[:, units][texts, column] / len(chosen)).astype(np.float32)[:, None]
            for k in range(width):
                rows = own[where[:, units][texts, column] + k]
                vectors = embeddings[rows].sum(axis=1)
                change = slope * filters[w][k].T[column]
                np.subtract.at(embeddings, rows, change[:, None, :])
                np.subtract.at(filters[w][k].T, column, slope * vectors)


def first_network(texts: DataFrame, share: float, seed: int = 7) -> TextNetwork:
    """A network of small random values, whose embeddings say how much more often a bucket occurs in toxic texts.

    Buckets of few texts stay near zero: they start with ``share``, the overall
    share of toxic texts, counted as twenty texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, total = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                buckets, bounds = word_buckets(data, offsets)
                for label, first, last in zip(rows.column("toxic").to_pylist(), bounds[:-1], bounds[1:]):
                    seen = np.unique(buckets[first:last])
                    total[seen] += 1
                    toxic[seen] += int(label)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "toxic": toxic[found], "total": total[found]})

    counts = texts.mapInArrow(count, "bucket long, toxic long, total long")
    counts = counts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).toArrow()  # BUCKETS rows at most
    toxic, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[counts["bucket"].to_numpy()], total[counts["bucket"].to_numpy()] = counts["toxic"], counts["total"]
    rng = np.random.default_rng(seed)
    net = TextNetwork()
    for own in net.filters:
        own[:] = rng.normal(0, 0.1, own.shape)
        own[:, 0] = np.abs(own[:, 0]) + 0.5 / len(own)
    net.embeddings[:] = rng.normal(0, 0.02, (BUCKETS, SIZE))
    share = np.clip(share, 0.001, 0.999)
    net.embeddings[:, 0] = np.log((toxic + 20 * share) / (total + 20) / share)
    net.output[:] = [0.1] * (_OUTPUT - 1) + [-2.0]
    return net


def learn_round(texts: DataFrame, net: TextNetwork, passes: int, rate: float, seed: int) -> None:
    """Let every task improve the network on its own texts, and take the average of each row that any of them changed."""
    shared = texts.sparkSession.sparkContext.broadcast(net.values)  # some 8 MB, whatever the data

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, n = TextNetwork(shared.value.copy()), np.random.default_rng(seed), 0
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                buckets, bounds = word_buckets(data, offsets)
                labels = rows.column("toxic").to_numpy()
                n += len(labels)
                for _ in range(passes):
                    learn(own, buckets, bounds, labels, rate, rng)
        changed = np.flatnonzero((own.values != shared.value).any(axis=1))
        columns = {f"v{k}": own.values[changed, k] for k in range(SIZE)}
        yield pa.RecordBatch.from_pydict({"row": changed, "n": np.full(len(changed), n)} | columns)

    found = texts.mapInArrow(improve, "row long, n long, " + ", ".join(f"v{k} float" for k in range(SIZE)))
    average = [(F.sum(F.col(f"v{k}") * F.col("n")) / F.sum("n")).cast("float").alias(f"v{k}") for k in range(SIZE)]
    found = found.groupBy("row").agg(*average).toArrow()  # as many rows as the network has, at most
    net.values[found["row"].to_numpy()] = np.column_stack([found[f"v{k}"].to_numpy() for k in range(SIZE)])
    shared.unpersist()


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The score from which calling a text toxic gives the best balance of precision and recall.

    ``texts`` counts the texts with each of the different ``scores``, ``toxic`` the toxic ones among them.
    """
    order = np.argsort(-scores)
    balance = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(toxic.sum(), 1))
    best = int(balance.argmax())
    after = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + after) / 2)


def language_thresholds(texts: DataFrame, net: TextNetwork) -> dict[str, float]:
    """The best threshold of each language that has toxic texts, from the scores of all ``texts`` to four places."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                scores = shared.value.score(*word_buckets(data, offsets)).astype(float).round(4)
                yield pa.RecordBatch.from_pydict({"lang": rows.column("lang"), "toxic": rows.column("toxic"), "score": scores})

    def best(own: pa.Table) -> pa.Table:
        limit = best_threshold(*(own[c].to_numpy() for c in ("score", "toxic", "texts")))
        return pa.table({"lang": own["lang"][:1], "threshold": [limit]})

    scores = texts.withColumn("lang", F.coalesce("lang", F.lit(""))).mapInArrow(score, "lang string, toxic double, score double")
    cells = scores.groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    known = cells.groupBy("lang").agg(F.sum("toxic").alias("all")).where(F.col("all") > 0).select("lang")
    found = cells.join(known, "lang").groupBy("lang").applyInArrow(best, "lang string, threshold double")
    return {row["lang"]: row["threshold"] for row in found.collect()}


def training_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All different labelled texts, each once, with the label most of its copies have."""
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    marks = labels.where("toxic is not null").select("doc_id", "toxic")
    known = texts.join(marks, "doc_id").groupBy("hash").agg(F.round(F.avg("toxic")).alias("toxic"), F.min("doc_id").alias("doc_id"))
    return documents.select("doc_id", "text", "lang").join(known, "doc_id")


def fit_classifier(documents: DataFrame, labels: DataFrame) -> TextNetwork:
    """Train on documents (``doc_id``, ``text``, and ``lang`` for the thresholds only) with labels (``doc_id``, ``toxic``).

    About every fifth text is kept out of training, and the thresholds by language are
    set on those. Without toxic or clean texts every score is that of the bias.
    """
    with scratch(documents.sparkSession, "toxicity") as store:
        # By hash, so that each task goes through toxic and clean texts in no order.
        texts = store(training_texts(documents, labels).sortWithinPartitions("hash"), "labelled-texts")
        kept_out = F.pmod("hash", F.lit(5)) == 4
        learned = texts.where(~kept_out)
        count, toxic, size = learned.agg(F.count("*"), F.sum("toxic"), F.sum(F.octet_length("text"))).first()
        if not toxic or toxic == count:
            net = TextNetwork()
            net.output[-1] = -2.0
            return net
        learned = learned.coalesce(size // TASK_BYTES + 1)
        net = first_network(learned, toxic / count)
        passes = -(-STEPS * BATCH * learned.rdd.getNumPartitions() // (ROUNDS * count))
        for number in range(ROUNDS):
            learn_round(learned, net, passes, 0.05 * (1 - number / ROUNDS), number)
        net.thresholds = language_thresholds(texts.where(kept_out), net)
    return net


def score_texts(documents: DataFrame, network: TextNetwork) -> DataFrame:
    """Score every whole text; a null or empty text gets the score of a text without any signal.

    ``flagged`` applies the threshold of the document's language (else ``PREDICT_FROM``) to the score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)  # some 8 MB, whatever the data

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, "text"):
                scores = net.score(*word_buckets(data, offsets)).astype(float)
                limits = [net.thresholds.get(lang or "", PREDICT_FROM) for lang in rows.column("lang").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows.column("doc_id"), "score": scores, "flagged": scores >= np.array(limits)}
                )

    return documents.select("doc_id", "text", "lang").mapInArrow(score, "doc_id long, score double, flagged boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, from a network trained on the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    network = fit_classifier(documents.where(~held_out(F.col("doc_id"))), labels)
    return score_texts(documents, network).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
        "flagged",
    )
