"""How the tokens of two vocabularies lie over each other in the same texts.

Words repeat, so a text is cut at its spaces and each different word is aligned once. All
words of a batch are merged at the same time: a step compares where the next token of either
side ends, for every word not finished yet.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.session import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Documents are aligned together until they have so many different words or characters.
WORDS = 300_000
CHARACTERS = 32 << 20
# Counts of links are sent to the tasks so many at a time.
LINKS = 4_000_000
WORDS_AT_A_TIME = 500  # encoded as one text
# Next to such white space a text's tokens may differ from those of its words.
SPACES = re.compile(r" \s")
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others take letters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(byte_vocabulary)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_vocabulary)
        letters = byte_letters()
        by_id = {i: token for token, i in self._a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(letters.get(c, 0) for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._whole = any(SPACE in piece.lstrip(SPACE) for piece in pieces)  # tokens that cross words
        # Every id as a number with what may stand after it.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.numbers = [np.array([f"{i}{after}" for i in ids], object) for after in (",", "|", ";", "\n")]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def words(self, text: str | None) -> list[str]:
        """The parts of a text whose tokens on end are the tokens of the text."""
        if not text:
            return []
        odd = self._whole or text[0] == " " or text[-1] == " " or SPACES.search(text)
        return [text] if odd else text.split(" ")

    def _encode_part(self, words: list[str]) -> Iterator[tuple[list[int], list[int], list[int]]]:
        """The ids of both sides for words with a space before each, and how many bytes each word has.

        Words whose bytes a side doesn't give back have no ids and no bytes.
        """
        text = " ".join(words)
        ours, theirs = self._a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self._b.encode(text)
        wanted = b" " + text.encode()
        if b"".join([self.a_bytes[i] for i in ours]) == wanted == b"".join([self.b_bytes[i] for i in theirs]):
            yield ours, theirs, [len(wanted)] if len(words) == 1 else [len(word.encode()) + 1 for word in words]
        elif len(words) == 1:
            yield [], [], [0]
        else:
            for word in words:
                yield from self._encode_part([word])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words on end, in either vocabulary, and the places where the bytes of each word end."""
        found, held = [([], [], [])], []
        for word in words:
            alone = not word or word[0].isspace() or word[-1].isspace()  # its white space must not meet that of others
            if held and (alone or len(held) == WORDS_AT_A_TIME):
                found += self._encode_part(held)
                held = []
            if alone:
                found += self._encode_part([word])
            else:
                held.append(word)
        if held:
            found += self._encode_part(held)
        ours, theirs, sizes = (np.fromiter(chain.from_iterable(part), np.int64) for part in zip(*found))
        return ours, theirs, np.cumsum(sizes)


@lru_cache(maxsize=1)
def token_pair(byte_vocabulary: str, piece_vocabulary: str) -> TokenPair:
    return TokenPair(byte_vocabulary, piece_vocabulary)


def merge(a_ends: np.ndarray, a_first: np.ndarray, b_ends: np.ndarray, b_first: np.ndarray):
    """Walk both sides of all texts at the same time; returns the links and whether a cut follows each.

    ``a_ends`` are the places where the tokens of all texts end, which lie on end; those of text k
    are ``a_first[k]`` to ``a_first[k + 1]``; likewise for b. A link is a token of either side that
    share a byte: (text, token of a, token of b), in the order of the texts. A cut is where both end.
    """
    text = np.flatnonzero(np.diff(a_first))
    a, b = a_first[text], b_first[text]
    steps = [(text[:0], a[:0], b[:0], np.zeros(0, bool))]
    while len(text):
        a_end, b_end = a_ends[a], b_ends[b]
        steps.append((text, a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        open_ = a < a_first[text + 1]
        if not open_.all():
            text, a, b = text[open_], a[open_], b[open_]
    text, a, b, cut = map(np.concatenate, zip(*steps))
    order = np.argsort(text, kind="stable")
    return text[order], a[order], b[order], cut[order]


class Alignment:
    """The links between the tokens of some words."""

    def __init__(self, pair: TokenPair, words: list[str]):
        self.pair = pair
        self.a_ids, self.b_ids, word_ends = pair.encode(words)
        a_ends, b_ends = np.cumsum(pair.a_sizes[self.a_ids]), np.cumsum(pair.b_sizes[self.b_ids])
        self.a_first, self.b_first = (np.append(0, np.searchsorted(ends, word_ends, "right")) for ends in (a_ends, b_ends))
        self.word, self.a, self.b, self.cut = merge(a_ends, self.a_first, b_ends, self.b_first)
        self.links = self.a_ids[self.a] * len(pair.b_bytes) + self.b_ids[self.b]

    def groups(self) -> list[str]:
        """Per word, its groups of tokens between cuts, as ``a1,a2|b1;a3|b2,b3``."""
        a_stops, b_stops = self.a[self.cut] + 1, self.b[self.cut] + 1  # of each group
        a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        a_places = np.arange(len(self.a_ids)) + np.repeat(b_stops - b_sizes, a_sizes)
        b_places = np.arange(len(self.b_ids)) + np.repeat(a_stops, b_sizes)
        tokens = np.empty(len(self.a_ids) + len(self.b_ids), object)
        comma, bar, semicolon, end = self.pair.numbers
        tokens[a_places], tokens[b_places] = comma[self.a_ids], comma[self.b_ids]
        tokens[a_places[a_stops - 1]] = bar[self.a_ids[a_stops - 1]]
        tokens[b_places[b_stops - 1]] = semicolon[self.b_ids[b_stops - 1]]
        filled = np.diff(self.b_first) > 0
        last = self.b_first[1:][filled] - 1
        tokens[b_places[last]] = end[self.b_ids[last]]
        out = np.full(len(filled), "", object)
        out[filled] = "".join(tokens.tolist()).split("\n")[:-1]
        return out.tolist()


class AlignedTexts:
    """Some documents, the alignment of their different words, and where each word stands."""

    def __init__(self, pair: TokenPair, doc_ids: list[int], places: list[np.ndarray], words: list[str]):
        self.doc_ids, self.alignment = doc_ids, Alignment(pair, words)
        has_tokens = np.diff(self.alignment.a_first) > 0
        self.places = [own if has_tokens[own].all() else own[:0] for own in places]
        self.first = np.cumsum([0, *map(len, self.places)])
        self.all_places = np.concatenate(self.places)

    def sums(self, of_words: np.ndarray) -> np.ndarray:
        """Per document, the sum of a value of its words."""
        return np.diff(np.concatenate([[0], np.cumsum(of_words[self.all_places])])[self.first])


def aligned_texts(batches: Iterator[pa.RecordBatch], pair: TokenPair) -> Iterator[AlignedTexts]:
    def fresh():
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        return [], [], number, 0

    doc_ids, places, number, size = fresh()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = pair.words(text)
            doc_ids.append(doc_id)
            places.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            size += len(text or "")
            if len(number) >= WORDS or size >= CHARACTERS:
                yield AlignedTexts(pair, doc_ids, places, list(number))
                doc_ids, places, number, size = fresh()
    if doc_ids:
        yield AlignedTexts(pair, doc_ids, places, list(number))


def count_links(documents: DataFrame, vocabularies: tuple[str, str]) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``link``, ``n``, and whether it is the ``best`` of b's id.

    ``link`` is the id of a times the size of b's vocabulary, plus the id of b. There are no
    more rows than pairs of ids, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*vocabularies)
        for texts in aligned_texts(batches, pair):
            found = texts.alignment
            times = np.bincount(texts.all_places, minlength=len(found.a_first))
            links, place = np.unique(found.links, return_inverse=True)
            n = np.bincount(place, times[found.word], len(links)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"link": links, "b": links % len(pair.b_bytes), "n": n})

    parts = documents.select("doc_id", "text").mapInArrow(count, "link long, b long, n long")
    counts = parts.groupBy("link", "b").agg(F.sum("n").alias("n")).where("n > 0")
    return counts.select("link", "n", (F.col("n") == F.max("n").over(Window.partitionBy("b"))).alias("best"))


def _sum_links(documents: DataFrame, vocabularies: tuple[str, str], links: pa.Table) -> DataFrame:
    """Align every document, and sum the figures of those of its links that are in ``links``."""
    columns = [links["link"].to_numpy(), links["n"].to_numpy(), links["best"].to_numpy()]
    shared = documents.sparkSession.sparkContext.broadcast(columns)  # LINKS rows or so

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for texts in aligned_texts(batches, token_pair(*vocabularies)):
            found, groups = texts.alignment, np.array([*texts.alignment.groups(), ""], object)
            place = np.searchsorted(known, found.links).clip(max=max(len(known) - 1, 0))
            here = known[place] == found.links if len(known) else np.zeros(len(found.links), bool)
            place, word = place[here], found.word[here]
            per_word = lambda of, weights=None: np.bincount(of, weights, len(groups)).astype(np.int64)
            figures = {
                "n_a": np.diff(found.a_first, append=0),
                "n_b": np.diff(found.b_first, append=0),
                "n_groups": per_word(found.word[found.cut]),
                "n_links": per_word(found.word),
                "n_best": per_word(word[best[place]]),
                "count_sum": per_word(word, n[place]),
            }
            joined = [";".join(groups[own].tolist()) for own in texts.places]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(texts.doc_ids, pa.int64())}
                | {name: texts.sums(own) for name, own in figures.items()}
                | {"groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in joined]}
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(align, schema)


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) with those of a piece vocabulary (b) in every text.

    Both encode the text with a space before it. Two tokens are linked if they share a byte; where
    tokens of both end, the text is cut into groups. Returns per document the number of tokens
    (``n_a``, ``n_b``), groups and links; ``n_best``, the links whose pair of ids is linked as often in all
    documents as any with the same id of b; ``count_sum``, the sum of those numbers over the links;
    and ``groups_sha256``, a digest of the groups' ids. A null or empty text, or one that either side
    doesn't give back byte by byte, has no tokens: zeros and an empty digest.
    """
    vocabularies = (byte_vocabulary, piece_vocabulary)
    counts = materialize(count_links(documents, vocabularies), "token-links")
    parts = counts.count() // LINKS + 1
    found = None
    for part in range(parts):
        links = counts.where(F.pmod(F.xxhash64("link"), F.lit(parts)) == part).orderBy("link").toArrow()
        own = _sum_links(documents, vocabularies, links)
        found = own if found is None else found.unionByName(own)
    if parts == 1:
        return found
    sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    once = [F.first(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
    return found.groupBy("doc_id").agg(*once, *sums).select(found.columns)


def token_alignments(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """The alignment of both vocabularies in every document; ``vocabularies`` is the folder that holds them."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return align_tokens(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
