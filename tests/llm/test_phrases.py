"""Phrase mining against counting every phrase of every text."""

import pickle
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clickscope.llm import phrases
from clickscope.llm.phrase_trie import PhraseTrie, split_words

DRAW = random.Random(6)
WORDS = [f"w{i}é" for i in range(40)]


def prose(n):
    words = DRAW.choices(WORDS, weights=[1 / (k + 1) for k in range(40)], k=n)
    return " ".join(w + DRAW.choice([""] * 8 + [",", ".", "\n", "\t", " -"]) for w in words)


ROWS = [(lang, prose(DRAW.randint(1, 300))) for lang in ("en", "EN", None, "x") for _ in range(30)]
ROWS += [("en", None), ("en", ""), (None, " . ,\n"), ("en", "same " * 500), ("en", "New York City. " * 60), ("x", "new YORK\x0bnew york " * 30)]


def all_phrases(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        total = sum(n for p, n in of.items() if len(p) == 1)
        frequent = {p: n for p, n in of.items() if len(p) > 1 and n >= least}
        inner = set()
        for p, n in frequent.items():
            parts = [p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)]
            inner.update(q for q in parts if frequent[q] <= n)
        scored = []
        for p in frequent.keys() - inner:
            a = frequent[p]
            score, cut = min((1000 * a * total // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, paths", [(20, 2_000, 1_000_000), (25, 15, 60), (100, 2_000, 1_000_000)])
def test_phrases_equal_full_counts(spark, least, top, paths):
    rows = [(i, lang, text, 1, "x") for i, (lang, text) in enumerate(ROWS)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, n int, word string")
    found = phrases.mine_phrases(documents, least, top, paths)
    expected = all_phrases(ROWS, least, top)
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_trie_counts_what_follows_each_path():
    draw = np.random.default_rng(2)
    words = draw.integers(0, 30, 5_000).astype(np.int32)
    pairs = np.unique(np.stack([words[:-1], words[1:]], axis=1)[(words[:-1] > 0) & (words[1:] > 0)][:300], axis=0)
    bits = 3
    paths = np.column_stack([pairs[:, 0] >> bits, pairs[:, 0] & 7, pairs[:, 1] >> bits, pairs[:, 1] & 7])
    trie = PhraseTrie(paths[draw.permutation(len(paths))], bits)
    keys, counts = trie.count_next(words)
    found = dict(zip(map(tuple, trie.extend(keys).tolist()), counts.tolist()))
    wanted = Counter()
    known = set(map(tuple, pairs.tolist()))
    for a, b, c in zip(words.tolist(), words[1:].tolist(), words[2:].tolist()):
        if (a, b) in known and c:
            wanted[a >> bits, a & 7, b >> bits, b & 7, c >> bits] += 1
    assert found == wanted


def test_tasks_get_a_small_trie_that_counts_the_same():
    draw = np.random.default_rng(3)
    words = draw.integers(0, 900, 50_000).astype(np.int32)
    trie = PhraseTrie(np.unique(draw.integers(1, 30, (20_000, 4)), axis=0), 5)
    sent = pickle.dumps(trie)
    assert len(sent) < 100 * len(trie.paths)  # 8 for each place, 4 for each node
    for one, other in zip(pickle.loads(sent).count_next(words), trie.count_next(words)):
        assert (one == other).all()


def test_counting_takes_little_memory_however_long_a_text_is():
    words = np.random.default_rng(4).integers(1, 1_000, 3_000_000).astype(np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array([words.tobytes()], pa.binary())], ["words"])
    trie = PhraseTrie(split_words(np.arange(1, 1_000), 5), 5)
    tracemalloc.start()
    counts, rows = Counter(), []
    for found in phrases.count_next(iter([batch]), trie):
        rows.append(found.num_rows)
        for key, n in zip(found["key"].to_pylist(), found["n"].to_pylist()):
            counts[key] += n
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    keys, wanted = trie.count_next(words)
    assert counts == dict(zip(keys.tolist(), wanted.tolist()))
    assert peak < 40 << 20 and max(rows) <= phrases.PLACES


def test_blocks_come_back_in_small_batches():
    texts = pa.table({"block": [3] * 4, "lang": ["en"] * 4, "text": [" ".join(f"{i}w{k}" for k in range(50_000)) for i in range(4)]})
    words = phrases.count_words(texts)
    assert words.num_rows == 200_000
    assert max(batch.num_rows for batch in words.to_batches()) <= 1 << 16
