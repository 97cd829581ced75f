"""Token alignment against walking through the tokens of each whole text, one pair at a time."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from clickscope.llm import token_alignment
from clickscope.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_tokens, byte_letters

DRAW = random.Random(7)
# Made-up texts: white space of all kinds, letters with a meaning of their own, and names of special tokens.
ODD = [
    None, "", " ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "a\n \nb", "x\t y", "<|endoftext|> hi<|endoftext|>",
    "é▁b c", "don't  we'll 12345 ...", "日本語 テキスト　全角 x", "\x00 a\x01", "🙂 🙂🙂\n\n\n q", "word\r\n word",
    "\x85 x \x1c y", " \n", "</s> <s> <unk> <0x0A>", "long" * 500,
]
PROSE = [" ".join("".join(DRAW.choices("aeinrst,.", k=DRAW.randint(1, 12))) for _ in range(200)) for _ in range(20)]
TEXTS = ODD + PROSE + PROSE[:3]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]


def tokens_of_both(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    ours, theirs = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    ours.encode_special_tokens = True
    letters = byte_letters()
    for text in texts:
        a = ours.encode(" " + text, add_special_tokens=False).ids if text else []
        b = theirs.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in ours.id_to_token(i)) for i in a]
        pieces = [(i, theirs.id_to_piece(i)) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if theirs.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        same = text and b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode()
        yield (list(zip(a, map(len, a_bytes))), list(zip(b, map(len, b_bytes)))) if same else ([], [])


def plain_alignment(texts):
    counts, each = Counter(), []
    for a, b in tokens_of_both(texts):
        spans = []
        for side in (a, b):
            end = 0
            spans.append([(i, end, end := end + size) for i, size in side])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            sides = (",".join(str(i) for i, s, e in side if s >= start and e <= cut) for side in spans)
            groups.append("|".join(sides))
            start = cut
        counts.update(links)
        each.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for n_a, n_b, n_groups, links, groups in each:
        own = [counts[link] for link in links]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield n_a, n_b, n_groups, len(links), sum(n == best[j] for n, (_, j) in zip(own, links)), sum(own), digest


@pytest.mark.parametrize("links, words", [(4_000_000, 300_000), (500, 100)])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, links, words):
    monkeypatch.setattr(token_alignment, "LINKS", links)
    monkeypatch.setattr(token_alignment, "WORDS", words)
    rows = [(i, text, "x", 2) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, link string, n int").repartition(3)
    found = align_tokens(documents, *files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(plain_alignment(TEXTS))


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
