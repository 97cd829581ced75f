"""Token ids of whole texts, with a memory of words already encoded."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np

END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never cross white space.

    Texts repeat words, so each word is encoded once and its ids are kept, up to
    ``max_words`` words. The first ones to come include the frequent ones.
    Ids are little-endian unsigned integers of ``dtype``: two bytes wide when the
    vocabulary allows it.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}
        self._max_words = max_words
        # A word of its own between others shows where the ids of each end.
        self._mark = self._ids("0")
        self._end = {c: self._pack(self._ids(c)) for c in ".,"}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _pack(self, ids) -> bytes:
        return np.asarray(ids, self.dtype).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet.

        Lower-case ASCII letters are what the vocabulary's merges work on, so such
        words skip the steps before them. Words of other letters are encoded in one
        go, and the rest one by one.
        """
        merge, width = self._tokenizer.model.tokenize, "H" if self.dtype.itemsize == 2 else "I"
        plain: dict[str, list[str]] = {}
        for word in words:
            stem = word[:-1] if word[-1] in ".," else word
            lower = stem.lower()
            if not lower.isalpha():
                self._known[word] = self._pack(self._ids(word))
            elif lower.isascii() and stem.isascii():
                packed = array(width, [token.id for token in merge(lower)]).tobytes()
                self._known[word] = packed if stem is word else packed + self._end[word[-1]]
            else:
                plain.setdefault(stem, []).append(word)
        if not plain:
            return
        ids = np.asarray(self._ids(" 0 ".join(plain)), self.dtype)
        cuts = np.flatnonzero(ids == self._mark[0])
        starts, stops = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
        for (stem, spellings), start, stop in zip(plain.items(), starts, stops, strict=True):
            packed = ids[start:stop].tobytes()
            for word in spellings:
                self._known[word] = packed + self._end[word[-1]] if word[-1] in ".," else packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the end-of-text id after them."""
        split = [_split(text) for text in texts]
        new = set(filterfalse(self._known.__contains__, chain.from_iterable(split)))
        self._learn(new)
        end = self._pack([END_OF_TEXT])
        known = self._known.__getitem__
        out = [b"".join(map(known, words)) + end for words in split]
        if len(self._known) > self._max_words:
            for word in new:
                del self._known[word]
        return out


def _split(text: str) -> list[str]:
    """Cut a text at white space, or not at all where it has one of the four characters
    that Python takes for white space and vocabularies do not."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [text]
    return text.split()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process; later tasks of the process go on with the words it knows."""
    return WordEncoder(path)
