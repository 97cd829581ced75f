"""Encoding word by word gives the ids of the whole text, whatever the text."""

import random

import numpy as np
from tokenizers import Tokenizer

from clickscope.llm.tokenization import WordEncoder, default_vocabulary

# Made-up text: letters, marks, odd white space and a special token, in any order.
PIECES = [*"aBcé́ΣσςİK'stre.,$%0 19\n\t\x1c\x85\xa0　中文٣ﬁ한Ǆ", "<|endoftext|>", "the ", "don't ", ", "]


def test_same_ids_as_the_tokenizer():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    encoder = WordEncoder(default_vocabulary(), max_words=50)
    draw = random.Random(1)
    for _ in range(1500):
        texts = ["".join(draw.choices(PIECES, k=draw.randrange(25))) for _ in range(3)]
        for text, packed in zip(texts, encoder.encode(texts), strict=True):
            expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            assert np.frombuffer(packed, encoder.dtype).tolist() == expected, repr(text)
