"""The word-by-word encoder equals the tokenizer on whole texts."""

import random

import numpy as np
from tokenizers import Tokenizer

from driftwood.llm.encoding import Encoder, default_tokenizer


def test_equals_whole_text_encoding():
    path = default_tokenizer()
    whole = Tokenizer.from_file(path)
    parts = ["a", "the", "Don't", "é", "日本", "12", "½", ".", ",", "''s", " ", " ", "\n", "\t", "\r\n", " ",
             " ", "<|endoftext|>", "\0", "_", "--", "\U0001f600"]
    pick = random.Random(5)
    texts = ["", " ", "\n", "word " * 50, "x" * 500]
    texts += ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(5000)]
    encoder = Encoder(path)
    for _ in range(2):  # the second time from memory
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
