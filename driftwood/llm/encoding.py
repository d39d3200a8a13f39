"""Token ids of whole texts, with repeated words encoded once per worker."""

from __future__ import annotations

import gc
import os
import re
import string
import struct
from itertools import accumulate, chain, compress, count, repeat
from operator import is_

from tokenizers import Tokenizer

# Words met since the memory was last renewed; words of the period before stay known until then.
MEMORY = 500_000
# Characters from which on a word (or a text that can't be cut) is not remembered.
LONG = 100
# Marks that are never encoded together with a letter before them.
MARKS = string.punctuation
BLANK_BY_BREAK = re.compile(r"\n(?:\s|(?<=\s\n))")


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    Such a tokenizer never merges across a single blank or line break between two
    words, so a text is cut there and words met before are looked up instead of
    encoded.
    Texts with runs of blanks or with a special token's string are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["  ", "\0", *special]))
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self.whole.search(text):
            return [text]
        words = text.replace(" ", "\0 ")
        if not BLANK_BY_BREAK.search(text):
            words = words.replace("\n", "\0\n\0")
        return words.split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # The lists below hold no cycles; collecting garbage among them takes a sixth of the time.
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MEMORY:
            self.known, self.before = {}, self.known
        cut = [self._words(t) for t in texts]
        words = list(chain.from_iterable(cut))
        ids = list(map(self.known.get, words))
        missing = list(compress(count(), map(is_, ids, repeat(None))))
        new = set(map(words.__getitem__, missing))
        again = {w: self.before[w] for w in new if w in self.before}
        self.known.update(again)
        new.difference_update(again)
        # Marks after a letter are a token run of their own, so both parts are looked up.
        parts = {w: (base, w[len(base):]) for w in new if w[-1:] in MARKS
                 for base in [w.rstrip(MARKS)] if base[-1:].isalpha() and base[-1] < "\u0250"
                 and not self.whole.search(w)}
        self._learn(new.difference(parts).union(chain.from_iterable(parts.values())).difference(self.known))
        for word, (base, marks) in parts.items():
            self.known[word] = self.known[base] + self.known[marks]
        for i in missing:
            ids[i] = self.known[words[i]]
        for word in new:
            if len(word) >= LONG:
                del self.known[word]
        ends = list(accumulate(map(len, cut)))
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        words = list(words)
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            ids = found.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
