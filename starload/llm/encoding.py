"""Tokenize whole texts with a tokenizer file, remembering the ids of text pieces.

Natural text repeats its words, and a byte-pair tokenizer that first splits text
at white space encodes each word alone. Texts are therefore cut before every run
of white space and each distinct piece is encoded once per worker process. The
ids equal those of the whole text for tokenizers that first split a text at white
space and between letters and ASCII punctuation, as the common byte-pair ones do.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# Characters with the Unicode property White_Space. Python's \s has more.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Pieces remembered per worker, about 200 bytes each. Beyond it, the half that was
# met first stays: frequent pieces turn up early.
REMEMBERED = 1_000_000


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """One byte string per text; null texts count as empty."""
        pieces = [PIECES.findall(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = set().union(*pieces).difference(self.known)
        # "word," is "word" and ",": the marks after a letter are always split from it.
        cut = {p: (w, p[len(w):]) for p in new if (w := p.rstrip(MARKS)) != p and w[-1:].isalpha()}
        parts = list(new.difference(cut).union(*cut.values()).difference(self.known))
        for part, coded in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.known[part] = np.array(coded.ids, dtype="<u4").tobytes()
        for piece, (word, marks) in cut.items():
            self.known[piece] = self.known[word] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for the tokenizer file ``path``, one per worker process."""
    return TextEncoder(path)


def batches_of(texts: list, size: int = 1_000_000):
    """``(first, texts)`` slices of about ``size`` characters, so that memory stays bounded."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield first, texts[first : i + 1]
            first, total = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
