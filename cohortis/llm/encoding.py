"""Encoding of texts with a ready-made tokenizer, word by word from a cache.

No token of the supported tokenizers spans the end of a word and the white
space after it, or a word and the ASCII punctuation after it.  A text's ids are
therefore those of its pieces in turn, and each distinct piece is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array

#: A word before punctuation; any other run up to white space; white space at the end.  An apostrophe stays
#: with its word, since tokenizers have tokens such as 's, and so does punctuation after letters of other scripts,
#: some of which end in a mark once they are lower-cased.
_WORD = r"[^\W\d_]+(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-&(-/:-@\[-`{-~])"
PIECE = re.compile(rf"\s*{_WORD}|\s*\S+|\s+")
#: The same without ASCII white space, for tokenizers that drop it.
BARE_PIECE = re.compile(rf"{_WORD}|[^\t-\r ]+")

#: Pieces kept in a worker's cache, about 150 bytes each.
CACHED_PIECES = 1_000_000


class Encoder:
    """Turns texts into token ids, packed as little-endian unsigned 32-bit integers."""

    _by_file: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.plain = ids("\n A b") == ids("a B")  # neither white space nor case count

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for a tokenizer file, which every node must be able to read."""
        if path not in cls._by_file:
            cls._by_file[path] = cls(path)
        return cls._by_file[path]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        if self.plain:  # bytes lower A-Z alone, which has no exceptions
            split = [BARE_PIECE.findall(text.encode().lower().decode()) for text in texts]
        else:
            split = [PIECE.findall(text) for text in texts]
        cache = self.cache
        new = list(set().union(*split).difference(cache))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for piece, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                cache[piece] = array("I", coded.ids).tobytes()
        return [b"".join(map(cache.__getitem__, pieces)) for pieces in split]
