"""Token ids of whole texts from a word-level BPE file, fast enough for a corpus.

The tokenizer lower-cases a text, cuts it into words and merges each word by
itself, so a word always gets the same ids. Words are therefore looked up in a
bounded memory and only new ones go through the tokenizer.
"""

from __future__ import annotations

import functools
import re

import numpy as np

REMEMBERED_WORDS = 1_000_000

# Texts in which Python's lower-casing, white space and letter classes agree with
# the tokenizer's; any other text is encoded by the tokenizer as a whole.
_OTHER_CHARACTERS = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\xff]")
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")


def byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level BPE files use for each byte that isn't printable."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: chr(256 + k) for k, byte in enumerate(b for b in range(256) if b not in printable)}


class WordTokenizer(dict):
    """Maps lower-case words to their ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.merge = self.whole.model.tokenize
        self.byte_letters = byte_letters()
        # Words of the file's own that a text may hold; each is one token.
        self.added = [token.content.lower() for token in self.whole.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        pieces = _PIECE.findall(word)
        if pieces == [word]:
            tokens = self.merge(word.encode().decode("latin-1").translate(self.byte_letters))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens."""
        lower = text.lower()
        if _OTHER_CHARACTERS.search(text) or any(token in lower for token in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, lower.split()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, with the words it has seen."""
    return WordTokenizer(path)
