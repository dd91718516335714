"""Token ids of white-space-separated words, remembered from word to word.

Subword tokenizers that drop white space split every text at it first, so a text's
ids are its words' ids in a row.  Most words of a corpus are repetitions; looking
them up costs a fraction of splitting them again.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

from presence.llm.common import Recent

#: Letters and the signs after them, but for ' and <, which can begin a contraction or a special string.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
_PROBE = "Wörter, Words  and\tOTHER\nthings. élan, Straße. x"


def read_definition(path: str) -> str:
    """A tokenizer file's text, to be sent to the executors: they needn't have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordPieces:
    """Token ids (little-endian unsigned 32-bit, joined) of texts, looked up by word.

    ``definition`` is the JSON text of a tokenizer that lower-cases and drops white
    space; others are refused.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xC0, 0x100)}
        self.tokenize = self.tokenizer.model.tokenize
        self.words, self.parts = Recent(self._library), Recent(self._part)
        whole = self._library(_PROBE.encode())
        if whole != self.ids(_PROBE.encode()):
            raise ValueError("this tokenizer's ids depend on white space or capitals")
        self.words = Recent(self._word)
        if whole != self.ids(_PROBE.encode()):  # it doesn't tell letters and signs apart
            self.words = Recent(self._library)

    def _library(self, word: bytes) -> bytes:
        return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        mapped = part if part.isascii() else part.translate(self.letters)
        return _packed([t.id for t in self.tokenize(mapped)])

    def _word(self, word: bytes) -> bytes:
        found = _SIMPLE.fullmatch(word.decode())
        if not found:
            return self._library(word)
        ids = self.parts[found[1].lower()]
        return ids + self.parts[found[2]] if found[2] else ids

    def ids(self, text: bytes) -> bytes:
        """The token ids of a whole text, without special tokens of the tokenizer's own."""
        return b"".join(map(self.words.__getitem__, split_words(text)))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_pieces(definition: str) -> WordPieces:
    """The table of this Python process, which lasts from task to task."""
    return WordPieces(definition)


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text between ASCII white space.

    A-Z are lower-cased, as the tokenizer would do, so that fewer words are distinct;
    not where a special string may stand, which counts only as it is written.
    """
    return text.split() if b"<|" in text else text.lower().split()
