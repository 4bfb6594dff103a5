"""Exact shortcuts around a byte-level BPE tokenizer: split once, merge each distinct piece once."""

from __future__ import annotations

import regex
from tokenizers import Tokenizer

from txnflow.llm.texts import SettledLetters

# Byte-level vocabularies spell printable Latin-1 bytes as themselves and the other bytes, in order, from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


class PieceTokenizer:
    """A tokenizer file with its split pattern, for texts whose characters every Unicode table agrees on."""

    def __init__(self, path: str, pattern: str, unsettled: str = ""):
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.settled = SettledLetters(except_for=unsettled)
        self.find_pieces = regex.compile(pattern).findall
        self.merge = self.tokenizer.model.tokenize

    def needs_library(self, text: str) -> bool:
        """Special strings and unsettled characters are left to the library's own path."""
        return any(s in text for s in self.specials) or not self.settled.covers(text)

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pieces(self, word: str, lead: str = "") -> list[str]:
        """The pre-tokens of a word (with the blank before it, if any)."""
        if word.isalpha():
            return [lead + word]
        if word[:-1].isalpha():
            return [lead + word[:-1], word[-1]]
        return self.find_pieces(lead + word)

    def piece_ids(self, piece: str) -> list[int]:
        return [t.id for t in self.merge(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]
