"""Split text into the pieces that byte-level BPE merges one by one."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import regex

#: The published split pattern of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(PATTERN)


@cache
def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@cache
def _recent() -> regex.Pattern:
    """Letters and digits too recent for this Python's character database.

    The ``regex`` module and the tokenizer libraries follow different Unicode
    versions, so they may disagree about such characters and no others.
    """
    word = regex.compile(r"[\p{L}\p{N}]")
    chars = [c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and word.match(c)]
    runs: list[list[str]] = []
    for c in chars:
        if runs and ord(runs[-1][1]) == ord(c) - 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return regex.compile("[" + "".join(f"{a}-{b}" for a, b in runs) + "]") if runs else regex.compile(r"(?!)")


@cache
def _library_split():
    from tokenizers import pre_tokenizers

    return pre_tokenizers.ByteLevel(add_prefix_space=False)


def pretokens(text: str) -> list[str]:
    """The pieces of ``text``, in order and without loss."""
    if text.isascii() or not _recent().search(text):
        return _SPLIT.findall(text)
    return [text[a:b] for _, (a, b) in _library_split().pre_tokenize_str(text)]


class PieceCache(dict):
    """Results by piece; forgotten together when there are ``limit`` of them, so that
    memory stays bounded in texts with endless new words."""

    def __init__(self, compute, limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, piece: str):
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(piece)
        if len(piece) <= 64:
            self[piece] = value
        return value


#: A space within or at the end of a run of white space: the split there depends on both sides.
_RUN = re.compile(r"\s (?!\S)")


class TextValues:
    """Combine (add up, join) the values of a text's pieces, computing each piece once.

    A piece never reaches over a space that has a non-space beside it, so the value
    between two such spaces is kept as well and most texts need no pattern matching.
    """

    def __init__(self, of_piece: Callable, combine: Callable):
        self.combine = combine
        self.pieces = PieceCache(of_piece)
        self.words = PieceCache(lambda word: self._split(" " + word))

    def _split(self, text: str):
        return self.combine(map(self.pieces.__getitem__, pretokens(text)))

    def __call__(self, text: str):
        if _RUN.search(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return self.combine([self._split(first), *map(self.words.__getitem__, rest)])
