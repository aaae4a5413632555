"""Token ids of whole texts, with the ids of recurring pieces remembered.

A text falls apart before every run of white space, and no token of the
supported tokenizers reaches over such a place.  So a piece has the same ids
wherever it stands, and only pieces not seen before go through the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

# Unicode's White_Space characters, as a character class.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_WHITE_EDGE = re.compile(f"[{WHITE_SPACE}]|.*[{WHITE_SPACE}]\\Z", re.DOTALL)

#: Remembered pieces per Python worker, about 100 MB.
REMEMBERED = 500_000


# The word pattern of byte-level tokenizers whose file states none.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def word_pattern(path: str) -> regex.Pattern:
    """The pattern by which a tokenizer file splits a text into words."""
    with open(path, encoding="utf-8") as file:
        rule = json.load(file)["pre_tokenizer"]
    splits = [r["pattern"]["Regex"] for r in rule.get("pretokenizers", []) if r["type"] == "Split"]
    return regex.compile(splits[0] if splits else BYTE_LEVEL_WORDS)


class _Irregular(Exception):
    """A space or line break that touches other white space, where a split at single ones is wrong."""


class PieceValues(dict):
    """``make(piece)`` for the pieces that begin at the single spaces and line breaks of texts.

    The keys leave out a leading space but keep a line break.
    """

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, part: str):
        broken = part.startswith("\n")
        if _WHITE_EDGE.match(part[broken:] or " "):
            raise _Irregular
        value = self.make(part if broken else " " + part)
        if len(self) < REMEMBERED:
            self[part] = value
        return value

    def of_text(self, text: str) -> list:
        """The values of a text's pieces in order."""
        if not text:
            return []
        first, *parts = text.replace("\n", " \n").split(" ")
        try:
            if not first or _WHITE_EDGE.match(first):
                raise _Irregular
            return [self.make(first), *map(self.__getitem__, parts)]
        except _Irregular:
            return [self[p.removeprefix(" ")] if p[0] in " \n" and not _WHITE_EDGE.match(p[1:] or " ") else self.make(p)
                    for p in PIECES.findall(text)]


def byte_letters() -> dict[int, str]:
    """The letter that vocabulary files write for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in printable else next(free)) for b in range(256)}


class Encoder:
    """Ids of one byte-level tokenizer file of the ``tokenizers`` library, as little-endian bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pattern = word_pattern(path)
        self.letters = byte_letters()
        self.lead = self.pattern.findall(" a")[0][:-1]  # whether words keep the space before them
        self.lead_letter = self.lead.translate(self.letters)
        normalizer = self.tokenizer.normalizer
        self.ascii = {i: normalizer.normalize_str(chr(i)) for i in range(128)} if normalizer else None
        self.words: dict[str, bytes] = {}
        self.pieces = PieceValues(self._encode)

    def _encode(self, piece: str) -> bytes:
        word = piece[1:]
        if word.isascii() and piece[0] == " ":
            if word.isalpha():  # one word to every pattern, and its letters stand for themselves
                return self._ids(self.lead_letter + (word.translate(self.ascii) if self.ascii else word))
            if word[:-1].isalpha() and word[-1] in ".,":
                return self.pieces[word[:-1]] + self._word(word[-1])
        if any(s in piece for s in self.special):
            return self._pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        normalizer = self.tokenizer.normalizer
        words = self.pattern.findall(normalizer.normalize_str(piece) if normalizer else piece)
        return b"".join(map(self._word, words))

    def _word(self, word: str) -> bytes:
        """Words that stand in pieces with others; they recur in other pieces."""
        ids = self.words.get(word)
        if ids is None:
            ids = self._tokenize(word)
            if len(self.words) < REMEMBERED // 2:
                self.words[word] = ids
        return ids

    def _tokenize(self, word: str) -> bytes:
        return self._ids(word.encode().decode("latin-1").translate(self.letters))

    def _ids(self, letters: str) -> bytes:
        return self._pack([t.id for t in self.model.tokenize(letters)])

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def encode(self, text: str, end_id: int | None = None) -> np.ndarray:
        """Ids of a whole text without added special tokens, then ``end_id`` if given."""
        end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        return np.frombuffer(b"".join([*self.pieces.of_text(text), end]), self.dtype)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path)
