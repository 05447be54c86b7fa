"""Exact tokenizer output for whole texts, with each distinct piece of text encoded once.

A text is cut only where the tokenizer never joins characters, so the tokens of the pieces, one after
the other, are the tokens of the text. Words repeat, so most pieces are found in a table of bounded size.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

from tokenizers import Encoding, Tokenizer

ENCODE_BYTES = 1 << 18
REMEMBERED_PIECES = 500_000
LONG_PIECE = 64

# White space beyond ASCII, as UTF-8: next line, no-break space, ogham space, the spaces and line
# separators of U+2000 to U+205F, and the ideographic space.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
SPACES_AND_WORD = re.compile(rb"\s*\S+|\s+")
UP_TO_PLAIN_END = re.compile(rb".+?(?<=[!-~])(?=\s)|.+", re.DOTALL)
WORD_AND_MARK = re.compile(rb"( ?[A-Za-z]+)([.,;:!?])")

# Words of the letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8.
LATIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
PUNCTUATION = string.punctuation.encode()
# Byte-level vocabularies write bytes as characters. Of the bytes in lower-case Latin words, these
# three don't stand for the character of the same number.
BYTE_CHARACTERS = {0x9F: 0x141, 0xA0: 0x142, 0xAD: 0x143}


def spaced_pieces(text: bytes) -> list[bytes]:
    """Pieces for byte-level tokenizers that keep white space: each word with the white space before it.

    Such tokenizers split runs of white space by what follows, so a cut is safe only between a
    character that is not white space and one that is. Texts with white space beyond ASCII are cut
    only after printable ASCII characters.
    """
    return (UP_TO_PLAIN_END if WIDE_SPACE.search(text) else SPACES_AND_WORD).findall(text)


def word_and_mark(piece: bytes) -> tuple[bytes, ...]:
    """A plain word and the punctuation mark that ends it, which no token joins."""
    m = WORD_AND_MARK.fullmatch(piece)
    return m.groups() if m else (piece,)


def lower_latin(word: bytes) -> bytes | None:
    """A Latin word in lower case; null for anything else."""
    if word.isalpha():  # true of ASCII letters alone
        return word.lower()
    return word.decode().lower().encode() if LATIN_WORD.fullmatch(word) else None


def token_count(encoding: Encoding) -> int:
    return len(encoding)


def token_bytes(encoding: Encoding) -> bytes:
    return id_bytes(encoding.ids)


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack("<%dI" % len(ids), *ids)


class PieceEncoder:
    """Encodes texts piece by piece.

    ``split`` cuts a text, ``parts`` cuts a piece further before it is encoded, ``value`` is what is
    kept of an encoding, and ``join`` combines the values of neighbours. At most ``remembered``
    pieces are kept between calls, and long ones are not kept.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        split: Callable[[bytes], list[bytes]],
        parts: Callable[[bytes], tuple[bytes, ...]],
        value: Callable[[Encoding], Any],
        join: Callable[[Iterable[Any]], Any],
        remembered: int = REMEMBERED_PIECES,
    ):
        self.tokenizer, self.split, self.parts, self.value, self.join = tokenizer, split, parts, value, join
        self.remembered = remembered
        self.known: dict[bytes, Any] = {}

    def encode(self, texts: list[bytes]) -> list[Any]:
        """The joined value of each text."""
        if len(self.known) > self.remembered:
            self.known.clear()
        pieces = [self.split(t) for t in texts]
        new = set().union(*pieces).difference(self.known)
        self._learn(new)
        found = self.known.__getitem__
        out = [self.join(map(found, p)) for p in pieces]
        for p in new:
            if len(p) > LONG_PIECE:
                self.known.pop(p, None)
        return out

    def _learn(self, new: set[bytes]) -> None:
        parts = {p: self.parts(p) for p in new}
        self._encode({x for found in parts.values() for x in found}.difference(self.known))
        for p, found in parts.items():
            if found != (p,):
                self.known[p] = self.join([self.known[x] for x in found])

    def _encode(self, new: set[bytes]) -> None:
        """Encode in batches of about equal bytes, which bounds the memory of the encodings."""
        batch: list[bytes] = []
        size = 0
        for p in new:
            batch.append(p)
            size += len(p)
            if size >= ENCODE_BYTES:
                self._encode_batch(batch)
                batch, size = [], 0
        self._encode_batch(batch)

    def _encode_batch(self, batch: list[bytes]) -> None:
        texts = [p.decode("utf-8", "replace") for p in batch]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.known.update(zip(batch, map(self.value, found)))


class WordIds(dict):
    """Token ids of pieces without white space, each worked out when it is first looked up.

    For tokenizers that drop case and white space. Lower-case Latin words pass through the earlier steps
    of such a tokenizer as they are, so its merges are applied to them directly. No token joins a word
    and the punctuation behind it. Long pieces are not kept.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize

    def __missing__(self, piece: bytes) -> bytes:
        word = piece.rstrip(PUNCTUATION)
        latin = lower_latin(word)
        if latin is None:
            ids = token_bytes(self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False))
        elif latin != piece:
            ids = self[latin] + self[piece[len(word) :]]
        else:
            text = piece.decode("latin-1")
            ids = id_bytes([t.id for t in self.merge(text if text.isascii() else text.translate(BYTE_CHARACTERS))])
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids


class WordEncoder:
    """Token ids of whole texts, by the ids of their words. About ``remembered`` pieces are kept between calls."""

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED_PIECES):
        self.known, self.remembered = WordIds(tokenizer), remembered

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, t.split())) for t in texts]


@lru_cache(maxsize=2)
def length_encoder(definition: str) -> PieceEncoder:
    """Token counts by a byte-level tokenizer, given its JSON definition; kept by each Python worker."""
    return PieceEncoder(_load(definition), spaced_pieces, word_and_mark, token_count, sum)


@lru_cache(maxsize=2)
def id_encoder(definition: str) -> WordEncoder:
    """Token ids by a word-level tokenizer that drops white space and case, given its JSON definition."""
    return WordEncoder(_load(definition))


def _load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's content; it travels with the job, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
