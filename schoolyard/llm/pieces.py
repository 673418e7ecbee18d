"""Encoding texts piece by piece with a bounded memory.

A byte-level BPE tokenizer first splits a text by a pattern in which no match
that holds a visible character goes on over white space. So a text may be cut
before every blank that follows a visible character, and equal pieces always
have equal ids. Most pieces of a corpus are repeats, so each is encoded once.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex

#: Splits a text into words with their leading blank, numbers, signs and
#: white space, as the public 50k byte-level vocabularies expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Signs that often stand behind a word.
SIGNS = ".,;:!?#*$%&|"
#: Characters of text to encode at once, one document at least.
GROUP_CHARS = 2_000_000


def groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, null as empty, in groups of bounded size."""
    group: list[str] = []
    size = 0
    for value in column:
        text = value.as_py() or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _open_ended(piece: str) -> bool:
    """Whether the blank after ``piece`` follows white space and is no cut."""
    return not piece or piece[-1].isspace()


Encode = Callable[[list[str]], Iterable[bytes]]


class PieceMemory(dict):
    """Maps what follows a blank to the encoding of the blank and it.

    ``encode_pieces`` turns pieces of text into bytes, and ``encode_words`` does
    so for pieces of a blank and a word without white space. About ``limit``
    pieces are remembered; then the memory starts afresh, which changes no result.
    """

    def __init__(self, encode_pieces: Encode, encode_words: Encode, limit: int = 900_000):
        super().__init__()
        self.encode_pieces, self.encode_words, self.limit = encode_pieces, encode_words, limit
        self.signs: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The joined encodings of the pieces of each text."""
        gc.disable()  # else it walks through the whole memory again and again
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        # One look at the memory for each piece: it is large, so looks are slow.
        found = [list(map(self.get, pieces)) for pieces in cut]
        unknown = {piece for pieces, values in zip(cut, found) for piece, value in zip(pieces, values) if value is None}
        ends = {piece for piece in unknown if _open_ended(piece)}
        for i, pieces in enumerate(cut):
            if _open_ended(firsts[i]) or ends and not ends.isdisjoint(pieces):
                firsts[i], *cut[i] = self._mended([firsts[i], *pieces])
                found[i] = list(map(self.get, cut[i]))
                unknown.update(piece for piece, value in zip(cut[i], found[i]) if value is None)
        if len(self) + len(unknown) > self.limit:
            self.clear()
            self.signs.clear()
        self._learn(list(unknown - ends | {pieces[-1] for pieces in cut if pieces and pieces[-1] in ends}))
        encoded = [first + b"".join([self[piece] if value is None else value for piece, value in zip(pieces, values)])
                   for first, pieces, values in zip(self.encode_pieces(firsts), cut, found)]
        for piece in ends & self.keys():  # these are whole only at the end of a text
            del self[piece]
        return encoded

    def _learn(self, new: list[str]) -> None:
        """Remember pieces; signs behind a word are encoded apart from it, as no
        match of the split pattern holds both."""
        stems = {piece: stem for piece in new if piece and piece[-1] in SIGNS and (stem := piece.rstrip(SIGNS)) and stem[-1].isalnum()}
        signs = list({piece[len(stem):] for piece, stem in stems.items()} - self.signs.keys())
        self.signs.update(zip(signs, self.encode_pieces(signs)))
        words = {piece for piece in new if piece not in stems}
        words.update(stem for stem in stems.values() if stem not in self)
        spaced = [word for word in words if word.split() != [word]]
        plain = list(words.difference(spaced))
        self.update(zip(spaced, self.encode_pieces([" " + word for word in spaced])))
        self.update(zip(plain, self.encode_words([" " + word for word in plain])))
        self.update((piece, self[stem] + self.signs[piece[len(stem):]]) for piece, stem in stems.items())

    @staticmethod
    def _mended(pieces: list[str]) -> list[str]:
        """``pieces`` with blanks that follow white space put back."""
        mended = [[pieces[0]]]
        for piece in pieces[1:]:
            if _open_ended(mended[-1][-1]):
                mended[-1].append(piece)
            else:
                mended.append([piece])
        return list(map(" ".join, mended))


class _Irregular(Exception):
    """A piece that ends in white space: the next blank is no cut."""


class StepwiseMemory(dict):
    """As ``PieceMemory``, for encoders that gain nothing from many pieces at once.

    ``encode`` turns a piece of text into bytes. At most ``limit`` pieces are
    remembered; then the memory starts afresh, which changes no result.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self.encode_piece, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _Irregular
        return self._remember(piece)

    def _remember(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[piece] = self.encode_piece(" " + piece)
        return value

    def encode(self, text: str) -> bytes:
        """The joined encodings of all pieces of ``text``."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.encode_piece(first) + b"".join(map(self.__getitem__, rest))
            except _Irregular:
                pass
        # Put blanks that follow white space back into their piece.
        pieces = [[first]]
        for piece in rest:
            last = pieces[-1][-1]
            if not last or last[-1].isspace():
                pieces[-1].append(piece)
            else:
                pieces.append([piece])
        first, *rest = map(" ".join, pieces)
        encoded = [self.encode_piece(first)] if first else []
        for piece in rest:
            known = self.get(piece)
            encoded.append(self._remember(piece) if known is None else known)
        return b"".join(encoded)
