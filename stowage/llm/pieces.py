"""Cutting texts where no pre-token can span, and remembering the ids of each cut piece."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

#: How byte-level tokenizers cut a text before merging; each match is encoded on its own.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A sign after another sign or after white space, longer white space, an underscore or a zero character.
_UNEVEN = re.compile(r"[\W_](?:(?<=[_\0])|(?<=\s)\W|(?<=[^\s])[^\w\s])")
#: Pieces that a worker remembers; when full it starts anew, so its memory stays bounded.
REMEMBERED = 800_000
LONGEST_REMEMBERED = 64


def cut(text: str) -> list[str]:
    """Cut a text into pieces that can be encoded separately.

    In plain prose a new pre-token starts at every single space and line break, and at
    every comma and stop that follows a letter or digit. Any other text is cut by the
    pattern itself.
    """
    if _UNEVEN.search(text):
        return SPLIT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(",", "\0,").replace(".", "\0.").split("\0")


class IdsOfPieces(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers; ``encode`` gets each unknown piece once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self._encode = encode

    def of(self, texts: list[str]) -> list[bytes]:
        cuts = [cut(text) for text in texts]
        unknown = list(set().union(*cuts).difference(self))
        if len(self) + len(unknown) > REMEMBERED:
            self.clear()
            unknown = list(set().union(*cuts))
        self.update(zip(unknown, self._encode(unknown)))
        ids = [b"".join(map(self.__getitem__, pieces)) for pieces in cuts]
        for piece in unknown:
            if len(piece) > LONGEST_REMEMBERED:
                del self[piece]
        return ids
