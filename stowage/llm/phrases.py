"""Fingerprints of documents from the phrases that Lempel-Ziv compression would find in them.

A text is parsed word by word: each phrase is the shortest run of words that was no phrase
before, so repeated wording makes longer phrases. Texts with the same wording share phrases
as a compressor's dictionary would serve both. The lowest hashes of a text's phrases are its
fingerprint, and two fingerprints estimate the share of phrases that both texts have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stowage.llm.common import map_texts, text_of

#: Phrase hashes in a fingerprint, four bytes each; likeness has a standard error of at most 0.05.
HASHES = 128
#: Longer words, such as prose in scripts without spaces, are read byte by byte.
LONGEST_WORD = 48
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh3_64_intdigest(word)
        return value


def phrases_of(text: bytes, word_hash: _WordHashes | None = None) -> set[int]:
    """Hashes of the phrases of a UTF-8 text."""
    words = text.split()
    if len(words) * LONGEST_WORD < len(text) or max(map(len, words), default=0) > LONGEST_WORD:
        words = [part for w in words for part in ([w] if len(w) <= LONGEST_WORD else (w[i : i + 1] for i in range(len(w))))]
    found: set[int] = set()
    phrase = 0
    for value in map((_WordHashes() if word_hash is None else word_hash).__getitem__, words):
        phrase = (phrase * _FACTOR + value) & _MASK
        if phrase not in found:
            found.add(phrase)
            phrase = 0
    return found


def lowest(phrases: set[int]) -> bytes:
    """The fingerprint: the upper halves of the lowest hashes, ascending, as little-endian integers."""
    hashes = np.fromiter(phrases, np.uint64, len(phrases)) >> np.uint64(32)
    return np.unique(hashes)[:HASHES].astype("<u4").tobytes()


def with_fingerprints(docs: DataFrame, text_cols: list[str]) -> DataFrame:
    """The same rows with each text replaced by its fingerprint (binary); other columns stay as they are.

    A missing text is empty and has an empty fingerprint, as have texts of white space only.
    Equal texts have equal fingerprints; those in one block of rows are parsed once.
    """
    others = [c for c in docs.columns if c not in text_cols]

    def work(columns: list[list]) -> list[list]:
        word_hash = _WordHashes()
        texts = columns[len(others) :]
        prints = {t: lowest(phrases_of(t, word_hash)) for t in set().union(*texts)}
        return columns[: len(others)] + [[prints[t] for t in column] for column in texts]

    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"`{c}` binary" for c in text_cols]
    columns = [F.col(f"`{c}`") for c in others] + [text_of(f"`{c}`").cast("binary") for c in text_cols]
    return map_texts(docs, columns, work, ", ".join(schema)).select([f"`{c}`" for c in docs.columns])


def shared_share(a: bytes, b: bytes) -> float:
    """Estimated share of phrases that two texts have in common; 1 if neither has any."""
    first, second = set(memoryview(a).cast("I")), set(memoryview(b).cast("I"))
    lowest_of_both = sorted(first | second)[:HASHES]
    both = first & second
    return sum(h in both for h in lowest_of_both) / len(lowest_of_both) if lowest_of_both else 1.0


def likeness(a: str, b: str) -> Column:
    """How much of two fingerprint columns' texts is alike, from 0 to 1."""

    @F.pandas_udf("double")
    def compared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([shared_share(x, y) for x, y in zip(first, second)], dtype="float64")

    return compared(a, b)
