"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes has a given pattern, so equal
passages are cut alike wherever they stand. Each distinct chunk is moved once, to
verify that its identifier stands for that chunk alone. From then on a document is
the ordered list of its chunk identifiers: sixteen bytes for about two kilobytes of
text, and documents are compared and grouped by that list.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import attach, map_texts, text_of

WINDOW = 16
MEAN_CHUNK = 2048
MAX_CHUNK = 32768
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def one_space(text: bytes) -> bytes:
    """Replace each run of white space by one space."""
    if not text:
        return text
    middle = b" ".join(text.split())
    if not middle:
        return b" "
    return b" " * text[:1].isspace() + middle + b" " * text[-1:].isspace()


def chunks(text: bytes) -> list[bytes]:
    """Cut a text after each place whose last ``WINDOW`` bytes hash to the pattern; none is over ``MAX_CHUNK`` bytes."""
    if len(text) <= WINDOW:
        return [text]
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    for reach in (1, 2, 4, 8):  # each step doubles the bytes that a value depends on, up to WINDOW
        rolled[reach:] = rolled[reach:] + (rolled[:-reach] << np.uint32(reach))
    cuts = np.flatnonzero(((rolled[WINDOW - 1 : -1] >> np.uint32(16)) & np.uint32(MEAN_CHUNK - 1)) == 0) + WINDOW
    ends = [0, *cuts.tolist(), len(text)]
    return [text[i : min(i + MAX_CHUNK, b)] for a, b in zip(ends, ends[1:]) for i in range(a, b, MAX_CHUNK)]


def chunk_id(chunk: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def chunk_store(docs: DataFrame, text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every distinct chunk of the texts with its identifier: chunk_id, chunk."""

    def cut(columns: list[list]) -> list[list]:
        found = {c for text in columns[0] for c in chunks(one_space(text))}
        return [[chunk_id(c, seed) for c in found], list(found)]

    return map_texts(docs, [text_of(text_col).cast("binary")], cut, "chunk_id binary, chunk binary").distinct()


def verified_seed(docs: DataFrame, text_col: str = "text") -> int:
    """The first seed under which no two different chunks of these texts share an identifier."""
    seed = 0
    while not chunk_store(docs, text_col, seed).groupBy("chunk_id").count().where("count > 1").isEmpty():
        seed += 1
    return seed


def recipes(docs: DataFrame, seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ordered chunk identifiers and the SHA-256 of its text: id, recipe, text_sha256."""

    def describe(columns: list[list]) -> list[list]:
        texts = [one_space(t) for t in columns[1]]
        return [
            columns[0],
            [b"".join(chunk_id(c, seed) for c in chunks(t)) for t in texts],
            [hashlib.sha256(t).hexdigest() for t in texts],
        ]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        docs, [F.col(id_col), text_of(text_col).cast("binary")], describe,
        f"`{id_col}` {kind}, recipe binary, text_sha256 string",
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after each run of white space became one
    space; a missing text is empty. Of equal texts the smallest id stays. Rows that
    repeat an id with its text are one document: all are returned alike. A missing
    id never stays if an equal text has one. An empty table gives no rows.
    """
    listed = recipes(docs, verified_seed(docs, text_col), id_col, text_col)
    groups = listed.groupBy("recipe").agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return attach(listed, groups, "recipe", "inner").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
