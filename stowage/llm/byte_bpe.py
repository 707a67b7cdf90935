"""Byte-level BPE encoding and decoding by a table of merge ranks.

Merges are taken from a queue with one bucket of positions per rank and a bitmap over
the buckets, in levels of 64 bits: the lowest bit set leads to the next rank in three
steps, however many merges wait. Parts form a linked list, so a merge touches only its
neighbours. A merge leaves entries behind that no longer hold; they are skipped when
their turn comes. The work grows with the length of a pre-token, not with its square,
so many pre-tokens are merged in one go, laid end to end.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import map_texts, text_of, tokenizer_file
from stowage.llm.pieces import SPLIT, IdsOfPieces

RANK_FILE = "byte_bpe_50k.tiktoken"


class RankQueue:
    """Positions by rank; ``pop`` gives the lowest rank that has any, with its positions."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self._levels = []
        while n_ranks > 1:
            n_ranks = (n_ranks + 63) >> 6
            self._levels.append([0] * n_ranks)

    def open(self, rank: int, positions: list[int]) -> None:
        """Give a rank that has no positions its first ones; more are appended to ``buckets[rank]``."""
        self.buckets[rank] = positions
        for words in self._levels:
            at, bit = rank >> 6, 1 << (rank & 63)
            known, words[at] = words[at], words[at] | bit
            if known:
                break
            rank = at

    def pop(self) -> tuple[int, list[int]]:
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        at = rank
        for words in self._levels:
            words[at >> 6] &= ~(1 << (at & 63))
            at >>= 6
            if words[at]:
                break
        return rank, self.buckets.pop(rank)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._queue = RankQueue(max(self.tokens) + 1)
        self._pieces = IdsOfPieces(self._encode_pieces)

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each pre-token: the lowest rank merges first, the leftmost pair among equals."""
        text = b"".join(words)
        n, find, queue = len(text), self.ranks.get, self._queue
        buckets = queue.buckets
        ends = list(accumulate(map(len, words)))
        walls = {0, *ends}  # no merge reaches over these
        after = list(range(1, n + 2))  # where the part that starts here ends
        before = list(range(-1, n))  # where the part that ends here starts
        pair = [-1] * (n + 1)  # rank of the merge of the part that starts here with the next one

        def offer(start: int, stop: int) -> int:
            rank = find(text[start:stop], -1)
            pair[start] = rank
            if rank in buckets:
                buckets[rank].append(start)
            elif rank >= 0:
                queue.open(rank, [start])
            return rank

        for i in range(n - 1):
            if i + 1 not in walls:
                offer(i, i + 2)
        while buckets:
            rank, positions = queue.pop()
            positions.sort()
            for k, i in enumerate(positions):
                if pair[i] != rank:
                    continue  # the parts that it stood for have merged otherwise
                middle = after[i]
                stop = after[i] = after[middle]
                before[stop] = i
                pair[middle] = pair[i] = -1
                lowest = rank
                if stop not in walls:
                    lowest = offer(i, after[stop])
                if i not in walls:
                    left = offer(before[i], stop)
                    lowest = left if 0 <= left < lowest or lowest < 0 else lowest
                if 0 <= lowest < rank:  # a rank file may let a merge make way for a lower rank, which goes first
                    if positions[k + 1 :]:
                        queue.open(rank, positions[k + 1 :])
                    break
        ids, i = [], 0
        for end in ends:
            word = []
            while i < end:
                word.append(self.ranks[text[i : after[i]]])
                i = after[i]
            ids.append(word)
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        cuts = [[word.encode() for word in SPLIT.findall(piece)] for piece in pieces]
        words = set().union(*cuts)
        ids = {word: [self.ranks[word]] for word in words if word in self.ranks}
        rest = list(words.difference(ids))
        ids.update(zip(rest, self.merged(rest)))
        return [np.array([i for word in words for i in ids[word]], "<u4").tobytes() for words in cuts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self._pieces.of(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids per document: id, ids (packed little-endian unsigned 32-bit integers).

    Strings that name special tokens are ordinary text. A missing or empty text has no ids.
    """

    def work(columns: list[list]) -> list[list]:
        return [columns[0], _bpe(rank_file).encode(columns[1])]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col), text_of(text_col)], work, f"`{id_col}` {kind}, ids binary")


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """The bytes that packed ids stand for: id, ids, decoded."""

    def work(columns: list[list]) -> list[list]:
        return [*columns, [_bpe(rank_file).decode(ids) for ids in columns[1]]]

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_texts(encoded, [F.col(id_col), F.col("ids")], work, f"`{id_col}` {kind}, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    rank_file = tokenizer_file(RANK_FILE, folder)
    digest: Column = F.sha2("ids", 256)
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
