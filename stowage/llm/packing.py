"""Packing tokenized documents into sequences of one length, with as little room left over as possible.

Only lengths matter for packing, and there are at most as many as a sequence has tokens.
So the plan is made on the count of pieces per length, and every piece then looks up
its place by its length and its rank among the pieces of that length. Documents above a
third of a sequence go two to a sequence at most: the longest is matched with the longest
that still fits. Smaller ones go, longest first, where they leave the smallest gap.
"""

from __future__ import annotations

import base64
import zlib
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.common import map_texts, text_of, tokenizer_file
from stowage.llm.pieces import SPLIT
from stowage.session import cut_lineage

#: The ranks of the vocabulary whose ids the sequences carry.
RANK_FILE = "byte_bpe_50k.tiktoken"
CAPACITY = 1024
#: Token that ends every document.
END_ID = 2
#: Pieces of one length that are ranked together.
ROWS_PER_BLOCK = 4096


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize documents and cut the long ones: id, piece, start, length, ids_crc32.

    Every document ends with ``END_ID``, so an empty or missing text has one token.
    Only a document longer than ``capacity`` is cut; its first piece takes the remainder.
    """
    end = END_ID.to_bytes(4, "little")

    def work(columns: list[list]) -> list[list]:
        out: list[list] = [[], [], [], [], []]
        encoding = _encoding(rank_file)
        for doc, text in zip(*columns):
            ids = encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes() + end
            n = len(ids) // 4
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                for column, value in zip(out, (doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))):
                    column.append(value)
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        docs, [F.col(id_col), text_of(text_col)], work,
        f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long",
    )


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, first rank, pieces, pieces per sequence, first sequence, offset.

    A row places a run of equal pieces into a run of sequences that are filled alike.
    A sequence's gap at least halves each time it takes pieces, so there are about ten
    rows per length at most, whatever the number of documents.
    """
    left, placed, rows, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of sequences (first, how many) by gap

    def put(length: int, n: int, each: int, first: int, offset: int) -> None:
        rows.append((length, placed[length], n, each, first, offset))
        placed[length] += n
        left[length] -= n

    large = [x for x in sorted(counts, reverse=True) if 3 * x > capacity]
    for a in large:
        while left[a]:
            partner = next((b for b in large if b <= a and a + b <= capacity and left[b] > (a == b)), None)
            n = left[a] if partner is None else left[a] // 2 if partner == a else min(left[a], left[partner])
            put(a, n, 1, sequences, 0)
            if partner is not None:
                put(partner, n, 1, sequences, a)
            gaps[capacity - a - (partner or 0)].append((sequences, n))
            sequences += n
    for s in (x for x in sorted(counts, reverse=True) if 3 * x <= capacity):
        while left[s]:
            gap = next((g for g in range(s, capacity + 1) if gaps[g]), None)
            if gap is None:
                gap, n = capacity, -(-left[s] // (capacity // s))
                gaps[gap].append((sequences, n))
                sequences += n
            first, n = gaps[gap].pop()
            each = gap // s
            full = min(n, left[s] // each)
            if full:
                put(s, full * each, each, first, capacity - gap)
                gaps[gap - each * s].append((first, full))
            if full < n:
                rest = left[s]  # fewer than fill another sequence
                if rest:
                    put(s, rest, rest, first + full, capacity - gap)
                    gaps[gap - rest * s].append((first + full, 1))
                    full += 1
                if full < n:
                    gaps[gap].append((first + full, n - full))
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset to pieces that have a length of 1 to ``capacity``.

    ``pieces`` is read more than once and must return the same rows each time. Pieces
    are ranked by id and piece number; rows equal in both are interchangeable. An empty
    table gives no rows.
    """
    block = F.pmod(F.xxhash64(id_col, "piece"), F.lit(pieces.count() // ROWS_PER_BLOCK + 1))
    blocked = pieces.withColumn("__block", block)
    sizes = blocked.groupBy("length", "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("length").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan(counts, capacity), "__length long, __first long, __n long, __each long, __sequence long, __offset long"
    )
    rank = F.row_number().over(Window.partitionBy("length", "__block").orderBy(id_col, "piece")) - 1
    ranked = (
        blocked.withColumn("__within", rank)
        .join(starts, ["length", "__block"])
        .withColumn("__rank", F.col("__start") + F.col("__within"))
    )
    at = F.col("__rank") - F.col("__first")
    here = (F.col("length") == F.col("__length")) & (at >= 0) & (at < F.col("__n"))
    return ranked.join(F.broadcast(places), here).select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("__sequence") + F.floor(at / F.col("__each"))).alias("sequence_id"),
        (F.col("__offset") + at % F.col("__each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(cut_lineage(token_pieces(docs, tokenizer_file(RANK_FILE, folder), capacity)), capacity)
