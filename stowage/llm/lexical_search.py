"""Ranked lexical search over all documents by Block-Max MaxScore.

Each task turns the documents that it reads into shards of an inverted index: per term, the
documents that hold it and how often, compressed and cut into blocks of ``BLOCK_DOCS``
documents. Each block keeps its highest term count and its shortest document, which bound
what the term can add to any score in the block.

A search goes through the shards where they lie. Terms whose highest bounds together cannot
reach the k-th best score so far are not essential: only the other terms' blocks bring up
candidates. The block bounds of the remaining terms then reject most candidates before
those terms' postings are decompressed. The best of every task are merged in the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.common import fields_of, text_of
from stowage.session import cut_lineage

#: ASCII letters and digits and all other characters outside ASCII make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
BLOCK_DOCS = 1024
#: A shard is closed at this many terms, repeats included, or at this many documents.
SHARD_TERMS = 3_000_000
SHARD_DOCS = 32 * BLOCK_DOCS
#: Queries answered in one pass over the index.
QUERIES_AT_ONCE = 2_000
_POSTINGS = "term_postings binary, block_term binary, block_number binary, block_end binary, most binary, shortest binary"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split()


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive integers in as many bytes of seven bits as each needs, and where each ends; the last byte is below 128."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(size.max(initial=0))):
        has = size > k
        more = (size[has] > k + 1).astype(np.uint8) << 7
        out[(ends - size)[has] + k] = (values[has] >> 7 * k & 127).astype(np.uint8) | more
    return out, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The integers that ``packed`` wrote."""
    last = data < 128
    if last.all():
        return data.astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def shard_of(ids: list, texts: Iterable[np.ndarray], terms: list[bytes]) -> dict:
    """One shard from documents given as arrays of term numbers."""
    texts = list(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    docs = np.repeat(np.arange(len(texts)), lengths)
    pairs = np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64) * len(texts) + docs
    pairs, times = np.unique(pairs, return_counts=True)
    term, doc = np.divmod(pairs, max(len(texts), 1))
    block = doc // BLOCK_DOCS
    new = np.flatnonzero(np.diff(term * (1 + len(texts)) + block, prepend=-1))
    gaps = np.diff(doc, prepend=0)
    gaps[new] = doc[new] % BLOCK_DOCS + 1  # the first document of a block by its place in it, then steps between documents
    data, ends = packed(np.column_stack([gaps, times]).ravel())
    shape = lambda values, kind: values.astype(kind).tobytes()
    return {
        "ids": ids, "lengths": shape(lengths, "<i8"), "terms": terms,
        "docs_with": np.bincount(term, minlength=len(terms)).tolist(),
        "term_postings": data.tobytes(), "block_term": shape(term[new], "<i4"), "block_number": shape(block[new], "<i4"),
        "block_end": shape(ends[np.append(new[1:], len(pairs)) * 2 - 1] if len(new) else new, "<i8"),
        "most": shape(np.maximum.reduceat(times, new) if len(new) else new, "<i4"),
        "shortest": shape(np.minimum.reduceat(lengths[doc], new) if len(new) else new, "<i8"),
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shards of an inverted index, one per row, made and stored where the documents are read."""
    kind = docs.schema[id_col].dataType.simpleString()
    fields, arrow = fields_of(
        docs.sparkSession, f"ids array<{kind}>, lengths binary, terms array<binary>, docs_with array<int>, {_POSTINGS}"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, numbers, held = [], [], {}, 0
        closed = lambda: pa.RecordBatch.from_pylist([shard_of(ids, texts, list(numbers))], schema=arrow)
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = terms_of(text)
                ids.append(doc_id)
                texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
                held += len(words)
                if held >= SHARD_TERMS or len(ids) >= SHARD_DOCS:
                    yield closed()
                    ids, texts, numbers, held = [], [], {}, 0
        if ids:
            yield closed()

    return cut_lineage(docs.select(id_col, text_of(text_col).cast("binary")).mapInArrow(run, fields))


class Collection:
    """What scores depend on beside a document itself: how many documents and terms there are, and each term's weight."""

    def __init__(self, docs: int, terms: int, docs_with: dict[bytes, int]):
        self.docs, self.terms = docs, terms
        self.weight = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in docs_with.items()}

    def length_part(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.docs // self.terms


def _gain(weight, times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; never less for more occurrences or a shorter document."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * length_part))


class Shard:
    """A shard's blocks with their score bounds; postings are decompressed on demand."""

    def __init__(self, row: dict, collection: Collection, wanted: dict[bytes, int]):
        read = lambda name, kind: np.frombuffer(row[name], kind).astype(np.int64)
        self.ids = row["ids"]
        self.length_part = collection.length_part(read("lengths", "<i8"))
        self.data = np.frombuffer(row["term_postings"], np.uint8)
        self.number, self.end = read("block_number", "<i4"), read("block_end", "<i8")
        own = [(n, t) for n, t in enumerate(row["terms"]) if t in wanted]
        numbers = np.array([n for n, _ in own], np.int64)
        term = read("block_term", "<i4")
        first, last = np.searchsorted(term, numbers), np.searchsorted(term, numbers, "right")
        most, shortest = read("most", "<i4"), collection.length_part(read("shortest", "<i8"))
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        self.lists = {}
        for (_, t), a, b in zip(own, first.tolist(), last.tolist()):
            bounds, at = np.zeros(self.blocks, np.int64), np.full(self.blocks, -1)
            bounds[self.number[a:b]] = _gain(collection.weight[t], most[a:b], shortest[a:b])
            at[self.number[a:b]] = np.arange(a, b)
            self.lists[t] = collection.weight[t], bounds, at

    def gains(self, weight: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places inside the block's range of documents, and what the term adds to each."""
        postings = unpacked(self.data[self.end[block - 1] if block else 0 : self.end[block]]).reshape(-1, 2)
        places = np.cumsum(postings[:, 0]) - 1
        return places, _gain(weight, postings[:, 1], self.length_part[self.number[block] * BLOCK_DOCS + places])

    def search(self, query: list[bytes], k: int, best: list[tuple]) -> list[tuple]:
        """The k best of ``best`` and this shard, as (-score, id is missing, id), lowest first."""
        lists = sorted((self.lists[t] for t in query if t in self.lists), key=lambda x: int(x[1].max()))
        if not lists:
            return best
        bounds = np.array([x[1] for x in lists])
        reach = np.cumsum(bounds.max(axis=1))  # the most that each list and all lists before it add together
        below = np.cumsum(bounds, axis=0)  # the same inside each block
        for block in np.argsort(-below[-1], kind="stable").tolist():
            least = -best[-1][0] if len(best) == k else 1
            if below[-1, block] < least:
                break
            essential = int(np.searchsorted(reach, least))
            scores = np.zeros(BLOCK_DOCS, np.int64)
            for weight, _, at in lists[essential:]:
                if at[block] >= 0:
                    places, gains = self.gains(weight, at[block])
                    scores[places] += gains
            alive = np.flatnonzero(scores)
            for n in range(essential - 1, -1, -1):
                alive = alive[scores[alive] + below[n, block] >= least]
                if not len(alive):
                    break
                weight, _, at = lists[n]
                if at[block] >= 0:
                    places, gains = self.gains(weight, at[block])
                    scores[places] += gains
            alive = alive[scores[alive] >= least]
            if len(alive) > k:  # with all that tie for the last place
                alive = alive[scores[alive] >= np.partition(scores[alive], -k)[-k]]
            if len(alive):
                found = ((s, self.ids[block * BLOCK_DOCS + p]) for p, s in zip(alive.tolist(), scores[alive].tolist()))
                best = heapq.nsmallest(k, [*best, *((-s, i is None, 0 if i is None else i) for s, i in found)])
        return best


def _collection(index: DataFrame, wanted: set[bytes]) -> Collection:
    """Counts over all documents; only the wanted terms are counted."""
    fields, arrow = fields_of(index.sparkSession, "term binary, n long, terms long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lengths, terms, docs_with in zip(*(c.to_pylist() for c in batch.columns)):
                lengths = np.frombuffer(lengths, "<i8")
                rows = [(t, n, 0) for t, n in zip(terms, docs_with) if t in wanted]
                rows.append((None, int((lengths > 0).sum()), int(lengths.sum())))
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    counted = index.select("lengths", "terms", "docs_with").mapInArrow(run, fields)
    found = {
        None if r.term is None else bytes(r.term): r
        for r in counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("terms").alias("terms")).collect()
    }
    whole = found.pop(None, None)
    return Collection(whole.n if whole else 0, max(whole.terms, 1) if whole else 1, {t: r.n for t, r in found.items()})


def _answers(index: DataFrame, queries: dict, k: int, query_type: str) -> DataFrame:
    """The k best documents of each of a bounded number of queries: item, doc, score, one list per task."""
    spark = index.sparkSession
    wanted = set().union(*queries.values())
    collection = _collection(index, wanted)
    shared = spark.sparkContext.broadcast((list(queries.items()), collection))
    kind = index.schema["ids"].dataType.elementType.simpleString()
    fields, arrow = fields_of(spark, f"item {query_type}, doc {kind}, score long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, collection = shared.value
        best: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            for n in range(batch.num_rows):  # one shard in memory at a time
                shard = Shard(batch.slice(n, 1).to_pylist()[0], collection, collection.weight)
                best = [shard.search(terms, k, found) for (_, terms), found in zip(items, best)]
        rows = [(item, None if missing else i, -s) for (item, _), found in zip(items, best) for s, missing, i in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    return index.mapInArrow(run, fields)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10,
    query_id: str = "item_id", query_text: str = "text", id_col: str = "doc_id",
) -> DataFrame:
    """The k best documents of each query: query id, rank (from 1), document id, score.

    Only documents with a score above 0 are ranked; equal scores go by ascending id, missing
    ids last. A term counts once in a query. Rows that share a query id are one query, a
    missing text has no terms, and a query that finds nothing has no rows. Repeated
    documents are ranked each for itself.
    """
    texts = queries.select(F.col(query_id).alias("item"), text_of(query_text).cast("binary").alias("text")).distinct()
    parts = -(-texts.select("item").distinct().count() // QUERIES_AT_ONCE)
    kind = queries.schema[query_id].dataType.simpleString()
    found = None
    for part in range(max(parts, 1)):
        terms: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item"), F.lit(max(parts, 1))) == part).toLocalIterator():
            terms.setdefault(row.item, set()).update(terms_of(bytes(row.text)))
        answers = _answers(index, {i: sorted(t) for i, t in terms.items()}, k, kind)
        found = answers if found is None else found.union(answers)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
