"""Near duplicates by SimHash fingerprints.

Fingerprints that differ in two bits at most are linked. Comparing all pairs is out of
the question, so each fingerprint is mapped to a point: the number of ones in each of its
32 two-bit segments. One differing bit moves that point by one step, so the Manhattan
distance of two points never exceeds the number of differing bits. A grid range join finds
the fingerprints that have another one within two steps: each is entered in its own grid
cell and in those one step away, and two points within two steps meet in some cell.
The fingerprints of a shared cell are then compared exactly, without listing their pairs:
each is moved by the bit that takes it into the cell, and those that become equal are
within two bits of each other. At most 65 fingerprints can become equal, so a full cell
costs as much per document as any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stowage.llm.common import attach, map_texts, text_of
from stowage.llm.components import smallest_reachable
from stowage.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: The lower bit of each two-bit segment.
_LOWER_BITS = 0x5555555555555555


def fingerprints_of(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text's word shingles: a bit is one if it is in over half of their hashes."""
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()  # bytes: only A-Z, only the white space that separates words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
        before = len(hashes)
        if words:
            hashes.extend(map(xxh64_intdigest, shingles, repeat(SEED)))
        counts.append(len(hashes) - before)
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    row = np.repeat(np.arange(len(texts)) * 256, counts)
    half = np.array(counts)[:, None]
    bits = [
        2 * (np.bincount(row + octets[:, k], minlength=256 * len(texts)).reshape(-1, 256) @ _BITS) > half
        for k in range(8)
    ]
    return np.packbits(np.concatenate(bits, axis=1), axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of each whole text as a long: id, fingerprint. A text without words has zero."""

    def work(columns: list[list]) -> list[list]:
        return [columns[0], fingerprints_of(columns[1], size)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col), text_of(text_col).cast("binary")], work, f"`{id_col}` {kind}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _steps(segment: int) -> tuple[Column, Column]:
    """Moves of one segment of ``fingerprint`` by one bit, as (cell, bits that change): one more bit set, one fewer."""
    upper, lower, either = (F.lit(_signed(x << segment)) for x in (2, 1, 3))
    own = F.col("fingerprint").bitwiseAND(either)
    count = F.col("point").bitwiseAND(either)
    one = (own == upper) | (own == lower)
    move = lambda to, *bits: F.struct(F.col("point").bitwiseXOR(to).alias("cell"), F.array(*bits).alias("bits"))
    more = F.when(count == 0, move(lower, upper, lower)).when(one, move(either, own.bitwiseXOR(either)))
    fewer = F.when(one, move(lower, own)).when(own == either, move(either, upper, lower))
    return more, fewer


def links_within_two_bits(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other; ``nodes``: node, fingerprint."""
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low = F.shiftrightunsigned("fingerprint", 1)
    both = F.col("fingerprint").bitwiseAND(low).bitwiseAND(F.lit(_LOWER_BITS))
    one = F.col("fingerprint").bitwiseXOR(low).bitwiseAND(F.lit(_LOWER_BITS))
    point = F.shiftleft(both, 1).bitwiseOR(one)  # each segment's count: 00, 01 or 10
    # Spread first: every fingerprint becomes one row for each of about fifty cells. By a hash of its own, as Spark
    # would skip a partitioning that the nodes have already, and leave them in few tasks.
    spread = nodes.repartition(tasks, F.xxhash64("fingerprint")).withColumn("point", point)
    here = F.struct(F.col("point").alias("cell"), F.array(F.lit(0).cast("long")).alias("bits"))
    moves = F.filter(F.array(here, *(m for k in range(0, 64, 2) for m in _steps(k))), lambda m: m.isNotNull())
    cells = spread.select("node", "fingerprint", F.explode(moves).alias("move")).select("node", "fingerprint", "move.*")
    shared = cells.groupBy("cell").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("cell")
    met = cells.join(shared, "cell", "left_semi").select("cell", "node", "fingerprint", F.explode("bits").alias("bit"))
    equal = met.groupBy("cell", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("moved"))
    groups = equal.agg(F.min("node").alias("a"), F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return groups.select("a", F.explode("nodes").alias("b")).where("a < b").distinct()


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, fingerprint (16 hexadecimal digits), component_id.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Missing and wordless texts have fingerprint zero and are linked like any other. A row
    without an id takes its group's ``component_id``, which is missing if the whole group
    has no id. Repeated rows are returned alike; an empty table gives no rows.
    """
    marked = cut_lineage(fingerprints(docs, size, id_col, text_col))
    # Fingerprints are linked, not ids: an id may be missing, or stand for several texts.
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    nodes = prints.select(F.col("fingerprint").alias("node"), "fingerprint")
    reached = smallest_reachable(cut_lineage(links_within_two_bits(nodes))).withColumnRenamed("node", "fingerprint")
    linked = prints.join(reached, "fingerprint", "left").withColumn("smallest", F.coalesce("smallest", "fingerprint"))
    lowest = linked.groupBy("smallest").agg(F.min("first_id").alias("component_id"))
    classes = attach(linked, lowest, "smallest", "inner").select("fingerprint", "component_id")
    return attach(marked, classes, "fingerprint", "inner").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
