"""A reproducible global shuffle into shards, by a keyed permutation of row numbers.

The permutation is a Feistel network over the cells of an a-by-b rectangle that just
holds all row numbers. A number that lands outside the table is sent through again
(cycle walking), so the table's row numbers are permuted among themselves. Row n of N
goes to place p(n); its shard is p(n) modulo the shard count and its slot the rest.
Anyone who knows N and the key can compute where a row went, without a lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.common import text_of

ROUNDS = 6
#: Rows that are sorted together to number them.
ROWS_PER_BLOCK = 4096
#: Walks after which every number is back in the table. Under a thousand rows the cells outside are fewer than this;
#: above, each walk misses with a chance below one in the square root of the row count.
MAX_WALKS = 40


def permuted(row_number: Column, n_rows: int, key: int) -> Column:
    """The place in 0..n_rows-1 of each row number, by the permutation that ``key`` selects."""
    a = math.isqrt(max(n_rows, 1) - 1) + 1
    b = -(-max(n_rows, 1) // a)

    def walk(place: Column) -> Column:
        state = F.struct(F.expr(f"int(0)").alias("round"), (place % a).alias("x"), F.floor(place / a).alias("y"))

        def mix(s: Column, r: Column) -> Column:
            x = F.when(r % 2 == 0, F.pmod(s["x"] + F.xxhash64(s["y"], r, F.lit(key)) % a, F.lit(a))).otherwise(s["x"])
            y = F.when(r % 2 == 1, F.pmod(s["y"] + F.xxhash64(s["x"], r, F.lit(key)) % b, F.lit(b))).otherwise(s["y"])
            return F.struct(r.alias("round"), x.alias("x"), y.alias("y"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, mix, lambda s: s["y"] * a + s["x"])

    start = F.struct(F.lit(False).alias("home"), row_number.cast("long").alias("place"))

    def again(s: Column, _: Column) -> Column:
        return F.when(s["home"], s).otherwise(
            F.transform(F.array(walk(s["place"])), lambda p: F.struct((p < n_rows).alias("home"), p.alias("place")))[0]
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALKS)), start, again,
        lambda s: F.when(s["home"], s["place"]).otherwise(F.raise_error(F.lit("the permutation did not close")).cast("long")),
    )


def numbered(rows: DataFrame, id_col: str, n_rows: int) -> DataFrame:
    """Add ``row_number`` from 0 without gaps, the same for the same rows on any cluster.

    Rows are sorted within blocks chosen by a hash of the id, and each block starts
    where the ones before it end; no task sorts more than a few thousand rows.
    """
    block = F.pmod(F.xxhash64(id_col), F.lit(n_rows // ROWS_PER_BLOCK + 1))
    sizes = rows.select(block.alias("__block")).groupBy("__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__block").orderBy(*[F.col(c) for c in [id_col, *(c for c in rows.columns if c != id_col)]])
    return (
        rows.withColumn("__block", block)
        .withColumn("__place", F.row_number().over(within) - 1)
        .join(starts, "__block")
        .withColumn("row_number", F.col("__start") + F.col("__place"))
        .drop("__block", "__place", "__start")
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, key: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give each document a shard and a slot: id, size, text_crc32, law, row_number, shard, slot, grown_shard.

    Shard sizes differ by one row at most (law ``rows``) and slots are gapless from 0.
    ``size`` is the text's UTF-8 bytes plus one; a missing text has none. Ids are
    taken to be unique; rows that repeat an id are ordered by size and checksum, and
    equal rows are interchangeable. An empty table gives no rows.
    """
    n_rows = docs.count()
    text = text_of(text_col)
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return (
        numbered(rows, id_col, n_rows)
        .withColumn("__place", permuted(F.col("row_number"), n_rows, key))
        .select(
            id_col, "size", "text_crc32", F.lit("rows").alias("law"), "row_number",
            (F.col("__place") % shards).cast("int").alias("shard"),
            F.floor(F.col("__place") / shards).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
