"""A trie of conversations: which beginnings they share, and how many tokens sharing them saves.

A turn becomes a short identifier, and a conversation the list of its turns' identifiers.
Equal conversations are first made one row. All rows then start in one container under the
root. A container with more than ``CONTAINER`` rows bursts: its rows move to new containers
by their next turn. What is left in each container is sorted and swept once into the nodes
of its subtree, with only the open path and its finished children in memory. Nodes above the
containers are summed from them in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import attach, fields_of
from stowage.session import cut_lineage

#: Different conversations that one container may hold.
CONTAINER = 50_000
_ID_BYTES = 16
_NOBODY = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_paths(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Each conversation as its turns in order: conv_id, path array<struct<id binary, size int>>.

    The id stands for role and text, of which missing ones are empty; the size is that of
    the text in UTF-8. Turns without a number come first, and turns of one number are put in
    a fixed order. Repeated rows are turns of their own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    named = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256)
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.substring(F.unhex(named), 1, _ID_BYTES).alias("id"), F.octet_length(text).alias("size")
    )
    return turns.groupBy(F.col(conv_col).cast("long").alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["id"], t["size"])).alias("path")
    )


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: path, sizes, conv_id (the smallest), n, ends_sha256 (of all their ids in order).

    Ids are hashed as they stream by in order, so any share of all conversations may be equal.
    """
    fields, arrow = fields_of(paths.sparkSession, "path binary, sizes array<int>, conv_id long, n long, ends_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for path, sizes, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if last is None or path != last[0]:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = [path, sizes, conv, 1], hashlib.sha256(b"%d" % conv)
                else:
                    last[3] += 1
                    digest.update(b",%d" % conv)
            yield _batch(done, arrow)
        if last:
            yield _batch([(*last, digest.hexdigest())], arrow)

    joined = F.unhex(F.array_join(F.transform("path", lambda t: F.hex(t["id"])), ""))
    rows = paths.select(joined.alias("path"), F.col("path.size").alias("sizes"), "conv_id")
    return rows.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, fields)


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, schema)], schema=schema)


def _head(turns: Column) -> Column:
    """The first turns of a path."""
    return F.substring(F.col("path"), F.lit(1), turns * _ID_BYTES)


def contained(distinct: DataFrame, limit: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """Rows in containers of at most ``limit``, and rows that end where a container burst; both with ``head``, their container."""
    length = (F.length("path") / _ID_BYTES).cast("int")
    open_rows, depth = distinct, 0
    settled = ended = distinct.withColumn("head", F.lit(b"")).limit(0)
    while True:
        here = open_rows.withColumn("head", _head(F.lit(depth)))
        full = here.groupBy("head").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > limit)
        if full.isEmpty():
            return settled.unionByName(here), ended
        marked = cut_lineage(attach(here, full, "head"))
        settled = settled.unionByName(marked.where("held IS NULL").drop("held"))
        bursting = marked.where("held IS NOT NULL").drop("held")
        ended = ended.unionByName(bursting.where(length == depth))
        open_rows, depth = bursting.where(length > depth).drop("head"), depth + 1


class _Node:
    """An open node of the path being swept; its children are kept until its smallest member is known."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.conv, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, [], 0, 0, _NOBODY

    def add(self, conv: int, n: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.n += n

    def close(self, parent: _Node | None) -> list[tuple]:
        """The finished rows of its children."""
        rows = [(c[0], c[1], self.conv, *c[2:]) for c in self.children]
        self.saved += (self.n - 1) * self.size
        self.leaves = self.leaves or 1
        if parent:
            parent.add(self.conv, self.n)
            parent.children.append(self.row(len(rows)))
            parent.leaves += self.leaves
            parent.saved += self.saved
        return rows

    def row(self, n_children: int) -> tuple:
        return self.conv, self.depth, self.n, n_children, self.leaves, self.saved, self.ends


def sweep(containers: DataFrame) -> DataFrame:
    """All nodes from each container's head down; only heads have ``head`` and ``sizes``, and no parent yet."""
    fields, arrow = fields_of(containers.sparkSession, f"{_NODE}, head binary, sizes array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path: list[_Node] = []
        head, last, sizes = None, b"", []

        def closed_below(depth: int) -> list[tuple]:
            """Finished rows of all open nodes deeper than ``depth``, which are closed."""
            rows = []
            while open_path and open_path[-1].depth > depth:
                node = open_path.pop()
                n_children = len(node.children)
                rows += [(*r, None, None) for r in node.close(open_path[-1] if open_path else None)]
                if not open_path:
                    conv, at, *facts = node.row(n_children)
                    rows.append((conv, at, None, *facts, head, sizes[:at]))
            return rows

        for batch in batches:
            done = []
            for new_head, path, new_sizes, conv, n, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if new_head != head:
                    done += closed_below(-1)
                    head = new_head
                if open_path:
                    done += closed_below(_shared_turns(last, path))
                sizes, last = new_sizes, path
                first = open_path[-1].depth + 1 if open_path else len(head) // _ID_BYTES
                open_path += [_Node(depth, sizes[depth - 1] if depth else 0) for depth in range(first, len(sizes) + 1)]
                open_path[-1].add(conv, n)
                open_path[-1].ends = ends
            yield _batch(done, arrow)
        yield _batch(closed_below(-1), arrow)

    rows = containers.select("head", "path", "sizes", "conv_id", "n", "ends_sha256")
    return rows.repartition("head").sortWithinPartitions("head", "path").mapInArrow(run, fields)


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b)) // _ID_BYTES
    if a[: n * _ID_BYTES] == b[: n * _ID_BYTES]:
        return n
    differ = np.frombuffer(a, np.uint8, n * _ID_BYTES) != np.frombuffer(b, np.uint8, n * _ID_BYTES)
    return int(differ.argmax()) // _ID_BYTES


def _burst_nodes(heads: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes above the containers, from the containers' heads and the rows that end in between: key and node columns."""
    depth = (F.length("head") / _ID_BYTES).cast("int")
    key = F.substring(F.col("head"), F.lit(1), F.col("at") * _ID_BYTES)
    parts = heads.select("head", "sizes", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    parts = parts.withColumn("above", depth - 1).union(
        ended.select("head", "sizes", "conv_id", "n", F.lit(0), F.lit(0), "ends_sha256").withColumn("above", depth)
    )
    each = parts.where("above >= 0").withColumn("at", F.explode(F.sequence(F.lit(0), "above")))
    summed = cut_lineage(each.groupBy(key.alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.max(F.when(F.length("head") == F.col("at") * _ID_BYTES, F.col("ends"))).alias("ends"),
        F.count_if((F.length("head") == (F.col("at") + 1) * _ID_BYTES) & F.col("ends").isNull()).alias("containers"),
        F.max(F.when(F.col("at") > 0, F.get("sizes", F.col("at") - 1)).otherwise(0)).alias("size"),
    ))
    own = summed.select("head", ((F.col("n_convs") - 1) * F.col("size")).alias("own"), F.explode(F.sequence(F.lit(0), depth)).alias("at"))
    rolled = own.groupBy(key.alias("head")).agg(
        F.sum("own").alias("own"), F.count_if(F.length("head") == (F.col("at") + 1) * _ID_BYTES).alias("burst")
    )
    return summed.join(rolled, "head").select(
        "head", "conv_id", depth.cast("long").alias("depth"), "n_convs", (F.col("containers") + F.col("burst")).alias("n_children"),
        "n_leaves", (F.col("below") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256"),
    )


def prefix_nodes(paths: DataFrame, limit: int = CONTAINER) -> DataFrame:
    """One row per node of the trie of all paths (``turn_paths``): each distinct beginning of a conversation.

    conv_id is the node's smallest member and parent_conv_id its parent's; depth counts
    turns; n_convs members, n_children and n_leaves nodes; saved_tokens is what the subtree
    saves by storing each shared turn once, in bytes of text; ends_sha256 hashes the ids of
    the members that end here. Conversations without turns end at the root. Missing
    conversation ids are left out; an empty table gives no rows.
    """
    distinct = cut_lineage(distinct_paths(paths.where("conv_id IS NOT NULL")))
    containers, ended = contained(distinct, limit)
    swept = cut_lineage(sweep(containers))
    heads = swept.where("head IS NOT NULL")
    above = cut_lineage(_burst_nodes(heads, ended))
    columns = [f.split()[0] for f in _NODE.split(", ")]
    tops = heads.drop("parent_conv_id").select(*above.columns).union(above)
    parent = F.when(F.length("head") > 0, F.substring(F.col("head"), F.lit(1), F.length("head") - _ID_BYTES))
    known = above.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = attach(tops.withColumn("parent", parent), known, "parent").select(columns)
    return swept.where("head IS NULL").select(columns).union(placed)
