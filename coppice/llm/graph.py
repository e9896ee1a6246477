"""Connected components of a graph too large for one machine, and joins with very large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.session import cut_lineage, shuffles_freed, spread_by


def _smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges in order, and for each the place of the smallest it is linked with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    return nodes, root


def _links(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("to", "a", "b")]))
    return tuple(table.column(c).to_numpy() for c in ("to", "a", "b"))


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a partition to the smallest that its edges lead to.

    Each link goes ``to`` the partition of its larger end. For every smallest node, one link also
    goes to that node's partition, which answers with what lies below it. The answer serves all
    nodes here, so a node with many neighbours gets one question from each partition only.
    """
    to, a, b = _links(batches)
    nodes, root = _smallest_linked(a, b)
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    at_home = linked[np.isin(nodes[linked], to)]
    asking = at_home[np.unique(root[at_home], return_index=True)[1]]
    a, b = (np.concatenate([x[linked], x[asking]]) for x in (nodes, nodes[root]))
    to = np.concatenate([nodes[linked], nodes[root[asking]]])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (to, a, b)], ["to", "a", "b"])


def _unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with links to several smaller ones, or with a link to one while others link to them."""
    to, a, b = _links(batches)
    above = to == a
    nodes, ways = np.unique(np.unique(np.stack([a[above], b[above]], axis=1), axis=0)[:, 0], return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(nodes[(ways > 1) | np.isin(nodes, to[~above])])], ["node"])


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), named by its smallest node.

    Edges are dealt by node over all shuffle partitions, and every partition joins what it can by
    itself before it passes links on. Paths shrink geometrically, so long chains take few rounds.
    """
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("to"), F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        for _ in range(4):  # enough for most graphs whose nodes have a common neighbour
            now = spread_by(now.mapInArrow(_shorten, "to long, a long, b long"), "to")
        now = cut_lineage(now)
        if now.mapInArrow(_unsettled, "node long").isEmpty():
            return now.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()


#: A group with more than this share of all rows is broadcast; there are fewer than 1,000 of them.
HOT_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Every row with the other columns of its group, from one row per ``key`` with its size ``n``.

    A plain join would send all rows of a very large group to one task. Here such groups, which
    can only be few, go to the rows instead.
    """
    groups = cut_lineage(groups)
    many = (groups.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = groups.filter(F.col("n") > many).withColumn("_hot", F.lit(True))
    some = rows.join(F.broadcast(hot), key, "left")
    rest = some.filter("_hot is null").select(*rows.columns).join(groups.filter(F.col("n") <= many), key)
    return some.filter("_hot").drop("_hot").unionByName(rest)
