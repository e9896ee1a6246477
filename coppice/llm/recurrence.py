"""Finding the short phrases that a corpus holds more than once, a block of documents at a time.

Two equal passages choose the same words by content: in every window of phrases, the phrase
with the smallest hash. Comparing only these chosen phrases finds every recurring passage of
the window's length. Tasks send them to shards by hash, each phrase at most once per batch, so
a phrase that a third of all documents share loads its shard no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coppice.llm.text import Slice, slices, window_hashes

BLOCK_BYTES = 6_000_000


def blocks_for(docs: DataFrame, text_col: str, size: int = BLOCK_BYTES) -> int:
    """How many blocks hold about ``size`` bytes of text each."""
    return 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // size


def with_block(docs: DataFrame, id_col: str, text_col: str, blocks: int, *more: Column) -> DataFrame:
    """The id, the text and the block that all rows of an id belong to, and any other columns."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks)).cast("int").alias("block"),
                       *more)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` values in a row."""
    step = 1
    while 2 * step <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (size - step)], values[size - step:]) if size > step else values


def least_phrases(part: Slice, words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every phrase of ``size`` words, and the smallest in the window of ``window``
    words from every word on; 0 where no text holds the whole window."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = window_hashes(words, np.arange(len(words) - size + 1), size) | np.uint64(1)
    least = np.zeros(len(words) - window + 1, dtype=np.uint64)
    whole = part.window_starts(window)
    least[whole] = _sliding(hashes, window - size + 1, np.minimum)[whole]
    return hashes, least


def chosen_phrases(part: Slice, words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every phrase of ``size`` words that is the smallest of some window
    of ``window`` words of one text."""
    hashes, least = least_phrases(part, words, size, window)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    phrases = window - size + 1
    edge = np.zeros(phrases - 1, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), phrases, np.maximum) == hashes)
    return at, hashes[at]


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that groups the keys by shard, and each shard with its range in that order."""
    shard = ((keys >> np.uint64(24)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    return order, [(k, edges[k], edges[k + 1]) for k in range(shards) if edges[k] < edges[k + 1]]


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """All binaries of a column as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def recurring_phrases(docs: DataFrame, blocks: int, size: int, window: int) -> DataFrame:
    """Per block of documents, the hashes of its chosen phrases that the corpus holds twice.

    ``docs`` comes from ``with_block``. Rows are (block, phrases), with 64-bit hashes as binary;
    a block can have several rows.
    """
    schema = "shard int, passed boolean, phrases binary, blocks binary"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(1).to_numpy()
            phrases, homes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
            for part in slices(batch.column(0)):
                at, hashes = chosen_phrases(part, part.hashes(), size, window)
                phrases.append(hashes)
                homes.append(block[part.rows.start + np.searchsorted(part.first, at, "right") - 1])
            phrases, homes = np.concatenate(phrases), np.concatenate(homes).astype(np.int32)
            distinct, first, at, counts = np.unique(
                phrases, return_index=True, return_inverse=True, return_counts=True)
            # A phrase met twice here is known to recur: its blocks learn it directly, and its
            # shard is told once, as block -1, for the sake of other batches.
            again = counts[at] > 1
            home_order, homes_of = by_shard(homes[again].astype(np.uint64) << np.uint64(24), blocks)
            own = phrases[again][home_order]
            rows = [(k, True, np.unique(own[a:b]).tobytes(), b"") for k, a, b in homes_of]
            asks = np.where(counts > 1, -1, homes[first]).astype("<i4")
            order, shards = by_shard(distinct, blocks)
            rows += [(k, False, distinct[order[a:b]].tobytes(), asks[order[a:b]].tobytes()) for k, a, b in shards]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                    ["shard", "passed", "phrases", "blocks"])

    def answer(table: pa.Table) -> pa.Table:
        if table.column("passed")[0].as_py():
            return table.select(["shard", "phrases"]).rename_columns(["block", "phrases"])
        phrases, homes = joined(table.column("phrases"), "<u8"), joined(table.column("blocks"), "<i4")
        _, at, counts = np.unique(phrases, return_inverse=True, return_counts=True)
        told = np.bincount(at, homes < 0) > 0
        keep = ((counts > 1) | told)[at] & (homes >= 0)
        phrases, homes = phrases[keep], homes[keep]
        order = np.argsort(homes, kind="stable")
        starts = np.flatnonzero(np.diff(homes[order], prepend=-1))
        parts = np.split(phrases[order], starts[1:]) if len(starts) else []
        return pa.table({"block": pa.array(homes[order][starts], pa.int32()),
                         "phrases": pa.array([x.tobytes() for x in parts], pa.binary())})

    return (docs.select("text", "block").mapInArrow(choose, schema)
            .groupBy("shard", "passed").applyInArrow(answer, "block int, phrases binary"))
