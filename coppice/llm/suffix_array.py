"""Repeated passages from a sparse suffix array, sorted by what its suffixes begin with.

Suffixes are kept only where content allows a repeat: where the phrase with the smallest hash
of the suffix's first words recurs in the corpus. They are sorted by a hash of all these first
words, so the copies of a passage are always neighbours, however many other texts share a part
of it. Each block of documents sorts its own suffixes and passes on at most two of each kind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.llm.recurrence import (blocks_for, by_shard, joined, least_phrases, recurring_phrases,
                                    with_block)
from coppice.llm.text import slices, window_hashes

PHRASE = 10
_ROWS = "passed boolean, windows binary, ids binary, starts binary, spans binary"


def _table(key: str, rows: list[tuple]) -> pa.Table:
    types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                    [key, "passed", "windows", "ids", "starts", "spans"])


def _places(ids: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and first word of every window, from runs of windows (first word, number)."""
    before = np.cumsum(spans[:, 1]) - spans[:, 1]
    ids = np.repeat(ids, spans[:, 1])
    return ids, np.arange(len(ids)) + np.repeat(spans[:, 0] - before, spans[:, 1])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = 50) -> DataFrame:
    """Every passage of at least ``window`` words that also stands elsewhere in the corpus.

    Returns the id, ``start`` (in words), ``n_words``, and ``other_id`` and ``other_start``, where
    the whole passage stands again; a passage whose parts stand in different places has a row for
    each part. Where a text repeats its own words, ``other_id`` is its own id, touching repeats are
    one passage, and ``other_start`` is that of the first ``window`` words. Null, empty and short texts have
    none. Ids are whole numbers; rows without one are left out. Words are compared by 64-bit
    hashes of ``window`` words.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter(
        "id is not null")
    blocks = blocks_for(given, "text")
    blocked = with_block(given, "id", "text", blocks)

    def locate(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        """A block's suffixes that may recur: all for itself, two of each kind for the shards."""
        wanted = np.unique(joined(recurring.column("phrases"), "<u8"))
        if not len(docs) or not len(wanted):
            return _table("shard", [])
        block, names = docs.column("block")[0].as_py(), docs.column("id").to_numpy()
        windows, ids, spans = [], [], []
        for part in slices(docs.column("text")):
            words = part.hashes()
            _, least = least_phrases(part, words, PHRASE, window)
            at = np.flatnonzero(np.isin(least, wanted))
            row = np.searchsorted(part.first, at, "right") - 1
            first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
            windows.append(window_hashes(words, at, window))
            ids.append(names[part.rows.start + row[first]])
            spans.append(np.stack([at[first] - part.first[row[first]], np.diff(first, append=len(at))], axis=1))
        windows, ids, spans = (np.concatenate(x) for x in (windows, ids, spans))
        rows = [(block, True, windows.tobytes(), ids.astype("<i8").tobytes(), b"", spans.astype("<i4").tobytes())]
        ids, starts = _places(ids, spans)
        order = np.lexsort((starts, ids, windows))
        windows, ids, starts = windows[order], ids[order], starts[order]
        few = np.ones(len(windows), dtype=bool)
        few[2:] = windows[2:] != windows[:-2]
        windows, ids, starts = windows[few], ids[few], starts[few]
        order, shards = by_shard(windows, blocks)
        home = np.array([block], "<i4").tobytes()
        return _table("shard", rows + [(k, False, windows[order[a:b]].tobytes(),
                                        ids[order[a:b]].astype("<i8").tobytes(),
                                        starts[order[a:b]].astype("<i4").tobytes(), home) for k, a, b in shards])

    def compare(table: pa.Table) -> pa.Table:
        """For every block, those of its windows that stand twice, with the first two places."""
        if table.column("passed")[0].as_py():
            return table.rename_columns(["block", *table.column_names[1:]])
        windows, ids, starts, homes = (joined(table.column(c), t) for c, t in (
            ("windows", "<u8"), ("ids", "<i8"), ("starts", "<i4"), ("spans", "<i4")))
        home = np.repeat(homes, [len(x) // 8 for x in table.column("windows").to_pylist()])
        order = np.lexsort((starts, ids, windows))
        windows, ids, starts, home = windows[order], ids[order], starts[order], home[order]
        first = np.flatnonzero(np.diff(windows, prepend=~windows[:1]) != 0)
        size = np.diff(first, append=len(windows))
        first = np.repeat(first, size)
        asked = np.flatnonzero(np.repeat(size > 1, size))
        asked = asked[np.argsort(home[asked], kind="stable")]
        told = np.zeros(len(asked), dtype=bool)  # a block hears of a window once
        told[1:] = (home[asked[1:]] == home[asked[:-1]]) & (windows[asked[1:]] == windows[asked[:-1]])
        asked = asked[~told]
        edges = np.flatnonzero(np.diff(home[asked], prepend=-1))
        return _table("block", [
            (int(home[x[0]]), False, windows[x].tobytes(), ids[two].astype("<i8").tobytes(),
             starts[two].astype("<i4").tobytes(), b"")
            for x in np.split(asked, edges[1:]) if len(x) for two in [first[x][:, None] + np.arange(2)]])

    def report(table: pa.Table) -> pa.Table:
        """The passages of a block, which holds all rows of its ids."""
        own, known = (table.filter(pa.array([p == x for p in table.column("passed").to_pylist()]))
                      for x in (True, False))
        spans = joined(own.column("spans"), "<i4").reshape(-1, 2).astype(np.int64)
        ids, starts = _places(joined(own.column("ids"), "<i8"), spans)
        windows, at = np.unique(joined(known.column("windows"), "<u8"), return_index=True)
        pairs = joined(known.column("ids"), "<i8").reshape(-1, 2)[at]
        places = joined(known.column("starts"), "<i4").reshape(-1, 2)[at].astype(np.int64)
        asked = joined(own.column("windows"), "<u8")
        at = np.minimum(np.searchsorted(windows, asked), max(len(windows) - 1, 0))
        hit = np.flatnonzero(windows[at] == asked) if len(windows) else np.zeros(0, np.int64)
        hit = hit[np.lexsort((starts[hit], asked[hit], ids[hit]))]
        ids, starts, asked, pairs, places = ids[hit], starts[hit], asked[hit], pairs[at[hit]], places[at[hit]]
        itself = ((pairs[:, 0] == ids) & (places[:, 0] == starts)).astype(np.int64)
        row = np.arange(len(hit))
        other, place = pairs[row, itself], places[row, itself]
        # What a text says again is its own repeat: periodic text is one passage, not one per period.
        fresh = np.ones(len(hit), dtype=bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (asked[1:] != asked[:-1])
        earliest = np.maximum.accumulate(np.where(fresh, row, 0))
        other, place = np.where(fresh, other, ids), np.where(fresh, place, starts[earliest])
        # Windows that touch and lie equally far from their other places continue one match.
        shift = np.where(other == ids, 0, place - starts)
        order = np.lexsort((starts, shift, other, ids))
        ids, starts, other, place, shift = (x[order] for x in (ids, starts, other, place, shift))
        new = np.ones(len(hit), dtype=bool)
        new[1:] = ((ids[1:] != ids[:-1]) | (other[1:] != other[:-1]) | (shift[1:] != shift[:-1])
                   | (starts[1:] > starts[:-1] + window))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hit))[:len(first)] - 1
        return pa.table([pa.array(x.astype(np.int64)) for x in (
            ids[first], starts[first], starts[last] + window - starts[first], other[first], place[first])],
            ["id", "start", "n_words", "other_id", "other_start"])

    return (blocked.groupBy("block")
            .cogroup(recurring_phrases(blocked, blocks, PHRASE, window).groupBy("block"))
            .applyInArrow(locate, f"shard int, {_ROWS}")
            .groupBy("shard", "passed").applyInArrow(compare, f"block int, {_ROWS}")
            .groupBy("block").applyInArrow(report, "id long, start long, n_words long, other_id long, other_start long")
            .withColumnRenamed("id", id_col))
