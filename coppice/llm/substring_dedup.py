"""Removal of passages that stand earlier in the corpus, located by Aho-Corasick automata.

First the short phrases that recur anywhere are confirmed. Every block of documents then
compiles an automaton of those of its phrases and streams its texts through it; only windows
around an occurrence can be repeats. These are compared by hash across all blocks, and every
window but the earliest loses its words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from coppice.llm.recurrence import (blocks_for, by_shard, chosen_phrases, joined, recurring_phrases,
                                    with_block)
from coppice.llm.text import slices, window_hashes

PHRASE = 6


def _in_order(docs: pa.Table) -> pa.Table:
    """A block's documents in the order that decides which occurrence is first."""
    ids = pc.fill_null(docs.column("id"), -2**63)
    keys = pa.table([ids, docs.column("text")], ["id", "text"])
    return docs.set_column(docs.schema.get_field_index("id"), "id", ids).take(
        pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")]))


def _occurrences(texts: list[bytes], phrases: list[bytes]) -> list[np.ndarray]:
    """Of every text, the byte after each occurrence of any phrase."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase.decode("latin-1"))
    automaton.make_automaton()
    return [np.fromiter((end for end, _ in automaton.iter(text.decode("latin-1"))), np.int64)
            for text in texts]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20, keep_cols: list[str] | None = None) -> DataFrame:
    """Each document's id, or its ``keep_cols``, with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``window`` words around it also starts earlier: in a document
    with a smaller id or further up in the same one. What stays is joined by single spaces.
    Windows are judged on the given texts, not on what is left of them. Null and empty texts
    have no words. Ids are whole numbers, null being the smallest; rows that repeat an id are
    ordered by their text, so a repeated row loses all its windows. Windows are compared by
    64-bit hashes.
    """
    blocks = blocks_for(docs, text_col)
    blocked = with_block(docs, id_col, text_col, blocks)
    phrases = recurring_phrases(blocked, blocks, PHRASE, window)
    schema = "shard int, passed boolean, windows binary, ids binary, rows binary, starts binary"

    def locate(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        out = []
        if len(docs) and len(recurring):
            block = docs.column("block")[0].as_py()
            docs = _in_order(docs)
            ids, texts = docs.column("id").to_numpy(), docs.column("text").to_pylist()
            spaced = [b" " + b" ".join((x or "").encode().split()) + b" " for x in texts]
            wanted = np.unique(joined(recurring.column("phrases"), "<u8"))
            found: set[bytes] = set()
            parts = list(slices(pa.array([x.decode() for x in spaced], pa.large_string())))
            hashes = [part.hashes() for part in parts]
            for part, words in zip(parts, hashes):
                at, keys = chosen_phrases(part, words, PHRASE, window)
                at = at[np.isin(keys, wanted)]
                whole = part.data.tobytes()
                found.update(whole[a - 1:b + 1] for a, b in zip(
                    part.starts[at].tolist(), part.ends[at + PHRASE - 1].tolist()))
            ends = _occurrences(spaced, list(found)) if found else []
            windows, rows, starts = [], [], []
            for part, words in zip(parts, hashes) if found else []:
                last = np.concatenate([ends[r] + part.offsets[i] for i, r in enumerate(part.rows)])
                near = np.zeros(len(words) + 1, dtype=np.int64)
                first = np.searchsorted(part.ends, last) - PHRASE + 1
                np.add.at(near, np.maximum(first - window + PHRASE, 0), 1)
                np.add.at(near, first + 1, -1)
                at = part.window_starts(window)
                at = at[np.cumsum(near)[at] > 0]
                row = np.searchsorted(part.first, at, "right") - 1
                windows.append(window_hashes(words, at, window))
                rows.append(part.rows.start + row)
                starts.append(at - part.first[row])
            if windows:
                windows, rows, starts = (np.concatenate(x) for x in (windows, rows, starts))
                _, first = np.unique(windows, return_index=True)
                again = np.ones(len(windows), dtype=bool)
                again[first] = False
                out.append((block, True, b"", b"", rows[again].astype("<i4").tobytes(),
                            starts[again].astype("<i4").tobytes()))
                order, shards = by_shard(windows[first], blocks)
                for k, a, b in shards:
                    at = np.sort(first[order[a:b]])
                    out.append((k, False, windows[at].tobytes(), ids[rows[at]].astype("<i8").tobytes(),
                                np.insert(rows[at], 0, block).astype("<i4").tobytes(),
                                starts[at].astype("<i4").tobytes()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 6, (
            pa.int32(), pa.bool_(), *[pa.binary()] * 4))], ["shard", "passed", "windows", "ids", "rows", "starts"])

    def compare(table: pa.Table) -> pa.Table:
        """All but the first occurrence of every window, sent back to their blocks."""
        if table.column("passed")[0].as_py():
            return table.select(["shard", "rows", "starts"]).rename_columns(["block", "rows", "starts"])
        rows = [np.frombuffer(x, "<i4") for x in table.column("rows").to_pylist()]
        home = np.repeat([x[0] for x in rows], [len(x) - 1 for x in rows])
        rows = np.concatenate([x[1:] for x in rows])
        windows, ids, starts = (joined(table.column(c), t) for c, t in (
            ("windows", "<u8"), ("ids", "<i8"), ("starts", "<i4")))
        order = np.lexsort((ids, windows))
        again = order[1:][windows[order][1:] == windows[order][:-1]]
        again = again[np.argsort(home[again], kind="stable")]
        edges = np.flatnonzero(np.diff(home[again], prepend=-1))
        split = lambda x: [v.tobytes() for v in np.split(x[again], edges[1:])] if len(edges) else []
        return pa.table({"block": pa.array(home[again][edges], pa.int32()),
                         "rows": pa.array(split(rows), pa.binary()), "starts": pa.array(split(starts), pa.binary())})

    def remove(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        words = [(x or "").encode().split() for x in docs.column("text").to_pylist()]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(counts) - counts
        change = np.zeros(int(counts.sum()) + 1, dtype=np.int64)
        at = first[joined(repeats.column("rows"), "<i4")] + joined(repeats.column("starts"), "<i4")
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        for own, a, n in zip(words, first.tolist(), counts.tolist()):
            mask = gone[a:a + n]
            removed.append(int(mask.sum()))
            kept.append(b" ".join([w for w, g in zip(own, mask.tolist()) if not g] if removed[-1] else own))
        return pa.table([docs.column("given"), pa.array(counts), pa.array(removed, pa.int64()),
                         pa.array([x.decode() for x in kept], pa.string())],
                        ["given", "n_words", "n_removed", "kept_text"])

    repeats = (blocked.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(locate, schema)
               .groupBy("shard", "passed").applyInArrow(compare, "block int, rows binary, starts binary"))
    given = F.struct(*[F.col(f"`{c}`") for c in (keep_cols or [id_col])]).alias("given")
    whole = with_block(docs, id_col, text_col, blocks, given)
    return (whole.groupBy("block").cogroup(repeats.groupBy("block"))
            .applyInArrow(remove, f"given {whole.schema['given'].dataType.simpleString()}, "
                                  "n_words long, n_removed long, kept_text string")
            .select("given.*", "n_words", "n_removed", "kept_text"))
