"""Packing of documents into training sequences of fixed length with little waste.

Pieces matter only by their length, so the plan is made on the length histogram, whose size is
bounded by the sequence length. A linear program over configurations (multisets of lengths that
fit one sequence) is solved by multiplicative weights: lengths not yet covered gain weight, and
a knapsack recurrence finds the configuration worth most. Rounded down, these configurations
take most pieces; what is left is packed largest first. More turns are taken until the plan needs
no more sequences than the weights prove necessary, or twice the turns save none.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from coppice.llm.text import Slice, slices
from coppice.llm.worker import held_by_worker
from coppice.session import cut_lineage

END_OF_TEXT = 1
#: Words that a worker remembers, about 45 bytes each; results do not depend on it.
REMEMBERED = 600_000
#: The split pattern of the vocabulary, for lower-case printable ASCII.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordTable:
    """The token ids of words met so far, as arrays sorted by the words' hashes.

    A whole slice of texts is looked up at once; only words that are new are encoded. The
    vocabulary drops white space and never joins words across it, so words can be encoded apart.
    Two independent 64-bit hashes stand for a word. Words not met for long are forgotten.
    """

    def __init__(self, vocabulary: str, size: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.size, self.turn = size, 0
        self.hashes, self.check = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.start, self.count, self.met = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of single words. Printable ASCII needs no normalising but lower case: there the
        word's parts go straight to the merging model."""
        out: list[list[int]] = [[] for _ in words]
        other, tokenize, known = [], self.tokenizer.model.tokenize, {}
        for k, word in enumerate(words):
            text = word.decode()
            if text.isascii() and text.isprintable() and "<|" not in text:
                for part in _PARTS.findall(text.lower()):
                    if (ids := known.get(part)) is None:
                        ids = known[part] = [x.id for x in tokenize(part)]
                    out[k] += ids
            else:
                other.append(k)
        encoded = self.tokenizer.encode_batch_fast([words[k].decode() for k in other], add_special_tokens=False)
        for k, x in zip(other, encoded):
            out[k] = x.ids
        return out

    def _learn(self, part: Slice, hashes: np.ndarray, check: np.ndarray) -> None:
        """Add the slice's words at hand, each given once."""
        data = part.data.tobytes()
        ids = self.encode_words([data[a:b] for a, b in zip(part.starts.tolist(), part.ends.tolist())])
        if len(self.hashes) + len(ids) > self.size and len(self.hashes):
            keep = self.met >= self.turn - 1
            place = np.flatnonzero(keep)
            self.ids = self.ids[_ranges(self.start[place], self.count[place])]
            self.hashes, self.check, self.count, self.met = (x[keep] for x in (self.hashes, self.check, self.count, self.met))
            self.start = np.cumsum(self.count) - self.count
        count = np.array([len(x) for x in ids], np.int64)
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum())))
        order = np.argsort(np.append(self.hashes, hashes), kind="stable")
        for name, new in (("hashes", hashes), ("check", check), ("start", start), ("count", count),
                          ("met", np.full(len(count), self.turn))):
            setattr(self, name, np.append(getattr(self, name), new)[order])

    def tokens(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice end to end, and where each text begins (and the last ends)."""
        self.turn += 1
        hashes, check = part.hashes(), part.hashes(other=True)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        near = np.minimum(at, max(len(self.hashes) - 1, 0))
        known = self.hashes[near] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        if not known.all():
            new = first[~known]
            self.met[near[known]] = self.turn
            self._learn(replace(part, starts=part.starts[new], ends=part.ends[new]), hashes[new], check[new])
            near = np.searchsorted(self.hashes, distinct)
        self.met[near] = self.turn
        place = near[word]
        if np.array_equal(self.check[place], check):
            count = self.count[place]
            ids = self.ids[_ranges(self.start[place], count)]
        else:  # two words share a hash, which hardly ever happens: encode every word of the slice
            data = part.data.tobytes()
            words = self.encode_words([data[a:b] for a, b in zip(part.starts.tolist(), part.ends.tolist())])
            count, ids = np.array([len(x) for x in words]), np.fromiter(chain.from_iterable(words), np.uint32)
        return ids, np.append(0, np.cumsum(count))[part.first]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for count[0] numbers, then the same for the next."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(int(count.sum()))


@held_by_worker
def word_table(vocabulary: str) -> WordTable:
    return WordTable(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids, each document ended by id 1.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids`` as
    little-endian 32-bit integers. A null or empty text is one piece holding only the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.uint32(END_OF_TEXT).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value)
        for batch in batches:
            for part in slices(batch.column(1), 1 << 20):
                rows, piece, start, length, crc, ids = [], [], [], [], [], []
                tokens, edges = table.tokens(part)
                data, edges = tokens.tobytes(), (4 * edges).tolist()
                for i, (begin, stop) in enumerate(zip(edges[:-1], edges[1:])):
                    text = data[begin:stop] + end
                    for k, at in enumerate(range(0, len(text), 4 * capacity)):
                        one = text[at:at + 4 * capacity]
                        rows.append(part.rows.start + i)
                        piece.append(k)
                        start.append(at // 4)
                        length.append(len(one) // 4)
                        crc.append(zlib.crc32(one))
                        if with_ids:
                            ids.append(one)
                out = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                names = [id_col, "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(
                    [*out, pa.array(ids, pa.binary())] if with_ids else out,
                    [*names, "ids"] if with_ids else names)

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + (", ids binary" if with_ids else ""))


def _best_configuration(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length is used in the most valuable fill of one sequence."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        value = best[room - lengths[:fits]] + worth[:fits]
        k = int(value.argmax())
        if value[k] > best[room - 1]:
            best[room], choice[room] = value[k], k
        else:
            best[room] = best[room - 1]
    used, room = np.zeros(len(lengths), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
            continue
        used[choice[room]] += 1
        room -= int(lengths[choice[room]])
    return used


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                   rounds: int, rate: float = 0.5) -> tuple[list[tuple[np.ndarray, float]], float]:
    """A near-optimal fractional cover of all pieces: configurations and how often to use each.

    Also returns how many sequences any packing needs: no sequence can hold pieces worth more than
    the best configuration, whatever the weights.
    """
    covered, needed = np.zeros(len(lengths)), 0.0
    found: dict[bytes, list] = {}
    for _ in range(rounds if len(lengths) else 0):
        weight = np.exp(-rate * rounds * (covered - covered.min()) / 8)
        used = _best_configuration(lengths, weight / counts, capacity)
        needed = max(needed, weight.sum() / (used @ (weight / counts)))
        some = used > 0
        times = float((counts[some] / used[some]).min()) * 8 / rounds
        covered[some] += used[some] * times / counts[some]
        found.setdefault(used.tobytes(), [used, 0.0])[1] += times
    scale = max(float(np.median(covered)), 1e-9) if len(lengths) else 1.0
    return [(used, times / scale) for used, times in found.values()], needed


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of every length go, as rows of (length, first rank, sequence, repeats,
    offset): the piece of rank r, counted from the row's first, lies in sequence + r // repeats,
    at offset + (r % repeats) * length. The size depends on the lengths, not on the counts.
    """
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths)[order].astype(np.int64), np.asarray(counts)[order].astype(np.int64)
    best, fewest, rounds = None, np.inf, 120
    while True:
        cover, needed = configurations(lengths, counts, capacity, rounds)
        needed = math.ceil(max(needed, lengths @ counts / capacity) * (1 - 1e-9))
        plan, sequences = _fill_sequences(lengths, counts, capacity, cover)
        if sequences >= fewest:
            return best
        if sequences <= needed:
            return plan
        best, fewest, rounds = plan, sequences, 2 * rounds


def _fill_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                    cover: list[tuple[np.ndarray, float]]) -> tuple[np.ndarray, int]:
    """The plan that follows from a fractional cover, and its number of sequences."""
    left = counts.copy()
    taken, sequence, rows = np.zeros(len(lengths), dtype=np.int64), 0, []

    def use(used: np.ndarray, times: int) -> None:
        nonlocal sequence
        offset = 0
        for k in np.flatnonzero(used):
            rows.append((lengths[k], taken[k], sequence, used[k], offset))
            offset += lengths[k] * used[k]
            taken[k] += used[k] * times
            left[k] -= used[k] * times
        sequence += times

    for used, times in sorted(cover, key=lambda x: -x[1]):
        some = used > 0
        times = min(int(times), int((left[some] // used[some]).min()))
        if times > 0:
            use(used, times)
    while left.any():
        used, room = np.zeros(len(lengths), dtype=np.int64), capacity
        while room > 0:
            open_ = np.flatnonzero((left > used) & (lengths <= room))
            if not len(open_):
                break
            k = open_[-1]
            more = min(int(left[k] - used[k]), room // int(lengths[k]))
            used[k] += more
            room -= more * int(lengths[k])
        some = used > 0
        use(used, int((left[some] // used[some]).min()))
    return np.array(rows, dtype=np.int64).reshape(-1, 5), sequence


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = 4096) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` added; sequences are gapless from 0.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver. Pieces of one
    length are ranked in salted groups joined by running totals, so a common length is spread
    over many tasks.
    """
    histogram = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    plan = packing_plan(np.array([r["length"] for r in histogram], dtype=np.int64),
                        np.array([r["n"] for r in histogram], dtype=np.int64), capacity)
    salts = 8 + sum(r["n"] for r in histogram) // 1_000_000
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(id_col, "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (salted.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_salt").orderBy(id_col, "piece")) - 1)
        .join(groups, ["length", "_salt"])
        .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_salt", "_before"))
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    names = [c for c in ranked.columns if c != "_rank"]
    schema = ", ".join([*(f"`{c}` {ranked.schema[c].dataType.simpleString()}" for c in names),
                        "sequence_id long", "offset long"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 40 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            row = plan[np.searchsorted(keys, length << 40 | rank, "right") - 1]
            turn = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(row[:, 2] + turn // row[:, 3]),
                 pa.array(row[:, 4] + turn % row[:, 3] * length)], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents, cut the long ones and pack all pieces into few sequences.

    An empty table gives no pieces. Documents with equal or null ids are packed one by one.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary, id_col, text_col, capacity, with_ids))
    if not with_ids:
        return pack_pieces(pieces, id_col, capacity)
    # token ids are wide, so they meet their places only at the end and are never sorted
    rows = pieces.withColumn("_row", F.monotonically_increasing_id())
    placed = pack_pieces(rows.drop("ids"), id_col, capacity)
    return rows.select("_row", "ids").join(placed.hint("shuffle_hash"), "_row").select(
        *pieces.columns, "sequence_id", "offset")
