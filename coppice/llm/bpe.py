"""Byte-pair encoding by speculation: propose greedy tokens, verify neighbours, merge the rest.

A split of a word into tokens is what merging would give exactly when every two neighbouring
tokens are what merging gives for their joined bytes. Words are therefore cut greedily into
longest vocabulary entries, all neighbouring pairs of a batch are looked up at once, and only
words with a wrong pair are merged step by step.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern of byte-level vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII text, where the standard library's faster engine will do.
ASCII_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
#: Words that a worker remembers at least, twice as many at most; results do not depend on it.
REMEMBERED = 300_000
_NEVER = 1 << 62


class WordMemory:
    """What was found out about words, forgetting those not met for a long time."""

    def __init__(self, size: int = REMEMBERED):
        self.size, self.recent, self.older = size, {}, {}

    def missing(self, words: set) -> list:
        """The words to look up anew; all others are in ``recent`` afterwards."""
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        out = []
        for word in words:
            if word not in self.recent:
                if (found := self.older.get(word)) is None:
                    out.append(word)
                else:
                    self.recent[word] = found
        return out


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary, given as its JSON text."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.ids = {as_bytes(k): v for k, v in model["model"]["vocab"].items() if k not in special}
        self.bytes_of = {v: k for k, v in self.ids.items()} | {v: k.encode() for k, v in special.items()}
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        #: Of two neighbouring ids (as one number): the merge's rank, and below it the new id.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges[self.ids[a] << 32 | self.ids[b]] = rank << 32 | self.ids[a + b]
        self.words, self.ascii_words = regex.compile(PATTERN), re.compile(ASCII_PATTERN, re.ASCII)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known = WordMemory()
        self.pairs = np.zeros(0, np.uint64)
        self.pair_fits = np.zeros(0, bool)

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: the lowest-ranked neighbouring pair first, everywhere it stands."""
        ids, find = [self.ids[word[i:i + 1]] for i in range(len(word))], self.merges.get
        ranks = [find(a << 32 | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            joined, i = best & 0xFFFFFFFF, ranks.index(best)
            if len(ids) > 200:  # in long runs, all places in one sweep
                ids = self._sweep(ids, ranks, best)
                ranks = [find(a << 32 | b, _NEVER) for a, b in zip(ids, ids[1:])]
                continue
            ids[i:i + 2] = [joined]
            del ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << 32 | joined, _NEVER)
            if i < len(ranks):
                ranks[i] = find(joined << 32 | ids[i + 1], _NEVER)
        return ids

    @staticmethod
    def _sweep(ids: list[int], ranks: list[int], best: int) -> list[int]:
        out, i, joined = [], 0, best & 0xFFFFFFFF
        while i < len(ids):
            if i < len(ranks) and ranks[i] == best:
                out.append(joined)
                i += 2
            else:
                out.append(ids[i])
                i += 1
        return out

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.reach.get(word[at:at + 2], 1))
            while (found := self.ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(found)
            at = stop
        return out

    def _fits(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of each pair gives just that pair again.

        A pair of a token with itself absent (high bits all set) asks about the token alone.
        """
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        fresh = np.unique(pairs[self.pairs[at] != pairs]) if len(self.pairs) else np.unique(pairs)
        if len(fresh):
            fits = []
            for a, b in zip((fresh >> np.uint64(32)).tolist(), (fresh & np.uint64(0xFFFFFFFF)).tolist()):
                wanted = [b] if a == 0xFFFFFFFF else [a, b]
                fits.append(self.merge(b"".join(map(self.bytes_of.__getitem__, wanted))) == wanted)
            keys = np.concatenate([self.pairs, fresh])
            order = np.argsort(keys)
            self.pairs = keys[order]
            self.pair_fits = np.concatenate([self.pair_fits, np.array(fits, bool)])[order]
            at = np.searchsorted(self.pairs, pairs)
        return self.pair_fits[at]

    def learn(self, words: list[str]) -> None:
        """Encode new distinct words together and remember them."""
        if not words:
            return
        raw = [w.encode() for w in words]
        proposed = [self.propose(w) for w in raw]
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((x for p in proposed for x in p), np.uint64, int(counts.sum()))
        left = np.empty_like(flat)
        left[1:] = flat[:-1]
        first = np.cumsum(counts) - counts
        left[first] = 0xFFFFFFFF
        wrong = np.add.reduceat(~self._fits((left << np.uint64(32)) | flat), first) > 0
        for i, word in enumerate(words):
            ids = self.merge(raw[i]) if wrong[i] else proposed[i]
            self.known.recent[word] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.pairs) > 4 * REMEMBERED:
            self.pairs, self.pair_fits = self.pairs[:0], self.pair_fits[:0]
        split = []
        for text in texts:
            find = (self.ascii_words if text.isascii() else self.words).findall
            if self.marks and self.marks.search(text):
                split.append([w for p in self.marks.split(text)
                              for w in ([p] if p in self.special else find(p))])
            else:
                split.append(find(text))
        out: list[bytes | None] = []
        for words in split:  # most texts hold only remembered words
            try:
                out.append(b"".join(map(self.known.recent.__getitem__, words)))
            except KeyError:
                out.append(None)
        later = [i for i, ids in enumerate(out) if ids is None]
        new = self.known.missing(set().union(*(split[i] for i in later)))
        self.learn([w for w in new if w not in self.special])
        self.known.recent.update(self.special)
        for i in later:
            out[i] = b"".join(map(self.known.recent.__getitem__, split[i]))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(
            "utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    return BytePairCodec(vocabulary)


def text_groups(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive whole texts of about ``size`` characters together."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's id and its token ids as binary (little-endian unsigned 32-bit).

    ``vocabulary`` is the JSON text of a byte-level tokenizer file. Null and empty texts give
    no tokens; strings of the vocabulary's special tokens become those tokens. Row order,
    repeated rows and other columns have no influence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            done = 0
            for group in text_groups([x or "" for x in batch.column(1).to_pylist()]):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(group)), pa.array(coder.encode(group), pa.binary())],
                    [id_col, "ids"])
                done += len(group)

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Encoded documents with their text again, beside the ids. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            texts = [None if x is None else coder.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [id_col, "ids", "text"])

    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {id_type}, ids binary, text string")
