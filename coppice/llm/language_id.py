"""Language identification by cross-parsing against suffix automata of labelled text.

A text is cut greedily into the longest phrases that occur in a language's sample. Text of the
same language needs few long phrases, text of another many short ones; the phrase count times
the bits that name a place in the sample, per byte, estimates the cross-entropy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from coppice.llm.text import text_bytes
from coppice.llm.worker import held_by_worker

#: Bytes parsed in one piece; a new phrase begins with every piece, for every language alike.
PIECE = 512
#: What a text is called that no language can be told of.
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Upper case as lower case, everything in ASCII that is no letter as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring of ``text``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        now = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = now
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                twin = len(edges)
                edges.append(dict(edges[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = twin
                    p = link[p]
                link[q] = link[now] = twin
        last = now
    return edges


@held_by_worker
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Byte classes, and per language a table: next state, negative where a phrase ends."""
    folded = [_FOLD[np.frombuffer(s, np.uint8)].tobytes() for _, s in samples]
    seen = sorted(set(b"".join(folded)))
    classes = np.zeros(256, dtype=np.int64)
    classes[seen] = np.arange(1, len(seen) + 1)
    tables, bits = [], []
    for sample in folded:
        edges = suffix_automaton(sample)
        root = np.zeros(len(seen) + 1, dtype=np.int32)
        for c, to in edges[0].items():
            root[classes[c]] = to
        table = np.tile(~root, (len(edges), 1))  # no match: a new phrase begins with this byte
        for state, out in enumerate(edges):
            for c, to in out.items():
                table[state, classes[c]] = to
        tables.append(table.ravel())
        bits.append(np.log2(len(sample) + 2))
    return classes[_FOLD], tables, np.array(bits)


def _phrases(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
             tables: list[np.ndarray]) -> np.ndarray:
    """Phrases of every text under every language; whole texts, in pieces side by side."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    row = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[row] + nth * PIECE
    length = np.minimum(PIECE, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    width = int(classes.max()) + 1
    counts = np.zeros((len(sizes), len(tables)))
    states = [np.zeros(len(row), dtype=np.int64) for _ in tables]
    ends = [np.ones(len(row), dtype=np.int64) for _ in tables]
    alive = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
    for step, n in enumerate(alive):
        symbols = classes[data[start[:n] + step]]
        for k, table in enumerate(tables):
            to = table[states[k][:n] * width + symbols]
            over = to < 0
            ends[k][:n] += over
            states[k][:n] = np.where(over, ~to, to)
    for k in range(len(tables)):
        counts[:, k] = np.bincount(row, ends[k], len(sizes))
    return counts


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     id_col: str = "doc_id", sample_bytes: int = 40_000,
                     sample_docs: int = 60) -> tuple[tuple[str, bytes], ...]:
    """A bounded text sample of every language, spread over about ``sample_docs`` documents.

    Rows are picked by a hash of their id, at a rate set from the language's row count, so texts
    are neither sorted nor shuffled; each gives at most its share of ``sample_bytes``, from a
    place set by its id, as many pages open with a menu or notice in another language.
    """
    labelled = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = labelled.groupBy(lang_col).count().collect()  # one row per language
    if not sizes:
        return ()
    size = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col(lang_col)]
    share = 2 * sample_bytes // sample_docs
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), F.greatest(F.length(text_col) - share + 1, F.lit(1)))
    picked = labelled.filter(place * size < 2 * sample_docs).select(
        F.col(lang_col).alias("_lang"), place.alias("_place"),
        F.substring(F.col(text_col), (start + 1).cast("int"), F.lit(share)).alias("_text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.collect(), key=lambda r: (r["_lang"], r["_place"], r["_text"])):
        texts.setdefault(row["_lang"], []).append(row["_text"])
    return tuple((lang, " ".join(own).encode()[:sample_bytes]) for lang, own in sorted(texts.items()))


def identify_language(docs: DataFrame, samples: tuple[tuple[str, bytes], ...],
                      text_col: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` added.

    The language with the lowest cross-entropy wins, ties going to the first in order. The
    score is the runner-up's share of the two entropies: 0.5 for a tie, towards 1 for a clear
    case. Null texts, texts without a letter and all texts without any sample are ``und`` with
    score 0. Columns of the same names are replaced.
    """
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score")]
    docs = docs.select(*[f"`{f.name}`" for f in kept])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "lang_pred string, score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, tables, bits = _parsers(samples) if samples else (None, [], None)
        names = np.array([lang for lang, _ in samples], dtype=object)
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                texts = batch.column(text_col)
                known = np.array([bool(x and _LETTER.search(x)) for x in texts.to_pylist()]) & bool(samples)
                langs, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
                if known.any():
                    cost = _phrases(*text_bytes(texts), classes, tables) * bits
                    best = cost.argmin(axis=1)
                    low = np.sort(cost, axis=1)
                    second = low[:, 1] if len(samples) > 1 else np.full(len(low), np.inf)
                    sure = 1 - low[:, 0] / (low[:, 0] + second + 1e-9)
                    langs[known], score[known] = names[best[known]], sure[known]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(langs, pa.string()), pa.array(score)],
                    [*(f.name for f in kept), "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out_fold(id_col: str = "doc_id", fold: int = 0, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
