"""Quality classifier: random-indexing word vectors, pooled, under a small neural network.

Every word carries a fixed sparse random pattern. A word's vector is the sum of its neighbours'
patterns over the whole corpus, so words used alike point alike. Words share a fixed number of
rows by hash, which bounds the table at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.llm.text import slices
from coppice.session import cut_lineage

ROWS, SIZE = 1 << 13, 24
#: Rows of the table that travel together when the tasks' sums are added up.
BLOCK = 256


def _patterns() -> np.ndarray:
    """Sparse random patterns: a sixth of the places are 1, a sixth are -1."""
    r = np.random.default_rng(11).integers(0, 6, (ROWS, SIZE))
    return (r == 0).astype(np.float32) - (r == 1)


def _word_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in slices(texts):
        yield (part.hashes() % np.uint64(ROWS)).astype(np.int64), part.first


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector for every row of words, from all neighbours within two words.

    Tasks sum what they read and pass on one small table each, cut into blocks; a second stage
    adds the blocks up as they stream by, in constant memory.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, table = _patterns(), np.zeros((ROWS, SIZE))
        for batch in batches:
            for words, first in _word_rows(batch.column(0)):
                if not len(words):
                    continue
                own, around = patterns[words], np.zeros((len(words), SIZE), np.float32)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for k in (1, 2):
                    same = (row[k:] == row[:-k])[:, None]
                    around[k:] += own[:-k] * same
                    around[:-k] += own[k:] * same
                order = np.argsort(words, kind="stable")
                starts = np.flatnonzero(np.diff(words[order], prepend=-1))
                table[words[order][starts]] += np.add.reduceat(around[order], starts, axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(0, ROWS, BLOCK), pa.int32()),
             pa.array([table[k:k + BLOCK].astype("<f4").tobytes() for k in range(0, ROWS, BLOCK)])],
            ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(part, "<f4").astype(np.float64)
                sums[block] = sums[block] + part if block in sums else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            ["block", "sums"])

    schema = "block int, sums binary"
    total = (docs.select(text_col).mapInArrow(gather, schema).repartition("block")
             .mapInArrow(add, schema).toArrow())
    table = np.zeros((ROWS, SIZE))
    for block, part in zip(total.column(0).to_pylist(), total.column(1).to_pylist()):
        table[block:block + BLOCK] = np.frombuffer(part).reshape(-1, SIZE)
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.maximum(norms, 1e-9)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's id and the mean, spread and square-root length of its word vectors.

    Null and empty texts have a vector of zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = []
            for words, first in _word_rows(batch.column(1)):
                out = np.zeros((len(first) - 1, 2 * SIZE + 1), np.float32)
                count = np.diff(first)
                some = count > 0
                if some.any():
                    own, n = shared.value[words], count[some][:, None]
                    mean = np.add.reduceat(own, first[:-1][some], axis=0) / n
                    square = np.add.reduceat(own * own, first[:-1][some], axis=0) / n
                    out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                                           np.log1p(n) / 10])
                pooled.append(out)
            flat = np.concatenate(pooled).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in flat], pa.binary())], [id_col, "vector"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, vector binary")


@dataclass
class Network:
    """Two dense layers and a temperature, on standardised inputs."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(((x - self.center) / self.scale) @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60,
                batch: int = 256, rate: float = 0.003) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    r = np.random.default_rng(3)
    order = r.permutation(len(x))
    kept = order[len(x) // 5:]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3,
                  [r.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   r.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    mean, square = ([np.zeros_like(v) for v in net.layers] for _ in range(2))
    step = 0
    for _ in range(rounds):
        r.shuffle(kept)
        for at in range(0, len(kept), batch):
            rows = kept[at:at + batch]
            given = (x[rows] - net.center) / net.scale
            inner = np.maximum(given @ net.layers[0] + net.layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ net.layers[2] + net.layers[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, net.layers[2]) * (inner > 0)
            step += 1
            for k, g in enumerate((given.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * net.layers[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net.layers[k] -= rate * mean[k] / (1 - 0.9 ** step) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    held = order[:len(x) // 5]
    if len(held):
        def loss(temperature: float) -> float:
            z = net.logits(x[held]) / temperature
            return float(np.mean(np.logaddexp(0, -z) * y[held] + np.logaddexp(0, z) * (1 - y[held])))
        net.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_rows: int = 20_000) -> DataFrame:
    """Every document's id and ``score``, the calibrated probability of label 1.

    Word vectors come from all documents. The network is fitted to about ``sample_rows`` of the
    labelled rows, picked by a hash of their id; rows with a null label teach nothing. Null and
    empty texts are scored like any other. Without labels every score is 0.5.
    """
    vectors = cut_lineage(document_vectors(docs, word_vectors(docs, text_col), id_col, text_col))
    labels = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = sample_rows / max(labels.count(), 1)
    known = (vectors.join(labels.filter(place < rate), F.col(id_col) == F.col("_id"))
             .select("_id", "vector", "_label").toArrow().sort_by("_id"))
    net = None
    if len(known):
        net = fit_network(np.frombuffer(b"".join(known.column("vector").to_pylist()), "<f4").reshape(
            len(known), -1).astype(np.float64), known.column("_label").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<f4").reshape(len(batch), -1)
            score = net.probability(x) if net else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], [id_col, "score"])

    return vectors.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
