"""Whitening of embeddings: projection on their leading principal components at unit variance.

The components come from Chebyshev-filtered subspace iteration. The covariance is only ever
applied to a few columns at a time, in passes over all vectors; a Chebyshev polynomial of it,
built by its three-term recurrence, damps everything below the wanted spectrum. QR and
Rayleigh-Ritz then give eigenpairs, whose residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.session import cut_lineage

#: An embedding entry c is counted as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Bytes of vectors that are multiplied at once.
BLOCK_BYTES = 1 << 22
DEGREE = 10
#: Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 2e-15
#: A residual below this that no longer halves is as small as rounding lets it be.
ROUNDING = 1e-12
#: Filters after which columns are added to a subspace that has not converged.
PATIENCE = 8


@dataclass
class Components:
    """Principal components of ``n`` distinct vectors with the sums ``total`` by dimension."""

    n: int
    total: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def counted_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x): every usable vector's whole numbers as little-endian 64-bit integers.

    Vectors that are null or hold a null, infinite or undefined entry are left out.
    """
    id_type = rows.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().cast(pa.float64())
            entries = values.fill_null(np.nan).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            bad = np.append(0, np.cumsum(~np.isfinite(entries)))
            usable = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - lengths])
            x = np.floor(SCALE * np.where(np.isfinite(entries), entries, 0)).astype("<i8") + SHIFT
            data, keep = x.tobytes(), np.flatnonzero(usable)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep)),
                 pa.array([data[8 * (ends[k] - lengths[k]):8 * ends[k]] for k in keep], pa.binary())], ["id", "x"])

    return rows.select(id_col, vector_col).mapInArrow(run, f"id {id_type}, x binary")


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors (x) joined end to end into rows of a few megabytes."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        for batch in batches:
            waiting += batch.column(0).to_pylist()
            while len(waiting) >= rows:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(waiting[:rows])], pa.binary())], ["x"])
                waiting = waiting[rows:]
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(waiting)], pa.binary())], ["x"])

    return vectors.select("x").mapInArrow(run, "x binary")


def _summed(blocks: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "<f8") -> np.ndarray:
    """The sum of ``of(vectors)`` over all blocks, added up within tasks, then between them.

    The sum's size depends on the number of dimensions only.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                part = of(np.frombuffer(x.as_py(), "<i8").reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["x"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                part = np.frombuffer(x.as_py(), kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["x"])

    parts, tasks = blocks.mapInArrow(partial, "x binary"), blocks.rdd.getNumPartitions()
    if tasks > 64:
        parts = parts.repartition(isqrt(tasks)).mapInArrow(add, "x binary")
    return sum(np.frombuffer(r["x"], kind) for r in parts.collect())


def principal_components(vectors: DataFrame, width: int, k: int = 16, seed: int = 7) -> Components:
    """The ``k`` leading principal components of distinct vectors (x) of ``width`` whole numbers.

    Components without variance are left out, so constant vectors have none.
    """
    blocks = cut_lineage(_blocks(vectors, width))
    counts = _summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), "<i8")
    n, total = int(counts[-1]), counts[:-1]
    whole, part = total // n, (total % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    trace = float(_summed(blocks, width, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return (x.T @ (x @ q)).ravel()
        return _summed(blocks, width, of).reshape(q.shape) / n

    # more columns than wanted, so that the polynomial separates the wanted from the rest quickly
    random, rounds, previous = np.random.default_rng(seed), 0, np.inf
    q = np.linalg.qr(random.standard_normal((width, min(width, 2 * k + 8))))[0]
    aq, low = covariance_times(q), None
    while True:
        small = q.T @ aq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, aq = q @ turn, aq @ turn
        off = np.linalg.norm(aq - q * values, axis=0)
        residual = off[:k].max() / max(values[0], 1e-300)
        if q.shape[1] == width or residual <= TOLERANCE or residual <= ROUNDING and residual > previous / 2:
            break
        previous, rounds = residual, rounds + 1
        if low is None:  # about where the spectrum begins; the rate depends on it, the result does not
            low = max(0.0, values[-1] - off[-1])
        # the polynomial stays small from there to the least value of the subspace and is steep above
        centre, half = (values[-1] + low) / 2, max(values[-1] - low, 1e-9 * values[0]) / 2
        scale = sigma = half / (values[0] - centre)
        now, before = (aq - centre * q) * (sigma / half), q
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - sigma)
            now, before = (2 * following / half) * (covariance_times(now) - centre * now) - sigma * following * before, now
            sigma = following
        if rounds % PATIENCE == 0:  # a spectrum without gaps needs more columns; all of them suffice
            now = np.hstack([now, random.standard_normal((width, min(k, width - now.shape[1])))])
        q = np.linalg.qr(now)[0]
        aq = covariance_times(q)
    some = np.flatnonzero(values[:k] > 1e-12 * max(trace, 1e-300))
    vectors_, values = q[:, some], values[some]

    def gram(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ vectors_ / np.sqrt(values)
        return (w.T @ w).ravel()

    error = np.abs(_summed(blocks, width, gram).reshape(len(some), -1) / n - np.eye(len(some))).max() if len(some) else 0.0
    return Components(n, total, vectors_, values, trace, float(error))


def whitened_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        k: int = 16) -> DataFrame:
    """Every usable vector's coordinates on the ``k`` leading principal components.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors that the
    components were fitted to), ``deviation`` (sum over dimensions of (n * x - total)^2, exact;
    null if beyond 64 bits), ``whitened`` (the coordinate over its standard deviation),
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    coordinates' covariance is from the identity at most).

    Every distinct vector counts once, however many rows repeat it; all of its rows are returned.
    Vectors that are null or hold null or non-finite entries are left out, and so are vectors of
    another length than most. Without variance there are no components and hence no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    counted = counted_vectors(rows, id_col, vector_col)
    distinct = cut_lineage(counted.select("x").distinct())
    lengths = distinct.groupBy(F.octet_length("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = lengths["length"] // 8 if lengths else 0
    if width == 0:
        return rows.sparkSession.createDataFrame([], schema)
    found = principal_components(distinct.filter(F.octet_length("x") == 8 * width), width, k)
    whole, part = found.total // found.n, (found.total % found.n) / found.n
    project, m = found.vectors / np.sqrt(found.values), len(found.values)
    explained = found.values / found.trace if m else found.values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                piece = batch.slice(at, 4096)
                x = np.frombuffer(b"".join(piece.column(1).to_pylist()), "<i8").reshape(-1, width)
                off = (x - whole) - part
                deviation = np.square(found.n * (x - whole) - found.total % found.n).sum(axis=1).astype(object)
                # only sums near the limit of 64 bits need longer integers
                for r in np.flatnonzero(np.square(found.n * off).sum(axis=1) > 2.0**62):
                    exact = sum((found.n * int(c) - int(t)) ** 2 for c, t in zip(x[r], found.total))
                    deviation[r] = exact if exact < 2**63 else None
                white = off @ project
                rows_ = np.repeat(np.arange(len(x)), m)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(rows_)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows_), found.n)), pa.array(deviation, pa.int64()).take(pa.array(rows_)),
                     pa.array(white.ravel()), pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(len(rows_), found.identity_error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return counted.filter(F.octet_length("x") == 8 * width).mapInArrow(run, schema)
