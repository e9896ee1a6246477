"""Crown clean-up and polygons: specks, holes, the first piece and boundary tracing.

Each crown is a set of raster cells keyed by an id (a tree_id or an outline_id). Spark gathers
the cells of every crown into one row, bounded by a crown's size and never a survey. Tasks then
take many crowns at a time: the bounding boxes, padded by one cell, lie one after the other in
one NumPy array, so a crown costs no call of its own.

* pieces are 4-connected (cells sharing an edge);
* a piece with fewer than ``min_size`` cells is dropped;
* a hole is a 4-connected set of non-member cells that cannot reach the border of the
  crown's bounding box padded by one cell; holes with fewer than ``max_hole`` cells are
  filled;
* the first piece is the one holding the member cell with the smallest r, then c;
* a piece's polygon follows the cell edges, outer ring first (counter-clockwise), then its
  holes (clockwise), each closed, in world coordinates. At a vertex where two parts touch
  only diagonally the walk turns towards the interior, so such contacts stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from coppice.session import spread_by
from coppice.sources.tables import RINGS

MIN_PIECE_CELLS = 8
MAX_HOLE_CELLS = 8
#: Cells of bounding boxes that are cleaned at once; a larger crown is cleaned alone.
BOX_CELLS = 1 << 20

STAGES = ("pieces", "holes", "first")


def _join_regions(label: np.ndarray, cells: np.ndarray, width: np.ndarray) -> None:
    """Give ``cells`` the smallest label of their 4-connected region; ``width`` leads to the next row.

    Labels are places in ``label`` themselves, so they also jump to their own label's label.
    """
    near = cells - 1, cells + 1, cells - width, cells + width
    while True:
        before = label[cells]
        best = before
        for there in near:
            best = np.minimum(best, label[there])
        if np.array_equal(best, before):
            return
        label[cells] = best
        label[cells] = label[best]


def clean_all(starts: np.ndarray, rs: np.ndarray, cs: np.ndarray, until: str = "first",
              min_size: int = MIN_PIECE_CELLS, max_hole: int = MAX_HOLE_CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Crown number, r and c of the cells left by the clean-up steps up to and including ``until``.

    The cells of crown k begin at ``starts[k]``; no crown is empty.
    """
    rs, cs = np.asarray(rs, np.int64), np.asarray(cs, np.int64)
    top, left = np.minimum.reduceat(rs, starts) - 1, np.minimum.reduceat(cs, starts) - 1
    h, w = np.maximum.reduceat(rs, starts) - top + 2, np.maximum.reduceat(cs, starts) - left + 2
    area, crowns = h * w, np.arange(len(starts))
    # Place 0 stands for the open ground around all crowns.
    base = np.cumsum(area) - area + 1
    owner = np.append(0, np.repeat(crowns, area))
    width = w[owner]
    row, col = np.divmod(np.arange(len(owner)) - base[owner], width)
    of = np.repeat(crowns, np.diff(np.append(starts, len(rs))))
    at = base[of] + (rs - top[of]) * w[of] + cs - left[of]

    def pieces() -> np.ndarray:
        label = np.full(len(owner), len(owner))
        label[at] = at
        _join_regions(label, at, width[at])
        return label[at]

    found = pieces()
    at = at[np.bincount(found)[found] >= min_size]
    if until != "pieces":
        free = (row > 0) & (row < h[owner] - 1) & (col > 0) & (col < width - 1)
        free[0] = False
        label = np.where(free, np.arange(len(owner)), 0)
        free[at], label[at] = False, len(owner)
        gaps = np.flatnonzero(free)
        _join_regions(label, gaps, width[gaps])
        found = label[gaps]
        at = np.append(at, gaps[(found > 0) & (np.bincount(found, minlength=1)[found] < max_hole)])
    if until == "first":
        found, first = pieces(), np.full(len(starts), len(owner))
        np.minimum.at(first, owner[at], found)
        at = at[found == first[owner[at]]]
    return owner[at], row[at] + top[owner[at]], col[at] + left[owner[at]]


def clean(rs: np.ndarray, cs: np.ndarray, until: str = "first", min_size: int = MIN_PIECE_CELLS,
          max_hole: int = MAX_HOLE_CELLS) -> tuple[np.ndarray, np.ndarray]:
    """``clean_all`` for a single crown."""
    return clean_all(np.zeros(1, np.int64), rs, cs, until, min_size, max_hole)[1:] if len(rs) else (rs, cs)


def trace_rings(rs: np.ndarray, cs: np.ndarray) -> list[list[tuple[int, int]]]:
    """Rings of vertices (X = column line, Y = minus row line) around the cells, outer first.

    Boundary edges keep the interior on their left. Collinear vertices are removed, and each
    ring is closed by repeating its first vertex.
    """
    cells = set(zip(np.asarray(rs).tolist(), np.asarray(cs).tolist()))
    out: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for r, c in cells:
        sides = (((r + 1, c), (c, -(r + 1)), (1, 0)),      # bottom, walking +X
                 ((r, c + 1), (c + 1, -(r + 1)), (0, 1)),  # right, walking +Y
                 ((r - 1, c), (c + 1, -r), (-1, 0)),       # top, walking -X
                 ((r, c - 1), (c, -r), (0, -1)))           # left, walking -Y
        for nb, start, d in sides:
            if nb not in cells:
                out.setdefault(start, []).append(d)
    rings = []
    while out:
        start = min(out)
        first_d = d = out[start][0]
        ring: list[tuple[int, int]] = []
        pos, last_d = start, None
        while True:
            out[pos].remove(d)
            if not out[pos]:
                del out[pos]
            if d != last_d:
                ring.append(pos)
            last_d = d
            pos = (pos[0] + d[0], pos[1] + d[1])
            choices = list(out.get(pos, []))
            if pos == start:
                choices.append(first_d)
            left, right = (-d[1], d[0]), (d[1], -d[0])
            nxt = next(t for t in (left, d, right) if t in choices)
            if pos == start and nxt == first_d:
                break
            d = nxt
        rings.append(_drop_collinear(ring + [ring[0]]))
    rings.sort(key=lambda ring: -_signed_area(ring))
    return rings


def _drop_collinear(ring: list[tuple[int, int]]) -> list[tuple[int, int]]:
    pts = ring[:-1]
    keep = []
    n = len(pts)
    for k in range(n):
        a, b, c = pts[k - 1], pts[k], pts[(k + 1) % n]
        if (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0]) != 0:
            keep.append(b)
    if not keep:
        keep = pts
    return keep + [keep[0]]


def _signed_area(ring: list[tuple[int, int]]) -> float:
    return 0.5 * sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


def _by_crown(cells: DataFrame, id_col: str, *more: str) -> DataFrame:
    """One row per crown with the list of its cells."""
    return spread_by(cells.select(id_col, "survey_id", *more, "r", "c"), "survey_id", id_col).groupBy(
        id_col, "survey_id", *more).agg(F.collect_list(F.struct("r", "c")).alias("cells"))


def _cells_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each crown's cells start, with the end of the last, and their r and c."""
    lists = batch.column(batch.schema.get_field_index("cells"))
    starts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int64)
    cells = lists.flatten()
    return starts, cells.field("r").to_numpy(), cells.field("c").to_numpy()


def clean_cells(cells: DataFrame, id_col: str, until: str = "first",
                min_size: int = MIN_PIECE_CELLS, max_hole: int = MAX_HOLE_CELLS) -> DataFrame:
    """(id, survey_id, r, c) of each crown after the clean-up steps up to ``until``."""
    if until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            starts, rs, cs = _cells_of(batch)
            span = lambda x: np.maximum.reduceat(x, starts[:-1]).astype(np.int64) - np.minimum.reduceat(x, starts[:-1]) + 3
            piece = np.cumsum(span(rs) * span(cs)) // BOX_CELLS
            edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                part = slice(starts[a], starts[b])
                crown, r, c = clean_all(starts[a:b] - starts[a], rs[part], cs[part], until, min_size, max_hole)
                names = [batch.column(k).take(pa.array(crown + a)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(r, pa.int32()), pa.array(c, pa.int32())],
                                                 [id_col, "survey_id", "r", "c"])

    return _by_crown(cells, id_col).mapInArrow(run, f"{id_col} long, survey_id long, r int, c int")


def polygonise(cells: DataFrame, grids: DataFrame, id_col: str) -> DataFrame:
    """(id, survey_id, n_cells, rings): one polygon per crown, traced along cell edges."""
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("survey_id", T.LongType()),
                           T.StructField("n_cells", T.LongType()), T.StructField("rings", RINGS)])
    grid = ["x_origin", "y_origin", "pixel_width", "pixel_height"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, rs, cs = _cells_of(batch)
            rings = []
            for a, b, x0, y0, pw, ph in zip(starts, starts[1:], *(batch.column(k).to_pylist() for k in range(2, 6))):
                rings.append([[{"x": x0 + X * pw, "y": y0 + (-Y) * ph} for X, Y in ring] for ring in trace_rings(rs[a:b], cs[a:b])])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(starts)),
                                              pa.array(rings, to_arrow_type(RINGS))], schema.names)

    return _by_crown(cells.join(grids.select("survey_id", *grid), "survey_id"), id_col, *grid).mapInArrow(run, schema)
