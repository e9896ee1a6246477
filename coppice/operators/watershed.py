"""Seeded compact watershed over the canopy mask: one exact method at every size.

Every mask cell has a level, its cost plus ``compactness`` times its distance in cells to the
nearest seed (from ``reach`` cells on, the distance counts as ``reach``). The step between two
touching cells costs the higher of their levels, then the smaller of their distances to a seed (a
cell on a slope joins the neighbour nearest to a seed); equal steps are ordered by their cells. Each
cell belongs to the seed it is joined to in the cheapest spanning forest over these steps that
has one tree per seed. That is the watershed: a cell goes to the seed reached over the lowest
pass. The forest is unique, so neither tiles nor the order of the work can change a label.

The forest grows by Boruvka's rule: a fragment without a seed always joins over its cheapest
outgoing step. Square tiles with a ring of one cell apply the rule as far as they can see;
only fragments that leave their tile go on to the joins in Spark, whose number grows with the
logarithm of the fragments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.components import pack
from coppice.session import cut_lineage, spread_by

COMPACTNESS = 0.0001
TILE_CELLS = 256
REACH_CELLS = 64  # beyond any crown radius

_TILE_SCHEMA = ("survey_id long, r int, c int, frag long, tree_id long, "
                "to_r int, to_c int, w double, close double, lo long, hi long")


def levels(where: np.ndarray, cost: np.ndarray, seed_r: np.ndarray, seed_c: np.ndarray,
           compactness: float, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels and squared seed distances over a dense window; ``where`` is -1 off the mask, seeds may lie outside."""
    h, w = where.shape
    near = np.full((h, w), reach * reach, dtype=np.int64)
    for r, c in zip(seed_r.tolist(), seed_c.tolist()):
        top, left = max(r - reach, 0), max(c - reach, 0)
        part = near[top:max(r + reach + 1, 0), left:max(c + reach + 1, 0)]
        rows = np.arange(top, top + part.shape[0]) - r
        cols = np.arange(left, left + part.shape[1]) - c
        np.minimum(part, rows[:, None] ** 2 + cols ** 2, out=part)
    out = np.full((h, w), np.inf)
    on = where >= 0
    out[on] = cost[where[on]] + compactness * np.sqrt(near[on])
    return out, near


def steps(where: np.ndarray, level: np.ndarray, near: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Steps between touching cells (a, b, level and distance), cheapest first; ``keys`` order equal ones."""
    h, w = where.shape
    parts = []
    for dr, dc in ((0, 1), (1, -1), (1, 0), (1, 1)):
        here = np.s_[:h - dr, max(0, -dc):w - max(0, dc)]
        there = np.s_[dr:, max(0, dc):w + min(0, dc)]
        on = (where[here] >= 0) & (where[there] >= 0)
        parts.append((where[here][on], where[there][on], np.maximum(level[here], level[there])[on],
                      np.minimum(near[here], near[there])[on]))
    a, b, high, close = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((np.maximum(keys[a], keys[b]), np.minimum(keys[a], keys[b]), close, high))
    return a[order], b[order], np.stack([high, close], axis=1)[order]


def join_fragments(a: np.ndarray, b: np.ndarray, weight: np.ndarray, tree: np.ndarray,
                   core: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragment of every cell, and the steps still open to fragments without a seed.

    Cells that are not ``core`` belong to other tiles: fragments stop in front of them.
    """
    n = len(tree)
    node, fixed = np.arange(n), ~core | (tree > 0)
    while True:
        fa, fb = node[a], node[b]
        live = (fa != fb) & ~(fixed[fa] & fixed[fb])
        a, b, weight, fa, fb = a[live], b[live], weight[live], fa[live], fb[live]
        first, place = np.full(n, len(a)), np.arange(len(a))
        np.minimum.at(first, fa, place)
        np.minimum.at(first, fb, place)
        mover = np.flatnonzero(~fixed & (first < len(a)))
        to = fa[first[mover]] + fb[first[mover]] - mover
        mover, to = mover[core[to]], to[core[to]]
        if not len(mover):
            return node, a, b, weight
        parent = np.arange(n)
        parent[mover] = to
        pair = mover[(parent[to] == mover) & (mover < to)]
        parent[pair] = pair
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        node = parent[node]


def _tile(compactness: float, tile: int, reach: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        survey, r0, c0 = key[0], key[1] * tile - 1, key[2] * tile - 1
        seeds = pdf[pdf["is_seed"]]
        cells = pdf[~pdf["is_seed"]]
        rs, cs = cells["r"].to_numpy(np.int64), cells["c"].to_numpy(np.int64)
        where = np.full((tile + 2, tile + 2), -1, dtype=np.int64)
        where[rs - r0, cs - c0] = np.arange(len(cells))
        level, near = levels(where, cells["cost"].to_numpy(np.float64), seeds["r"].to_numpy(np.int64) - r0,
                       seeds["c"].to_numpy(np.int64) - c0, compactness, reach)
        keys, tree = pack(rs, cs), cells["tree_id"].fillna(0).to_numpy(np.int64)
        core = (rs // tile == key[1]) & (cs // tile == key[2])
        node, a, b, weight = join_fragments(*steps(where, level, near, keys), tree, core)
        labelled = pd.DataFrame({"r": rs, "c": cs, "frag": keys[node], "tree_id": tree[node]})[core]
        # every open step, seen from each side that has no seed; the cheapest to each neighbour
        side, other = np.concatenate([a, b]), np.concatenate([b, a])
        leaving = pd.DataFrame({
            "frag": node[side], "next": node[other], "to_r": rs[other], "to_c": cs[other],
            "w": np.tile(weight[:, 0], 2), "close": np.tile(weight[:, 1], 2), "lo": np.minimum(keys[side], keys[other]),
            "hi": np.maximum(keys[side], keys[other])})[core[side] & (tree[node[side]] == 0)]
        leaving = leaving.sort_values(["w", "close", "lo", "hi"]).drop_duplicates(["frag", "next"])
        leaving["frag"] = keys[leaving["frag"].to_numpy()]
        out = pd.concat([labelled, leaving.drop(columns="next")], ignore_index=True)
        out["survey_id"] = survey
        whole = {c: "Int64" for c in ("r", "c", "frag", "tree_id", "to_r", "to_c", "lo", "hi")}
        return out.astype(whole)[[part.split()[0] for part in _TILE_SCHEMA.split(", ")]]
    return run


def _around(cells: DataFrame, margin: int, tile: int) -> DataFrame:
    """Cells repeated for every tile that lies within ``margin`` cells of them."""
    for axis, name in (("r", "tr"), ("c", "tc")):
        low, high = (F.floor((F.col(axis) + F.lit(k)) / tile).cast("int") for k in (-margin, margin))
        cells = cells.withColumn(name, F.explode(F.sequence(low, high)))
    return cells


def _follow(first: DataFrame) -> DataFrame:
    """Every fragment's last stop (``to``, ``tree_id``) along the steps its fragments take."""
    while True:
        up = first.select("survey_id", F.col("frag").alias("to"), F.col("to").alias("up"),
                          F.col("tree_id").alias("up_tree"))
        first = cut_lineage(first.join(up, ["survey_id", "to"], "left").select(
            "survey_id", "frag", F.coalesce("up", "to").alias("to"),
            F.coalesce("tree_id", "up_tree").alias("tree_id"),
            (F.coalesce("up", "to") != F.col("to")).alias("moved")))
        if first.filter("moved").isEmpty():
            return first.drop("moved")


def _across_tiles(edges: DataFrame) -> DataFrame:
    """(survey_id, frag, tree_id) of fragments that had no seed in their tile; null: none at all.

    ``edges`` holds the open steps of each such fragment: w, close, lo, hi, the fragment ``to`` behind
    the step and its ``tree_id`` where it has a seed.
    """
    edges = cut_lineage(edges)
    home = edges.select("survey_id", "frag", F.col("frag").alias("node"),
                        F.lit(None).cast("long").alias("tree_id")).distinct()
    while not edges.isEmpty():
        first = (edges.groupBy("survey_id", "frag")
                 .agg(F.min(F.struct("w", "close", "lo", "hi", "to", "tree_id")).alias("e"))
                 .select("survey_id", "frag", "e.to", "e.tree_id"))
        back = first.select("survey_id", F.col("to").alias("frag"), F.col("frag").alias("to"),
                            F.lit(True).alias("mutual"))
        first = _follow(first.join(back, ["survey_id", "frag", "to"], "left").select(
            "survey_id", "frag", F.when(F.col("mutual") & (F.col("frag") < F.col("to")), F.col("frag"))
            .otherwise(F.col("to")).alias("to"), "tree_id"))
        stop = first.select("survey_id", F.col("frag").alias("node"), F.col("to").alias("next"),
                            F.col("tree_id").alias("next_tree"))
        home = cut_lineage(home.join(stop, ["survey_id", "node"], "left").select(
            "survey_id", "frag", F.coalesce("next", "node").alias("node"),
            F.coalesce("tree_id", "next_tree").alias("tree_id")))
        edges = cut_lineage(
            edges.join(stop.filter("next_tree is null").withColumnRenamed("node", "frag").drop("next_tree"),
                       ["survey_id", "frag"])
            .select("survey_id", F.col("next").alias("frag"), "w", "close", "lo", "hi", F.col("to").alias("node"), "tree_id")
            .join(stop, ["survey_id", "node"], "left")
            .select("survey_id", "frag", "w", "close", "lo", "hi", F.coalesce("next", "node").alias("to"),
                    F.coalesce("tree_id", "next_tree").alias("tree_id"))
            .filter("frag != to"))
    return home.select("survey_id", "frag", "tree_id")


def compact_watershed(mask_cells: DataFrame, seeds: DataFrame, compactness: float = COMPACTNESS,
                      tile: int = TILE_CELLS, reach: int = REACH_CELLS) -> DataFrame:
    """(survey_id, r, c, tree_id) of every mask cell that a seed can reach over the mask.

    ``mask_cells`` holds survey_id, r, c and cost of the mask's cells; ``seeds`` holds survey_id,
    r, c and a positive tree_id, at most one per cell (seeds off the mask are ignored). Cells
    touch at edges and corners. The result does not depend on ``tile``.
    """
    cells = cut_lineage(mask_cells.select("survey_id", "r", "c", "cost").join(
        seeds.select("survey_id", "r", "c", "tree_id"), ["survey_id", "r", "c"], "left"))
    near = (_around(cells, 1, tile).withColumn("is_seed", F.lit(False)).unionByName(
        _around(cells.filter("tree_id is not null"), reach + 1, tile).withColumn("is_seed", F.lit(True))))
    found = cut_lineage(spread_by(near, "survey_id", "tr", "tc").groupBy("survey_id", "tr", "tc").applyInPandas(
        _tile(compactness, tile, reach), _TILE_SCHEMA))
    labelled = found.filter("r is not null").select("survey_id", "r", "c", "frag", "tree_id")
    behind = labelled.select("survey_id", F.col("r").alias("to_r"), F.col("c").alias("to_c"),
                             F.col("frag").alias("to"), F.expr("nullif(tree_id, 0)").alias("tree_id"))
    crossing = _across_tiles(found.filter("r is null").drop("r", "c", "tree_id").join(
        behind, ["survey_id", "to_r", "to_c"]).drop("to_r", "to_c"))
    late = (labelled.filter("tree_id = 0").drop("tree_id")
            .join(crossing.filter("tree_id is not null"), ["survey_id", "frag"]))
    return (labelled.filter("tree_id > 0").unionByName(late)
            .select("survey_id", "r", "c", "tree_id"))
