"""Connected components of cell sets (8- or 4-connected), distributed by tiles.

Cells are cut into square tiles. Each tile labels its own cells in one Arrow-batched pandas
call (a tile is bounded by its size, whatever the size of the survey). Labels that touch
across a tile seam are then merged on a graph whose nodes are only the seam-touching local
labels, by repeated minimum-label propagation in Spark; each round's result is checkpointed
in the session's checkpoint folder, so a lost executor never replays the whole loop. Labels
also jump to their own label's label, so they cross many tiles in a few rounds.

A component is named by its first cell in raster order (smallest r, then c), packed into one
long ``r << 32 | c`` so the minimum of the packed keys is that first cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coppice.session import cut_lineage

TILE_CELLS = 256

NEIGHBOURS_8 = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]
NEIGHBOURS_4 = [(-1, 0), (0, -1), (0, 1), (1, 0)]


def pack(r, c):
    """Packed cell key r << 32 | c (numpy arrays or Spark columns)."""
    if isinstance(r, np.ndarray) or isinstance(r, (int, np.integer)):
        return (np.asarray(r, dtype=np.int64) << 32) | np.asarray(c, dtype=np.int64)
    return F.shiftleft(r.cast("long"), 32).bitwiseOR(c.cast("long"))


def label_cells(rs: np.ndarray, cs: np.ndarray, connectivity: int = 8) -> np.ndarray:
    """Packed key of the first cell of each cell's component, for one set of cells.

    Works on the dense bounding box with vectorised minimum propagation: each sweep takes
    the minimum label over the neighbours until nothing changes.
    """
    if len(rs) == 0:
        return np.empty(0, dtype=np.int64)
    rs = np.asarray(rs, dtype=np.int64)
    cs = np.asarray(cs, dtype=np.int64)
    r0, c0 = rs.min(), cs.min()
    h, w = int(rs.max() - r0 + 1), int(cs.max() - c0 + 1)
    big = np.iinfo(np.int64).max
    lab = np.full((h + 2, w + 2), big, dtype=np.int64)
    mask = np.zeros((h + 2, w + 2), dtype=bool)
    lr, lc = rs - r0 + 1, cs - c0 + 1
    mask[lr, lc] = True
    lab[lr, lc] = pack(rs, cs)
    offsets = NEIGHBOURS_8 if connectivity == 8 else NEIGHBOURS_4
    while True:
        best = lab.copy()
        for dr, dc in offsets:
            shifted = np.full_like(lab, big)
            src = lab[max(0, dr):h + 2 + min(0, dr), max(0, dc):w + 2 + min(0, dc)]
            shifted[max(0, -dr):h + 2 + min(0, -dr), max(0, -dc):w + 2 + min(0, -dc)] = src
            np.minimum(best, shifted, out=best)
        best[~mask] = big
        # pointer jumping: a label is itself a cell, whose current label may be smaller still
        if np.array_equal(best, lab):
            break
        lab = best
        flat_r = (lab[mask] >> 32) - r0 + 1
        flat_c = (lab[mask] & 0xFFFFFFFF) - c0 + 1
        jumped = lab[flat_r, flat_c]
        lab[mask] = np.minimum(lab[mask], jumped)
    return lab[lr, lc]


_LOCAL_SCHEMA = T.StructType([T.StructField("survey_id", T.LongType()),
                              T.StructField("r", T.IntegerType()),
                              T.StructField("c", T.IntegerType()),
                              T.StructField("local", T.LongType())])


def _local_labels(connectivity: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        labels = label_cells(pdf["r"].to_numpy(), pdf["c"].to_numpy(), connectivity)
        return pd.DataFrame({"survey_id": pdf["survey_id"].astype("int64"),
                             "r": pdf["r"].astype("int32"), "c": pdf["c"].astype("int32"),
                             "local": labels})
    return run


def _resolve(edges: DataFrame) -> DataFrame:
    """(survey_id, local, comp): smallest label reachable from each node of the seam graph."""
    edges = cut_lineage(edges)
    if edges.limit(1).count() == 0:
        return edges.select("survey_id", F.col("a").alias("local"), F.col("b").alias("comp"))
    both = (edges.select("survey_id", "a", "b")
            .unionByName(edges.select("survey_id", F.col("b").alias("a"), F.col("a").alias("b")))
            .distinct())
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy("survey_id", "a").agg(
        F.least(F.col("a"), F.min("b")).alias("comp")).withColumnRenamed("a", "node"))
    while True:
        pushed = (both.join(labels.withColumnRenamed("node", "a"), ["survey_id", "a"])
                  .groupBy("survey_id", "b").agg(F.min("comp").alias("cand"))
                  .withColumnRenamed("b", "node"))
        updated = (labels.join(pushed, ["survey_id", "node"], "left")
                   .select("survey_id", "node",
                           F.least("comp", F.coalesce("cand", "comp")).alias("comp"),
                           (F.coalesce("cand", "comp") < F.col("comp")).alias("changed")))
        updated = cut_lineage(updated)
        if updated.filter("changed").limit(1).count() == 0:
            return updated.select("survey_id", F.col("node").alias("local"), "comp")
        up = updated.select("survey_id", F.col("node").alias("comp"), F.col("comp").alias("up"))
        labels = cut_lineage(updated.drop("changed").join(up, ["survey_id", "comp"])
                             .select("survey_id", "node", F.col("up").alias("comp")))


def connected_components(cells: DataFrame, connectivity: int = 8,
                         tile: int = TILE_CELLS) -> DataFrame:
    """(survey_id, r, c, comp_r, comp_c, n_cells) for every cell of ``cells``.

    ``cells`` holds distinct (survey_id, r, c). Two cells are adjacent when they share an edge
    (4) or also a corner (8).
    """
    base = cells.select("survey_id", "r", "c").withColumn(
        "tr", F.floor(F.col("r") / tile).cast("int")).withColumn(
        "tc", F.floor(F.col("c") / tile).cast("int"))
    local = base.groupBy("survey_id", "tr", "tc").applyInPandas(
        _local_labels(connectivity), _LOCAL_SCHEMA)
    local = cut_lineage(local)
    border = local.filter((F.pmod("r", F.lit(tile)) == 0) | (F.pmod("r", F.lit(tile)) == tile - 1)
                          | (F.pmod("c", F.lit(tile)) == 0) | (F.pmod("c", F.lit(tile)) == tile - 1))
    offsets = NEIGHBOURS_8 if connectivity == 8 else NEIGHBOURS_4
    probe = border.select("survey_id", "r", "c", F.col("local").alias("a"), F.explode(F.array(*[
        F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets])).alias("o"))
    probe = probe.select("survey_id", "a", (F.col("r") + F.col("o.dr")).alias("r"),
                         (F.col("c") + F.col("o.dc")).alias("c"))
    edges = (probe.join(border.select("survey_id", "r", "c", F.col("local").alias("b")),
                        ["survey_id", "r", "c"])
             .filter(F.col("a") != F.col("b"))
             .select("survey_id", "a", "b"))
    resolved = _resolve(edges)
    labelled = (local.join(resolved, ["survey_id", "local"], "left")
                .withColumn("comp", F.coalesce("comp", "local")))
    sizes = labelled.groupBy("survey_id", "comp").agg(F.count(F.lit(1)).alias("n_cells"))
    return (labelled.join(sizes, ["survey_id", "comp"])
            .select("survey_id", "r", "c",
                    F.shiftright("comp", 32).cast("int").alias("comp_r"),
                    F.col("comp").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("comp_c"),
                    "n_cells"))
