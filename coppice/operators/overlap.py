"""Overlap between crowns, from the raster cells they cover.

Crowns are compared only where they share a cell, so the work follows the area covered. Crowns
that cover exactly the same cells (an outline delivered many times) count as one with a number of
copies, and are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CELL = ["survey_id", "r", "c"]


def best_overlaps(a: DataFrame, a_id: str, b: DataFrame, b_id: str) -> DataFrame:
    """(survey_id, a_id, overlap): each crown's highest overlap with a crown of the other set.

    ``a`` and ``b`` hold the cells of the crowns. Overlap is the number of shared cells over the
    number that either covers. Crowns without a shared cell are absent.
    """
    size = lambda cells, key, name: cells.groupBy("survey_id", key).agg(F.count(F.lit(1)).alias(name))
    both = a.select(*CELL, a_id).join(b.select(*CELL, b_id), CELL).groupBy("survey_id", a_id, b_id).agg(
        F.count(F.lit(1)).alias("shared"))
    return (both.join(size(a, a_id, "n_a"), ["survey_id", a_id]).join(size(b, b_id, "n_b"), ["survey_id", b_id])
            .groupBy("survey_id", a_id)
            .agg(F.max(F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("overlap")))


def overlapping_crowns(cells: DataFrame, crown_id: str) -> DataFrame:
    """(survey_id, crown_id, n_cells, shared_cells, n_others) of crowns that share cells with others."""
    key = F.xxhash64("r", "c")
    sizes = cells.groupBy("survey_id", crown_id).agg(
        F.count(F.lit(1)).alias("n_cells"), F.bit_xor(key).alias("k1"), F.bit_xor(F.xxhash64(key, F.lit(1))).alias("k2"))
    alike = ["survey_id", "n_cells", "k1", "k2"]
    shapes = sizes.groupBy(*alike).agg(F.min(crown_id).alias("shape"), F.count(F.lit(1)).alias("copies"))
    covered = cells.join(shapes.select("survey_id", F.col("shape").alias(crown_id), "copies"), ["survey_id", crown_id]).select(
        *CELL, F.col(crown_id).alias("shape"), "copies")
    crowded = covered.groupBy(*CELL).agg(F.sum("copies").alias("crowns"))
    shared = (covered.join(crowded.filter("crowns > 1"), CELL).groupBy("survey_id", "shape")
              .agg(F.count(F.lit(1)).alias("shared_cells")))
    other = covered.select(*CELL, F.col("shape").alias("other"), F.col("copies").alias("other_copies"))
    others = (covered.join(other, CELL).filter("shape <> other").select("survey_id", "shape", "other", "other_copies").distinct()
              .groupBy("survey_id", "shape").agg(F.sum("other_copies").alias("others")))
    return (sizes.join(shapes, alike).join(shared, ["survey_id", "shape"]).join(others, ["survey_id", "shape"], "left")
            .select("survey_id", crown_id, "n_cells", "shared_cells",
                    (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_others")))
