"""Raster operators on cell tables: canopy mask, cover, smoothing, gradient, summaries.

Neighbourhood filters run as window passes: cells are partitioned by raster column (or row)
and ordered along the other axis, so ``lag``/``lead`` reach the neighbours. A partition is one
raster row or column, bounded by the grid's width, never a whole survey. The grid is first
densified from ``raster_grids`` so every cell exists and an edge (replicated) can be told from
a missing cell (propagated) by index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CANOPY_HEIGHT = 0.1  # metres; a cell must be strictly above this to be canopy


def canopy_mask(cells: DataFrame, min_height: float | None = MIN_CANOPY_HEIGHT) -> DataFrame:
    """Cells whose height is known and strictly above ``min_height`` (None means 0)."""
    threshold = 0.0 if min_height is None else float(min_height)
    return cells.filter(F.col("v").isNotNull() & (F.col("v") > threshold))


def canopy_cover(cells: DataFrame, grids: DataFrame,
                 min_height: float | None = MIN_CANOPY_HEIGHT) -> DataFrame:
    """Per raster survey: valid cells, canopy cells, their share and canopy area."""
    threshold = 0.0 if min_height is None else float(min_height)
    counts = cells.groupBy("survey_id").agg(
        F.count("v").alias("valid_cells"),
        F.count(F.when(F.col("v") > threshold, 1)).alias("canopy_cells"))
    return (grids.select("survey_id", "pixel_width", "pixel_height")
            .join(counts, "survey_id", "left")
            .select("survey_id",
                    F.coalesce("valid_cells", F.lit(0)).alias("valid_cells"),
                    F.coalesce("canopy_cells", F.lit(0)).alias("canopy_cells"),
                    F.when(F.col("valid_cells") > 0,
                           F.col("canopy_cells") / F.col("valid_cells")).alias("cover"),
                    (F.coalesce("canopy_cells", F.lit(0))
                     * F.abs(F.col("pixel_width") * F.col("pixel_height"))).alias("canopy_area_m2")))


def height_percentiles(mask: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of canopy height per survey.

    ``percentile_approx`` keeps a bounded sketch per task (rank error n / accuracy), so the
    cost does not grow with the largest survey.
    """
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (mask.groupBy("survey_id")
            .agg(F.count(F.lit(1)).alias("n_cells"), q.alias("q"))
            .select("survey_id", "n_cells", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def grid_keys(grids: DataFrame) -> DataFrame:
    """Every (survey_id, r, c) of each grid with n_rows, n_cols, generated row by row.

    Rows are exploded first and spread over tasks before the columns are, so no single task
    generates a whole large grid.
    """
    rows = grids.select("survey_id", "n_rows", "n_cols",
                        F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("r"))
    rows = rows.filter(F.col("n_cols") > 0).repartition("survey_id", "r")
    return rows.select("survey_id", "r",
                       F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("c"),
                       "n_rows", "n_cols")


def dense_cells(cells: DataFrame, grids: DataFrame, axis: str, value: str = "v") -> DataFrame:
    """One row per grid cell (missing cells get NULL) with n_rows, n_cols, clustered by
    (survey_id, ``axis``).

    The union is grouped after a repartition on (survey_id, axis), so the first window pass
    along the other axis needs no further shuffle.
    """
    shape = grids.select("survey_id", "n_rows", "n_cols")
    inside = (cells.join(shape, "survey_id")
              .filter((F.col("r") >= 0) & (F.col("r") < F.col("n_rows"))
                      & (F.col("c") >= 0) & (F.col("c") < F.col("n_cols")))
              .select("survey_id", "r", "c", F.col(value).cast("double").alias("_v"),
                      F.lit(1).alias("_real"), "n_rows", "n_cols"))
    keys = grid_keys(grids).select("survey_id", "r", "c", F.lit(None).cast("double").alias("_v"),
                                   F.lit(0).alias("_real"), "n_rows", "n_cols")
    return (inside.unionByName(keys)
            .repartition("survey_id", axis)
            .groupBy("survey_id", "r", "c")
            .agg(F.max(F.when(F.col("_real") == 1, F.col("_v"))).alias(value),
                 F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols")))


def gaussian_weights(sigma: float) -> list[float]:
    """Normalised taps exp(-i^2 / 2 sigma^2) for |i| <= floor(4 sigma + 0.5)."""
    radius = int(math.floor(4 * sigma + 0.5))
    raw = [math.exp(-(i * i) / (2 * sigma * sigma)) for i in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def _tap(value: str, pos: str, size: str, w: Window, i: int) -> Column:
    """Value at pos + i along the window's axis, replicating the edge cell outside the grid."""
    if i == 0:
        return F.col(value)
    p = F.col(pos)
    if i < 0:
        expr = None
        for k in range(0, -i + 1):  # k = min(-i, pos): distance back to the clamped position
            cond = (p >= -i) if k == -i else (p == k)
            term = F.col(value) if k == 0 else F.lag(value, k).over(w)
            expr = F.when(cond, term) if expr is None else expr.when(cond, term)
        return expr
    last = F.col(size) - 1
    expr = None
    for k in range(0, i + 1):  # k = min(i, last - pos)
        cond = (p <= last - i) if k == i else (last - p == k)
        term = F.col(value) if k == 0 else F.lead(value, k).over(w)
        expr = F.when(cond, term) if expr is None else expr.when(cond, term)
    return expr


def _filter_pass(df: DataFrame, value: str, out: str, along: str, across: str, size: str,
                 weights: list[float]) -> DataFrame:
    w = Window.partitionBy("survey_id", across).orderBy(along)
    radius = len(weights) // 2
    total = None
    for i, wt in zip(range(-radius, radius + 1), weights):
        term = F.lit(wt) * _tap(value, along, size, w, i)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def gaussian_smooth(cells: DataFrame, grids: DataFrame, sigma: float = 0.5,
                    value: str = "v") -> DataFrame:
    """Separable Gaussian filter: along columns (over r), then along rows (over c).

    Edges replicate the nearest cell; any missing tap makes the result missing. Returns
    survey_id, r, c, the input value and ``v_smooth`` for every grid cell.
    """
    weights = gaussian_weights(sigma)
    dense = dense_cells(cells, grids, "c", value)
    vertical = _filter_pass(dense, value, "_v_col", "r", "c", "n_rows", weights)
    return (_filter_pass(vertical, "_v_col", "v_smooth", "c", "r", "n_cols", weights)
            .drop("_v_col"))


def _derivative(value: str, pos: str, size: str, w: Window) -> Column:
    """Central difference (next - previous) / 2, one-sided at the first and last cell."""
    p, last = F.col(pos), F.col(size) - 1
    prev, nxt = F.lag(value, 1).over(w), F.lead(value, 1).over(w)
    return (F.when(last == 0, F.lit(0.0))
            .when(p == 0, nxt - F.col(value))
            .when(p == last, F.col(value) - prev)
            .otherwise((nxt - prev) / 2))


def gradient_magnitude(smooth: DataFrame, value: str = "v_smooth") -> DataFrame:
    """|grad| of ``value`` in height per cell; NULL or non-finite becomes 0.

    ``smooth`` must hold every grid cell with n_rows and n_cols (as gaussian_smooth returns).
    The row derivative reuses the (survey_id, r) partitioning of the smoothing's last pass.
    """
    along_c = Window.partitionBy("survey_id", "r").orderBy("c")
    along_r = Window.partitionBy("survey_id", "c").orderBy("r")
    with_dc = smooth.withColumn("_dc", _derivative(value, "c", "n_cols", along_c))
    with_dr = with_dc.withColumn("_dr", _derivative(value, "r", "n_rows", along_r))
    g = F.sqrt(F.col("_dr") * F.col("_dr") + F.col("_dc") * F.col("_dc"))
    finite = g.isNotNull() & ~F.isnan(g) & (g != float("inf"))
    return with_dr.withColumn("grad", F.when(finite, g).otherwise(F.lit(0.0))).drop("_dc", "_dr")


def height_range(smooth: DataFrame, value: str = "v_smooth") -> DataFrame:
    """max - min of the known smoothed heights per survey; NULL when all are missing."""
    return smooth.groupBy("survey_id").agg((F.max(value) - F.min(value)).alias("height_range"))
