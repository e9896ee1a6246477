"""Seeds and the flooding-cost surface of the crown segmentation, as joins and aggregations.

Every neighbourhood here is a bounded window in cells (the snapping window, the 20 m pair
radius, a seed's penalty window), so each is an explicit key expansion followed by an
equi-join on ``(survey_id, r, c)`` or on coarse buckets: never a range join over a whole
survey, never a pairwise product of all seeds.

Grid columns come from ``raster_grids``: ``x_origin``, ``y_origin``, ``pixel_width``,
``pixel_height`` (negative), ``n_rows``, ``n_cols``. Distances use the mean absolute pixel
size ``res``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.operators.ranking import sequence_rank
from coppice.session import spread_by
from coppice.sources.rasters import cell_centre_x, cell_centre_y, mean_resolution

# Defaults of the segmentation: snapping buffer, pair radius, canopy threshold and the
# cost-surface weights.
BUFFER_M = 1.75
PAIR_RADIUS_M = 20.0
MIN_HEIGHT = 0.1
BASE_HEIGHT_FACTOR = 0.8
HEIGHT_FACTOR_SCALE = 0.2
PENALTY_STRENGTH = 0.1
BOUNDARY_PENALTY_WEIGHT = 1.0
GRADIENT_WEIGHT = 0.4
WINDOW_PAD_CELLS = 10


def grid_frame(grids: DataFrame) -> DataFrame:
    """The grid columns every operator here needs, plus ``res``."""
    return grids.select("survey_id", "x_origin", "y_origin", "pixel_width", "pixel_height",
                        "n_rows", "n_cols", mean_resolution().alias("res"))


def half_even(x: Column) -> Column:
    """Round half to even, as Python's ``round`` does (Spark's ``round`` rounds half up)."""
    return F.bround(x, 0)


def snap_to_peaks(markers: DataFrame, grids: DataFrame, cells: DataFrame,
                  buffer_m: float = BUFFER_M) -> DataFrame:
    """Each marker's highest known cell within a square window, numbered 1..n per survey.

    The window half-width is max(1, round(buffer_m / res)) cells, clipped to the grid; ties go
    to the smallest r, then c. Markers off the grid or whose window holds no known cell are
    skipped. ``markers`` needs survey_id, marker_seq, x, y and may carry attributes, which
    are kept. Returns the marker columns plus tree_id, r, c, x, y (cell centre) and height.
    """
    g = grid_frame(grids)
    half = F.greatest(F.lit(1), half_even(F.lit(buffer_m) / F.col("res"))).cast("int")
    placed = (markers.withColumnRenamed("x", "marker_x").withColumnRenamed("y", "marker_y")
              .join(g, "survey_id")
              .withColumn("mc", F.floor((F.col("marker_x") - F.col("x_origin"))
                                        / F.col("pixel_width")).cast("int"))
              .withColumn("mr", F.floor((F.col("marker_y") - F.col("y_origin"))
                                        / F.col("pixel_height")).cast("int"))
              .filter((F.col("mr") >= 0) & (F.col("mr") < F.col("n_rows"))
                      & (F.col("mc") >= 0) & (F.col("mc") < F.col("n_cols")))
              .withColumn("w", half))
    rows = F.sequence(F.greatest(F.col("mr") - F.col("w"), F.lit(0)),
                      F.least(F.col("mr") + F.col("w"), F.col("n_rows") - 1))
    cols = F.sequence(F.greatest(F.col("mc") - F.col("w"), F.lit(0)),
                      F.least(F.col("mc") + F.col("w"), F.col("n_cols") - 1))
    window = (placed.select("survey_id", "marker_seq", F.explode(rows).alias("r"), cols.alias("cs"))
              .select("survey_id", "marker_seq", "r", F.explode("cs").alias("c")))
    known = cells.filter(F.col("v").isNotNull()).select("survey_id", "r", "c", "v")
    best = (window.join(known, ["survey_id", "r", "c"])
            .groupBy("survey_id", "marker_seq")
            .agg(F.max(F.struct(F.col("v"), (-F.col("r")).alias("nr"),
                                (-F.col("c")).alias("nc"))).alias("b"))
            .select("survey_id", "marker_seq", F.col("b.v").alias("height"),
                    (-F.col("b.nr")).alias("r"), (-F.col("b.nc")).alias("c")))
    attrs = [c for c in markers.columns if c not in ("survey_id", "marker_seq", "x", "y")]
    snapped = (best.join(markers.select("survey_id", "marker_seq", *attrs),
                         ["survey_id", "marker_seq"])
               .join(g, "survey_id")
               .withColumn("x", cell_centre_x("c")).withColumn("y", cell_centre_y("r")))
    numbered = sequence_rank(snapped, "survey_id", "marker_seq", "tree_id")
    return numbered.select("survey_id", "tree_id", "marker_seq", "r", "c", "x", "y", "height",
                           *attrs)


def seeds_of(treetops: DataFrame) -> DataFrame:
    """One seed per treetop cell: the highest tree_id wins; n_treetops counts the collisions."""
    return (treetops.groupBy("survey_id", "r", "c")
            .agg(F.max("tree_id").alias("tree_id"), F.count(F.lit(1)).alias("n_treetops"),
                 F.first("height").alias("height")))


def collisions(treetops: DataFrame) -> DataFrame:
    """Cells holding several treetops, with the tree ids that lose their crown, ascending."""
    per_cell = (treetops.groupBy("survey_id", "r", "c")
                .agg(F.max("tree_id").alias("tree_id"), F.count(F.lit(1)).alias("n_treetops"),
                     F.sort_array(F.collect_list("tree_id")).alias("ids"))
                .filter(F.col("n_treetops") > 1))
    return per_cell.select("survey_id", "r", "c", "tree_id", "n_treetops",
                           F.filter("ids", lambda t: t != F.col("tree_id")).alias("lost_tree_ids"))


def seed_pairs(seeds: DataFrame, grids: DataFrame, radius_m: float = PAIR_RADIUS_M) -> DataFrame:
    """Pairs of seeds of one survey (tree_a < tree_b) at most ``radius_m`` apart.

    Seeds fall into square buckets of at least ``radius_m``; each seed is matched with the
    seeds of its own and the eight neighbouring buckets, so the join's work is bounded by the
    local density of seeds, not by the size of the survey.
    """
    g = grid_frame(grids).select("survey_id", "res")
    s = seeds.select("survey_id", "tree_id", "r", "c").join(g, "survey_id").withColumn(
        "bsize", F.ceil(F.lit(radius_m) / F.col("res")).cast("int"))
    s = (s.withColumn("br", F.floor(F.col("r") / F.col("bsize")).cast("int"))
         .withColumn("bc", F.floor(F.col("c") / F.col("bsize")).cast("int")))
    offsets = F.array(*[F.struct(F.lit(i).alias("dr"), F.lit(j).alias("dc"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = (s.select("survey_id", F.col("tree_id").alias("tree_b"), F.col("r").alias("r_b"),
                  F.col("c").alias("c_b"), F.explode(offsets).alias("o"), "br", "bc")
         .select("survey_id", "tree_b", "r_b", "c_b", (F.col("br") + F.col("o.dr")).alias("br"),
                 (F.col("bc") + F.col("o.dc")).alias("bc")))
    a = s.select("survey_id", F.col("tree_id").alias("tree_a"), F.col("r").alias("r_a"),
                 F.col("c").alias("c_a"), "br", "bc", "res")
    dist = F.col("res") * F.sqrt((F.col("r_a") - F.col("r_b")) ** 2
                                 + (F.col("c_a") - F.col("c_b")) ** 2)
    return (a.join(b, ["survey_id", "br", "bc"])
            .filter(F.col("tree_a") < F.col("tree_b"))
            .withColumn("distance_m", dist)
            .filter(F.col("distance_m") <= radius_m)
            .select("survey_id", "tree_a", "tree_b", "r_a", "c_a", "r_b", "c_b", "distance_m"))


def line_cells(pairs: DataFrame) -> DataFrame:
    """Cells of the digital line from (r_a, c_a) to (r_b, c_b), ends included.

    With D >= d the absolute deltas on the major and minor axis, step i = 0..D moves i along
    the major axis and floor((2 i d + D) / (2 D)) along the minor one, towards b.
    """
    dr, dc = F.col("r_b") - F.col("r_a"), F.col("c_b") - F.col("c_a")
    big = F.greatest(F.abs(dr), F.abs(dc))
    small = F.least(F.abs(dr), F.abs(dc))
    rows_major = F.abs(dr) >= F.abs(dc)
    steps = pairs.select("*", big.alias("major_len"), small.alias("minor_len"), rows_major.alias("rm"),
                         F.signum(dr).cast("int").alias("sr"), F.signum(dc).cast("int").alias("sc"),
                         F.explode(F.sequence(F.lit(0), big)).alias("i"))
    big_d, small_d = F.col("major_len"), F.col("minor_len")
    minor = F.when(big_d == 0, F.lit(0)).otherwise(
        F.floor((2 * F.col("i") * small_d + big_d) / (2 * big_d))).cast("int")
    r = F.col("r_a") + F.col("sr") * F.when(F.col("rm"), F.col("i")).otherwise(minor)
    c = F.col("c_a") + F.col("sc") * F.when(F.col("rm"), minor).otherwise(F.col("i"))
    return steps.select("survey_id", "tree_a", "tree_b", r.cast("int").alias("r"),
                        c.cast("int").alias("c"))


def connected_pairs(pairs: DataFrame, cells: DataFrame,
                    min_height: float | None = MIN_HEIGHT) -> DataFrame:
    """Pairs whose line crosses no known cell strictly below ``min_height``; None keeps all.

    The few bytes of a pair become a long line of cells, so pairs are spread over all tasks first.
    """
    if min_height is None:
        return pairs
    low = cells.filter(F.col("v").isNotNull() & (F.col("v") < min_height)).select(
        "survey_id", "r", "c")
    lines = line_cells(spread_by(pairs, "survey_id", "tree_a", "tree_b"))
    gapped = (lines.join(low, ["survey_id", "r", "c"], "left_semi")
              .select("survey_id", "tree_a", "tree_b").distinct())
    return pairs.join(gapped, ["survey_id", "tree_a", "tree_b"], "left_anti")


def nearest_neighbours(pairs: DataFrame, seeds: DataFrame, grids: DataFrame,
                       base: float = BASE_HEIGHT_FACTOR,
                       scale: float = HEIGHT_FACTOR_SCALE) -> DataFrame:
    """Per seed with a connected neighbour: the nearest one (ties to the lower id) and the
    crown-radius scale it implies (factor, l_m) with the penalty window's half-width."""
    both = pairs.select("survey_id", "distance_m", F.inline(F.array(*[
        F.struct(F.col(a).alias("tree_id"), F.col(b).alias("neighbour_id"))
        for a, b in (("tree_a", "tree_b"), ("tree_b", "tree_a"))])))
    nearest = (both.groupBy("survey_id", "tree_id")
               .agg(F.min(F.struct("distance_m", "neighbour_id")).alias("n"))
               .select("survey_id", "tree_id", F.col("n.neighbour_id").alias("neighbour_id"),
                       F.col("n.distance_m").alias("distance_m")))
    h = seeds.select("survey_id", "tree_id", "height", "r", "c")
    hn = seeds.select("survey_id", F.col("tree_id").alias("neighbour_id"),
                      F.col("height").alias("neighbour_height"))
    ratio = F.when(F.col("neighbour_height") == 0, F.lit(1.0)).otherwise(
        F.col("height") / F.col("neighbour_height"))
    factor = F.lit(base) + F.lit(scale) * F.least(F.greatest(ratio, F.lit(0.5)), F.lit(1.5))
    g = grid_frame(grids).select("survey_id", "res")
    return (nearest.join(h, ["survey_id", "tree_id"]).join(hn, ["survey_id", "neighbour_id"])
            .join(g, "survey_id")
            .withColumn("factor", factor)
            .withColumn("l_m", F.col("distance_m") / 2 * F.col("factor"))
            .withColumn("half_width", (F.ceil(F.col("distance_m") / 2 / F.col("res"))
                                       + WINDOW_PAD_CELLS).cast("int"))
            .select("survey_id", "tree_id", "neighbour_id", "distance_m", "factor", "l_m",
                    "half_width", "r", "c", "res"))


def height_range(smooth: DataFrame) -> DataFrame:
    """(survey_id, range) of the smoothed height over the grid."""
    return smooth.groupBy("survey_id").agg(
        (F.max("v_smooth") - F.min("v_smooth")).alias("range"))


def penalty_cells(neighbours: DataFrame, grids: DataFrame, ranges: DataFrame,
                  strength: float = PENALTY_STRENGTH) -> DataFrame:
    """(survey_id, r, c, penalty): the minimum over covering seed windows of
    strength * range * (1 - exp(-dist_m / l_m)). Cells no window covers are absent."""
    g = grid_frame(grids).select("survey_id", "n_rows", "n_cols")
    w = spread_by(neighbours.join(g, "survey_id").join(ranges, "survey_id"), "survey_id", "tree_id")
    rows = F.sequence(F.greatest(F.col("r") - F.col("half_width"), F.lit(0)),
                      F.least(F.col("r") + F.col("half_width"), F.col("n_rows") - 1))
    cols = F.sequence(F.greatest(F.col("c") - F.col("half_width"), F.lit(0)),
                      F.least(F.col("c") + F.col("half_width"), F.col("n_cols") - 1))
    cells = (w.select("survey_id", F.col("r").alias("sr"), F.col("c").alias("sc"), "l_m", "res",
                      "range", F.explode(rows).alias("r"), cols.alias("cs"))
             .select("*", F.explode("cs").alias("c")).drop("cs"))
    dist = F.col("res") * F.sqrt((F.col("r") - F.col("sr")) ** 2 + (F.col("c") - F.col("sc")) ** 2)
    p = F.lit(strength) * F.col("range") * (1 - F.exp(-dist / F.col("l_m")))
    return cells.groupBy("survey_id", "r", "c").agg(F.min(p).alias("penalty"))


def weighted_cost(boundary_weight: float, gradient_weight: float) -> Column:
    """-smooth (missing as 0) + weight * penalty + gradient_weight * gradient."""
    return (-F.coalesce(F.col("v_smooth"), F.lit(0.0)) + F.lit(boundary_weight) * F.col("penalty")
            + F.lit(gradient_weight) * F.col("grad"))


def cost_surface(smooth_grad: DataFrame, penalties: DataFrame, ranges: DataFrame,
                 strength: float = PENALTY_STRENGTH,
                 boundary_weight: float = BOUNDARY_PENALTY_WEIGHT,
                 gradient_weight: float = GRADIENT_WEIGHT) -> DataFrame:
    """Every grid cell's v_smooth, grad and penalty with the cost that ``weighted_cost`` gives them.

    Cells outside every seed window take the full penalty strength * range. ``smooth_grad``
    holds every grid cell with v_smooth and grad.
    """
    penalty = F.coalesce(F.col("penalty"), F.lit(strength) * F.col("range"))
    return (smooth_grad.join(penalties, ["survey_id", "r", "c"], "left")
            .join(ranges, "survey_id", "left")
            .select("survey_id", "r", "c", "v_smooth", "grad", penalty.alias("penalty"))
            .withColumn("cost", weighted_cost(boundary_weight, gradient_weight)))
