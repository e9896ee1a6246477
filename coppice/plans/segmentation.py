"""Second stage: from canopy rasters and plant markers to one crown polygon per plant.

Order of the stage, every survey at once:

1. markers inside the survey's extent snap to the highest cell near them inside it (treetops);
2. one seed per treetop cell; seed pairs within 20 m that see no canopy gap between them;
3. each seed's nearest connected neighbour sets a crown-radius scale and a penalty window;
4. the flooding cost combines the smoothed height, that penalty and the height gradient;
5. the compact watershed floods the canopy mask inside the extent from the seeds;
6. each crown drops its specks, fills its small holes, keeps its first piece and is traced
   into a polygon; crowns not wholly inside the extent are dropped;
7. statistics come from the raw labels on the raw raster, attributes from the markers.

Treetops and labels feed several consumers, so they are checkpointed once in the session's
checkpoint folder, which also keeps a lost executor from replaying the stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import crowns as K
from coppice.operators import raster as R
from coppice.operators import segmentation as S
from coppice.operators.components import connected_components
from coppice.operators.geometry import polygons_within_union
from coppice.operators.watershed import COMPACTNESS, compact_watershed
from coppice.plans.features import crop_cells, markers_within
from coppice.session import cut_lineage
from coppice.sources import features
from coppice.sources.rasters import read_cells, read_grids
from coppice.sources.survey_store import save_surveys
from coppice.sources.tables import read_table


@dataclass(frozen=True)
class SegmentationParams:
    buffer_m: float = S.BUFFER_M
    base_height_factor: float = S.BASE_HEIGHT_FACTOR
    height_factor_scale: float = S.HEIGHT_FACTOR_SCALE
    penalty_strength: float = S.PENALTY_STRENGTH
    boundary_penalty_weight: float = S.BOUNDARY_PENALTY_WEIGHT
    gradient_weight: float = S.GRADIENT_WEIGHT
    surface_smooth_sigma: float = 0.5
    compactness: float = COMPACTNESS
    min_height: float | None = S.MIN_HEIGHT
    min_piece_cells: int = K.MIN_PIECE_CELLS
    max_hole_cells: int = K.MAX_HOLE_CELLS


class Segmentation:
    """Lazy stage frames over one set of inputs; each property builds on the previous ones."""

    def __init__(self, grids: DataFrame, cells: DataFrame, markers: DataFrame,
                 extents: DataFrame, params: SegmentationParams = SegmentationParams(),
                 snap_within: bool = True):
        self.grids = grids
        self.cells = cells.select("survey_id", "r", "c", "v")
        self._markers_in = markers
        self._extents_in = extents
        self.p = params
        self.snap_within = snap_within
        self._saved: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        """Build a frame that several consumers read, and checkpoint it the first time."""
        if name not in self._saved:
            self._saved[name] = cut_lineage(build())
        return self._saved[name]

    # -- seeds ------------------------------------------------------------------------------
    @property
    def markers(self) -> DataFrame:
        return self._once("markers", lambda: self._markers_in)

    @property
    def extents(self) -> DataFrame:
        return self._once("extents", lambda: self._extents_in)

    @property
    def kept_markers(self) -> DataFrame:
        return self._once("kept_markers", lambda: markers_within(self.markers, self.extents))

    @property
    def area(self) -> DataFrame:
        """The cells inside the survey's extent."""
        return self._once("area", lambda: crop_cells(self.cells, self.grids, self.extents))

    @property
    def treetops(self) -> DataFrame:
        """Snapped markers. Near the boundary only peaks inside the extent count, since canopy
        outside carries no crown; ``snap_within=False`` looks at the whole raster."""
        return self._once("treetops", lambda: S.snap_to_peaks(
            self.kept_markers, self.grids, self.area if self.snap_within else self.cells, self.p.buffer_m))

    @property
    def seeds(self) -> DataFrame:
        return S.seeds_of(self.treetops)

    @property
    def pairs(self) -> DataFrame:
        return S.seed_pairs(self.seeds, self.grids)

    @property
    def connected(self) -> DataFrame:
        return S.connected_pairs(self.pairs, self.cells, self.p.min_height)

    @property
    def neighbours(self) -> DataFrame:
        return S.nearest_neighbours(self.connected, self.seeds, self.grids,
                                    self.p.base_height_factor, self.p.height_factor_scale)

    # -- cost surface -----------------------------------------------------------------------
    @property
    def smooth(self) -> DataFrame:
        return self._once("smooth", lambda: R.gradient_magnitude(
            R.gaussian_smooth(self.cells, self.grids, self.p.surface_smooth_sigma)))

    @property
    def ranges(self) -> DataFrame:
        return S.height_range(self.smooth)

    @property
    def penalties(self) -> DataFrame:
        return S.penalty_cells(self.neighbours, self.grids, self.ranges, self.p.penalty_strength)

    @property
    def cost(self) -> DataFrame:
        return S.cost_surface(self.smooth, self.penalties, self.ranges, self.p.penalty_strength,
                              self.p.boundary_penalty_weight, self.p.gradient_weight)

    # -- flood ------------------------------------------------------------------------------
    @property
    def mask(self) -> DataFrame:
        """Canopy inside the survey's extent, so that no crown floods past it."""
        return R.canopy_mask(self.area, self.p.min_height)

    @property
    def labels(self) -> DataFrame:
        def build() -> DataFrame:
            mask_cost = self.mask.select("survey_id", "r", "c").join(
                self.cost.select("survey_id", "r", "c", "cost"), ["survey_id", "r", "c"])
            return compact_watershed(mask_cost, self.seeds.select("survey_id", "r", "c", "tree_id"),
                                     self.p.compactness)
        return self._once("labels", build)

    # -- crowns -----------------------------------------------------------------------------
    @property
    def pieces(self) -> DataFrame:
        return self._once("pieces", lambda: K.clean_cells(
            self.labels, "tree_id", "first", self.p.min_piece_cells, self.p.max_hole_cells))

    @property
    def polygons(self) -> DataFrame:
        return self._once("polygons", lambda: K.polygonise(self.pieces, self.grids, "tree_id"))

    @property
    def polygons_in_extent(self) -> DataFrame:
        def build() -> DataFrame:
            polys = self.polygons
            return polys.join(polygons_within_union(polys, ["tree_id"], self.extents),
                              ["survey_id", "tree_id"], "left_semi")
        return self._once("polygons_in_extent", build)

    @property
    def statistics(self) -> DataFrame:
        res = S.grid_frame(self.grids).select("survey_id", "res")
        return (self.labels.join(self.cells, ["survey_id", "r", "c"], "left")
                .groupBy("survey_id", "tree_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("max_h"),
                     F.avg("v").alias("mean_h"))
                .join(res, "survey_id")
                .select("survey_id", "tree_id",
                        (F.col("n") * F.col("res") * F.col("res")).alias("area_m2"),
                        "max_h", "mean_h"))

    @property
    def crowns(self) -> DataFrame:
        """survey_id, tree_id, rings, area_m2, max_h, mean_h, marker attributes, height."""
        tops = self.treetops
        reserved = {"survey_id", "tree_id", "r", "c", "x", "y", "height", "rings"}
        clash = {"area_m2", "max_h", "mean_h"}
        attrs = [F.col(c).alias(f"marker_{c}" if c in clash else c)
                 for c in tops.columns if c not in reserved]
        return (self.polygons_in_extent.select("survey_id", "tree_id", "rings")
                .join(self.statistics, ["survey_id", "tree_id"])
                .join(tops.select("survey_id", "tree_id", "height", *attrs),
                      ["survey_id", "tree_id"], "left"))


def each_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of every survey once for each of its runs, named by the run instead of the survey."""
    return df.join(runs.select("survey_id", "run"), "survey_id").drop("survey_id").withColumnRenamed("run", "survey_id")


def crowns_by_setting(seg: Segmentation, settings: list[dict[str, float]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Crowns under several flooding settings (compactness, penalty_weight, gradient_weight).

    Returns the runs, one per survey and setting (survey_id, setting, run), the crowns inside the
    extent (survey_id, tree_id) and the cells of all crowns (survey_id, r, c, tree_id); in these two,
    a run takes the place of the survey. Settings share treetops, smoothed heights and penalties,
    and every later step treats all runs at once.
    """
    n, cell = len(settings), ["survey_id", "r", "c"]
    first = F.monotonically_increasing_id() * n
    runs = cut_lineage(seg.grids.select("survey_id").distinct().withColumn("first", first)).select(
        "survey_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("setting"), "first").select(
        "survey_id", "setting", (F.col("first") + F.col("setting")).alias("run"))
    surface = cut_lineage(seg.mask.select(*cell).join(seg.cost.select(*cell, "v_smooth", "grad", "penalty"), cell))

    labels = None
    for compactness in sorted({s["compactness"] for s in settings}):
        costs = F.array(*[F.struct(F.lit(k).alias("setting"), S.weighted_cost(s["penalty_weight"], s["gradient_weight"]).alias("cost"))
                          for k, s in enumerate(settings) if s["compactness"] == compactness])
        flooded = surface.select(*cell, F.inline(costs)).join(runs, ["survey_id", "setting"]).select(
            F.col("run").alias("survey_id"), "r", "c", "cost")
        some = compact_watershed(flooded, each_run(seg.seeds.select(*cell, "tree_id"), runs), compactness)
        labels = some if labels is None else labels.unionByName(some)
    pieces = cut_lineage(K.clean_cells(labels, "tree_id", "first", seg.p.min_piece_cells, seg.p.max_hole_cells))
    polygons = cut_lineage(K.polygonise(pieces, each_run(seg.grids, runs), "tree_id").withColumnRenamed("survey_id", "run")
                           .join(runs.select("survey_id", "run"), "run"))
    crowns = cut_lineage(polygons_within_union(polygons, ["run", "tree_id"], seg.extents).select(
        F.col("run").alias("survey_id"), "tree_id"))
    return runs, crowns, pieces


def raster_segmentation(spark: SparkSession, folder: str, snap_within: bool = True) -> Segmentation:
    """The segmentation of all raster surveys of a folder."""
    return Segmentation(read_grids(spark, folder), read_cells(spark, folder),
                        features.read_markers(spark, folder), features.read_extents(spark, folder),
                        snap_within=snap_within)


def _whole_raster(spark: SparkSession, folder: str) -> Segmentation:
    """Seeds as the raster alone gives them, to look into snapping and competition."""
    return raster_segmentation(spark, folder, snap_within=False)


# -- named jobs -------------------------------------------------------------------------------

def snap_markers_to_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Treetops: markers moved to the highest cell near them, numbered per survey."""
    return _whole_raster(spark, folder).treetops.select(
        "survey_id", "tree_id", "marker_seq", "r", "c", "x", "y", "height", "plant_code")


def seed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One seed per treetop cell; the highest tree number wins a collision."""
    return _whole_raster(spark, folder).seeds.select(
        "survey_id", "r", "c", "tree_id", "n_treetops", "height")


def treetop_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cells where several markers snapped to one peak, with the tree ids that lose a crown."""
    return S.collisions(_whole_raster(spark, folder).treetops)


def marker_pairs_within_20m(spark: SparkSession, folder: str) -> DataFrame:
    """Seed pairs of one survey at most 20 m apart."""
    return _whole_raster(spark, folder).pairs.select("survey_id", "tree_a", "tree_b", "distance_m")


def connected_seed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Seed pairs with no canopy gap on the digital line between them."""
    return _whole_raster(spark, folder).connected.select(
        "survey_id", "tree_a", "tree_b", "distance_m")


def boundary_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seed: nearest connected neighbour, height factor, radius scale and window size."""
    return _whole_raster(spark, folder).neighbours.select(
        "survey_id", "tree_id", "neighbour_id", "distance_m", "factor", "l_m", "half_width")


def proximity_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid cell, the distance penalty of the nearest competing crown (full where none)."""
    return raster_segmentation(spark, folder).cost.select("survey_id", "r", "c", "penalty")


def flooding_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid cell, the cost surface the watershed floods."""
    return raster_segmentation(spark, folder).cost.select(
        "survey_id", "r", "c", "v_smooth", "grad", "penalty", "cost")


def canopy_components(spark: SparkSession, folder: str) -> DataFrame:
    """8-connected canopy patches, named by their first cell, with their size."""
    cells = read_cells(spark, folder).select("survey_id", "r", "c", "v")
    return connected_components(R.canopy_mask(cells, S.MIN_HEIGHT).select("survey_id", "r", "c"))


def crown_growing_area(spark: SparkSession, folder: str) -> DataFrame:
    """The canopy cells that crowns may grow over, with the tree_id of the seed on them."""
    seg = raster_segmentation(spark, folder)
    seeds = seg.seeds.select("survey_id", "r", "c", "tree_id")
    return seg.mask.join(seeds, ["survey_id", "r", "c"], "left").select("survey_id", "r", "c", "v", "tree_id")


def compact_watershed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The crown label of every canopy cell reached from a seed."""
    return raster_segmentation(spark, folder).labels


def chm_to_crowns(spark: SparkSession, folder: str) -> DataFrame:
    """One crown polygon per plant with statistics and marker attributes."""
    return raster_segmentation(spark, folder).crowns


def write_crowns(segmentation: Segmentation, crowns_path: str, treetops_path: str) -> None:
    """Store crowns and treetops, replacing all surveys that were segmented."""
    save_surveys(segmentation.crowns, segmentation.grids, crowns_path, "tree_id")
    save_surveys(segmentation.treetops, segmentation.grids, treetops_path, "tree_id")


def segmentation_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raster survey: markers kept and skipped, seeds, crowns and plants lost per stage."""
    seg = raster_segmentation(spark, folder)
    raster_surveys = seg.grids.select("survey_id")
    raw = read_table(spark, folder, "plant_markers").join(raster_surveys, "survey_id", "left_semi")
    placed = seg.markers.join(raster_surveys, "survey_id", "left_semi")
    kept = seg.kept_markers.join(raster_surveys, "survey_id", "left_semi")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("survey_id").agg(F.count(F.lit(1)).alias(name))

    seeds = seg.seeds
    mask = seg.mask.select("survey_id", "r", "c")
    low_seeds = seeds.join(mask, ["survey_id", "r", "c"], "left_anti")
    labelled = seg.labels.select("survey_id", "tree_id").distinct()
    pieces = seg.pieces.select("survey_id", "tree_id").distinct()
    polys = seg.polygons.select("survey_id", "tree_id")
    inside = seg.polygons_in_extent.select("survey_id", "tree_id")
    parts = [count(raw, "markers"), count(placed, "with_coordinates"), count(kept, "in_extent"),
             count(seg.treetops, "treetops"), count(seeds, "seeds"),
             count(seeds.filter(F.col("n_treetops") > 1), "collision_cells"),
             count(low_seeds, "seeds_below_min_height"), count(labelled, "labelled"),
             count(pieces, "after_cleaning"), count(polys, "polygons"), count(inside, "crowns")]
    out = raster_surveys
    for part in parts:
        out = out.join(part, "survey_id", "left")
    names = [c for c in out.columns if c != "survey_id"]
    out = out.select("survey_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    status = (F.when(F.col("markers") == 0, "no markers")
              .when(F.col("in_extent") == 0, "no marker in extent")
              .when(F.col("treetops") == 0, "no treetop on the raster")
              .when(F.col("crowns") == 0, "no crown")
              .otherwise("ok"))
    return out.select("survey_id", *names,
                      (F.col("in_extent") - F.col("treetops")).alias("skipped_off_raster"),
                      (F.col("treetops") - F.col("seeds")).alias("lost_to_collisions"),
                      (F.col("polygons") - F.col("crowns")).alias("lost_to_extent"),
                      status.alias("status"))


# -- crown clean-up on digitised outlines -------------------------------------------------------

def _outline_cells(spark: SparkSession, folder: str) -> DataFrame:
    from coppice.plans.allometry import outline_cells
    return outline_cells(read_table(spark, folder, "crown_outlines"), read_grids(spark, folder))


def remove_small_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Outline cells without the 4-connected pieces smaller than 8 cells."""
    return K.clean_cells(_outline_cells(spark, folder), "outline_id", "pieces").select(
        "outline_id", "survey_id", "r", "c")


def fill_small_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Outline cells after speck removal with enclosed holes under 8 cells filled."""
    return K.clean_cells(_outline_cells(spark, folder), "outline_id", "holes").select(
        "outline_id", "survey_id", "r", "c")


def first_piece_per_crown(spark: SparkSession, folder: str) -> DataFrame:
    """After clean-up, the piece of each outline holding its first cell in raster order."""
    return K.clean_cells(_outline_cells(spark, folder), "outline_id", "first").select(
        "outline_id", "survey_id", "r", "c")


def polygonise_crowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned outline's first piece traced into a polygon in world coordinates."""
    cells = K.clean_cells(_outline_cells(spark, folder), "outline_id", "first")
    return K.polygonise(cells, read_grids(spark, folder), "outline_id")


def crowns_within_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Digitised crowns wholly inside their survey's extent."""
    outlines = read_table(spark, folder, "crown_outlines").select("outline_id", "survey_id", "rings")
    kept = polygons_within_union(outlines, ["outline_id"], features.read_extents(spark, folder))
    return kept.select("outline_id", "survey_id")
