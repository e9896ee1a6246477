"""Reviews of the results: segmentation against digitised crowns, plants against crowns, totals.

Plants and crowns are matched by position, since plant codes are typed by hand on either side.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, functions as F

from coppice.functions.allometry import CARBON_FRACTION, allometry_select
from coppice.operators.components import connected_components
from coppice.operators.geometry import points_in_polygons
from coppice.operators.overlap import best_overlaps, overlapping_crowns
from coppice.plans.allometry import crowns_to_carbon, outline_cells, zonal_crown_volume
from coppice.plans.calibration import fit_through_raw
from coppice.plans.features import crop_cells
from coppice.plans.segmentation import (crown_growing_area, crowns_by_setting, crowns_within_extent, each_run,
                                        fill_small_holes, raster_segmentation)
from coppice.session import cut_lineage
from coppice.sources import features
from coppice.sources.rasters import cell_centre_x, cell_centre_y, read_cells, read_grids
from coppice.sources.tables import read_table

SAME_CROWN = 0.5
#: Flooding parameters that are tried out, by column of the report.
TRIED = {"compactness": (0.0001, 0.01), "penalty_weight": (0.0, 1.0), "gradient_weight": (0.0, 0.4)}


def _digitised(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The digitised crowns inside their survey's extent, and their cells."""
    outlines = read_table(spark, folder, "crown_outlines")
    kept = cut_lineage(crowns_within_extent(spark, folder).join(read_grids(spark, folder), "survey_id", "left_semi"))
    return kept, cut_lineage(outline_cells(outlines.join(kept, ["outline_id", "survey_id"], "left_semi"), read_grids(spark, folder)))


def _agreement(outlines: DataFrame, cells: DataFrame, crowns: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per survey, how many digitised and segmented crowns find each other."""
    # a traced crown covers exactly the cells it was traced around
    grown = pieces.join(crowns, ["survey_id", "tree_id"], "left_semi")

    def side(every: DataFrame, best: DataFrame, key: str, total: str, hits: str) -> DataFrame:
        overlap = F.coalesce("overlap", F.lit(0.0))
        return every.join(best, ["survey_id", key], "left").groupBy("survey_id").agg(
            F.count(F.lit(1)).alias(total), F.count(F.when(overlap > SAME_CROWN, 1)).alias(hits),
            F.avg(overlap).alias("mean_overlap"))

    found = side(outlines, best_overlaps(cells, "outline_id", grown, "tree_id"), "outline_id", "n_outlines", "found")
    right = side(crowns, best_overlaps(grown, "tree_id", cells, "outline_id"), "tree_id", "n_crowns", "right").drop("mean_overlap")
    return found.join(right, "survey_id", "left").select(
        "survey_id", "n_outlines", F.coalesce("n_crowns", F.lit(0)).cast("long").alias("n_crowns"), "found",
        F.coalesce("right", F.lit(0)).cast("long").alias("right"), (F.col("found") / F.col("n_outlines")).alias("recall"),
        (F.col("right") / F.col("n_crowns")).alias("precision"), "mean_overlap")


def segmentation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey, how well segmented crowns agree with the hand-digitised ones."""
    seg = raster_segmentation(spark, folder)
    return _agreement(*_digitised(spark, folder), seg.polygons_in_extent.select("survey_id", "tree_id"), seg.pieces)


def tune_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement with the digitised crowns under several flooding parameters; one setting is best."""
    settings = [dict(zip(TRIED, values)) for values in product(*TRIED.values())]
    runs, crowns, pieces = crowns_by_setting(raster_segmentation(spark, folder), settings)
    outlines, cells = _digitised(spark, folder)
    agreement = _agreement(each_run(outlines, runs), each_run(cells, runs), crowns, pieces).withColumnRenamed("survey_id", "run")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    tried = F.array(*[F.struct(F.lit(k).alias("setting"), *[F.lit(v).alias(c) for c, v in s.items()]) for k, s in enumerate(settings)])
    results = cut_lineage(
        spark.range(1).select(F.inline(tried)).join(agreement.join(runs.select("run", "setting"), "run"), "setting", "left")
        .groupBy(*TRIED).agg(*map(total, ("n_outlines", "n_crowns", "found", "right")),
                             (F.sum(F.col("mean_overlap") * F.col("n_outlines")) / F.sum("n_outlines")).alias("mean_overlap")))
    order = F.struct(-F.col("mean_overlap"), *TRIED)
    best = results.filter("mean_overlap is not null").agg(F.min_by(F.struct(*TRIED), order).alias("b")).first()["b"]
    is_best = F.lit(False) if best is None else F.struct(*TRIED) == F.struct(*[F.lit(v) for v in best])
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return results.select(*TRIED, "n_outlines", "n_crowns", "found", "right", share("found", "n_outlines").alias("recall"),
                          share("right", "n_crowns").alias("precision"), "mean_overlap", is_best.alias("best"))


def crown_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digitised crowns that share cells with others, since shared cells count twice in volume."""
    return overlapping_crowns(cut_lineage(fill_small_holes(spark, folder)), "outline_id").select(
        "survey_id", "outline_id", "n_cells", "shared_cells", "n_others")


def unmarked_canopy(spark: SparkSession, folder: str) -> DataFrame:
    """Canopy patches in which no marked plant stands, with the carbon that segmentation leaves out."""
    cells = cut_lineage(crown_growing_area(spark, folder))
    patch = ["survey_id", "comp_r", "comp_c"]
    found = connected_components(cells.select("survey_id", "r", "c")).join(cells, ["survey_id", "r", "c"])
    patches = found.groupBy(*patch).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("v").alias("sum_v"), F.count("tree_id").alias("plants"),
        F.max(F.struct("v", (-F.col("r")).alias("r"), (-F.col("c")).alias("c"))).alias("top")).filter("plants = 0")
    area = F.abs(F.col("pixel_width") * F.col("pixel_height"))
    return (patches.join(read_grids(spark, folder), "survey_id").withColumn("volume_m3", F.col("sum_v") * area)
            .select("survey_id", F.col("comp_r").alias("patch_r"), F.col("comp_c").alias("patch_c"), "n_cells",
                    (F.col("n_cells") * area).alias("area_m2"), "volume_m3", *allometry_select("volume_m3", ["c_kg"]),
                    F.col("top.v").alias("height_m"), cell_centre_x(-F.col("top.c")).alias("x"), cell_centre_y(-F.col("top.r")).alias("y")))


def _plants_in_crowns(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Markers and outlines of surveys with digitised crowns, and the pairs in which one holds the other."""
    outlines = read_table(spark, folder, "crown_outlines").select("survey_id", "outline_id", "rings")
    markers = cut_lineage(features.read_markers(spark, folder).join(outlines.select("survey_id").distinct(), "survey_id", "left_semi"))
    return markers, outlines, cut_lineage(points_in_polygons(markers, ["marker_seq"], outlines, "outline_id"))


def plant_stocktake(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed plants matched with digitised crowns: dead or missed plants, and crowns nobody marked."""
    markers, outlines, pairs = _plants_in_crowns(spark, folder)
    plants = markers.select("survey_id", "marker_seq", "plant_code").join(pairs, ["survey_id", "marker_seq"], "left").select(
        "survey_id", "marker_seq", "outline_id", "plant_code",
        F.when(F.col("outline_id").isNull(), "no crown").otherwise("matched").alias("status"))
    alone = outlines.join(pairs.select("outline_id").distinct(), "outline_id", "left_anti").select(
        "survey_id", F.lit(None).cast("long").alias("marker_seq"), "outline_id", F.lit(None).cast("string").alias("plant_code"),
        F.lit("no marker").alias("status"))
    return plants.unionByName(alone)


def carbon_by_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Crown volume, biomass and carbon per plant of every cross in an orchard.

    Of several plants in a crown the first marker counts, of several crowns around a plant the first.
    """
    markers, _, pairs = _plants_in_crowns(spark, folder)
    owner = pairs.groupBy("survey_id", "outline_id").agg(F.min("marker_seq").alias("marker_seq"))
    matched = owner.groupBy("survey_id", "marker_seq").agg(F.min("outline_id").alias("outline_id"))
    carbon = crowns_to_carbon(spark, folder).select("outline_id", "volume_m3", "agb_kg", "c_kg")
    return (matched.join(markers.select("survey_id", "marker_seq", "cross_name"), ["survey_id", "marker_seq"])
            .join(carbon, "outline_id").groupBy("survey_id", "cross_name")
            .agg(F.count(F.lit(1)).alias("n_plants"), F.avg("volume_m3").alias("mean_volume_m3"),
                 F.avg("agb_kg").alias("mean_agb_kg"), F.avg("c_kg").alias("mean_c_kg"), F.sum("c_kg").alias("total_c_kg")))


def carbon_per_hectare(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon per hectare of mapped orchard; canopy under several outlines counts once."""
    outlines, grids = read_table(spark, folder, "crown_outlines"), read_grids(spark, folder)
    cells = read_cells(spark, folder).select("survey_id", "r", "c", "v").join(outlines.select("survey_id").distinct(), "survey_id", "left_semi")
    mapped = crop_cells(cells, grids, features.read_extents(spark, folder)).filter("v is not null")
    covered = outline_cells(outlines, grids).select("survey_id", "r", "c").distinct().withColumn("covered", F.lit(1))
    area = F.abs(F.col("pixel_width") * F.col("pixel_height"))
    totals = (mapped.join(covered, ["survey_id", "r", "c"], "left").groupBy("survey_id")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.when(F.col("covered") == 1, F.col("v"))), F.lit(0.0)).alias("sum_v"))
              .join(grids, "survey_id")
              .select("survey_id", (F.col("n") * area / 10_000).alias("mapped_ha"), (F.col("sum_v") * area).alias("volume_m3")))
    carbon = totals.select("*", *allometry_select("volume_m3", ["c_kg", "c_kg_lo", "c_kg_up"]))
    return carbon.select("survey_id", "mapped_ha", "volume_m3", "c_kg", *[
        (F.col(c) / F.col("mapped_ha")).alias(c.replace("c_kg", "c_kg_per_ha")) for c in ("c_kg", "c_kg_lo", "c_kg_up")])


def survey_carbon_interval(spark: SparkSession, folder: str) -> DataFrame:
    """95% prediction interval for the biomass and carbon of whole surveys.

    Plants err independently, but share the error of the fitted coefficient, so the interval is
    narrower than the sum of single plants' bounds.
    """
    totals = (zonal_crown_volume(spark, folder).groupBy("survey_id")
              .agg(F.count(F.lit(1)).alias("n_crowns"), F.sum("volume_m3").alias("volume_m3")).withColumn("model", F.lit("raw")))
    half = F.col("halfwidth") * F.sqrt(F.col("n_crowns") + F.col("volume_m3") ** 2 / F.when(F.col("sxx") != 0, F.col("sxx")))
    agb = F.col("beta") * F.col("volume_m3")
    bounds = {"agb_kg": agb, "agb_kg_lo": agb - F.col("halfwidth_kg"), "agb_kg_up": agb + F.col("halfwidth_kg")}
    clamped = {name: F.when(value < 0, 0.0).otherwise(value) for name, value in bounds.items()}
    fit = F.broadcast(fit_through_raw(spark, folder))
    return (totals.join(fit, "model", "left").withColumn("halfwidth_kg", half)
            .select("survey_id", "n_crowns", "volume_m3", clamped["agb_kg"].alias("agb_kg"), "halfwidth_kg",
                    *[clamped[c].alias(c) for c in ("agb_kg_lo", "agb_kg_up")],
                    *[(F.lit(CARBON_FRACTION) * value).alias(name.replace("agb", "c")) for name, value in clamped.items()]))
