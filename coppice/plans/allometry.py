"""Third stage: crown polygons and a height raster to volume, biomass and carbon.

Crown outlines are rasterised to the cells whose centre they contain, joined to the raster's
heights on (survey_id, r, c) and summed per outline: one join and one aggregation, instead of a
full raster pass per crown. Results are stored by survey, and rerunning some surveys replaces
exactly those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.allometry import allometry_select
from coppice.functions.naming import normalised_plant_code
from coppice.operators.geometry import rasterise
from coppice.sources.rasters import mean_resolution, read_cells, read_grids
from coppice.sources.survey_store import save_surveys
from coppice.sources.tables import read_table

CARBON_ORDER = ["agb_kg", "c_kg", "agb_kg_lo", "agb_kg_up", "c_kg_lo", "c_kg_up"]


def outline_cells(outlines: DataFrame, grids: DataFrame) -> DataFrame:
    """(outline_id, survey_id, r, c) of grid cells whose centre is strictly inside each outline."""
    return rasterise(outlines.select("outline_id", "survey_id", "rings"), grids, ["outline_id"])


def crown_volumes(outlines: DataFrame, grids: DataFrame, cells: DataFrame) -> DataFrame:
    """volume_m3 per outline: sum of known heights times cell area; 0 when nothing is covered."""
    area = F.abs(F.col("pixel_width") * F.col("pixel_height"))
    covered = (outline_cells(outlines, grids)
               .join(cells.filter(F.col("v").isNotNull()).select("survey_id", "r", "c", "v"),
                     ["survey_id", "r", "c"])
               .groupBy("outline_id").agg(F.sum("v").alias("sum_v")))
    return (outlines.select("outline_id", "survey_id", "plant_code", "rings")
            .join(covered, "outline_id", "left")
            .join(grids.select("survey_id", area.alias("cell_area")), "survey_id", "left")
            .withColumn("volume_m3", F.coalesce(F.col("sum_v") * F.col("cell_area"), F.lit(0.0)))
            .drop("sum_v", "cell_area"))


def _outlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crown_outlines")


def rasterise_crown_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Cells covered by each digitised crown outline."""
    return outline_cells(_outlines(spark, folder), read_grids(spark, folder)).select(
        "outline_id", "survey_id", "r", "c")


def zonal_crown_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Canopy volume under each crown outline."""
    vols = crown_volumes(_outlines(spark, folder), read_grids(spark, folder), read_cells(spark, folder))
    return vols.select("outline_id", "survey_id", "volume_m3")


def crown_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Covered cells, area and height statistics of each digitised crown."""
    outlines, grids = _outlines(spark, folder), read_grids(spark, folder)
    cells = read_cells(spark, folder).select("survey_id", "r", "c", "v")
    stats = (outline_cells(outlines, grids)
             .join(cells, ["survey_id", "r", "c"], "left")
             .groupBy("outline_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("max_h"), F.avg("v").alias("mean_h")))
    res = grids.select("survey_id", mean_resolution().alias("res"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (outlines.select("outline_id", "survey_id")
            .join(stats, "outline_id", "left")
            .join(res, "survey_id", "left")
            .select("outline_id", "survey_id", n.alias("n_cells"),
                    F.coalesce(n * F.col("res") * F.col("res"), F.lit(0.0)).alias("area_m2"),
                    "max_h", "mean_h"))


def crown_carbon(spark: SparkSession, folder: str, **model) -> DataFrame:
    """Crowns with rings, volume, biomass and carbon with bounds (fixed model by default)."""
    vols = crown_volumes(_outlines(spark, folder), read_grids(spark, folder), read_cells(spark, folder))
    return vols.select("outline_id", "survey_id", "plant_code", "rings", "volume_m3",
                       *allometry_select("volume_m3", CARBON_ORDER, **model))


def crowns_to_carbon(spark: SparkSession, folder: str) -> DataFrame:
    """Biomass and carbon with error bounds of every digitised crown."""
    return crown_carbon(spark, folder).drop("rings")


def write_crown_results(results: DataFrame, surveys: DataFrame, geometry_path: str, csv_path: str) -> None:
    """Store the results twice: with crown rings (Parquet) and as CSV with a header, without.

    The ``surveys`` (survey_id) are replaced as a whole in both stores, also if no crown is left.
    """
    save_surveys(results, surveys, geometry_path, "outline_id")
    save_surveys(results.drop("rings"), surveys, csv_path, "outline_id", "csv")


def run_crowns_to_carbon(spark: SparkSession, folder: str, geometry_path: str, csv_path: str) -> None:
    """The third stage as a batch job over all raster surveys, storing both result copies."""
    write_crown_results(crown_carbon(spark, folder), read_grids(spark, folder), geometry_path, csv_path)


TOTAL_COLUMNS = ["volume_m3", "agb_kg", "agb_kg_lo", "agb_kg_up", "c_kg", "c_kg_lo", "c_kg_up"]


def survey_totals(results: DataFrame, surveys: DataFrame) -> DataFrame:
    totals = results.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("n_crowns"), *[F.sum(c).alias(c) for c in TOTAL_COLUMNS])
    return (totals.join(surveys.select("survey_id", "site_code", "flown_at"), "survey_id", "left")
            .select("survey_id", "site_code", "flown_at", "n_crowns", *TOTAL_COLUMNS))


def survey_carbon_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total volume, biomass and carbon with bounds per raster survey."""
    return survey_totals(crowns_to_carbon(spark, folder), read_table(spark, folder, "surveys"))


def site_carbon_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon per site and calendar year of flight, in UTC."""
    totals = survey_carbon_totals(spark, folder)
    utc = F.to_utc_timestamp("flown_at", F.current_timezone())
    return (totals.groupBy("site_code", F.year(utc).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_surveys"), F.sum("n_crowns").alias("n_crowns"),
                 F.sum("c_kg").alias("c_kg"), F.sum("c_kg_lo").alias("c_kg_lo"),
                 F.sum("c_kg_up").alias("c_kg_up")))


def plant_growth_between_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Change in crown volume of each plant between consecutive raster surveys of its site."""
    from pyspark.sql import Window

    vols = zonal_crown_volume(spark, folder)
    outlines = _outlines(spark, folder).select("outline_id", "plant_code")
    surveys = read_table(spark, folder, "surveys").select("survey_id", "site_code", "flown_at")
    per_plant = (vols.join(outlines, "outline_id")
                 .filter(F.col("plant_code").isNotNull())
                 .join(surveys, "survey_id")
                 .withColumn("plant", normalised_plant_code("plant_code"))
                 .groupBy("site_code", "plant", "survey_id", "flown_at")
                 .agg(F.sum("volume_m3").alias("volume")))
    w = Window.partitionBy("site_code", "plant").orderBy("flown_at", "survey_id")
    prev = per_plant.select(
        "site_code", "plant", "survey_id", "flown_at", "volume",
        F.lag("survey_id").over(w).alias("survey_before"),
        F.lag("flown_at").over(w).alias("flown_before"),
        F.lag("volume").over(w).alias("volume_before"))
    seconds = F.unix_micros("flown_at") - F.unix_micros("flown_before")
    return (prev.filter(F.col("survey_before").isNotNull())
            .select("site_code", F.col("plant").alias("plant_code"), "survey_before",
                    F.col("survey_id").alias("survey_after"), "volume_before",
                    F.col("volume").alias("volume_after"),
                    (F.col("volume") - F.col("volume_before")).alias("change_m3"),
                    (seconds / 1e6 / 86400.0).alias("days")))


def attach_marker_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each crown outline with the attributes of its plant's marker (smallest marker_seq)."""
    markers = read_table(spark, folder, "plant_markers")
    first = (markers.withColumn("code", normalised_plant_code("plant_code"))
             .groupBy("survey_id", "code")
             .agg(F.min(F.struct("marker_seq", "planting_row", "plant", "cross_name")).alias("m")))
    outlines = _outlines(spark, folder).withColumn("code", normalised_plant_code("plant_code"))
    return (outlines.join(first, ["survey_id", "code"], "left")
            .select("outline_id", "survey_id", F.col("m.marker_seq").alias("marker_seq"),
                    F.col("m.planting_row").alias("planting_row"), F.col("m.plant").alias("plant"),
                    F.col("m.cross_name").alias("cross_name")))


def predict_crown_biomass_with_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Crown biomass from the freshly fitted raw coefficient and its relative RMSE."""
    from coppice.plans.calibration import fitted_coefficient

    # The fit is one row (the raw model); it is joined on that model key, never multiplied out.
    fit = fitted_coefficient(spark, folder).select(F.lit("raw").alias("model"), "coef", "rel_err")
    vols = zonal_crown_volume(spark, folder).withColumn("model", F.lit("raw"))
    return (vols.join(F.broadcast(fit), "model")
            .select("outline_id", "volume_m3",
                    *allometry_select("volume_m3", ["agb_kg", "agb_kg_lo", "agb_kg_up"],
                                      coef=F.col("coef"), rel_err=F.col("rel_err"))))
