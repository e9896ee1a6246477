"""Jobs over plant markers and survey extents: loading, extent filters and marker quality.

A survey without extent rows is not cropped: its markers, cells and crowns are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.naming import normalised_plant_code
from coppice.operators.geometry import cells_in_union, points_in_union
from coppice.sources import features
from coppice.sources.rasters import read_cells, read_grids
from coppice.sources.tables import read_table


def load_plant_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Markers with coordinates, projected to their survey's UTM zone."""
    return features.read_markers(spark, folder).select(*features.MARKER_COLUMNS)


def marker_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Markers set aside because they have no coordinates."""
    return features.quarantined_markers(read_table(spark, folder, "plant_markers"))


def load_orchard_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Extents in their survey's projected coordinates."""
    return features.read_extents(spark, folder)


def extent_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extents set aside because their CRS is unsupported."""
    return features.quarantined_extents(read_table(spark, folder, "orchard_extents"),
                                        features.read_survey_crs(spark, folder))


def markers_within(markers: DataFrame, extents: DataFrame) -> DataFrame:
    """Markers strictly inside their survey's extent union; surveys without extent keep all."""
    tested = points_in_union(markers.select("survey_id", "marker_seq", "x", "y"), ["marker_seq"],
                             extents, "extent_id")
    inside = tested.filter(F.col("in_union")).select("survey_id", "marker_seq")
    with_extent = extents.select("survey_id").distinct()
    free = markers.join(with_extent, "survey_id", "left_anti")
    return free.unionByName(markers.join(inside, ["survey_id", "marker_seq"], "left_semi"))


def markers_in_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Markers that may seed crowns: strictly inside their survey's extent."""
    kept = markers_within(features.read_markers(spark, folder), features.read_extents(spark, folder))
    return kept.select("survey_id", "marker_seq", "x", "y", "plant_code")


def marker_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey: markers, missing coordinates, repeated plant codes, markers outside the extent."""
    raw = read_table(spark, folder, "plant_markers")
    placed = features.read_markers(spark, folder)
    kept = markers_within(placed, features.read_extents(spark, folder))
    has_xy = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    counts = raw.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("markers"),
        F.count(F.when(~has_xy, 1)).alias("missing_coords"),
        (F.count(F.when(has_xy, 1))
         - F.count_distinct(F.when(has_xy, normalised_plant_code("plant_code")))).alias("repeated"))
    outside = (placed.join(kept, ["survey_id", "marker_seq"], "left_anti")
               .groupBy("survey_id").agg(F.count(F.lit(1)).alias("outside_extent")))
    return (counts.join(outside, "survey_id", "left")
            .select("survey_id", "markers", "missing_coords", F.col("repeated").cast("long"),
                    F.coalesce("outside_extent", F.lit(0)).cast("long").alias("outside_extent")))


def crop_cells(cells: DataFrame, grids: DataFrame, extents: DataFrame) -> DataFrame:
    """Cells whose centre is inside the survey's extent union; surveys without extent keep all."""
    inside = cells_in_union(extents, grids, "extent_id")
    free = cells.join(extents.select("survey_id").distinct(), "survey_id", "left_anti")
    return free.unionByName(cells.join(inside, ["survey_id", "r", "c"], "left_semi"))


def crop_raster_to_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Raster cells whose centre lies inside the survey's extent."""
    cells = read_cells(spark, folder).select("survey_id", "r", "c", "v")
    return crop_cells(cells, read_grids(spark, folder), features.read_extents(spark, folder))
