"""Plant markers and survey extents, brought into each survey's projected coordinates.

Markers arrive in WGS 84 degrees and extents either in the survey's UTM zone or, by mistake,
in WGS 84. Each survey's target CRS is its own ``epsg`` or, when that is missing, the EPSG
code of its site. Projection is a column expression (see :mod:`coppice.functions.projection`),
so it runs inside the scan's code-generated stage; nested rings are projected with
``transform`` without exploding them.

The surveys and sites tables have one row per survey and per site; Catalyst broadcasts them
when their measured size is below the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.projection import GEOGRAPHIC_EPSG, utm_forward, utm_zone_of_epsg
from coppice.sources.csv_files import csv_records
from coppice.sources.tables import read_table

MARKER_COLUMNS = ["survey_id", "marker_seq", "x", "y", "planting_row", "plant", "cross_name",
                  "plant_code"]


def survey_crs(surveys: DataFrame, sites: DataFrame) -> DataFrame:
    """(survey_id, target_epsg, zone): the survey's CRS, or its site's when it names none."""
    joined = surveys.select("survey_id", "site_code", F.col("epsg").alias("survey_epsg")).join(
        sites.select("site_code", F.col("epsg").alias("site_epsg")), "site_code", "left")
    target = F.coalesce("survey_epsg", "site_epsg")
    return joined.select("survey_id", target.alias("target_epsg"),
                         utm_zone_of_epsg(target).alias("zone"))


def read_survey_crs(spark: SparkSession, folder: str) -> DataFrame:
    return survey_crs(read_table(spark, folder, "surveys"), read_table(spark, folder, "orchard_sites"))


def _has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def project_markers(markers: DataFrame, crs: DataFrame) -> DataFrame:
    """Markers with coordinates, projected to their survey's UTM zone; attributes unchanged."""
    joined = markers.filter(_has_coordinates()).join(crs, "survey_id", "left")
    x, y = utm_forward(F.col("longitude"), F.col("latitude"), F.col("zone"))
    return joined.select("survey_id", "marker_seq", x.alias("x"), y.alias("y"), "planting_row",
                         "plant", "cross_name", "plant_code")


def quarantined_markers(markers: DataFrame) -> DataFrame:
    """Markers that cannot be placed: latitude or longitude missing."""
    return markers.filter(~_has_coordinates()).withColumn(
        "reason", F.lit("missing coordinates"))


def markers_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Markers as surveyors deliver them: one CSV file per survey, named ``<survey_id>.csv``.

    The columns latitude, longitude, row, plant, cross and id may stand in any order. Every record
    is a row, numbered by its place in the file, with the columns of the marker table. Texts
    stay as they are; empty fields and numbers that cannot be read are null.
    """
    number = lambda name, kind: F.expr(f"try_cast(try_cast(`{name}` as double) as {kind})")
    return csv_records(spark, path, ["latitude", "longitude", "row", "plant", "cross", "id"]).select(
        F.regexp_extract("path", r"([0-9]+)\.[^./]*$", 1).cast("long").alias("survey_id"),
        F.col("record_no").alias("marker_seq"), number("latitude", "double").alias("latitude"),
        number("longitude", "double").alias("longitude"), number("row", "int").alias("planting_row"),
        number("plant", "int").alias("plant"), F.col("cross").alias("cross_name"), F.col("id").alias("plant_code"))


def read_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Projected markers of every survey in ``folder``."""
    return project_markers(read_table(spark, folder, "plant_markers"), read_survey_crs(spark, folder))


def _project_rings(rings: Column, zone: Column) -> Column:
    def point(p: Column) -> Column:
        x, y = utm_forward(p["x"], p["y"], zone)
        return F.struct(x.alias("x"), y.alias("y"))
    return F.transform(rings, lambda ring: F.transform(ring, point))


def _extent_status(extents: DataFrame, crs: DataFrame) -> DataFrame:
    joined = extents.join(crs, "survey_id", "left")
    status = (F.when(F.col("epsg") == F.col("target_epsg"), "native")
              .when((F.col("epsg") == GEOGRAPHIC_EPSG) & F.col("zone").isNotNull(), "geographic")
              .otherwise("unsupported"))
    return joined.withColumn("crs_status", status)


def project_extents(extents: DataFrame, crs: DataFrame) -> DataFrame:
    """Extents in their survey's CRS: geographic rings projected, native rings copied.

    Rows in any other CRS are left out (see :func:`quarantined_extents`).
    """
    status = _extent_status(extents, crs).filter(F.col("crs_status") != "unsupported")
    rings = F.when(F.col("crs_status") == "geographic",
                   _project_rings(F.col("rings"), F.col("zone"))).otherwise(F.col("rings"))
    return status.select("extent_id", "survey_id", rings.alias("rings"))


def quarantined_extents(extents: DataFrame, crs: DataFrame) -> DataFrame:
    """Extents whose CRS is neither the survey's nor WGS 84 degrees."""
    return (_extent_status(extents, crs).filter(F.col("crs_status") == "unsupported")
            .select("extent_id", "survey_id", "epsg", "rings",
                    F.lit("unsupported crs").alias("reason")))


def read_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Projected extents of every survey in ``folder``."""
    return project_extents(read_table(spark, folder, "orchard_extents"), read_survey_crs(spark, folder))
