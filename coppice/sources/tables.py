"""Declared schemas of the delivered tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose columns drift from
the declared schema fails at the scan instead of deep inside a job, and no job pays for
schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

SCHEMAS: dict[str, T.StructType] = {
    "orchard_sites": T.StructType([
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("utm_zone", T.IntegerType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("planted_year", T.IntegerType()),
    ]),
    "surveys": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("flown_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("pilot_note", T.StringType()),
    ]),
    "scan_tiles": T.StructType([
        T.StructField("tile_id", T.LongType()),
        T.StructField("survey_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("header_records", T.LongType()),
        T.StructField("las_version", T.StringType()),
        T.StructField("point_format", T.IntegerType()),
        T.StructField("compressed", T.BooleanType()),
    ]),
    "lidar_points": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("intensity", T.IntegerType()),
        T.StructField("return_number", T.IntegerType()),
        T.StructField("number_of_returns", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("scan_angle", T.IntegerType()),
        T.StructField("gps_time", T.DoubleType()),
    ]),
    "plant_markers": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("marker_seq", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("planting_row", T.IntegerType()),
        T.StructField("plant", T.IntegerType()),
        T.StructField("cross_name", T.StringType()),
        T.StructField("plant_code", T.StringType()),
    ]),
    "orchard_extents": T.StructType([
        T.StructField("extent_id", T.LongType()),
        T.StructField("survey_id", T.LongType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]),
    "raster_grids": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("x_origin", T.DoubleType()),
        T.StructField("y_origin", T.DoubleType()),
        T.StructField("pixel_width", T.DoubleType()),
        T.StructField("pixel_height", T.DoubleType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
    ]),
    "raster_cells": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("v", T.FloatType()),
    ]),
    "crown_outlines": T.StructType([
        T.StructField("outline_id", T.LongType()),
        T.StructField("survey_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("rings", RINGS),
    ]),
    "plant_weighings": T.StructType([
        T.StructField("weighing_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("treeID", T.StringType()),
        T.StructField("volume_m3", T.DoubleType()),
        T.StructField("biomass_kg", T.DoubleType()),
        T.StructField("weighed_at", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table from ``folder`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
