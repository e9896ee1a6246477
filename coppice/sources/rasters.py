"""Canopy rasters as cell tables.

A raster is one ``raster_grids`` row (origin, pixel size, shape, CRS, nodata) plus one
``raster_cells`` row per cell. Heights become doubles at the scan, and both NaN and the
grid's nodata sentinel become NULL, so no later operator has to know about sentinels.
The grids table has one row per raster survey; Catalyst broadcasts it when its measured
size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.sources.tables import read_table

GRID_COLUMNS = ["survey_id", "x_origin", "y_origin", "pixel_width", "pixel_height",
                "n_rows", "n_cols", "epsg", "nodata"]


def mean_resolution() -> Column:
    """Mean absolute pixel size, the resolution used for distances and areas."""
    return (F.abs("pixel_width") + F.abs("pixel_height")) / 2


def cell_centre_x(c: Column | str = "c") -> Column:
    """x of a cell centre: x_origin + (c + 0.5) * pixel_width (one formula everywhere)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.col("x_origin") + (c + 0.5) * F.col("pixel_width")


def cell_centre_y(r: Column | str = "r") -> Column:
    """y of a cell centre: y_origin + (r + 0.5) * pixel_height (pixel_height is negative)."""
    r = F.col(r) if isinstance(r, str) else r
    return F.col("y_origin") + (r + 0.5) * F.col("pixel_height")


def normalised_height(v: Column | str = "v", nodata: Column | str = "nodata") -> Column:
    """Height as double; NULL where NaN or equal to the nodata sentinel."""
    v = (F.col(v) if isinstance(v, str) else v).cast("double")
    nodata = F.col(nodata) if isinstance(nodata, str) else nodata
    missing = F.isnan(v) | (nodata.isNotNull() & (v == nodata))
    return F.when(~missing, v)


def read_grids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raster_grids").select(*GRID_COLUMNS)


def load_cells(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells with double heights, missing values NULL, and cell-centre coordinates."""
    joined = cells.join(grids, "survey_id")
    return joined.select(
        "survey_id", "r", "c", normalised_height().alias("v"),
        cell_centre_x().alias("x"), cell_centre_y().alias("y"),
        mean_resolution().alias("res"))


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """load_cells over the delivered raster tables of ``folder``."""
    return load_cells(read_table(spark, folder, "raster_cells"), read_grids(spark, folder))
