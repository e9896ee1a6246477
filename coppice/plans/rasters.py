"""Raster jobs over delivered canopy-height rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import raster as R
from coppice.sources.rasters import read_cells, read_grids


def load_raster_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with heights in metres (NaN and nodata as NULL) and cell-centre coordinates."""
    return read_cells(spark, folder)


def canopy_mask(spark: SparkSession, folder: str, min_height: float | None = 0.1) -> DataFrame:
    """Cells strictly above ``min_height``."""
    return R.canopy_mask(read_cells(spark, folder), min_height).select("survey_id", "r", "c", "v")


def canopy_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid cells carrying canopy, per raster survey."""
    return R.canopy_cover(read_cells(spark, folder), read_grids(spark, folder))


def approx_canopy_height_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of canopy height per raster survey."""
    return R.height_percentiles(R.canopy_mask(read_cells(spark, folder)))


def smoothed(spark: SparkSession, folder: str, sigma: float = 0.5) -> DataFrame:
    return R.gaussian_smooth(read_cells(spark, folder), read_grids(spark, folder), sigma)


def gaussian_smooth_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Every grid cell smoothed with the sigma = 0.5 cell Gaussian."""
    return smoothed(spark, folder).select("survey_id", "r", "c", "v_smooth")


def raster_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient magnitude of the smoothed raster, in height per cell."""
    return R.gradient_magnitude(smoothed(spark, folder)).select("survey_id", "r", "c", "grad")


def smoothed_height_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range of smoothed height per raster survey."""
    return R.height_range(smoothed(spark, folder))
