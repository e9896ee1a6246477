"""Calibration weighings: destructively weighed plants with their scanned crown volume."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.sources.csv_files import csv_records
from coppice.sources.tables import read_table

WEIGHING_COLUMNS = ["weighing_id", "site", "treeID", "volume_m3", "biomass_kg"]


def read_weighings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw weighings table; a missing input is an error, not an empty fit."""
    try:
        return read_table(spark, folder, "plant_weighings")
    except AnalysisException as exc:
        raise FileNotFoundError(f"calibration weighings not found under {folder!r}") from exc


def complete_weighings(weighings: DataFrame) -> DataFrame:
    """Rows with no null in any column; repeats and implausible values are kept as weighed."""
    complete = F.lit(True)
    for name in weighings.columns:
        complete = complete & F.col(name).isNotNull()
    return weighings.filter(complete).select(*WEIGHING_COLUMNS)


def weighings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Complete weighings (site, treeID, volume_m3, biomass_kg) from CSV files with these columns.

    Records with an empty field, or a measure that is no number, are left out; repeated ones stay.
    A missing file is an error.
    """
    number = lambda name: F.expr(f"try_cast(`{name}` as double)").alias(name)
    return csv_records(spark, path, ["site", "treeID", "volume_m3", "biomass_kg"]).select(
        "site", "treeID", number("volume_m3"), number("biomass_kg")).dropna()
