"""Ingest jobs: from delivered tile records to the accepted point table, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.naming import survey_key
from coppice.operators import points as P
from coppice.sources import lidar
from coppice.sources.las import register
from coppice.sources.survey_store import save_surveys
from coppice.sources.tables import read_table

LAS_COLUMNS = ("folder_number string, point_id long, x double, y double, z double, intensity int, return_number int, "
               "number_of_returns int, classification int, gps_time double")


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "lidar_points"), read_table(spark, folder, "scan_tiles")


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted points of every survey in ``folder``."""
    pts, tiles = _inputs(spark, folder)
    return lidar.accepted_points(pts, tiles)


def ingest_lidar_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted point table: latest delivery of each tile, valid returns, one row per record."""
    return accepted(spark, folder)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of counted deliveries whose return number is invalid."""
    pts, tiles = _inputs(spark, folder)
    return lidar.quarantined_points(pts, tiles)


def points_from_las(spark: SparkSession, path: str, tiles: DataFrame) -> DataFrame:
    """Accepted point table from LAS files instead of decoded records.

    Every delivery lies in a folder named by its tile_id, below ``path``; the manifest ``tiles``
    says whose it is and which delivery of a tile counts. ``record_no`` is a record's place in its
    file, so no record can repeat. Compressed files contribute nothing.
    """
    return _las_records(spark, path, tiles).filter(lidar.valid_return())


def las_quarantine(spark: SparkSession, path: str, tiles: DataFrame) -> DataFrame:
    """Records of the LAS files of counted deliveries whose return number is invalid."""
    return _las_records(spark, path, tiles).filter(~lidar.valid_return())


def _las_records(spark: SparkSession, path: str, tiles: DataFrame) -> DataFrame:
    register(spark)
    records = (spark.read.format("las").option("compressed", "skip").option("minSplits", 3 * spark.sparkContext.defaultParallelism)
               .schema(LAS_COLUMNS).load(path))
    counted = lidar.counted_tiles(tiles).withColumnRenamed("tile_survey_id", "survey_id")
    return (records.withColumn("tile_id", F.col("folder_number").cast("long"))
            .join(counted, "tile_id")
            .select("survey_id", "tile_id", F.col("point_id").cast("int").alias("record_no"),
                    *[F.round(c, 3).alias(c) for c in ("x", "y", "z")], *lidar.POINT_COLUMNS[6:]))


def run_ingest(spark: SparkSession, folder: str, out: str, quarantine_out: str) -> None:
    """Batch ingest: store accepted points by survey and the quarantined records beside them.

    Every survey of the manifest is replaced as a whole, also if none of its points count now.
    """
    pts, tiles = _inputs(spark, folder)
    save_surveys(lidar.accepted_points(pts, tiles), tiles, out, None)  # dealt by tile already
    save_surveys(lidar.quarantined_points(pts, tiles), tiles, quarantine_out, "tile_id")


def withdraw(points: DataFrame, tiles: DataFrame, withdrawn: DataFrame, out: str) -> None:
    """Take the deliveries ``withdrawn`` (tile_id) out of the point table stored at ``out``.

    ``tiles`` is the manifest that the table was made from. Only surveys with a withdrawn delivery
    are processed again, without it: an earlier delivery of the same tile then counts once more,
    and a survey with no delivery left is empty. Withdrawing again changes nothing.
    """
    affected = tiles.join(withdrawn, "tile_id", "left_semi").select("survey_id").distinct()
    left = tiles.join(withdrawn, "tile_id", "left_anti").join(affected, "survey_id", "left_semi")
    save_surveys(lidar.accepted_points(points, left), affected, out, None)


def tile_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """One status per delivered tile: compressed, superseded, truncated or ok."""
    pts, tiles = _inputs(spark, folder)
    return lidar.tile_manifest(tiles, pts).select(
        "tile_id", "survey_id", "status", "records_found", "header_records")


def late_tile_report(spark: SparkSession, folder: str, late_days: int = 14) -> DataFrame:
    """Deliveries received more than ``late_days`` days after their survey was flown."""
    tiles = read_table(spark, folder, "scan_tiles")
    surveys = read_table(spark, folder, "surveys").select("survey_id", "flown_at")
    lag_us = F.unix_micros("received_at") - F.unix_micros("flown_at")
    return (tiles.join(surveys, "survey_id")
            .filter(lag_us > F.lit(late_days * 86_400 * 1_000_000))
            .select("tile_id", "survey_id", "file_name",
                    (lag_us / 1e6 / 86400.0).alias("days_late")))


def survey_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey: deliveries, usable deliveries, kept points, copies and quarantined records."""
    pts, tiles = _inputs(spark, folder)
    manifest = lidar.tile_manifest(tiles, pts)
    counted = ~F.col("compressed") & ~F.col("superseded")
    return (manifest.groupBy("survey_id")
            .agg(F.count(F.lit(1)).alias("tiles"),
                 F.count(F.when(F.col("status").isin("ok", "truncated"), 1)).alias("tiles_ok"),
                 F.coalesce(F.sum(F.when(counted, F.col("valid_records"))), F.lit(0))
                 .cast("long").alias("points_kept"),
                 F.coalesce(F.sum(F.when(counted, F.col("rows") - F.col("records"))), F.lit(0))
                 .cast("long").alias("repeated_rows"),
                 F.coalesce(F.sum(F.when(counted, F.col("invalid_records"))), F.lit(0))
                 .cast("long").alias("quarantined")))


def survey_key_from_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Output prefix of each survey from its delivered file name."""
    return read_table(spark, folder, "surveys").select(
        "survey_id", survey_key("file_name").alias("survey_key"))


def ground_points(spark: SparkSession, folder: str) -> DataFrame:
    """Ground returns (class 2) of the accepted points."""
    return P.ground_points(accepted(spark, folder)).select(
        "survey_id", "tile_id", "record_no", "x", "y", "z")


def first_returns(spark: SparkSession, folder: str) -> DataFrame:
    """First returns of the accepted points, any class."""
    return P.first_returns(accepted(spark, folder)).select(
        "survey_id", "tile_id", "record_no", "x", "y", "z")


def classification_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted point counts per survey, class and return position."""
    return P.classification_breakdown(accepted(spark, folder))


def tile_point_density(spark: SparkSession, folder: str) -> DataFrame:
    """First-return density of every counted tile."""
    return P.tile_point_density(accepted(spark, folder)).select(
        "tile_id", "survey_id", "n_points", "first_returns", "area_m2", "density")


def approx_occupied_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of 1 m cells hit by accepted points, per survey."""
    return P.approx_occupied_cells(accepted(spark, folder))


def preview_point_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                         seed: int = 7) -> DataFrame:
    """A repeatable 1% Bernoulli sample of accepted points for quick-look views."""
    return P.bernoulli_sample(accepted(spark, folder), fraction, seed, "tile_id", "record_no").select(
        "survey_id", "tile_id", "record_no", "x", "y", "z", "classification")
