"""Tile deliveries and the accepted point table.

A survey arrives as LAS tiles. The manifest (``scan_tiles``) lists every delivery; a tile may
be delivered again under the same file name, and only its latest delivery counts. Compressed
deliveries carry no decoded records and are rejected. Records whose return number is not
between 1 and the number of returns are quarantined.

Scale notes: the manifest has one row per delivery, so its windows are over the handful of
deliveries of one tile. The point table is touched by one semi-join on ``tile_id`` (Catalyst
broadcasts the counted-tile list only when its measured size is under the broadcast
threshold) and one de-duplication on ``(tile_id, record_no)``. The one shuffle for it deals the
records by tile, so that a store can write them as they lie; a tile of many million records is
dealt in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINT_COLUMNS = ["survey_id", "tile_id", "record_no", "x", "y", "z", "intensity",
                 "return_number", "number_of_returns", "classification", "gps_time"]
#: Neighbouring records of a tile that stay in one task.
RECORDS_TOGETHER = 1_000_000


def trimmed(col: Column | str) -> Column:
    """Strip surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def valid_return(points: DataFrame | None = None) -> Column:
    """True where 1 <= return_number <= number_of_returns."""
    return (F.col("return_number") >= 1) & (F.col("return_number") <= F.col("number_of_returns"))


def delivery_status(tiles: DataFrame) -> DataFrame:
    """Manifest rows with ``tile_key`` and a boolean ``superseded``.

    Deliveries of one tile share survey_id and trimmed file name; the latest received_at wins,
    ties going to the higher tile_id.
    """
    key = Window.partitionBy("survey_id", "tile_key")
    latest = F.max(F.struct("received_at", "tile_id")).over(key)
    return (tiles
            .withColumn("tile_key", trimmed("file_name"))
            .withColumn("superseded", latest["tile_id"] != F.col("tile_id")))


def counted_tiles(tiles: DataFrame) -> DataFrame:
    """tile_id and survey_id of the deliveries whose records count."""
    return (delivery_status(tiles)
            .filter(~F.col("superseded") & ~F.col("compressed"))
            .select("tile_id", F.col("survey_id").alias("tile_survey_id")))


def counted_records(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """All lidar_points rows (copies included) belonging to counted deliveries."""
    return points.join(counted_tiles(tiles).select("tile_id"), "tile_id", "left_semi")


def accepted_points(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """The accepted point table: counted deliveries, valid return numbers, one row per record.

    Copies are found by sorting, which takes less memory than a table of all records and can spill.
    All copies of a record name the same survey, so sorting by survey first costs nothing and
    spares a store that is parted by survey from sorting again.
    """
    record = Window.partitionBy("survey_id", "tile_id", "_part", "record_no").orderBy("record_no")
    return (counted_records(points, tiles)
            .filter(valid_return())
            .select(*POINT_COLUMNS, F.floor(F.col("record_no") / RECORDS_TOGETHER).alias("_part"))
            .repartition("tile_id", "_part")
            .withColumn("_copy", F.row_number().over(record))
            .filter("_copy = 1").drop("_copy", "_part"))


def quarantined_points(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Distinct records of counted deliveries that fail the return-number test."""
    return (counted_records(points, tiles)
            .filter(~valid_return())
            .dropDuplicates(["tile_id", "record_no"])
            .select(*POINT_COLUMNS))


def tile_record_stats(points: DataFrame) -> DataFrame:
    """Per tile_id: rows, distinct records, and distinct valid / invalid records.

    Records are first collapsed to one row per (tile_id, record_no) with a copy count, so the
    second aggregation sees one row per record and partial aggregation keeps it cheap.
    """
    per_record = (points
                  .groupBy("tile_id", "record_no")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max(valid_return().cast("int")).alias("valid")))
    return (per_record
            .groupBy("tile_id")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.sum("valid").alias("valid_records"),
                 F.sum(1 - F.col("valid")).alias("invalid_records")))


def tile_manifest(tiles: DataFrame, points: DataFrame) -> DataFrame:
    """One status per delivery: compressed, superseded, truncated or ok."""
    stats = tile_record_stats(points).select("tile_id", "records", "rows", "valid_records",
                                             "invalid_records")
    status = (F.when(F.col("compressed"), "compressed")
              .when(F.col("superseded"), "superseded")
              .when(F.col("records_found") < F.col("header_records"), "truncated")
              .otherwise("ok"))
    return (delivery_status(tiles)
            .join(stats, "tile_id", "left")
            .withColumn("records_found", F.coalesce(F.col("records"), F.lit(0)).cast("long"))
            .withColumn("status", status))
