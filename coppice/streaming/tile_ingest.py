"""Incremental tile ingest with Structured Streaming.

The tile manifest arrives as a stream of delivery rows (files landing in a folder). Every
micro-batch

1. appends its deliveries to a deliveries log, one partition per batch id, and
2. writes the accepted records of each of its usable deliveries (not compressed; valid
   return numbers; one row per record) into the point store, one partition per delivery.

Both writes replace exactly the partitions the batch owns, so a micro-batch replayed after a
failure rewrites the same files: nothing is lost and nothing is doubled. Progress lives in
the stream's checkpoint folder, so a restarted query resumes after the last committed batch.

The current point table is the point store restricted to the winning delivery of each tile
(the latest ``received_at`` among deliveries with the same survey and trimmed file name). A
re-delivery therefore replaces every row of the earlier delivery however late it arrives,
and no time limit applies to late tiles. The restriction is a semi-join with the small
winners table on the store's partition column, which Spark turns into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.sources import lidar
from coppice.sources.tables import SCHEMAS


def manifest_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery rows as they land in ``landing`` (Parquet files with the scan_tiles schema)."""
    reader = spark.readStream.schema(SCHEMAS["scan_tiles"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def ingest_batch(points: DataFrame, deliveries: DataFrame, batch_id: int, store: str, log: str) -> None:
    """Record one micro-batch of deliveries and store the records of its usable ones.

    The micro-batch is written to the deliveries log first and read back from there, so the
    rest of the batch works from a stable copy.
    """
    batch = deliveries.select(*SCHEMAS["scan_tiles"].fieldNames()).withColumn("batch_id", F.lit(batch_id))
    _overwrite(batch, log, "batch_id")
    batch = deliveries.sparkSession.read.parquet(log).filter(F.col("batch_id") == batch_id)
    usable = [r.tile_id for r in batch.filter(~F.col("compressed")).select("tile_id").collect()]
    # one micro-batch's manifest is bounded by the trigger size, so its ids become a pushed-down
    # IN filter that lets the scan skip row groups of other tiles
    records = (points.filter(F.col("tile_id").isin(usable))
               .filter(lidar.valid_return())
               .dropDuplicates(["tile_id", "record_no"])
               .select(*lidar.POINT_COLUMNS)
               .withColumn("delivery", F.col("tile_id")))
    _overwrite(records.repartition("delivery"), store, "delivery")


def start_tile_ingest(manifest: DataFrame, points: DataFrame, store: str, log: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a manifest stream; ``points`` is the decoded record table."""
    def run(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(points, batch_df, batch_id, store, log)

    writer = manifest.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def winning_deliveries(spark: SparkSession, log: str) -> DataFrame:
    """tile_id of the latest usable delivery of each tile in the deliveries log."""
    deliveries = spark.read.parquet(log).drop("batch_id").dropDuplicates(["tile_id"])
    return lidar.counted_tiles(deliveries).select(F.col("tile_id").alias("delivery"))


def current_points(spark: SparkSession, store: str, log: str) -> DataFrame:
    """The point table as of the last committed batch: records of the winning deliveries."""
    store_df = spark.read.parquet(store)
    return (store_df.join(winning_deliveries(spark, log), "delivery", "left_semi")
            .select(*lidar.POINT_COLUMNS))
