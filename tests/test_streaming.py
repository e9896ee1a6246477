import datetime as dt

from coppice.sources import lidar
from coppice.sources.tables import SCHEMAS
from coppice.streaming.tile_ingest import current_points, manifest_stream, start_tile_ingest

T0 = dt.datetime(2024, 5, 1, 10, 0)


def _tile(tile_id, name, days, compressed=False):
    return (tile_id, 1, name, T0 + dt.timedelta(days=days), 3, "1.4", 6, compressed)


def _pt(tile_id, rec, z, ret=1):
    return (1, tile_id, rec, 1.0 * rec, 2.0, z, 10, ret, 2, 2, 5, 0.0)


def test_redelivery_late_tile_and_restarts(spark, scratch_dir):
    # made-up deliveries: tile "a" delivered twice (the second, 40 days late, replaces the
    # first), tile "b" once with a repeated record and an invalid return, tile "c" first
    # decoded and then re-delivered compressed (so nothing of it counts)
    arrivals = [
        [_tile(1, "a.las", 0), _tile(2, " b.las", 0)],
        [_tile(3, "c.las", 1)],
        [_tile(4, "a.las ", 40), _tile(5, "c.las", 50, compressed=True)],
    ]
    points = spark.createDataFrame(
        [_pt(1, 0, 1.0), _pt(1, 1, 1.0), _pt(2, 0, 2.0), _pt(2, 0, 2.0), _pt(2, 1, 2.0, ret=0),
         _pt(3, 0, 3.0), _pt(4, 0, 1.05), _pt(4, 1, 1.05), _pt(4, 2, 1.05)],
        SCHEMAS["lidar_points"])
    landing, store, log, ckpt = (f"{scratch_dir}/{n}" for n in ("landing", "store", "log", "ckpt"))
    for k, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SCHEMAS["scan_tiles"]).coalesce(1).write.parquet(f"{landing}/{k}")
        query = start_tile_ingest(manifest_stream(spark, f"{landing}/*"), points, store, log, ckpt)
        query.awaitTermination()
    got = sorted((r.tile_id, r.record_no, r.z) for r in current_points(spark, store, log).collect())
    assert got == [(2, 0, 2.0), (4, 0, 1.05), (4, 1, 1.05), (4, 2, 1.05)]
    manifest = spark.createDataFrame([row for rows in arrivals for row in rows], SCHEMAS["scan_tiles"])
    batch = sorted((r.tile_id, r.record_no, r.z) for r in lidar.accepted_points(points, manifest).collect())
    assert got == batch
