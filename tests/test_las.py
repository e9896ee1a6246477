import datetime as dt
import os
import struct

import numpy as np
import pytest

from coppice.plans.ingest import las_quarantine, points_from_las
from coppice.sources.las import read_header, register, splits
from coppice.sources.tables import SCHEMAS


def _write_las(path, fmt, xyz, intensity, ret, nret, cls, scale=(0.001, 0.001, 0.001),
               offset=(500000.0, 4000000.0, 0.0)):
    """Writes a minimal LAS file made up for the test (header fields the reader uses only)."""
    n = len(xyz)
    header_size = 375 if fmt >= 6 else 227
    rec_len = 30 if fmt >= 6 else 28
    head = bytearray(header_size)
    head[:4] = b"LASF"
    head[24], head[25] = 1, 4 if fmt >= 6 else 2
    struct.pack_into("<H", head, 94, header_size)
    struct.pack_into("<I", head, 96, header_size)
    head[104] = fmt
    struct.pack_into("<H", head, 105, rec_len)
    struct.pack_into("<I", head, 107, 0 if fmt >= 6 else n)
    struct.pack_into("<3d", head, 131, *scale)
    struct.pack_into("<3d", head, 155, *offset)
    if fmt >= 6:
        struct.pack_into("<Q", head, 247, n)
    rec = np.zeros((n, rec_len), dtype=np.uint8)
    raw = np.round((np.asarray(xyz) - np.asarray(offset)) / np.asarray(scale)).astype("<i4")
    rec[:, :12] = raw.view(np.uint8).reshape(n, 12)
    rec[:, 12:14] = np.asarray(intensity, dtype="<u2").view(np.uint8).reshape(n, 2)
    if fmt >= 6:
        rec[:, 14] = np.asarray(ret) | (np.asarray(nret) << 4)
        rec[:, 16] = cls
    else:
        rec[:, 14] = np.asarray(ret) | (np.asarray(nret) << 3)
        rec[:, 15] = cls
    with open(path, "wb") as fh:
        fh.write(bytes(head))
        fh.write(rec.tobytes())


@pytest.mark.parametrize("fmt", [1, 6])
def test_round_trip_in_several_splits(spark, scratch_dir, fmt):
    rng = np.random.default_rng(fmt)
    n = 1003
    xyz = np.column_stack([500000 + rng.integers(0, 100000, n) / 1000,
                           4000000 + rng.integers(0, 100000, n) / 1000, rng.integers(0, 30000, n) / 1000])
    intensity = rng.integers(0, 65535, n)
    nret = rng.integers(1, 6, n)
    ret = np.minimum(rng.integers(0, 6, n), 7)
    cls = rng.integers(0, 19, n)
    _write_las(f"{scratch_dir}/a.las", fmt, xyz, intensity, ret, nret, cls)
    register(spark)
    df = spark.read.format("las").option("bytesPerSplit", 100 * (30 if fmt >= 6 else 28)).load(scratch_dir)
    assert df.rdd.getNumPartitions() == 11
    got = df.orderBy("point_id").toPandas()
    assert got.point_id.tolist() == list(range(n))
    assert np.allclose(got[["x", "y", "z"]].to_numpy(), xyz, atol=1e-9)
    assert got.intensity.tolist() == intensity.tolist()
    assert got.return_number.tolist() == ret.tolist()
    assert got.number_of_returns.tolist() == nret.tolist()
    assert got.classification.tolist() == cls.tolist()


def test_small_files_share_tasks_and_unread_columns_stay_out(spark, scratch_dir):
    """Deliveries made up for the test: thirty small files, one of them without points."""
    for tile in range(30):
        os.makedirs(f"{scratch_dir}/{tile}")
        n = 0 if tile == 7 else 40
        _write_las(f"{scratch_dir}/{tile}/a.las", 1, np.tile([500001.25, 4000002.5, 3.125], (n, 1)), np.full(n, tile),
                   np.ones(n, int), np.ones(n, int), np.full(n, 2))
    register(spark)
    files = spark.read.format("las").option("bytesPerSplit", 5 * (227 + 28 * 40)).schema("folder_number string, intensity int, point_id long")
    got = files.load(scratch_dir)
    assert got.rdd.getNumPartitions() == 6
    assert sorted(got.collect()) == sorted((str(t), t, k) for t in range(30) if t != 7 for k in range(40))


def test_splits_cover_every_byte_once():
    files = [("a", 10), ("b", 0), ("c", 25), ("d", 3), ("e", 2), ("f", 10)]
    got = [[(r.path, r.start, r.stop) for r in s.ranges] for s in splits(files, 10)]
    assert got == [[("a", 0, 10)], [("c", 0, 10)], [("c", 10, 20)], [("c", 20, 25), ("d", 0, 3), ("e", 0, 2)], [("f", 0, 10)]]


def test_tile_numbers_are_not_searched_for_in_every_record(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/5")
    _write_las(f"{scratch_dir}/5/a.las", 1, np.zeros((1, 3)) + [500000, 4000000, 0], [0], [1], [1], [2])
    tiles = spark.createDataFrame([(5, 7, "a.las", dt.datetime(2024, 5, 1), 1, "1.2", 1, False)], SCHEMAS["scan_tiles"])
    plan = points_from_las(spark, scratch_dir, tiles)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan and "path#" not in plan


def test_compressed_files_are_rejected(scratch_dir):
    _write_las(f"{scratch_dir}/b.laz", 1, np.zeros((1, 3)) + [500000, 4000000, 0], [0], [1], [1], [2])
    with pytest.raises(ValueError, match="compressed"):
        read_header(f"{scratch_dir}/b.laz")


def test_cut_and_compressed_files(spark, scratch_dir):
    """Deliveries made up for the test: one cut in mid-record, one compressed, one without points."""
    n, xyz = 50, np.tile([500001.25, 4000002.5, 3.125], (50, 1))
    for tile, name, fmt in ((11, "a.las", 1), (12, "b.las", 6), (13, "c.laz", 1), (14, "d.las", 1)):
        os.makedirs(f"{scratch_dir}/{tile}")
        k = 0 if tile == 14 else n
        _write_las(f"{scratch_dir}/{tile}/{name}", fmt, xyz[:k], np.arange(k), np.arange(k) % 3, np.full(k, 2), np.full(k, 2))
    os.truncate(f"{scratch_dir}/11/a.las", 227 + 28 * 20 + 5)
    register(spark)
    with pytest.raises(Exception, match="compressed"):
        spark.read.format("las").load(scratch_dir).count()
    day = dt.datetime(2024, 5, 1)
    tiles = spark.createDataFrame([(t, 7, f"{t}.las", day, n, "1.2", 1, t == 13) for t in (11, 12, 13, 14)], SCHEMAS["scan_tiles"])
    got = points_from_las(spark, scratch_dir, tiles).orderBy("tile_id", "record_no").collect()
    assert [(r.tile_id, r.record_no) for r in got] == [(11, k) for k in range(20) if k % 3] + [(12, k) for k in range(n) if k % 3]
    assert all((r.survey_id, r.x, r.y, r.z, r.intensity) == (7, 500001.25, 4000002.5, 3.125, r.record_no) for r in got)
    assert las_quarantine(spark, scratch_dir, tiles).count() == 7 + 17
