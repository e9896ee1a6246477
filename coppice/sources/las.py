"""LAS point files as a Spark data source, split by byte ranges.

``spark.read.format("las").load(path)`` reads every ``.las`` file under ``path``, which must lie on
a file system that all executors reach. The driver only lists names and sizes. A large file is cut
into ranges of bytes, so that many tasks decode it at once; small files share a task, since starting
one takes longer than decoding a few thousand records. For every range a task reads the file's header
and decodes the records that begin there with NumPy.

``.schema(...)`` with some of the columns leaves out the others, of which paths are by far the largest.
The option ``minSplits`` names the tasks to use if the files are large enough for them.

Header fields used (ASPRS LAS 1.0-1.4, little-endian): offset to point data (byte 96, u32),
point format (104, u8), record length (105, u16), record count (107, u32; for LAS 1.4 the
u64 at 247 when the legacy count is 0), x/y/z scale (131, 3 x f64) and offset (155, 3 x f64).
A record starts with X, Y, Z as int32 (world = raw * scale + offset) and the intensity as
u16. Formats 0-5 keep the return number in bits 0-2 and the return count in bits 3-5 of byte
14 and the class in bits 0-4 of byte 15; formats 6-10 keep them in the low and high nibbles
of byte 14 and the class in byte 16. GPS time is a double at byte 22 of formats 6-10 and at byte
20 of formats 1 and 3-5; formats 0 and 2 have none.

A file cut short yields every whole record it holds. Compressed files (LAZ) are an error, or are
passed over with the option ``compressed`` set to ``skip``.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from coppice.sources.files import list_files, read_range

SCHEMA = ("file_name string, point_id long, x double, y double, z double, intensity int, "
          "return_number int, number_of_returns int, classification int, gps_time double, path string, folder_number string")
BYTES_PER_SPLIT = 64 << 20
#: Below this size a split is not made smaller for the sake of more tasks.
LEAST_BYTES_PER_SPLIT = 4 << 20
RECORDS_PER_BATCH = 250_000
_GPS_AT = {1: 20, 3: 20, 4: 20, 5: 20} | dict.fromkeys(range(6, 11), 22)


class CompressedFile(ValueError):
    """A file whose points are compressed."""


@dataclass(frozen=True)
class LasHeader:
    data_offset: int
    point_format: int
    record_length: int
    count: int
    scale: tuple[float, float, float]
    offset: tuple[float, float, float]


def read_header(path: str) -> LasHeader:
    head = read_range(path, 0, 255)
    if head[:4] != b"LASF" or len(head) < 179:
        raise ValueError(f"{path} is not a LAS file")
    fmt = head[104]
    if fmt & 0x80 or path.lower().endswith(".laz"):
        raise CompressedFile(f"{path} is compressed; decompress it before reading")
    count = struct.unpack_from("<I", head, 107)[0]
    if count == 0 and head[25] >= 4 and len(head) >= 255:
        count = struct.unpack_from("<Q", head, 247)[0]
    return LasHeader(struct.unpack_from("<I", head, 96)[0], fmt & 0x3F,
                     struct.unpack_from("<H", head, 105)[0], count,
                     struct.unpack_from("<3d", head, 131), struct.unpack_from("<3d", head, 155))


def decode(raw: np.ndarray, header: LasHeader) -> dict[str, np.ndarray]:
    """Columns of the records in ``raw`` (uint8, shape n x record_length)."""
    xyz = raw[:, :12].copy().view("<i4").reshape(-1, 3).astype("float64")
    out = {k: xyz[:, i] * header.scale[i] + header.offset[i] for i, k in enumerate("xyz")}
    out["intensity"] = raw[:, 12:14].copy().view("<u2").reshape(-1).astype("int32")
    flags = raw[:, 14].astype("int32")
    if header.point_format >= 6:
        out["return_number"] = flags & 0x0F
        out["number_of_returns"] = flags >> 4
        out["classification"] = raw[:, 16].astype("int32")
    else:
        out["return_number"] = flags & 0x07
        out["number_of_returns"] = (flags >> 3) & 0x07
        out["classification"] = raw[:, 15].astype("int32") & 0x1F
    if (at := _GPS_AT.get(header.point_format)) is not None:
        out["gps_time"] = raw[:, at:at + 8].copy().view("<f8").reshape(-1)
    return out


@dataclass(frozen=True)
class LasRange:
    """The records of a file that begin at the bytes from ``start`` to ``stop``."""
    path: str
    start: int
    stop: int
    size: int


class LasSplit(InputPartition):
    """What one task reads."""

    def __init__(self, ranges: list[LasRange]):
        super().__init__(ranges)
        self.ranges = ranges


def splits(files: list[tuple[str, int]], most: int) -> list[LasSplit]:
    """Ranges of the ``files`` (path, size) in their order, up to ``most`` bytes a split."""
    out, room = [], 0
    for path, size in files:
        for start in range(0, size, most):
            part = LasRange(path, start, min(size, start + most), size)
            if part.stop - start > room:
                out.append([])
                room = most
            out[-1].append(part)
            room -= part.stop - start
    return [LasSplit(ranges) for ranges in out]


class LasReader(DataSourceReader):
    def __init__(self, options: dict, columns: list[str]):
        self.path = options.get("path")
        self.per_split = int(options.get("bytesPerSplit", BYTES_PER_SPLIT))
        self.min_splits = int(options.get("minSplits", 1))
        self.skip_compressed = options.get("compressed", "fail") == "skip"
        self.columns = columns

    def partitions(self) -> list[LasSplit]:
        files = list_files(self.path, (".las", ".laz"))
        share = sum(size for _, size in files) // self.min_splits
        return splits(files, min(self.per_split, max(share, LEAST_BYTES_PER_SPLIT)))

    def read(self, partition: LasSplit) -> Iterator[pa.RecordBatch]:
        for part in partition.ranges:
            yield from self._records(part)

    def _records(self, part: LasRange) -> Iterator[pa.RecordBatch]:
        try:
            header = read_header(part.path)
        except CompressedFile:
            if self.skip_compressed:
                return
            raise
        length = header.record_length
        held = min(header.count, max(0, part.size - header.data_offset) // length)
        first, last = (min(held, max(0, -(-(at - header.data_offset) // length)))
                       for at in (part.start, part.stop))
        number = re.search(r"([0-9]+)/[^/]*$", part.path)
        texts = {"file_name": os.path.basename(part.path), "path": part.path, "folder_number": number[1] if number else ""}
        for start in range(first, last, RECORDS_PER_BATCH):
            n = min(last - start, RECORDS_PER_BATCH)
            buf = read_range(part.path, header.data_offset + start * length, n * length)
            cols = decode(np.frombuffer(buf, dtype=np.uint8).reshape(n, length), header)
            cols["point_id"] = np.arange(start, start + n, dtype="int64")
            cols.setdefault("gps_time", pa.nulls(n, pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(texts[c], n) if c in texts else pa.array(cols[c]) for c in self.columns], names=self.columns)


class LasDataSource(DataSource):
    """``format("las")``: decoded point records of the LAS files under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "las"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LasReader:
        return LasReader(self.options, schema.names)


def register(spark) -> None:
    spark.dataSource.register(LasDataSource)
