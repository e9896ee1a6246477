"""CSV files of people and instruments as numbered records, read in parallel.

Spark's own reader takes the order of columns from the first file and cannot number records.
Here each file names its own columns, and records keep their position in the file even where the
file is split between tasks. Fields in quotes may hold line breaks, so a split cannot tell where
a record begins until the quotes before it are known: a first pass counts quotes and line ends
of every split, a second one parses.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coppice.sources.files import list_files, read_range

BYTES_PER_SPLIT = 32 << 20
_QUOTE, _LINE_END, _RETURN = 34, 10, 13


def _line_ends(data: bytes, before: bytes, quoted: bool) -> np.ndarray:
    """Places just after the line ends that close a record.

    ``before`` holds the bytes ahead of ``data``; empty lines close nothing. ``quoted`` tells
    whether the data begins inside quotes.
    """
    bytes_ = np.frombuffer(data, np.uint8)
    inside = np.cumsum(bytes_ == _QUOTE) + quoted
    ends = np.flatnonzero((bytes_ == _LINE_END) & (inside % 2 == 0))
    back = np.frombuffer(before[-2:].rjust(2, b"\n") + data, np.uint8)
    last, earlier = back[ends + 1], back[ends]
    empty = (last == _LINE_END) | ((last == _RETURN) & (earlier == _LINE_END))
    return ends[~empty] + 1


def _header(path: str) -> tuple[list[str], int]:
    """The column names in a file's first record, and where the records begin."""
    start = len(codecs.BOM_UTF8) if read_range(path, 0, 3) == codecs.BOM_UTF8 else 0
    size = 1 << 16
    while True:
        head = read_range(path, start, size)
        ends = _line_ends(head, b"", False)
        if len(ends) or len(head) < size:
            end = int(ends[0]) if len(ends) else len(head)
            names = next(csv.reader(io.StringIO(head[:end].decode("utf-8").lstrip("\r\n"), newline="")), [])
            return [n.strip() for n in names], start + end
        size *= 4


def csv_records(spark: SparkSession, path: str, columns: list[str], bytes_per_split: int = BYTES_PER_SPLIT) -> DataFrame:
    """(path, record_no, columns...) of every record in the UTF-8 CSV files at or below ``path``.

    ``record_no`` counts from 1 within a file; empty lines are no records. Columns are found by
    name and hold text as it stands in the file, or null if it is empty. A byte-order mark is
    ignored. A file that lacks one of the columns is an error, and so is a missing path.
    """
    splits = [(name, start, min(size, start + bytes_per_split)) for name, size in list_files(path, (".csv",))
              for start in range(0, size, bytes_per_split)]
    ranges = spark.createDataFrame(splits, "path string, start long, stop long").repartition(max(1, len(splits)), "path", "start")

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begin = max(row["start"], _header(row["path"])[1])
                data = read_range(row["path"], begin, max(0, row["stop"] - begin))
                before = read_range(row["path"], max(0, begin - 2), min(2, begin))
                yield pa.RecordBatch.from_pylist([row | {
                    "quotes": data.count(b'"'), "plain": len(_line_ends(data, before, False)),
                    "quoted": len(_line_ends(data, before, True))}])

    counted = ranges.mapInArrow(survey, "path string, start long, stop long, quotes long, plain long, quoted long")
    ahead = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(ahead), F.lit(0)) % 2 == 1
    placed = counted.withColumn("inside", inside).withColumn("ends", F.when(F.col("inside"), F.col("quoted")).otherwise(F.col("plain")))
    placed = placed.select("path", "start", "stop", "inside", F.coalesce(F.sum("ends").over(ahead), F.lit(0)).alias("done"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for row in batch.to_pylist():
                yield from records(**row)

    def records(path: str, start: int, stop: int, inside: bool, done: int) -> Iterator[pa.RecordBatch]:
        names, body = _header(path)
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}; it has {', '.join(names)}")
        begin = max(start, body)
        data = read_range(path, begin, max(0, stop - begin))
        if not data:
            return
        before = read_range(path, max(0, begin - 2), min(2, begin))
        if start > body:  # the record that was open when the split began belongs to the split before
            fresh = before.endswith(b"\n") or before == b"\n\r" and data.startswith(b"\n")
            if inside or not fresh:
                ends = _line_ends(data, before, inside)
                data, done = data[int(ends[0]):] if len(ends) else b"", done + 1
            if not data:
                return
        open_ = data.count(b'"') % 2 == 1
        at = stop
        while not data.endswith(b"\n") or open_:  # finish the last record in the next split
            more = read_range(path, at, 1 << 16)
            if not more:
                break
            ends = np.flatnonzero((np.frombuffer(more, np.uint8) == _LINE_END)
                                  & ((np.cumsum(np.frombuffer(more, np.uint8) == _QUOTE) + open_) % 2 == 0))
            piece = more[:int(ends[0]) + 1] if len(ends) else more
            data, at, open_ = data + piece, at + len(piece), (open_ + piece.count(b'"')) % 2 == 1
        places = [names.index(c) for c in columns]
        rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8"), newline="")) if r]
        yield pa.RecordBatch.from_arrays(
            [pa.array([path] * len(rows), pa.string()), pa.array(np.arange(done + 1, done + len(rows) + 1)),
             *(pa.array([r[k] if k < len(r) and r[k] != "" else None for r in rows], pa.string()) for k in places)],
            ["path", "record_no", *columns])

    schema = ", ".join(["path string", "record_no long", *(f"`{c}` string" for c in columns)])
    return placed.mapInArrow(parse, schema)
