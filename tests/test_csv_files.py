"""CSV input against the standard library's parser, on files written for these tests."""

import csv
import random

import pytest

from coppice.sources.csv_files import csv_records
from coppice.sources.features import markers_from_csv
from coppice.sources.weighings import weighings_from_csv


def test_records_keep_their_numbers_across_splits(spark, tmp_path):
    r = random.Random(8)
    pieces = ["a", "é", '"', ",", "\n", "\r\n", " ", "long text ", "", "ß", "7"]
    want = {}
    for name, line_end in (("one", "\n"), ("two", "\r\n")):
        rows = [["".join(r.choices(pieces, k=r.randint(0, 6))) for _ in range(3)] for _ in range(120)]
        rows = [x if any(x) else ["", "", "end"] for x in rows]
        order = r.sample(range(3), 3)
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline="") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow([("x", "y", "z")[k] for k in order])
            for k, row in enumerate(rows):
                writer.writerow([row[i] for i in order])
                if k % 30 == 7:
                    out.write(line_end)  # an empty line is no record
        want |= {(name, k + 1): tuple(v or None for v in row) for k, row in enumerate(rows)}
    for size in (13, 64, 1 << 20):
        got = csv_records(spark, str(tmp_path), ["x", "y", "z"], bytes_per_split=size).collect()
        assert len(got) == 240
        assert {(g.path[-7:-4], g.record_no): (g.x, g.y, g.z) for g in got} == want


def test_markers_are_found_by_column_name(spark, tmp_path):
    (tmp_path / "17.csv").write_text("\ufefflatitude,longitude,row,plant,cross,id\r\n45.5,-123.0,1,2,\"A, x \"\"B\"\"\", a_R1_P2\r\n,,,,,POST",
                                     encoding="utf-8", newline="")
    (tmp_path / "4.csv").write_text("id,note,cross,plant,row,longitude,latitude\nq,n,Č,3.0,,1e1,bad\n", encoding="utf-8")
    got = sorted(tuple(r) for r in markers_from_csv(spark, str(tmp_path)).collect())
    assert got == [(4, 1, None, 10.0, None, 3, "Č", "q"), (17, 1, 45.5, -123.0, 1, 2, 'A, x "B"', " a_R1_P2"),
                   (17, 2, None, None, None, None, None, "POST")]


def test_weighings_are_complete_and_repeat(spark, tmp_path):
    path = tmp_path / "weighings.csv"
    path.write_text("site,treeID,volume_m3,biomass_kg\nA,007,0,2.5\nA,007,0,2.5\nB,,1,1\nB,8,,1\n", encoding="utf-8")
    assert [tuple(r) for r in weighings_from_csv(spark, str(path)).collect()] == [("A", "007", 0.0, 2.5)] * 2
    with pytest.raises(FileNotFoundError, match="weighings2"):
        weighings_from_csv(spark, str(tmp_path / "weighings2.csv"))
    path.write_text("site,volume_m3\nA,1\n", encoding="utf-8")
    with pytest.raises(Exception, match="no column treeID"):
        weighings_from_csv(spark, str(path)).collect()
