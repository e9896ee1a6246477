"""Reviews of results against brute force, on small outlines and rasters made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from coppice.operators import calibration as C
from coppice.operators.geometry import points_in_polygons
from coppice.operators.overlap import best_overlaps, overlapping_crowns
from coppice.plans import calibration, reference_sql, review, segmentation
from coppice.plans.segmentation import Segmentation
from oracle import assert_matches_sql

CELLS = "crown long, survey_id long, r int, c int"


def boxes(*rows):
    """Cells of square crowns (id, survey, r, c, size)."""
    return [(i, s, r + a, c + b) for i, s, r, c, n in rows for a in range(n) for b in range(n)]


def test_overlapping_crowns_with_many_copies(spark):
    rows = boxes((1, 1, 0, 0, 3), (2, 1, 2, 2, 3), (3, 1, 3, 0, 2), (4, 2, 0, 0, 3), *[(k, 1, 2, 2, 3) for k in range(10, 40)])
    got = {r["crown"]: (r["n_cells"], r["shared_cells"], r["n_others"])
           for r in overlapping_crowns(spark.createDataFrame(rows, CELLS), "crown").collect()}
    cells = {}
    for i, s, r, c in rows:
        cells.setdefault(i, set()).add((s, r, c))
    want = {}
    for i, own in cells.items():
        others = [x for k, x in cells.items() if k != i and x & own]
        if others:
            want[i] = len(own), len(own & set().union(*others)), len(others)
    assert got == want and len(want) == 32


def test_best_overlap_is_shared_over_covered(spark):
    a = spark.createDataFrame(boxes((1, 1, 0, 0, 4), (2, 1, 20, 20, 2)), CELLS)
    b = spark.createDataFrame(boxes((7, 1, 0, 0, 3), (8, 1, 2, 2, 4), (9, 2, 20, 20, 2)), CELLS).withColumnRenamed("crown", "other")
    assert [tuple(r) for r in best_overlaps(a, "crown", b, "other").collect()] == [(1, 1, 9 / 16)]


def test_points_in_overlapping_and_repeated_outlines(spark):
    square = lambda x, y, n: [[{"x": x, "y": y}, {"x": x + n, "y": y}, {"x": x + n, "y": y + n}, {"x": x, "y": y + n}]]
    hole = square(0.0, 0.0, 30.0) + square(10.0, 10.0, 5.0)
    outlines = spark.createDataFrame([(1, 1, hole), (2, 1, square(0.0, 0.0, 12.0)), (3, 1, square(0.0, 0.0, 12.0)), (4, 2, hole)],
                                     "outline_id long, survey_id long, rings array<array<struct<x: double, y: double>>>")
    points = spark.createDataFrame([(1, 1, 5.0, 5.0), (1, 2, 11.0, 11.0), (1, 3, 12.0, 5.0), (1, 4, 50.0, 5.0), (2, 5, 12.0, 12.0)],
                                   "survey_id long, marker_seq long, x double, y double")
    got = {(r["marker_seq"], r["outline_id"]) for r in points_in_polygons(points, ["marker_seq"], outlines, "outline_id").collect()}
    assert got == {(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 1)}


def test_transfer_error_equals_refitting_for_every_site(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(calibration.calibration_transfer_error(spark, folder), folder,
                           reference_sql("calibration_transfer_error"), key=["site"])
    one = spark.createDataFrame([(1, "A", "t", 1.0, 2.0)], "weighing_id long, site string, treeID string, volume_m3 double, biomass_kg double")
    assert {r["beta"] for r in C.fit_without_own_site(C.model_rows(one)).collect()} == {None}


def test_stocktake_keeps_every_plant_and_crown(spark, sf001):
    got = review.plant_stocktake(spark, sf001).toPandas()
    markers, outlines, _ = review._plants_in_crowns(spark, sf001)
    assert set(got.marker_seq.dropna()) == {r["marker_seq"] for r in markers.collect()}
    assert set(got.outline_id.dropna()) == {r["outline_id"] for r in outlines.collect()}
    assert ((got.status == "matched") == (got.marker_seq.notna() & got.outline_id.notna())).all()


def test_treetops_near_the_boundary_snap_inside_the_extent(spark):
    """The highest canopy near the plant lies outside the extent, which ends at x = 6."""
    grids = spark.createDataFrame([(1, 0.0, 12.0, 1.0, -1.0, 12, 12)], (
        "survey_id long, x_origin double, y_origin double, pixel_width double, pixel_height double, n_rows int, n_cols int"))
    heights = np.full((12, 12), 2.0)
    heights[5, 6], heights[5, 4] = 9.0, 3.0
    cells = spark.createDataFrame([(1, r, c, float(heights[r, c])) for r in range(12) for c in range(12)],
                                  "survey_id long, r int, c int, v double")
    markers = spark.createDataFrame([(1, 1, "A", 5.5, 6.5)], "survey_id long, marker_seq int, plant_code string, x double, y double")
    ring = [(0.0, 0.0), (0.0, 12.0), (6.0, 12.0), (6.0, 0.0)]
    extents = spark.createDataFrame([(7, 1, [ring])], (
        "extent_id long, survey_id long, rings array<array<struct<x: double, y: double>>>"))
    inside = Segmentation(grids, cells, markers, extents)
    assert [(t.r, t.c) for t in inside.treetops.collect()] == [(5, 4)] and inside.crowns.count() == 1
    anywhere = Segmentation(grids, cells, markers, extents, snap_within=False)
    assert [(t.r, t.c) for t in anywhere.treetops.collect()] == [(5, 6)]


def test_growing_area_and_unmarked_canopy_agree(spark, sf001):
    area = segmentation.crown_growing_area(spark, sf001).toPandas()
    assert area.v.gt(0.1).all() and not area.dropna().duplicated(["survey_id", "tree_id"]).any()
    patches = review.unmarked_canopy(spark, sf001)
    assert patches.filter(F.col("height_m") <= 0.1).count() == 0 and patches.count() > 0
    assert patches.agg(F.sum("n_cells")).first()[0] < len(area)
