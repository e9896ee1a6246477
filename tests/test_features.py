import math

import pytest
from pyspark.sql import functions as F

from coppice.functions.projection import utm_forward
from coppice.operators.geometry import cells_in_union, edge_buckets, points_in_union, polygons_within_union
from coppice.plans import features as plans

RINGS = "array<array<struct<x:double,y:double>>>"
GRID = ("survey_id long, x_origin double, y_origin double, pixel_width double, "
        "pixel_height double, n_rows int, n_cols int")


def _square(x0, y0, x1, y1):
    return [{"x": float(x0), "y": float(y0)}, {"x": float(x1), "y": float(y0)},
            {"x": float(x1), "y": float(y1)}, {"x": float(x0), "y": float(y1)}, {"x": float(x0), "y": float(y0)}]


@pytest.fixture()
def extents(spark):
    # two adjacent squares sharing the edge x = 10, the right one with a hole (a shed)
    return spark.createDataFrame([
        (1, 7, [_square(0, 0, 10, 10)]),
        (2, 7, [_square(10, 0, 20, 10), _square(14, 4, 16, 6)]),
        (3, 7, [_square(0, 0, 10, 10)]),  # the same outline delivered twice
    ], f"extent_id long, survey_id long, rings {RINGS}")


def test_points_on_shared_edges_are_inside(spark, extents):
    pts = spark.createDataFrame([
        (1, 7, 5.0, 5.0), (2, 7, 10.0, 5.0), (3, 7, 0.0, 5.0), (4, 7, 15.0, 5.0),
        (5, 7, 25.0, 5.0), (6, 7, 10.0, 10.0), (7, 7, 12.0, 5.0)], "k long, survey_id long, x double, y double")
    got = {r.k: r.in_union for r in points_in_union(pts, ["k"], extents, "extent_id").collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}


def test_cells_in_union_match_point_tests(spark, extents):
    grids = spark.createDataFrame([(7, -2.0, 12.0, 1.0, -1.0, 14, 24), (7, 0, 0, 0, 0, 0, 0)][:1], GRID)
    # cell centres land on integer + 0.5 lines and on the shared edge x = 10 for c = ... none;
    # use a grid offset so that centres fall exactly on x = 10 and on the outer edge y = 0
    grids2 = spark.createDataFrame([(7, -0.5, 10.5, 1.0, -1.0, 12, 22)], GRID)
    for g in (grids, grids2):
        got = {(r.r, r.c) for r in cells_in_union(extents, g, "extent_id").collect()}
        row = g.collect()[0]
        centres = [(r, c, row.x_origin + (c + 0.5) * row.pixel_width, row.y_origin + (r + 0.5) * row.pixel_height)
                   for r in range(row.n_rows) for c in range(row.n_cols)]
        pts = spark.createDataFrame([(r * 1000 + c, 7, x, y) for r, c, x, y in centres],
                                    "k long, survey_id long, x double, y double")
        want = {(r.k // 1000, r.k % 1000) for r in points_in_union(pts, ["k"], extents, "extent_id").collect()
                if r.in_union}
        assert got == want


def _box(x1, y1, x2, y2, start=0):
    corners = [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]
    corners = [(float(x), float(y)) for x, y in corners[start:] + corners[:start]]
    return [corners + corners[:1]]


def test_overlapping_nested_adjacent_and_repeated_extents_are_one_area(spark):
    rings = "rings array<array<struct<x: double, y: double>>>"
    extents = spark.createDataFrame([
        (1, 1, _box(0, 0, 10, 10)), (2, 1, _box(5, 0, 20, 10)),         # overlap
        (3, 2, _box(0, 0, 20, 20)), (4, 2, _box(5, 5, 10, 10)),         # nested
        (5, 3, _box(0, 0, 10, 10)), (6, 3, _box(10, 5, 20, 15)),        # share part of an edge
        (7, 4, _box(0, 0, 10, 10)), (8, 4, _box(0, 0, 10, 10, start=2)),  # delivered twice
    ], "extent_id long, survey_id long, " + rings)
    crowns = spark.createDataFrame([
        (10, 1, _box(3, 2, 12, 4)), (-11, 1, _box(8, 2, 22, 4)), (12, 1, _box(0, 0, 20, 10)),
        (20, 2, _box(4, 4, 6, 6)), (-21, 2, _box(18, 18, 21, 19)),
        (30, 3, _box(9, 6, 11, 9)), (-31, 3, _box(9, 4, 11, 6)), (32, 3, _box(8, 5, 12, 10)),
        (40, 4, _box(0, 1, 3, 3)), (-41, 4, _box(9, 1, 11, 3)), (-42, 4, _box(30, 30, 31, 31)),
    ], "outline_id long, survey_id long, " + rings)
    got = {r.outline_id for r in polygons_within_union(crowns, ["outline_id"], extents).collect()}
    assert got == {10, 12, 20, 30, 32, 40}


def test_a_long_edge_meets_only_the_buckets_along_it(spark):
    edges = spark.createDataFrame([(0.0, 3.0, 10_000.0, 9_000.0), (5.0, 1.0, 5.0, 95.0), (95.0, 5.0, 1.0, 5.0)],
                                  "x1 double, y1 double, x2 double, y2 double")
    diagonal, upright, level = [r[0] for r in edges.select(edge_buckets(10.0)).collect()]
    assert 1_000 < len(diagonal) < 3_000
    assert {(b.bx, b.by) for b in diagonal} >= {(int(x // 10), int((3 + x * 0.8997) // 10)) for x in range(1, 10_000, 7)}
    assert [(b.bx, b.by) for b in upright] == [(0, k) for k in range(10)]
    assert [(b.bx, b.by) for b in level] == [(k, 0) for k in range(10)]


def test_polygons_within_union(spark, extents):
    polys = spark.createDataFrame([
        (1, 7, [_square(2, 2, 4, 4)]),          # inside
        (2, 7, [_square(8, 2, 12, 4)]),         # straddles the shared edge: inside the union
        (3, 7, [_square(18, 2, 22, 4)]),        # crosses the outer boundary
        (4, 7, [_square(13, 3, 17, 7)]),        # covers the shed hole
        (5, 7, [_square(0, 0, 3, 3)]),          # touches the boundary from inside
        (6, 7, [_square(30, 30, 31, 31)]),      # outside
        (7, 7, [_square(14.5, 4.5, 15.5, 5.5)]),  # inside the hole
        (8, 9, [_square(0, 0, 1, 1)]),          # survey without extent: kept
    ], f"outline_id long, survey_id long, rings {RINGS}")
    got = {r.outline_id for r in polygons_within_union(polys, ["outline_id"], extents).collect()}
    assert got == {1, 2, 5, 8}


def _snyder(lon, lat, zone):
    """Independent check: the classical series of Snyder (1987), good to millimetres near the meridian."""
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi, lam = math.radians(lat), math.radians(lon - (zone * 6 - 183))
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = math.cos(phi) * lam
    m = a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))
    x = k0 * n * (aa + (1 - t + c) * aa ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120) + 500000
    y = k0 * (m + n * math.tan(phi) * (aa ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
                                       + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return x, y


def test_projection_agrees_with_an_independent_series(spark):
    cases = [(-75.0, 0.0, 18), (-74.3, 44.2, 18), (9.1, 45.5, 32), (14.9, 61.0, 33), (-2.2, 52.1, 30)]
    df = spark.createDataFrame(cases, "lon double, lat double, zone int")
    x, y = utm_forward(F.col("lon"), F.col("lat"), F.col("zone"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for (lon, lat, zone), row in zip(cases, got):
        wx, wy = _snyder(lon, lat, zone)
        assert row.x == pytest.approx(wx, abs=0.005) and row.y == pytest.approx(wy, abs=0.005)
    assert got[0].x == pytest.approx(500000.0, abs=1e-6) and got[0].y == pytest.approx(0.0, abs=1e-6)


def test_marker_loading_and_quality_counts(spark, odd):
    markers = plans.load_plant_markers(spark, odd)
    raw = spark.read.parquet(f"{odd}/plant_markers.parquet")
    assert markers.count() == raw.filter("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    report = plans.marker_quality_report(spark, odd)
    totals = report.agg(F.sum("markers"), F.sum("missing_coords")).collect()[0]
    assert totals[0] == raw.count()
    assert totals[1] == raw.filter("latitude IS NULL OR longitude IS NULL").count()
    kept = plans.markers_in_extent(spark, odd).count()
    outside = report.agg(F.sum("outside_extent")).collect()[0][0]
    assert kept + outside == markers.count()


def test_extent_quarantine_and_projection(spark, odd):
    loaded = plans.load_orchard_extents(spark, odd)
    quarantined = plans.extent_quarantine(spark, odd)
    raw = spark.read.parquet(f"{odd}/orchard_extents.parquet")
    assert loaded.count() + quarantined.count() == raw.count()
    xs = loaded.select(F.explode(F.flatten("rings")).alias("p")).select("p.x").collect()
    assert all(x > 1000 for (x,) in xs)  # every vertex is in projected metres


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_markers_match_reference_sql(spark, which, request):
    from coppice.plans import reference_sql
    from oracle import assert_matches_sql
    folder = request.getfixturevalue(which)
    assert_matches_sql(plans.load_plant_markers(spark, folder), folder,
                       reference_sql("load_plant_markers"), ["survey_id", "marker_seq"],
                       rel=1e-12, abs_=1e-6)
