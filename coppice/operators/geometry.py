"""Polygon geometry on DataFrames: rasterising by scan-line spans and point-in-union tests.

Polygons are ``rings`` columns (array of rings, each an array of (x, y) structs, outer ring
first); rings are closed implicitly and the even-odd rule runs over all rings, so holes need no
special case. No geometry library is involved; everything is JVM-side expressions, joins and
aggregations.

Rasterising (cells whose centre is strictly inside a polygon) never tests a cell against a
polygon. Each edge is exploded to the raster rows whose centre line it crosses (half-open
rule), the crossings of one (polygon, row) are sorted into inside intervals, and the intervals
become column ranges. Work is proportional to the polygons' perimeter in cells plus the output.
Centres lying exactly on the boundary (on a crossing, a vertex or a horizontal edge) are
outside, as required for a strict test.

Point tests (markers, probe points) join points to the polygons whose bounding box covers
their bucket of a coarse grid, then count ray crossings with ``aggregate`` over the polygon's
edge array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.session import cut_lineage
from coppice.sources.rasters import cell_centre_x, cell_centre_y

EDGE_FIELDS = ("x1", "y1", "x2", "y2")


def edges_of(rings: Column | str) -> Column:
    """All edges of all rings as array<struct<x1, y1, x2, y2>>; each ring closed implicitly.

    A ring already closed contributes a zero-length closing edge, which never crosses a scan
    line and only repeats a vertex.
    """
    rings = F.col(rings) if isinstance(rings, str) else rings
    usable = F.filter(rings, lambda ring: F.size(ring) >= 2)

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda j: F.struct(
            ring[j]["x"].alias("x1"), ring[j]["y"].alias("y1"),
            ring[F.pmod(j + 1, n)]["x"].alias("x2"), ring[F.pmod(j + 1, n)]["y"].alias("y2")))

    return F.flatten(F.transform(usable, ring_edges))


def bounding_box(rings: Column | str) -> list[Column]:
    """xmin, xmax, ymin, ymax of all vertices."""
    rings = F.col(rings) if isinstance(rings, str) else rings
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
            F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax")]


GRID_FIELDS = ["x_origin", "y_origin", "pixel_width", "pixel_height", "n_rows", "n_cols"]


def exploded_edges(polys: DataFrame, ids: list[str], grids: DataFrame) -> DataFrame:
    """One row per polygon edge with the polygon's grid parameters."""
    return (polys.select(*ids, "survey_id", F.explode(edges_of("rings")).alias("e"))
            .select(*ids, "survey_id", *[F.col(f"e.{f}").alias(f) for f in EDGE_FIELDS])
            .join(grids.select("survey_id", *GRID_FIELDS), "survey_id"))


def _row_of(y: Column) -> Column:
    """Continuous row coordinate whose integer values are the cell-centre lines."""
    return (y - F.col("y_origin")) / F.col("pixel_height") - 0.5


def _col_of(x: Column) -> Column:
    return (x - F.col("x_origin")) / F.col("pixel_width") - 0.5


def scanline_crossings(edges: DataFrame, ids: list[str]) -> DataFrame:
    """(ids, survey_id, r, x) for every edge crossing a row's centre line.

    An edge crosses row r when exactly one endpoint lies strictly above the centre line, so
    each implicitly closed ring crosses every line an even number of times.
    """
    ra, rb = _row_of(F.col("y1")), _row_of(F.col("y2"))
    r_lo = F.greatest(F.floor(F.least(ra, rb)) - 1, F.lit(0)).cast("int")
    r_hi = F.least(F.ceil(F.greatest(ra, rb)) + 1, F.col("n_rows") - 1).cast("int")
    rows = (edges.filter(F.col("y1") != F.col("y2"))
            .withColumn("r", F.explode(F.when(r_lo <= r_hi, F.sequence(r_lo, r_hi))
                                       .otherwise(F.array().cast("array<int>")))))
    yc = cell_centre_y("r")
    crosses = (F.col("y1") > yc) != (F.col("y2") > yc)
    dy = F.col("y2") - F.col("y1")
    x = F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / F.when(dy != 0, dy)
    return rows.filter(crosses).select(*ids, "survey_id", "r", x.alias("x"), *GRID_FIELDS)


def _first_col_after(xa: Column, strict: bool) -> Column:
    """Smallest c whose centre is > xa (or >= when not strict), assuming pixel_width > 0."""
    est = F.floor(_col_of(xa)).cast("int")

    def ok(c):
        return cell_centre_x(c) > xa if strict else cell_centre_x(c) >= xa
    return F.when(ok(est), est).when(ok(est + 1), est + 1).otherwise(est + 2)


def _last_col_before(xb: Column, strict: bool) -> Column:
    est = F.ceil(_col_of(xb)).cast("int")

    def ok(c):
        return cell_centre_x(c) < xb if strict else cell_centre_x(c) <= xb
    return F.when(ok(est), est).when(ok(est - 1), est - 1).otherwise(est - 2)


def interior_spans(crossings: DataFrame, ids: list[str]) -> DataFrame:
    """(ids, survey_id, r, c_lo, c_hi): column ranges whose centres are strictly inside."""
    grouped = (crossings.groupBy(*ids, "survey_id", "r", *GRID_FIELDS)
               .agg(F.array_sort(F.collect_list("x")).alias("xs")))
    pairs = F.transform(F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                        lambda k: F.struct(F.col("xs")[2 * k].alias("xa"),
                                           F.col("xs")[2 * k + 1].alias("xb")))
    spans = (grouped.filter(F.size("xs") >= 2)
             .select(*ids, "survey_id", "r", *GRID_FIELDS, F.explode(pairs).alias("iv")))
    c_lo = F.greatest(_first_col_after(F.col("iv.xa"), True), F.lit(0))
    c_hi = F.least(_last_col_before(F.col("iv.xb"), True), F.col("n_cols") - 1)
    return (spans.select(*ids, "survey_id", "r", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
            .filter(F.col("c_lo") <= F.col("c_hi")))


def boundary_marks(edges: DataFrame, ids: list[str]) -> DataFrame:
    """Cells whose centre lies exactly on a vertex or a horizontal edge of the polygon.

    These are the boundary points the crossing intervals cannot see; crossings that land
    exactly on a centre are excluded by the strict interval test already.
    """
    r_star = F.round(_row_of(F.col("y1"))).cast("int")
    on_line = (edges.withColumn("r", r_star)
               .filter((F.col("r") >= 0) & (F.col("r") < F.col("n_rows"))
                       & (cell_centre_y("r") == F.col("y1"))))
    horizontal = F.col("y2") == F.col("y1")
    xa = F.when(horizontal, F.least("x1", "x2")).otherwise(F.col("x1"))
    xb = F.when(horizontal, F.greatest("x1", "x2")).otherwise(F.col("x1"))
    c_lo = F.greatest(_first_col_after(xa, False), F.lit(0))
    c_hi = F.least(_last_col_before(xb, False), F.col("n_cols") - 1)
    marks = on_line.select(*ids, "survey_id", "r", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
    return (marks.filter(F.col("c_lo") <= F.col("c_hi"))
            .select(*ids, "survey_id", "r", F.explode(F.sequence("c_lo", "c_hi")).alias("c"))
            .distinct())


def crossing_marks(crossings: DataFrame, ids: list[str]) -> DataFrame:
    """Cells whose centre coincides exactly with a crossing (on a slanted or vertical edge)."""
    c_star = F.round(_col_of(F.col("x"))).cast("int")
    return (crossings.withColumn("c", c_star)
            .filter((F.col("c") >= 0) & (F.col("c") < F.col("n_cols"))
                    & (cell_centre_x("c") == F.col("x")))
            .select(*ids, "survey_id", "r", "c").distinct())


def rasterise(polys: DataFrame, grids: DataFrame, ids: list[str]) -> DataFrame:
    """(ids, survey_id, r, c) for every grid cell whose centre is strictly inside a polygon."""
    edges = exploded_edges(polys, ids, grids)
    spans = interior_spans(scanline_crossings(edges, ids), ids)
    cells = spans.select(*ids, "survey_id", "r", F.explode(F.sequence("c_lo", "c_hi")).alias("c"))
    return cells.join(boundary_marks(edges, ids), [*ids, "survey_id", "r", "c"], "left_anti")


# ---------------------------------------------------------------------------------------------
# Point tests


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def _crossing_parity(px: Column, py: Column, edges: Column) -> Column:
    def step(acc, e):
        crosses = (e["y1"] > py) != (e["y2"] > py)
        dy = e["y2"] - e["y1"]
        xc = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / F.when(dy != 0, dy)
        return acc + F.when(crosses & (px < xc), 1).otherwise(0)
    return F.aggregate(edges, F.lit(0), step) % 2 == 1


def polygon_index(polys: DataFrame, poly_id: str, bucket_m: float) -> DataFrame:
    """Polygons with their edge array, bounding box and the coarse buckets their box covers."""
    prepared = polys.select("survey_id", poly_id, edges_of("rings").alias("edges"),
                            *bounding_box("rings"))
    bx = F.sequence(F.floor(F.col("xmin") / bucket_m).cast("long"),
                    F.floor(F.col("xmax") / bucket_m).cast("long"))
    by = F.sequence(F.floor(F.col("ymin") / bucket_m).cast("long"),
                    F.floor(F.col("ymax") / bucket_m).cast("long"))
    return (prepared.withColumn("bx", F.explode(bx)).withColumn("by", F.explode(by)))


def _near_polygons(points: DataFrame, key: list[str], polys: DataFrame, poly_id: str, bucket_m: float) -> DataFrame:
    """Every point with each polygon whose box holds it: ``on_edge``, and ``odd`` ray crossings."""
    index = polygon_index(polys, poly_id, bucket_m)
    pts = points.select(*key, "survey_id", "x", "y",
                        F.floor(F.col("x") / bucket_m).cast("long").alias("bx"),
                        F.floor(F.col("y") / bucket_m).cast("long").alias("by"))
    px, py = F.col("x"), F.col("y")
    cand = (pts.join(index, ["survey_id", "bx", "by"])
            .filter((px >= F.col("xmin")) & (px <= F.col("xmax"))
                    & (py >= F.col("ymin")) & (py <= F.col("ymax"))))
    on_edge = F.exists("edges", lambda e: _on_segment(px, py, e))
    return cand.select(*key, "survey_id", poly_id, on_edge.alias("on_edge"),
                       _crossing_parity(px, py, F.col("edges")).alias("odd"))


def points_in_polygons(points: DataFrame, key: list[str], polys: DataFrame, poly_id: str,
                       bucket_m: float = 10.0) -> DataFrame:
    """(key, survey_id, polygon id) for every point and polygon of its survey strictly around it."""
    return _near_polygons(points, key, polys, poly_id, bucket_m).filter("odd and not on_edge").select(
        *key, "survey_id", poly_id)


def point_polygon_status(points: DataFrame, key: list[str], polys: DataFrame, poly_id: str,
                         bucket_m: float = 50.0) -> DataFrame:
    """Per point (key, survey_id, x, y): ``inside`` (strictly inside some polygon) and
    ``on_edge`` (on the boundary of some polygon). Points with no candidate polygon get
    false for both."""
    tested = _near_polygons(points, key, polys, poly_id, bucket_m)
    per_point = tested.groupBy(*key, "survey_id").agg(
        F.max((F.col("odd") & ~F.col("on_edge")).cast("int")).alias("inside"),
        F.max(F.col("on_edge").cast("int")).alias("on_edge"))
    return (points.select(*key, "survey_id", "x", "y")
            .join(per_point, [*key, "survey_id"], "left")
            .select(*key, "survey_id", "x", "y",
                    (F.coalesce("inside", F.lit(0)) == 1).alias("inside"),
                    (F.coalesce("on_edge", F.lit(0)) == 1).alias("on_edge")))


PROBE_STEP_M = 1e-6  # metres; far below any survey's resolution, far above double spacing


def points_in_union(points: DataFrame, key: list[str], polys: DataFrame, poly_id: str,
                    bucket_m: float = 50.0) -> DataFrame:
    """Per point: ``in_union``, true when the point lies in the interior of the union.

    A point strictly inside one polygon is inside. A point on a polygon boundary is inside only
    if the boundary is interior to the union (an edge shared by adjacent polygons): all twelve
    probe points a micrometre around it must be strictly inside some polygon.
    """
    status = cut_lineage(point_polygon_status(points, key, polys, poly_id, bucket_m))
    edge_pts = status.filter(~F.col("inside") & F.col("on_edge"))
    # probe directions avoid the axes and diagonals, along which shared edges usually run
    offsets = [(math.cos(a), math.sin(a)) for a in ((k + 0.37) * math.pi / 6 for k in range(12))]
    probes = edge_pts.select(*key, "survey_id", F.explode(F.array(*[
        F.struct((F.col("x") + dx * PROBE_STEP_M).alias("x"),
                 (F.col("y") + dy * PROBE_STEP_M).alias("y"), F.lit(i).alias("probe"))
        for i, (dx, dy) in enumerate(offsets)])).alias("p"))
    probes = probes.select(*key, "survey_id", "p.probe", "p.x", "p.y")
    probe_status = point_polygon_status(probes, [*key, "probe"], polys, poly_id, bucket_m)
    rescued = (probe_status.groupBy(*key, "survey_id")
               .agg(F.min(F.col("inside").cast("int")).alias("all_inside"))
               .filter(F.col("all_inside") == 1)
               .select(*key, "survey_id", F.lit(True).alias("rescued")))
    return (status.join(rescued, [*key, "survey_id"], "left")
            .withColumn("in_union", F.col("inside") | F.coalesce("rescued", F.lit(False)))
            .drop("rescued"))


def cells_in_union(polys: DataFrame, grids: DataFrame, poly_id: str) -> DataFrame:
    """(survey_id, r, c) of grid cells whose centre lies in the interior of the polygons' union.

    Cells strictly inside some polygon come from the scan-line spans. Only cells whose centre
    lies on some polygon's boundary (a set bounded by the polygons' perimeter in cells) take
    the probe test of :func:`points_in_union`, which keeps those on an edge shared by two
    adjacent polygons.
    """
    ids = [poly_id]
    edges = exploded_edges(polys, ids, grids)
    crossings = scanline_crossings(edges, ids)
    spans = interior_spans(crossings, ids)
    strictly = (spans.select("survey_id", "r", F.explode(F.sequence("c_lo", "c_hi")).alias("c"))
                .join(boundary_marks(edges, ids).select("survey_id", "r", "c"),
                      ["survey_id", "r", "c"], "left_anti"))
    on_boundary = (boundary_marks(edges, ids).select("survey_id", "r", "c")
                   .unionByName(crossing_marks(crossings, ids).select("survey_id", "r", "c"))
                   .distinct()
                   .join(grids.select("survey_id", *GRID_FIELDS), "survey_id")
                   .select("survey_id", "r", "c", cell_centre_x("c").alias("x"),
                           cell_centre_y("r").alias("y")))
    rescued = (points_in_union(on_boundary, ["r", "c"], polys, poly_id)
               .filter(F.col("in_union")).select("survey_id", "r", "c"))
    return strictly.unionByName(rescued).distinct()


# ---------------------------------------------------------------------------------------------
# Polygon within a union of polygons


def _cross(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return ax * by - ay * bx


def _strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    return _crossing_parity(px, py, edges) & ~F.exists(edges, lambda e: _on_segment(px, py, e))


def edge_buckets(bucket_m: float) -> Column:
    """The square buckets that an edge (columns x1..y2) passes through, as array<struct<bx, by>>."""
    x1, y1, x2, y2 = (F.col(name) for name in EDGE_FIELDS)
    left, right = F.least(x1, x2), F.greatest(x1, x2)
    slope = (y2 - y1) / F.when(x1 != x2, x2 - x1)

    def bucket(value: Column) -> Column:
        return F.floor(value / bucket_m).cast("long")

    def strip(bx: Column) -> Column:
        start = y1 + (F.greatest(left, bx * bucket_m) - x1) * slope
        stop = y1 + (F.least(right, (bx + 1) * bucket_m) - x1) * slope
        low = F.coalesce(F.least(start, stop), F.least(y1, y2)) - PROBE_STEP_M
        high = F.coalesce(F.greatest(start, stop), F.greatest(y1, y2)) + PROBE_STEP_M
        return F.transform(F.sequence(bucket(low), bucket(high)),
                           lambda by: F.struct(bx.alias("bx"), by.alias("by")))

    return F.flatten(F.transform(F.sequence(bucket(left), bucket(right)), strip))


def _pieces(edges: Column) -> Column:
    """The current edge (columns x1..y2) cut where ``edges`` cross, touch or run along it."""
    ax, ay, bx, by = (F.col(name) for name in EDGE_FIELDS)
    dx, dy = bx - ax, by - ay
    dd = dx * dx + dy * dy

    def end(x: Column, y: Column) -> Column:
        near = F.abs(_cross(x - ax, y - ay, dx, dy)) <= PROBE_STEP_M * F.sqrt(dd)
        return F.when(near, ((x - ax) * dx + (y - ay) * dy) / dd)

    def hits(e: Column) -> Column:
        ex, ey = e["x2"] - e["x1"], e["y2"] - e["y1"]
        cx, cy = e["x1"] - ax, e["y1"] - ay
        denom = _cross(dx, dy, ex, ey)
        t = _cross(cx, cy, ex, ey) / F.when(denom != 0, denom)
        u = _cross(cx, cy, dx, dy) / F.when(denom != 0, denom)
        return F.array(F.when((u >= 0) & (u <= 1), t), end(e["x1"], e["y1"]), end(e["x2"], e["y2"]))

    cuts = F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0.0), F.lit(1.0)),
        F.filter(F.flatten(F.transform(edges, hits)), lambda t: t.isNotNull() & (t > 0) & (t < 1)))))
    # the array of one element names the cuts, so that they are computed once and not for every piece
    return F.flatten(F.transform(F.array(cuts), lambda ts: F.transform(F.sequence(F.lit(0), F.size(ts) - 2), lambda k: F.struct(
        (ax + dx * ts[k]).alias("x1"), (ay + dy * ts[k]).alias("y1"),
        (ax + dx * ts[k + 1]).alias("x2"), (ay + dy * ts[k + 1]).alias("y2")))))


def union_boundary(extents: DataFrame, bucket_m: float = 10.0) -> DataFrame:
    """Edges of the union's boundary: survey_id, x1, y1, x2, y2.

    Extent edges are cut where they meet each other; a piece counts when the union lies on one
    side of it only. Overlapping, nested, adjacent and repeated extents are thus one area.
    """
    a = F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y"))
    b = F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y"))
    edges = (extents.select("survey_id", F.explode(edges_of("rings")).alias("e"))
             .select("survey_id", F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
             .filter("lo != hi").distinct()
             .select("survey_id", F.col("lo.x").alias("x1"), F.col("lo.y").alias("y1"),
                     F.col("hi.x").alias("x2"), F.col("hi.y").alias("y2")))
    spread = edges.select("*", F.inline(edge_buckets(bucket_m)))
    others = spread.select("survey_id", "bx", "by", F.struct(*EDGE_FIELDS).alias("other"))
    length = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    pieces = (spread.join(others, ["survey_id", "bx", "by"])
              .groupBy("survey_id", *EDGE_FIELDS).agg(F.collect_set("other").alias("others"))
              .select("survey_id", F.inline(_pieces(F.col("others")))).distinct()
              .filter(length > 10 * PROBE_STEP_M))
    sides = (pieces.withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
             .withColumn("step", F.col("side") * PROBE_STEP_M / length)
             .withColumn("x", (F.col("x1") + F.col("x2")) / 2 - (F.col("y2") - F.col("y1")) * F.col("step"))
             .withColumn("y", (F.col("y1") + F.col("y2")) / 2 + (F.col("x2") - F.col("x1")) * F.col("step")))
    return (points_in_union(cut_lineage(sides), [*EDGE_FIELDS, "side"], extents, "extent_id")
            .groupBy("survey_id", *EDGE_FIELDS).agg(F.every("in_union").alias("within"))
            .filter(~F.col("within")).drop("within"))


def _buckets(xmin: Column, xmax: Column, ymin: Column, ymax: Column, bucket_m: float) -> list[Column]:
    bx = F.sequence(F.floor(xmin / bucket_m).cast("long"), F.floor(xmax / bucket_m).cast("long"))
    by = F.sequence(F.floor(ymin / bucket_m).cast("long"), F.floor(ymax / bucket_m).cast("long"))
    return [bx, by]


def _inner_probe(edges: Column) -> Column:
    """A point strictly inside the polygon: beside the midpoint of one of its edges."""
    def probes(e: Column) -> Column:
        ex, ey = e["x2"] - e["x1"], e["y2"] - e["y1"]
        length = F.sqrt(ex * ex + ey * ey)
        mx, my = (e["x1"] + e["x2"]) / 2, (e["y1"] + e["y2"]) / 2
        nx = -ey / F.when(length > 0, length) * PROBE_STEP_M
        ny = ex / F.when(length > 0, length) * PROBE_STEP_M
        return F.array(F.struct((mx + nx).alias("x"), (my + ny).alias("y")),
                       F.struct((mx - nx).alias("x"), (my - ny).alias("y")))
    cands = F.filter(F.flatten(F.transform(edges, probes)),
                     lambda p: p["x"].isNotNull() & _strictly_inside(p["x"], p["y"], edges))
    return cands[0]


def polygons_within_union(polys: DataFrame, ids: list[str], extents: DataFrame,
                          bucket_m: float = 10.0) -> DataFrame:
    """(survey_id, ids) of polygons lying within the union of their survey's extents.

    A polygon is within when no part of the union's boundary passes through its interior and
    one point strictly inside it is inside the union; touching the boundary from inside is
    allowed. Boundary edges and polygons meet through a join on the coarse buckets they pass
    through, so only polygons near the boundary do the edge tests. Surveys without
    extents keep all their polygons.
    """
    prepared = polys.select("survey_id", *ids, edges_of("rings").alias("pe"), *bounding_box("rings"))
    # the boundary and the probes feed several joins; both are small next to the polygons
    b = cut_lineage(union_boundary(extents, bucket_m)).select("*", F.inline(edge_buckets(bucket_m)))
    pbx, pby = _buckets(F.col("xmin"), F.col("xmax"), F.col("ymin"), F.col("ymax"), bucket_m)
    p = (prepared.select("survey_id", *ids, "xmin", "xmax", "ymin", "ymax", pbx.alias("bxs"), pby.alias("bys"))
         .withColumn("bx", F.explode("bxs")).withColumn("by", F.explode("bys")).drop("bxs", "bys"))
    overlap = ((F.greatest("x1", "x2") >= F.col("xmin")) & (F.least("x1", "x2") <= F.col("xmax"))
               & (F.greatest("y1", "y2") >= F.col("ymin")) & (F.least("y1", "y2") <= F.col("ymax")))
    cand = (p.join(b, ["survey_id", "bx", "by"]).filter(overlap)
            .select("survey_id", *ids, "x1", "y1", "x2", "y2").distinct()
            .join(prepared.select("survey_id", *ids, "pe"), ["survey_id", *ids]))
    crossed = (cand.filter(F.exists(_pieces(F.col("pe")), lambda e: _strictly_inside(
                   (e["x1"] + e["x2"]) / 2, (e["y1"] + e["y2"]) / 2, F.col("pe"))))
               .select("survey_id", *ids).distinct())
    probes = cut_lineage(prepared.join(crossed, ["survey_id", *ids], "left_anti")
                         .join(extents.select("survey_id").distinct(), "survey_id", "left_semi")
                         .select("survey_id", *ids, _inner_probe(F.col("pe")).alias("q")))
    no_area = probes.filter(F.col("q").isNull()).select("survey_id", *ids)
    probe_pts = (probes.filter(F.col("q").isNotNull())
                 .select("survey_id", *ids, F.col("q.x").alias("x"), F.col("q.y").alias("y")))
    inside = (points_in_union(probe_pts, ids, extents, "extent_id")
              .filter(F.col("in_union")).select("survey_id", *ids))
    free = polys.join(extents.select("survey_id").distinct(), "survey_id", "left_anti").select(
        "survey_id", *ids)
    return free.unionByName(inside).unionByName(no_area)
