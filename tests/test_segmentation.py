import math
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.operators import crowns as K
from coppice.operators import segmentation as S
from coppice.operators.components import connected_components
from coppice.operators.geometry import rasterise
from coppice.operators.watershed import compact_watershed
from coppice.plans.segmentation import Segmentation, SegmentationParams, crowns_by_setting

GRID = ("survey_id long, x_origin double, y_origin double, pixel_width double, "
        "pixel_height double, n_rows int, n_cols int")
CELLS = "survey_id long, r int, c int, v double"


def _bfs_components(cells: set, conn: int) -> dict:
    offs = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)]
    if conn == 4:
        offs = [(-1, 0), (1, 0), (0, -1), (0, 1)]
    out, seen = {}, set()
    for start in sorted(cells):
        if start in seen:
            continue
        comp, queue = [], deque([start])
        seen.add(start)
        while queue:
            r, c = queue.popleft()
            comp.append((r, c))
            for i, j in offs:
                n = (r + i, c + j)
                if n in cells and n not in seen:
                    seen.add(n)
                    queue.append(n)
        first = min(comp)
        for cell in comp:
            out[cell] = (first, len(comp))
    return out


@pytest.mark.parametrize("tile", [4, 7, 256])
def test_components_match_breadth_first_search(spark, tile):
    rng = np.random.default_rng(1)
    mask = rng.random((30, 40)) < 0.55
    cells = {(int(r), int(c)) for r, c in zip(*np.nonzero(mask))}
    df = spark.createDataFrame([(9, r, c) for r, c in cells], "survey_id long, r int, c int")
    got = {(x.r, x.c): ((x.comp_r, x.comp_c), x.n_cells)
           for x in connected_components(df, 8, tile).collect()}
    assert got == _bfs_components(cells, 8)


def test_line_cells_follow_the_closed_form(spark):
    rng = np.random.default_rng(2)
    pairs = [(1, 1, 2, int(a), int(b), int(c), int(d)) for a, b, c, d in rng.integers(0, 30, (40, 4))]
    pairs.append((1, 1, 2, 5, 5, 5, 5))
    df = spark.createDataFrame(pairs, "survey_id long, tree_a long, tree_b long, r_a int, c_a int, r_b int, c_b int")
    got = {}
    for row in S.line_cells(df.withColumn("k", F.monotonically_increasing_id()).drop("tree_a")
                            .withColumnRenamed("k", "tree_a")).collect():
        got.setdefault(row.tree_a, []).append((row.r, row.c))
    ids = df.withColumn("k", F.monotonically_increasing_id()).collect()
    for row in ids:
        dr, dc = row.r_b - row.r_a, row.c_b - row.c_a
        big, small = max(abs(dr), abs(dc)), min(abs(dr), abs(dc))
        want = []
        for i in range(big + 1):
            minor = 0 if big == 0 else (2 * i * small + big) // (2 * big)
            if abs(dr) >= abs(dc):
                want.append((row.r_a + np.sign(dr) * i, row.c_a + np.sign(dc) * minor))
            else:
                want.append((row.r_a + np.sign(dr) * minor, row.c_a + np.sign(dc) * i))
        assert sorted(got[row.k]) == sorted((int(a), int(b)) for a, b in want)
        assert (row.r_a, row.c_a) in got[row.k] and (row.r_b, row.c_b) in got[row.k]


def test_snapping_ties_windows_and_skips(spark):
    grids = spark.createDataFrame([(1, 0.0, 10.0, 1.0, -1.0, 10, 10)], GRID)
    heights = {(2, 2): 5.0, (2, 4): 5.0, (8, 8): 3.0, (0, 9): None}
    cells = spark.createDataFrame([(1, r, c, heights.get((r, c), 1.0)) for r in range(10) for c in range(10)], CELLS)
    markers = spark.createDataFrame([
        (1, 10, 3.5, 6.5, "A"),    # cell (3, 3): window rows/cols 1..5 holds two 5.0 peaks
        (1, 20, 9.5, 1.5, "B"),    # cell (8, 9): the 3.0 at (8, 8) is within the window
        (1, 30, 50.0, 5.0, "C"),   # off the grid: skipped
    ], "survey_id long, marker_seq long, x double, y double, plant_code string")
    got = S.snap_to_peaks(markers, grids, cells, buffer_m=2.0).orderBy("tree_id").collect()
    assert [(g.tree_id, g.marker_seq, g.r, g.c, g.height) for g in got] == [(1, 10, 2, 2, 5.0), (2, 20, 8, 8, 3.0)]
    assert (got[0].x, got[0].y) == (2.5, 7.5)
    assert got[1].plant_code == "B"


def test_half_width_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.4,)], "x double")
    got = [r.w for r in df.select(F.greatest(F.lit(1), S.half_even(F.col("x"))).alias("w")).collect()]
    assert got == [2, 4, 1]


def test_pairs_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    seeds = [(1, i + 1, int(r), int(c)) for i, (r, c) in enumerate(rng.integers(0, 120, (60, 2)))]
    grids = spark.createDataFrame([(1, 0.0, 60.0, 0.5, -0.5, 120, 120)], GRID)
    df = spark.createDataFrame(seeds, "survey_id long, tree_id long, r int, c int")
    got = {(p.tree_a, p.tree_b) for p in S.seed_pairs(df, grids).collect()}
    want = {(a[1], b[1]) for a in seeds for b in seeds
            if a[1] < b[1] and 0.5 * math.hypot(a[2] - b[2], a[3] - b[3]) <= 20}
    assert got == want


def _forest_labels(cost: dict, seeds: dict, compactness: float, reach: int) -> dict:
    """Kruskal's forest over the whole raster: joins that would link two seeds are left out."""
    level = {(r, c): v + compactness * min([reach] + [math.hypot(r - i, c - j) for i, j in seeds])
             for (r, c), v in cost.items()}
    near = {(r, c): min([reach ** 2] + [(r - i) ** 2 + (c - j) ** 2 for i, j in seeds]) for r, c in cost}
    steps = sorted((max(level[a], level[b]), min(near[a], near[b]), a, b) for a in cost for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))
                   if (b := (a[0] + i, a[1] + j)) in cost)
    group = {cell: {cell} for cell in cost}
    tree = {cell: seeds.get(cell) for cell in cost}
    for _, _, a, b in steps:
        if group[a] is not group[b] and not (tree[a] and tree[b]):
            label = tree[a] or tree[b]
            group[a] |= group[b]
            for cell in group[a]:
                group[cell] = group[a]
                tree[cell] = label
    return {cell: t for cell, t in tree.items() if t}


def _watershed(spark, cost: dict, seeds: dict, **params) -> dict:
    cells = spark.createDataFrame([(1, r, c, v) for (r, c), v in cost.items()], "survey_id long, r int, c int, cost double")
    tops = spark.createDataFrame([(1, r, c, t) for (r, c), t in seeds.items()], "survey_id long, r int, c int, tree_id long")
    rows = compact_watershed(cells, tops, **params).collect()
    got = {(x.r, x.c): x.tree_id for x in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("seed, decimals, compactness", [(6, 9, 0.0001), (7, 1, 0.0001), (8, 0, 0.3)])
def test_watershed_is_the_same_forest_at_every_tile_size(spark, seed, decimals, compactness):
    """Rounded costs make many ties; some components have no seed and stay without a label."""
    rng = np.random.default_rng(seed)
    cost = {(int(r), int(c)): round(float(rng.random()), decimals)
            for r, c in zip(*np.nonzero(rng.random((25, 31)) < 0.6))}
    seeds = {cell: i + 1 for i, cell in enumerate(sorted(cost)[::37])}
    want = _forest_labels(cost, seeds, compactness, 6)
    comps = _bfs_components(set(cost), 8)
    assert set(want) == {cell for cell in cost if comps[cell][0] in {comps[s][0] for s in seeds}}
    for tile in (4, 9, 256):
        assert _watershed(spark, cost, seeds, compactness=compactness, tile=tile, reach=6) == want


def test_watershed_prefers_the_cheaper_seed(spark):
    cost = {(0, c): v for c, v in enumerate([0.0, 0.1, 5.0, 0.1, 0.0])}
    got = _watershed(spark, cost, {(0, 0): 1, (0, 4): 2, (3, 3): 3})
    assert [got[0, c] for c in (0, 1, 3, 4)] == [1, 1, 2, 2] and got[0, 2] in (1, 2)


def test_watershed_of_a_long_component_across_many_tiles(spark):
    """A comb with two seeds far apart: most of its tiles hold no seed."""
    rng = np.random.default_rng(12)
    cost = {(r, c): float(rng.random()) for r in range(40) for c in range(60) if r % 6 != 5 or c == 0}
    seeds = {(2, 5): 1, (37, 55): 2}
    got = _watershed(spark, cost, seeds, tile=8)
    assert set(got) == set(cost)
    assert got == _forest_labels(cost, seeds, 0.0001, 64)


def _brute_clean(cells: set, min_size: int, max_hole: int):
    pieces = _bfs_components(cells, 4)
    kept = {c for c in cells if pieces[c][1] >= min_size}
    if not kept:
        return kept, kept, kept
    rs = [r for r, _ in kept]
    cs = [c for _, c in kept]
    box = {(r, c) for r in range(min(rs) - 1, max(rs) + 2) for c in range(min(cs) - 1, max(cs) + 2)}
    gaps = _bfs_components(box - kept, 4)
    border = {(r, c) for r, c in box if r in (min(rs) - 1, max(rs) + 1) or c in (min(cs) - 1, max(cs) + 1)}
    open_firsts = {gaps[b][0] for b in border if b in gaps}
    filled = kept | {g for g, (first, n) in gaps.items() if first not in open_firsts and n < max_hole}
    first = _bfs_components(filled, 4)
    top = min(filled)
    return kept, filled, {c for c in filled if first[c][0] == first[top][0]}


def test_clean_up_matches_brute_force():
    rng = np.random.default_rng(8)
    for _ in range(20):
        mask = rng.random((14, 14)) < 0.65
        cells = {(int(r), int(c)) for r, c in zip(*np.nonzero(mask))}
        rs = np.array([r for r, _ in sorted(cells)])
        cs = np.array([c for _, c in sorted(cells)])
        want = _brute_clean(cells, 8, 8)
        for stage, expected in zip(K.STAGES, want):
            r2, c2 = K.clean(rs, cs, stage, 8, 8)
            assert set(zip(r2.tolist(), c2.tolist())) == expected


def test_polygon_round_trip(spark):
    rng = np.random.default_rng(9)
    grids = spark.createDataFrame([(1, 100.0, 200.0, 0.5, -0.5, 30, 30)], GRID)
    rows = []
    for k in range(6):
        mask = rng.random((12, 12)) < 0.7
        cells = {(int(r) + 5, int(c) + 3) for r, c in zip(*np.nonzero(mask))}
        rs = np.array([r for r, _ in sorted(cells)])
        cs = np.array([c for _, c in sorted(cells)])
        r2, c2 = K.clean(rs, cs, "first", 1, 1)
        rows += [(k, 1, int(r), int(c)) for r, c in zip(r2, c2)]
    cells = spark.createDataFrame(rows, "tree_id long, survey_id long, r int, c int")
    polys = K.polygonise(cells, grids, "tree_id")
    back = rasterise(polys.select("tree_id", "survey_id", "rings"), grids, ["tree_id"])
    assert sorted((x.tree_id, x.r, x.c) for x in back.collect()) == sorted((t, r, c) for t, _, r, c in rows)


def test_rings_keep_diagonal_contacts_apart():
    rings = K.trace_rings(np.array([0, 1]), np.array([0, 1]))
    assert len(rings) == 2 and all(len(ring) == 5 for ring in rings)


def test_a_crown_at_the_edge_of_the_extent_keeps_its_inner_part(spark):
    """Canopy runs on past the extent's edge at x = 6; the plant's crown ends there."""
    grids = spark.createDataFrame([(1, 0.0, 12.0, 1.0, -1.0, 12, 12)], GRID)
    cells = spark.createDataFrame(
        [(1, r, c, 3.0 if (r, c) != (5, 4) else 4.0) for r in range(12) for c in range(12)], CELLS)
    markers = spark.createDataFrame(
        [(1, 1, "A", 4.5, 6.5)], "survey_id long, marker_seq int, plant_code string, x double, y double")
    ring = [(0.0, 0.0), (0.0, 12.0), (6.0, 12.0), (6.0, 0.0), (0.0, 0.0)]
    extents = spark.createDataFrame([(7, 1, [ring])], (
        "extent_id long, survey_id long, rings array<array<struct<x: double, y: double>>>"))
    seg = Segmentation(grids, cells, markers, extents)
    assert {(x.r, x.c) for x in seg.labels.collect()} == {(r, c) for r in range(12) for c in range(6)}
    crown = seg.crowns.collect()
    assert [(x.tree_id, x.area_m2, x.max_h) for x in crown] == [(1, 72.0, 4.0)]


def test_crowns_and_sight_lines_are_spread_over_all_tasks(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = spark.createDataFrame([(1, 1, r, c) for r in range(3) for c in range(3)], "survey_id long, tree_id long, r int, c int")
    assert K.clean_cells(cells, "tree_id").rdd.getNumPartitions() == parts
    pairs = spark.createDataFrame([(1, 1, 2, 0, 0, 0, 5, 5.0)], "survey_id long, tree_a long, tree_b long, "
                                  "r_a int, c_a int, r_b int, c_b int, distance_m double")
    low = spark.createDataFrame([(1, 0, 3, 0.0)], "survey_id long, r int, c int, v double")
    connected = S.connected_pairs(pairs, low)
    assert "REPARTITION_BY_NUM" in connected._jdf.queryExecution().executedPlan().toString()
    assert connected.count() == 0


def test_many_crowns_cleaned_at_once_equal_single_ones(spark):
    rng, rows, want = np.random.default_rng(3), [], set()
    for k in range(60):
        rs, cs = np.nonzero(rng.random((11, 9)) < 0.75)
        rs, cs = rs + 4 * (k % 3), cs + 5
        rows += [(k, k % 2, int(r), int(c)) for r, c in zip(rs, cs)]
        want |= {(k, k % 2, int(r), int(c)) for r, c in zip(*K.clean(rs, cs))}
    got = K.clean_cells(spark.createDataFrame(rows, "tree_id long, survey_id long, r int, c int"), "tree_id")
    assert {tuple(x) for x in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" not in plan  # no call for every single crown


def test_settings_flooded_together_equal_a_single_run(spark):
    rng = np.random.default_rng(4)
    grids = spark.createDataFrame([(s, 0.0, 18.0, 1.0, -1.0, 18, 18) for s in (3, 8)], GRID)
    cells = spark.createDataFrame([(s, r, c, float(rng.uniform(0.05, 4))) for s in (3, 8) for r in range(18) for c in range(18)], CELLS)
    markers = spark.createDataFrame([(s, k, "A", 3.5 + 5 * k, 4.5 + 2 * k) for s in (3, 8) for k in range(3)],
                                    "survey_id long, marker_seq int, plant_code string, x double, y double")
    ring = [(1.0, 1.0), (1.0, 17.0), (17.0, 17.0), (17.0, 1.0), (1.0, 1.0)]
    extents = spark.createDataFrame([(7, 3, [ring])], "extent_id long, survey_id long, rings array<array<struct<x: double, y: double>>>")
    settings = [{"compactness": 0.0001, "penalty_weight": 1.0, "gradient_weight": 0.0},
                {"compactness": 0.5, "penalty_weight": 0.0, "gradient_weight": 0.4}]
    runs, _, pieces = crowns_by_setting(Segmentation(grids, cells, markers, extents), settings)
    together = pieces.withColumnRenamed("survey_id", "run").join(runs, "run").select("setting", "survey_id", "tree_id", "r", "c").collect()
    alone = Segmentation(grids, cells, markers, extents, SegmentationParams(
        compactness=0.5, boundary_penalty_weight=0.0, gradient_weight=0.4)).pieces.select("survey_id", "tree_id", "r", "c").collect()
    by_setting = [{tuple(x[1:]) for x in together if x.setting == k} for k in (0, 1)]
    assert by_setting[1] == {tuple(x) for x in alone} != by_setting[0]
