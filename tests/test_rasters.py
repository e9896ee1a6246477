import pytest
from pyspark.sql import functions as F

from coppice.operators import raster as R
from coppice.plans import rasters as plans, reference_sql
from oracle import assert_matches_sql, duck

ORACLE_JOBS = {
    "load_raster_cells": ("load_raster_cells", ["survey_id", "r", "c"]),
    "canopy_mask": ("canopy_mask", ["survey_id", "r", "c"]),
    "canopy_cover": ("canopy_cover", ["survey_id"]),
    "gaussian_smooth_raster": ("gaussian_smooth_raster", ["survey_id", "r", "c"]),
    "raster_gradient": ("raster_gradient", ["survey_id", "r", "c"]),
    "smoothed_height_range": ("smoothed_height_range", ["survey_id"]),
}


@pytest.mark.parametrize("job", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, which, request):
    folder = request.getfixturevalue(which)
    sql_name, key = ORACLE_JOBS[job]
    assert_matches_sql(getattr(plans, job)(spark, folder), folder, reference_sql(sql_name), key)


def test_gaussian_weights_small_case():
    assert R.gaussian_weights(0.5) == pytest.approx(
        [0.000264, 0.106451, 0.786571, 0.106451, 0.000264], abs=1e-6)


def test_mask_threshold_is_strict(spark):
    cells = spark.createDataFrame([(1, 0, 0, 0.1), (1, 0, 1, None), (1, 0, 2, 0.1000001)],
                                  "survey_id long, r int, c int, v double")
    assert [r.c for r in R.canopy_mask(cells).collect()] == [2]
    assert [r.c for r in R.canopy_mask(cells, None).orderBy("c").collect()] == [0, 2]


def test_percentiles_within_rank_tolerance(spark, sf001):
    got = {r.survey_id: r for r in plans.approx_canopy_height_percentiles(spark, sf001).collect()}
    mask = duck(sf001, reference_sql("canopy_mask"))
    assert set(got) == set(mask.survey_id.unique())
    for sid, group in mask.groupby("survey_id"):
        values = sorted(group.v.tolist())
        n = len(values)
        assert got[sid].n_cells == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(got[sid], name)]
            assert ranks and any(max(1, q * n - 0.01 * n) - 1e-9 <= k <= min(n, q * n + 0.01 * n) + 1e-9
                                 for k in ranks)


def test_smoothing_replicates_edges_and_propagates_missing(spark):
    grids = spark.createDataFrame([(5, 3, 4)], "survey_id long, n_rows int, n_cols int")
    rows = [(5, r, c, float(r * 10 + c)) for r in range(3) for c in range(4) if (r, c) != (2, 3)]
    cells = spark.createDataFrame(rows, "survey_id long, r int, c int, v double")
    out = {(r.r, r.c): r.v_smooth for r in R.gaussian_smooth(cells, grids).collect()}
    assert len(out) == 12
    w = R.gaussian_weights(0.5)
    def val(r, c):
        return None if (r, c) == (2, 3) else float(r * 10 + c)
    def clamp(x, n):
        return min(max(x, 0), n - 1)
    for r in range(3):
        for c in range(4):
            vert = {}
            for cc in range(4):
                taps = [val(clamp(r + i, 3), cc) for i in range(-2, 3)]
                vert[cc] = None if None in taps else sum(a * b for a, b in zip(w, taps))
            taps = [vert[clamp(c + i, 4)] for i in range(-2, 3)]
            want = None if None in taps else sum(a * b for a, b in zip(w, taps))
            if want is None:
                assert out[(r, c)] is None
            else:
                assert out[(r, c)] == pytest.approx(want, rel=1e-12)
