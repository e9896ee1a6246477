import pytest
from pyspark.sql import functions as F

from coppice.plans import allometry as plans, reference_sql
from coppice.plans.allometry import crown_volumes, outline_cells
from coppice.sources.survey_store import read_surveys
from oracle import assert_matches_sql

ORACLE_JOBS = {
    "rasterise_crown_outlines": ("crown_outline_cells", ["outline_id", "r", "c"]),
    "zonal_crown_volume": ("zonal_crown_volume", ["outline_id"]),
    "crown_statistics": ("crown_statistics", ["outline_id"]),
    "crowns_to_carbon": ("crowns_to_carbon", ["outline_id"]),
    "survey_carbon_totals": ("survey_carbon_totals", ["survey_id"]),
    "site_carbon_by_year": ("site_carbon_by_year", ["site_code", "year"]),
    "attach_marker_attributes": ("attach_marker_attributes", ["outline_id"]),
    "plant_growth_between_surveys": ("plant_growth_between_surveys", None),
    "predict_crown_biomass_with_fit": ("predict_crown_biomass_with_fit", ["outline_id"]),
}


@pytest.mark.parametrize("job", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, which, request):
    folder = request.getfixturevalue(which)
    sql_name, key = ORACLE_JOBS[job]
    assert_matches_sql(getattr(plans, job)(spark, folder), folder, reference_sql(sql_name), key)


GRID = "survey_id long, x_origin double, y_origin double, pixel_width double, pixel_height double, n_rows int, n_cols int"
OUTLINES = "outline_id long, survey_id long, plant_code string, rings array<array<struct<x:double,y:double>>>"


def _ring(*pts):
    return [[{"x": float(x), "y": float(y)} for x, y in pts]]


def test_zonal_small_case(spark):
    grids = spark.createDataFrame([(1, 0.0, 1.0, 0.5, -0.5, 2, 2)], GRID)
    cells = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 1, 2.0), (1, 1, 0, 3.0), (1, 1, 1, None)],
                                  "survey_id long, r int, c int, v double")
    outlines = spark.createDataFrame([
        (10, 1, "A", _ring((-0.1, -0.1), (1.1, -0.1), (1.1, 1.1), (-0.1, 1.1))),  # open ring
        (11, 1, "B", _ring((5, 5), (6, 5), (6, 6), (5, 6), (5, 5))),              # off the grid
    ], OUTLINES)
    got = {r.outline_id: r.volume_m3 for r in crown_volumes(outlines, grids, cells).collect()}
    assert got == {10: pytest.approx(1.5), 11: 0.0}


def test_centres_on_edges_and_holes_are_outside(spark):
    grids = spark.createDataFrame([(1, 0.0, 10.0, 1.0, -1.0, 10, 10)], GRID)
    # outer square with edges through cell centres (x = 1.5 .. 7.5) and a hole around (5, 5)
    rings = [[{"x": 1.5, "y": 1.5}, {"x": 7.5, "y": 1.5}, {"x": 7.5, "y": 7.5}, {"x": 1.5, "y": 7.5}],
             [{"x": 4.0, "y": 4.0}, {"x": 5.9, "y": 4.0}, {"x": 5.9, "y": 5.9}, {"x": 4.0, "y": 5.9}]]
    outlines = spark.createDataFrame([(1, 1, "A", rings)], OUTLINES)
    got = {(r.r, r.c) for r in outline_cells(outlines, grids).collect()}
    xs = [c for c in range(10) if 1.5 < c + 0.5 < 7.5]
    ys = [r for r in range(10) if 1.5 < 10 - (r + 0.5) < 7.5]
    want = {(r, c) for r in ys for c in xs
            if not (4.0 < c + 0.5 < 5.9 and 4.0 < 10 - (r + 0.5) < 5.9)}
    assert got == want


def test_results_written_twice_and_rerun_replaces_only_its_surveys(spark, sf001, scratch_dir):
    geo, csv = f"{scratch_dir}/crowns", f"{scratch_dir}/crowns_csv"
    plans.run_crowns_to_carbon(spark, sf001, geo, csv)
    first, text = read_surveys(spark, geo), read_surveys(spark, csv, "csv")
    n_first, sid = first.count(), first.first().survey_id
    assert "rings" in first.columns and "rings" not in text.columns and text.count() == n_first > 0
    left = plans.crown_carbon(spark, sf001).filter(F.col("survey_id") == sid).limit(1)
    plans.write_crown_results(left, spark.createDataFrame([(sid,)], "survey_id long"), geo, csv)
    for got in (read_surveys(spark, geo), read_surveys(spark, csv, "csv")):
        assert got.filter(F.col("survey_id") == sid).count() == 1
        assert got.filter(F.col("survey_id") != sid).count() == first.filter(F.col("survey_id") != sid).count()
