import datetime as dt

import pytest
from pyspark.sql import functions as F

from coppice.plans import ingest, reference_sql
from coppice.sources import lidar
from coppice.sources.survey_store import read_surveys, save_surveys, superseded_folders
from coppice.sources.tables import SCHEMAS
from oracle import assert_matches_sql

ORACLE_JOBS = {
    "ingest_lidar_tiles": ("accepted_points", ["tile_id", "record_no"]),
    "tile_manifest_check": ("tile_manifest_check", ["tile_id"]),
    "late_tile_report": ("late_tile_report", ["tile_id"]),
    "survey_ingest_summary": ("survey_ingest_summary", ["survey_id"]),
    "survey_key_from_file_name": ("survey_key_from_file_name", ["survey_id"]),
    "ground_points": ("ground_points", ["tile_id", "record_no"]),
    "first_returns": ("first_returns", ["tile_id", "record_no"]),
    "classification_breakdown": ("classification_breakdown", None),
    "tile_point_density": ("tile_point_density", ["tile_id"]),
}


@pytest.mark.parametrize("job", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, which, request):
    folder = request.getfixturevalue(which)
    sql_name, key = ORACLE_JOBS[job]
    assert_matches_sql(getattr(ingest, job)(spark, folder), folder, reference_sql(sql_name), key)


def test_survey_key_rules(spark):
    names = ["a_chm_b_CHM.tif", "x_chm_chm.tif", "  dir/sub/Plot_Chm.TIF ", "plain", "scan.las"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "survey_id long, file_name string")
    from coppice.functions.naming import survey_key
    got = [r[0] for r in df.orderBy("survey_id").select(survey_key("file_name")).collect()]
    assert got == ["a_chm_b", "x_chm", "Plot", "plain", "scan"]


def test_occupied_cells_within_five_percent(spark, sf001):
    got = {r.survey_id: r for r in ingest.approx_occupied_cells(spark, sf001).collect()}
    acc = ingest.accepted(spark, sf001)
    exact = (acc.groupBy("survey_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.countDistinct(F.floor("x"), F.floor("y")).alias("cells")).collect())
    assert len(got) == len(exact)
    for row in exact:
        assert got[row.survey_id].n_points == row.n
        assert abs(got[row.survey_id].occupied_cells - row.cells) <= 0.05 * row.cells


def test_point_sample_is_repeatable_and_bounded(spark, sf001):
    a = ingest.preview_point_sample(spark, sf001)
    b = ingest.preview_point_sample(spark, sf001.rstrip("/") + "/")
    assert sorted(a.select("tile_id", "record_no").collect()) == sorted(
        b.select("tile_id", "record_no").collect())
    kept = {r.survey_id: r["count"] for r in a.groupBy("survey_id").count().collect()}
    totals = ingest.accepted(spark, sf001).groupBy("survey_id").count().collect()
    for row in totals:
        n, f = row["count"], 0.01
        bound = 4 * (n * f * (1 - f)) ** 0.5 + 1
        assert abs(kept.get(row.survey_id, 0) - n * f) <= bound
    assert a.join(ingest.accepted(spark, sf001), ["tile_id", "record_no"], "left_anti").count() == 0


def test_quarantine_holds_invalid_returns(spark, odd):
    q = ingest.ingest_quarantine(spark, odd)
    assert q.filter((F.col("return_number") >= 1) &
                    (F.col("return_number") <= F.col("number_of_returns"))).count() == 0
    assert q.join(ingest.accepted(spark, odd), ["tile_id", "record_no"], "inner").count() == 0


def keys(df):
    return sorted((r.survey_id, r.tile_id, r.record_no) for r in df.select("survey_id", "tile_id", "record_no").collect())


def test_batch_ingest_replaces_only_rerun_surveys(spark, sf0001, scratch_dir):
    out, qout = f"{scratch_dir}/points", f"{scratch_dir}/quarantine"
    ingest.run_ingest(spark, sf0001, out, qout)
    accepted = ingest.accepted(spark, sf0001)
    first = read_surveys(spark, out)
    assert keys(first) == keys(accepted)
    assert keys(read_surveys(spark, qout)) == keys(ingest.ingest_quarantine(spark, sf0001))
    one = first.first().survey_id
    part = accepted.filter((F.col("survey_id") == one) & (F.col("record_no") % 2 == 0))
    save_surveys(part, spark.createDataFrame([(one,)], "survey_id long"), out, "tile_id")
    want = accepted.filter((F.col("survey_id") != one) | (F.col("record_no") % 2 == 0))
    assert keys(read_surveys(spark, out)) == keys(want)


def test_surveys_without_rows_are_empty_after_a_rerun(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 6, None), (2, 7, "b")], "survey_id long, k int, t string")
    both, one = rows.select("survey_id"), spark.createDataFrame([(1,), (3,)], "survey_id long")
    for fmt in ("parquet", "csv"):
        out = f"{scratch_dir}/{fmt}"
        save_surveys(rows.filter("t is null or k < 7"), both, out, "k", fmt)
        assert sorted(r.k for r in read_surveys(spark, out, fmt).collect()) == [5, 6]
        save_surveys(rows.limit(0), one, out, "k", fmt)
        assert read_surveys(spark, out, fmt).collect() == []
        assert [r.folder[-11:] for r in superseded_folders(spark, out).collect()] == ["survey_id=1"]


def test_withdrawn_deliveries_leave_no_points(spark, scratch_dir):
    # made-up deliveries: survey 1 has tile a twice and tile b, survey 2 one tile, survey 3 another
    day = lambda d: dt.datetime(2024, 5, d)
    tiles = spark.createDataFrame(
        [(1, 1, "a.las", day(1), 9, "1.2", 1, False), (2, 1, "a.las", day(2), 9, "1.2", 1, False),
         (3, 1, "b.las", day(1), 9, "1.2", 1, False), (4, 2, "a.las", day(1), 9, "1.2", 1, False),
         (5, 3, "a.las", day(1), 9, "1.2", 1, False)], SCHEMAS["scan_tiles"])
    points = spark.createDataFrame([(s, t, k, 1.0, 2.0, 3.0, 9, 1, 1, 2, 0, 0.5) for s, t in ((1, 1), (1, 2), (1, 3), (2, 4), (3, 5))
                                    for k in range(2)], SCHEMAS["lidar_points"])
    out = f"{scratch_dir}/points"
    save_surveys(lidar.accepted_points(points, tiles), tiles, out, "tile_id")
    recalled = spark.createDataFrame([(2,), (4,), (99,)], "tile_id long")
    for _ in range(2):
        ingest.withdraw(points, tiles, recalled, out)
        got = read_surveys(spark, out)
        assert keys(got) == [(1, 1, 0), (1, 1, 1), (1, 3, 0), (1, 3, 1), (3, 5, 0), (3, 5, 1)]
    assert spark.read.parquet(f"{out}/runs").filter("survey_id = 3").count() == 1  # never written again


def test_looking_for_copied_records_holds_no_table_of_them(spark, sf0001):
    plan = ingest.accepted(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_points_are_sorted_and_dealt_once_for_copies_and_store(spark, sf0001):
    points = ingest.accepted(spark, sf0001)
    plan = points._jdf.queryExecution().executedPlan().toString()
    rows = plan[:plan.index("Exchange hashpartitioning(tile_id")]
    assert "Sort [survey_id" in rows and rows.count("Exchange") == 0
    assert "Sort [" not in plan[len(rows):plan.index("Join")]  # not before the shuffle as well
    tasks = points.withColumn("task", F.spark_partition_id()).groupBy("tile_id").agg(F.countDistinct("task").alias("n"))
    assert {r.n for r in tasks.collect()} == {1}


def test_copies_are_found_in_a_tile_dealt_in_parts(spark, monkeypatch):
    # made-up deliveries: every record of tile 1 comes three times, tile 2 has a record without a number of returns
    monkeypatch.setattr(lidar, "RECORDS_TOGETHER", 10)
    tiles = spark.createDataFrame([(t, 1, f"{t}.las", dt.datetime(2024, 5, 1), 9, "1.2", 1, False) for t in (1, 2)], SCHEMAS["scan_tiles"])
    rows = [(1, 1, k % 100, 1.0, 2.0, 3.0, 9, 1, 1, 2, 0, 0.5) for k in range(300)] + [
        (1, 2, 0, None, 2.0, 3.0, 9, 1, 1, 2, 0, None), (1, 2, 1, 1.0, 2.0, 3.0, 9, 1, None, 2, 0, 0.5)]
    got = lidar.accepted_points(spark.createDataFrame(rows, SCHEMAS["lidar_points"]), tiles)
    assert got.columns == lidar.POINT_COLUMNS
    assert keys(got) == [(1, 1, k) for k in range(100)] + [(1, 2, 0)]
    assert lidar.accepted_points(spark.createDataFrame([], SCHEMAS["lidar_points"]), tiles).count() == 0
