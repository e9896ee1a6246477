import math

import pytest
from pyspark.sql import functions as F

from coppice.functions import stats
from coppice.operators import calibration as C
from coppice.operators.ranking import global_rank
from coppice.plans import calibration as plans, reference_sql
from coppice.plans.allometry import predict_crown_biomass_with_fit
from oracle import assert_matches_sql

ORACLE_JOBS = {
    "load_weighings": ("load_weighings", None),
    "fit_biomass_coefficient": ("fit_biomass_coefficient", ["model"]),
    "calibration_residuals": ("calibration_residuals", None),
    "calibration_fit_quality": ("calibration_fit_quality", ["model"]),
    "calibration_by_site": ("calibration_by_site", ["site"]),
    "biomass_from_volume": ("biomass_from_volume", None),
}


@pytest.mark.parametrize("job", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, which, request):
    folder = request.getfixturevalue(which)
    sql_name, key = ORACLE_JOBS[job]
    assert_matches_sql(getattr(plans, job)(spark, folder), folder, reference_sql(sql_name), key)


def _toy(spark, xs, ys):
    rows = [(i, "S", f"T{i}", float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "weighing_id long, site string, treeID string, "
                                       "volume_m3 double, biomass_kg double")


def test_hand_computed_regression(spark):
    rows = C.model_rows(_toy(spark, [1, 2, 3, 4], [5, 9, 15, 18])).filter(F.col("model") == "raw")
    fits = C.fit_through_origin(rows, ["model"])
    quality = C.fit_quality(C.residuals(rows, fits, ["model"]), ["model"])
    hw = C.prediction_halfwidth(quality, ["model"]).collect()[0]
    beta = fits.collect()[0].beta
    assert beta == pytest.approx(4.666667, abs=1e-6)
    assert hw.r2 == pytest.approx(0.983779, abs=1e-6)
    assert hw.rmse == pytest.approx(0.645497, abs=1e-6)
    assert hw.rel_rmse == pytest.approx(0.054936, abs=1e-6)
    assert hw.halfwidth == pytest.approx(2.372055, abs=1e-6)
    assert hw.dof == 3


def test_t_quantiles():
    assert stats.student_t_quantile(0.975, 1) == pytest.approx(12.706205, abs=1e-5)
    assert stats.student_t_quantile(0.975, 3) == pytest.approx(3.182446, abs=1e-6)
    assert stats.student_t_quantile(0.975, 30) == pytest.approx(2.042272, abs=1e-6)
    assert stats.student_t_quantile(0.975, 2) == pytest.approx(4.302653, abs=1e-6)
    assert stats.student_t_quantile(0.975, 5) == pytest.approx(2.570582, abs=1e-6)
    assert stats.student_t_quantile(0.975, 10**7) == pytest.approx(1.959964, abs=1e-6)
    below, above = (stats.student_t_quantile(0.975, stats.EXACT_DOF + k) for k in (0, 1))
    assert 0 < below - above < 3e-6


def test_every_model_and_crown_stays_without_complete_weighings(spark, sf0001, scratch_dir):
    names = ["plant_weighings", "crown_outlines", "raster_grids", "raster_cells"]
    for name in names:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "plant_weighings":
            df = df.withColumn("biomass_kg", F.lit(None).cast("double"))
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    fits = {r.model: (r.beta, r.n) for r in plans.fit_biomass_coefficient(spark, scratch_dir).collect()}
    assert fits == dict.fromkeys(("raw", "log", "pooled"), (None, 0))
    assert plans.calibration_report(spark, scratch_dir).count() == 3
    crowns = predict_crown_biomass_with_fit(spark, scratch_dir)
    assert crowns.count() == spark.read.parquet(f"{sf0001}/crown_outlines.parquet").count()
    assert crowns.filter("agb_kg is not null").count() == 0


def test_ranks_are_distinct_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(50_000).select(F.lit("a").alias("g"), (F.col("id") % 1000 / 7).alias("x"))
        got = global_rank(df, "g", "x").agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (50_000, 1, 50_000)


def sequential_shapiro(values):
    """Plain sequential Royston W for checking the distributed version."""
    x = sorted(values)
    n = len(x)
    mean = sum(x) / n
    ss = sum((v - mean) ** 2 for v in x)
    if n == 3:
        w = 0.5 * (x[2] - x[0]) ** 2 / ss
        return w, stats.shapiro_p_value(w, n)
    m = [stats.shapiro_score(i, n) for i in range(1, n + 1)]
    summ2 = sum(v * v for v in m)
    a1, a2, fac = stats.shapiro_coefficients(n, summ2, m[0], m[1])
    coef = [mi / fac for mi in m]
    coef[0], coef[-1] = -a1, a1
    if n > 5:
        coef[1], coef[-2] = -a2, a2
    w = sum(c * v for c, v in zip(coef, x)) ** 2 / ss
    return w, stats.shapiro_p_value(w, n)


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 4.0],
    [3.1, 2.2, 5.9, 4.4, 1.0],
    [0.1 * i * i for i in range(1, 13)],
    [math.sin(i) * 3 + (i % 4) for i in range(60)] + [2.0] * 10,
])
def test_distributed_shapiro_matches_sequential(spark, values):
    df = spark.createDataFrame([("raw", float(v)) for v in values], "model string, residual double")
    got = C.residual_normality(df.repartition(5)).collect()[0]
    w, p = sequential_shapiro(values)
    assert got.n == len(values)
    assert got.w == pytest.approx(w, rel=1e-12)
    assert got.p_value == pytest.approx(p, rel=1e-9, abs=1e-15)
    assert 0 < got.w <= 1


def test_shapiro_separates_normal_from_skewed():
    from statistics import NormalDist
    normal = [NormalDist().inv_cdf((i + 0.5) / 200) for i in range(200)]
    skewed = [math.exp(3 * v) for v in normal]
    w_n, p_n = sequential_shapiro(normal)
    w_s, p_s = sequential_shapiro(skewed)
    assert w_n > 0.99 and p_n > 0.5
    assert w_s < 0.6 and p_s < 1e-6


def test_shapiro_small_samples_are_nan(spark):
    df = spark.createDataFrame([("raw", 1.0), ("raw", 2.0)], "model string, residual double")
    row = C.residual_normality(df).collect()[0]
    assert math.isnan(row.w) and math.isnan(row.p_value)


def test_report_has_one_row_per_model(spark, sf001):
    rows = {r.model: r for r in plans.calibration_report(spark, sf001).collect()}
    assert set(rows) == {"raw", "log", "pooled"}
    assert rows["pooled"].w is None and rows["pooled"].p_value is None
    assert rows["raw"].beta == rows["pooled"].beta
    assert 0 < rows["raw"].w <= 1


def test_missing_weighings_fail_clearly(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        plans.calibration_report(spark, scratch_dir)
