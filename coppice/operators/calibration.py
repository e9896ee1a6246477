"""Volume-to-biomass calibration: regression through the origin and its diagnostics.

Three models share one pass over the weighings: ``raw`` (y = biomass), ``log``
(y = ln(1 + biomass), x unchanged) and ``pooled``, which fits the same rows as ``raw``.
Each model's fit is a single aggregation; per-row work (fitted values, residuals) is an
equi-join with a table of one row per model. Distribution quantiles are evaluated on the
aggregated rows only.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coppice.functions import stats
from coppice.operators.ranking import global_rank

MODELS = ("raw", "log", "pooled")


def model_rows(weighings: DataFrame) -> DataFrame:
    """One row per (model, weighing) with the model's x and y."""
    y_of = {"raw": F.col("biomass_kg"), "log": F.log1p("biomass_kg"), "pooled": F.col("biomass_kg")}
    per_model = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), y_of[m].alias("y")) for m in MODELS]))
    return (weighings
            .select("weighing_id", "site", "treeID", F.col("volume_m3").alias("x"),
                    per_model.alias("m"))
            .select(F.col("m.model").alias("model"), "weighing_id", "site", "treeID", "x",
                    F.col("m.y").alias("y")))


def fit_through_origin(rows: DataFrame, by: list[str]) -> DataFrame:
    """beta = sum(xy) / sum(x^2) per group (null when sum(x^2) = 0), with n and mean y."""
    fits = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.avg("y").alias("mean_y"))
    return fits.withColumn("beta", F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")))


def fit_without_own_site(rows: DataFrame) -> DataFrame:
    """beta per (model, site) from the rows of all other sites; null where these hold no x.

    Every site's sums are taken off the model's, so no site is fitted twice.
    """
    own = fit_through_origin(rows, ["model", "site"])
    every = own.groupBy("model").agg(F.sum("sxy").alias("all_xy"), F.sum("sxx").alias("all_xx"),
                                     F.count(F.lit(1)).alias("sites"))
    xx = F.col("all_xx") - F.col("sxx")
    return own.join(every, "model").select("model", "site", "n", "mean_y", F.when(
        (F.col("sites") > 1) & (xx > 0), (F.col("all_xy") - F.col("sxy")) / xx).alias("beta"))


def residuals(rows: DataFrame, fits: DataFrame, by: list[str]) -> DataFrame:
    """Fitted value and residual of every row under its group's coefficient."""
    return (rows.join(fits.select(*by, "beta", "mean_y"), by)
            .withColumn("fitted", F.col("beta") * F.col("x"))
            .withColumn("residual", F.col("y") - F.col("fitted")))


def fit_quality(res: DataFrame, by: list[str]) -> DataFrame:
    """n, SSE, centred R^2 (null if y is constant), RMSE and RMSE relative to mean y."""
    agg = res.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.sum((F.col("y") - F.col("mean_y")) ** 2).alias("sst"),
        F.avg("y").alias("mean_y"))
    rmse = F.sqrt(F.col("sse") / F.col("n"))
    return (agg
            .withColumn("r2", F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")))
            .withColumn("rmse", rmse)
            .withColumn("rel_rmse", F.when(F.col("mean_y") != 0, rmse / F.col("mean_y"))))


@F.pandas_udf(T.DoubleType())
def _t975(dof: pd.Series) -> pd.Series:
    return dof.map(lambda d: stats.student_t_quantile(0.975, int(d)))


def prediction_halfwidth(quality: DataFrame, by: list[str]) -> DataFrame:
    """t(0.975, dof) * sqrt(SSE / dof) with dof = max(1, n - 1), in the model's units."""
    dof = F.greatest(F.lit(1), F.col("n") - 1).cast("long")
    return (quality.withColumn("dof", dof)
            .withColumn("t_quantile", _t975(F.col("dof").cast("double")))
            .withColumn("halfwidth", F.col("t_quantile") * F.sqrt(F.col("sse") / F.col("dof"))))


@F.pandas_udf(T.DoubleType())
def _normal_scores(rank: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([stats.shapiro_score(int(i), int(k)) if k >= 3 else float("nan")
                      for i, k in zip(rank, n)], dtype="float64")


@F.pandas_udf(T.StructType([T.StructField("w", T.DoubleType()), T.StructField("p_value", T.DoubleType())]))
def _shapiro_w(n: pd.Series, summ2: pd.Series, s_mid: pd.Series, x1: pd.Series, x2: pd.Series,
               xm1: pd.Series, xm: pd.Series, sst: pd.Series) -> pd.DataFrame:
    ws, ps = [], []
    for k, s2, mid, a, b, c, d, ss in zip(n, summ2, s_mid, x1, x2, xm1, xm, sst):
        k = int(k)
        if k < 3 or not ss or ss <= 0 or math.isnan(ss):
            ws.append(float("nan"))
            ps.append(float("nan"))
            continue
        if k == 3:
            num = math.sqrt(0.5) * (d - a)
        else:
            m1 = stats.shapiro_score(1, k)
            m2 = stats.shapiro_score(2, k)
            a1, a2, fac = stats.shapiro_coefficients(k, s2, m1, m2)
            num = mid / fac + a1 * (d - a)
            if k > 5:
                num += a2 * (c - b)
        w = min(num * num / ss, 1.0)
        ws.append(w)
        ps.append(stats.shapiro_p_value(w, k))
    return pd.DataFrame({"w": ws, "p_value": ps})


def residual_normality(res: DataFrame, by: str = "model") -> DataFrame:
    """Shapiro-Wilk W and p-value (Royston 1995) of the residuals of each group.

    Residuals are ranked by a distributed range sort; the statistic needs only sums over the
    ranked rows (scores times values, squared scores, the extreme values), so the heavy part
    is one aggregation.
    """
    vals = res.select(by, F.col("residual").alias("x"))
    counts = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"))
    ranked = global_rank(vals, by, "x").join(F.broadcast(counts), by)
    n, rank = F.col("n"), F.col("rank")
    special = F.when(n > 5, (rank <= 2) | (rank >= n - 1)).otherwise((rank == 1) | (rank == n))
    scored = ranked.withColumn("m", _normal_scores(rank, n))
    agg = scored.groupBy(by).agg(
        F.first("n").alias("n"),
        F.sum(F.col("m") * F.col("m")).alias("summ2"),
        F.coalesce(F.sum(F.when(~special, F.col("m") * F.col("x"))), F.lit(0.0)).alias("s_mid"),
        F.max(F.when(rank == 1, F.col("x"))).alias("x1"),
        F.max(F.when(rank == 2, F.col("x"))).alias("x2"),
        F.max(F.when(rank == n - 1, F.col("x"))).alias("xm1"),
        F.max(F.when(rank == n, F.col("x"))).alias("xm"),
        F.sum((F.col("x") - F.col("mean_x")) ** 2).alias("sst"))
    result = agg.withColumn("sw", _shapiro_w("n", "summ2", "s_mid", "x1", "x2", "xm1", "xm", "sst"))
    nan = F.lit(float("nan"))  # Arrow hands NaN back as null; the test's "undefined" is NaN
    return result.select(by, "n", F.coalesce("sw.w", nan).alias("w"),
                         F.coalesce("sw.p_value", nan).alias("p_value"))
