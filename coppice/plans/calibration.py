"""Calibration jobs: fit the volume-to-biomass coefficient and report how well it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.allometry import CARBON_FRACTION, allometry_select
from coppice.operators import calibration as C
from coppice.sources.weighings import complete_weighings, read_weighings

BY_MODEL = ["model"]


def load_weighings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete weighings (no null in any column), repeats kept."""
    return complete_weighings(read_weighings(spark, folder))


def _fits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The models' rows, and one fit per model, with n = 0 where no weighing is complete."""
    rows = C.model_rows(load_weighings(spark, folder))
    models = spark.createDataFrame([(m,) for m in C.MODELS], "model string")
    fits = models.join(C.fit_through_origin(rows, BY_MODEL), BY_MODEL, "left")
    return rows, fits.withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def fit_biomass_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient through the origin of the raw, log and pooled models."""
    _, fits = _fits(spark, folder)
    return fits.select("model", "beta", "n")


def calibration_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value and residual of every complete weighing under each model."""
    rows, fits = _fits(spark, folder)
    return C.residuals(rows, fits, BY_MODEL).select(
        "model", "weighing_id", "site", "treeID", "y", "fitted", "residual")


def _quality(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows, fits = _fits(spark, folder)
    res = C.residuals(rows, fits, BY_MODEL)
    return fits, res, C.fit_quality(res, BY_MODEL)


def calibration_fit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """R^2, RMSE and relative RMSE of each model (log model on the log scale)."""
    _, _, quality = _quality(spark, folder)
    return quality.select("model", "n", "r2", "rmse", "rel_rmse")


def prediction_halfwidth(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 95% prediction half-width of each model."""
    _, _, quality = _quality(spark, folder)
    return C.prediction_halfwidth(quality, BY_MODEL).select("model", "dof", "t_quantile", "halfwidth")


def residual_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of the raw and log residuals."""
    _, res, _ = _quality(spark, folder)
    return C.residual_normality(res.filter(F.col("model").isin("raw", "log")))


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every diagnostic of the three models, one row per model."""
    fits, res, quality = _quality(spark, folder)
    halfwidth = C.prediction_halfwidth(quality, BY_MODEL).select("model", "halfwidth")
    normality = C.residual_normality(res.filter(F.col("model").isin("raw", "log")))
    return (fits.select("model", "n", "beta")
            .join(quality.select("model", "r2", "rmse", "rel_rmse"), "model", "left")
            .join(halfwidth, "model", "left")
            .join(normality.select("model", "w", "p_value"), "model", "left")
            .select("model", "n", "beta", "r2", "rmse", "rel_rmse", "halfwidth", "w", "p_value"))


def calibration_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Raw coefficient fitted per site, to see whether one constant serves every orchard."""
    rows = C.model_rows(load_weighings(spark, folder)).filter(F.col("model") == "raw")
    fits = C.fit_through_origin(rows, ["site"])
    quality = C.fit_quality(C.residuals(rows, fits, ["site"]), ["site"])
    return (fits.select("site", "n", "beta")
            .join(quality.select("site", "r2", "rmse"), "site")
            .select("site", "n", "beta", "r2", "rmse"))


def calibration_transfer_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error to expect at a site where no plant was weighed: each site tested on a fit of the others."""
    rows = C.model_rows(load_weighings(spark, folder)).filter(F.col("model") == "raw")
    fits = C.fit_without_own_site(rows)
    errors = C.residuals(rows, fits, ["model", "site"]).groupBy("site").agg(
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"), F.avg("residual").alias("bias_kg"))
    return fits.join(errors, "site").select(
        "site", "n", "beta", "rmse", F.when(F.col("mean_y") != 0, F.col("rmse") / F.col("mean_y")).alias("rel_rmse"), "bias_kg")


def biomass_from_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed allometric model with its error band, applied to weighed crown volumes."""
    weighings = read_weighings(spark, folder).filter(F.col("volume_m3").isNotNull())
    return weighings.select("weighing_id", "volume_m3", *allometry_select(
        "volume_m3", ["agb_kg", "agb_kg_lo", "agb_kg_up", "c_kg", "c_kg_lo", "c_kg_up"]))


def fitted_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the raw model's beta and relative RMSE, to replace the fixed constants."""
    fits, _, quality = _quality(spark, folder)
    raw = fits.filter(F.col("model") == "raw").select("model", "beta").join(
        quality.select("model", "rel_rmse"), "model", "left")
    return raw.select(F.col("beta").alias("coef"), F.col("rel_rmse").alias("rel_err"),
                      F.lit(CARBON_FRACTION).alias("carbon"))


def fit_through_raw(spark: SparkSession, folder: str) -> DataFrame:
    """One row of the raw model: beta, the sum of squared volumes sxx and the prediction halfwidth."""
    fits, _, quality = _quality(spark, folder)
    width = C.prediction_halfwidth(quality, BY_MODEL).select("model", "halfwidth")
    return fits.filter(F.col("model") == "raw").select("model", "beta", "sxx").join(width, "model", "left")
