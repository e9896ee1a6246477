"""Stage outputs by survey, where a rerun replaces whole surveys, also those left without rows.

Nothing is overwritten. Every run writes its rows to a folder of its own and then names the
surveys it covered in a small table; readers take each survey from the last run that covered it.
A run that fails before that has changed nothing, and readers never see half of one.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

FORMATS = {"parquet": {}, "csv": {"header": True}}


def save_surveys(rows: DataFrame, surveys: DataFrame, path: str, spread: str | None, fmt: str = "parquet") -> None:
    """Replace the ``surveys`` (survey_id) in the store at ``path`` by their ``rows``.

    A survey without rows is empty afterwards. ``spread`` names a column that parts a survey's
    rows between tasks, so that a very large survey is not written by one; with None, rows are
    written from the tasks they lie in. Runs are ordered by this machine's clock.
    """
    run = f"run-{uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.repartition("survey_id", spread) if spread else rows
    dealt.write.format(fmt).options(**FORMATS[fmt]).partitionBy("survey_id").save(f"{path}/rows/run={run}")
    (surveys.select("survey_id").distinct()
     .select("survey_id", F.lit(run).alias("run"), F.lit(time.time_ns()).alias("written"), F.lit(columns).alias("columns"))
     .coalesce(1).write.mode("append").parquet(f"{path}/runs"))


def _current(spark: SparkSession, path: str) -> DataFrame:
    """(survey_id, run, written, columns): the run that each survey's rows come from."""
    return (spark.read.parquet(f"{path}/runs").groupBy("survey_id")
            .agg(F.max_by(F.struct("run", "written", "columns"), F.struct("written", "run")).alias("last"))
            .select("survey_id", "last.*"))


def read_surveys(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All surveys of a store as their last runs left them.

    Folders of runs that no survey comes from any more are not read.
    """
    current = _current(spark, path)
    runs = current.groupBy("run").agg(F.max("written").alias("written"), F.first("columns").alias("columns")).collect()
    columns = max(runs, key=lambda r: r["written"])["columns"] if runs else "survey_id long"
    rows = (spark.read.format(fmt).options(**FORMATS[fmt], basePath=f"{path}/rows").schema(f"{columns}, run string")
            .load([f"{path}/rows/run={r['run']}" for r in runs] or f"{path}/rows"))
    return (rows.join(current.select("survey_id", "run"), ["survey_id", "run"], "left_semi")
            .select(*[f"`{name}`" for name in spark.createDataFrame([], columns).columns]))


def superseded_folders(spark: SparkSession, path: str) -> DataFrame:
    """(folder): what later runs have replaced and no reader needs. The store never deletes it."""
    runs = spark.read.parquet(f"{path}/runs").select("survey_id", "run")
    return runs.join(_current(spark, path).select("survey_id", "run"), ["survey_id", "run"], "left_anti").select(
        F.concat(F.lit(f"{path}/rows/run="), "run", F.lit("/survey_id="), F.col("survey_id").cast("string")).alias("folder"))
