"""Session helpers: building a session for local runs and cutting lineage safely."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "coppice",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    UTC session time zone (flight and delivery times are UTC), AQE with skew-join
    splitting, Arrow for the grouped pandas kernels and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative operators cut their lineage there. The folder must be visible to every
    executor, so no local fallback is invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative jobs need a shared folder to "
        "checkpoint into (set it when building the session)")


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Actions on data frames made in this block delete their shuffle files once they have their result.

    Spark otherwise keeps the files until the driver collects garbage, so the executors' disks
    fill up with the shuffles of all earlier steps of an iterative job.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the truncated plan."""
    checkpoint_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def save_table(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the checkpoint folder, for large results with several readers.

    Unlike after :func:`cut_lineage`, each reader takes only the columns and rows it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid4().hex}"
    with shuffles_freed(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions, for groups that take long for their size.

    Spark merges partitions that are small in bytes, which would put most of such groups in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
