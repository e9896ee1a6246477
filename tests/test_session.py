"""Cutting lineage must not leave the shuffles of finished steps on the executors' disks."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from coppice.session import cut_lineage, save_table, shuffles_freed

OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_cut_lineage_keeps_rows_and_settings(spark):
    before = spark.conf.get(OPTION, None)
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("s"))
    cut = cut_lineage(sums)
    assert sorted(cut.collect()) == sorted(sums.collect())
    assert "Exchange" not in cut._jdf.queryExecution().toString()
    assert spark.conf.get(OPTION, None) == before


def test_settings_return_after_an_error(spark):
    before = spark.conf.get(OPTION, None)
    try:
        with shuffles_freed(spark):
            assert spark.conf.get(OPTION) == "true"
            raise ValueError
    except ValueError:
        pass
    assert spark.conf.get(OPTION, None) == before


def shuffle_files(spark) -> set[Path]:
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {f for folder in blocks.localDirsString() for f in Path(folder).rglob("shuffle_*")}


def test_cut_lineage_deletes_the_shuffle_files_it_made(spark):
    before = shuffle_files(spark)
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("s"))
    cut_lineage(sums)
    end = time.time() + 10  # executors delete them a little later
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left


def test_saved_tables_keep_nulls_copies_and_columns(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, float("nan")), (2, -0.0)], "a long, b double")
    saved = save_table(df)
    assert saved.schema == df.schema
    assert sorted(map(str, saved.collect())) == sorted(map(str, df.collect()))
    assert save_table(df.limit(0)).collect() == []
