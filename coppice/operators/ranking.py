"""Global ranks without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task. Instead rows are
range-partitioned on (group, value), numbered inside each partition, and shifted by the sizes
of the partitions before them. The offsets table has one row per (partition, group), so its
size is bounded by the partition count and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coppice.session import cut_lineage


def global_rank(df: DataFrame, group: str, order: str, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` that numbers rows by ``order`` within each ``group``.

    Ties get distinct consecutive ranks in an arbitrary order; a random tie-breaker spreads a
    heavily repeated value over several range partitions.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "_rank_tie"
    ordered = (df.withColumn(tie, F.rand(20240817))
               .repartitionByRange(parts, group, order, tie)
               .sortWithinPartitions(group, order, tie)
               .drop(tie))
    schema = T.StructType(ordered.schema.fields + [
        T.StructField("_rank_pid", T.IntegerType()), T.StructField("_rank_local", T.LongType())])

    def number(batches):
        pid = TaskContext.get().partitionId()
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group]
            local = keys.groupby(keys, sort=False).cumcount().astype("int64")
            start = keys.map(lambda k: seen.get(k, 0)).astype("int64")
            for k, cnt in keys.value_counts(sort=False).items():
                seen[k] = seen.get(k, 0) + int(cnt)
            yield pdf.assign(_rank_pid=pid, _rank_local=start + local + 1)

    # Saved once: planned twice, its range bounds could be sampled differently each time.
    numbered = cut_lineage(ordered.mapInPandas(number, schema))
    sizes = numbered.groupBy("_rank_pid", group).agg(F.max("_rank_local").alias("_rank_size"))
    before = Window.partitionBy(group).orderBy("_rank_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_rank_offset", F.coalesce(F.sum("_rank_size").over(before), F.lit(0)))
    return (numbered
            .join(F.broadcast(offsets.select("_rank_pid", group, "_rank_offset")),
                  ["_rank_pid", group])
            .withColumn(rank_col, (F.col("_rank_offset") + F.col("_rank_local")).cast("long"))
            .drop("_rank_pid", "_rank_local", "_rank_offset"))


def sequence_rank(df: DataFrame, group: str, order: str, rank_col: str = "rank",
                  block: int = 1 << 16) -> DataFrame:
    """1-based rank of a unique integer key ``order`` within each ``group``, JVM-side only.

    Keys fall into blocks of ``block`` consecutive values, so a block holds at most ``block``
    rows however large the group. Rows are numbered inside their block by a window over
    (group, block); blocks are offset by the sizes of the blocks before them, from a small
    table with one row per non-empty block.
    """
    b = F.floor(F.col(order) / block).cast("long")
    keyed = df.withColumn("_rank_block", b)
    sizes = keyed.groupBy(group, "_rank_block").agg(F.count(F.lit(1)).alias("_rank_size"))
    before = Window.partitionBy(group).orderBy("_rank_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_rank_block",
                           F.coalesce(F.sum("_rank_size").over(before), F.lit(0)).alias("_rank_offset"))
    inside = Window.partitionBy(group, "_rank_block").orderBy(order)
    return (keyed.withColumn("_rank_local", F.row_number().over(inside))
            .join(offsets, [group, "_rank_block"])
            .withColumn(rank_col, (F.col("_rank_offset") + F.col("_rank_local")).cast("long"))
            .drop("_rank_block", "_rank_local", "_rank_offset"))
