"""Exact duplicates: rows grouped by a 128-bit content hash and compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of a text, as bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex).
    ``keep`` is ``smallest`` or ``largest`` id. Null texts count as empty. Rows that repeat
    both id and text are one document given twice and share one decision. Texts whose hashes
    collide are told apart, because the text itself is part of the grouping key. Other columns
    are ignored; an empty table gives an empty result.

    Copies are summed up before the shuffle, so a huge group costs one row per task; joining
    the decisions back is a plain equi-join that adaptive execution splits where it is skewed.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn(
        "_hash", hash_of(F.col("_text")))
    groups = (rows.groupBy("_hash", "_text")
              .agg(pick("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
            .join(groups, ["_hash", "text_sha256"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The documents with one row per distinct text, all columns unchanged.

    The row with the ``smallest`` or ``largest`` id stays (a null id only where there is no
    other); of rows that repeat an id and its text, one stays. A null text equals an empty one.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    row = pick(F.struct(*[F.col(f"`{c}`") for c in rest],
                        F.col(text_col).isNull().alias("_no_text")), F.col(id_col))
    any_row = F.first(F.struct(*[F.col(f"`{c}`") for c in rest],
                               F.col(text_col).isNull().alias("_no_text")))
    groups = docs.groupBy(content_hash(text).alias("_hash"), text.alias("_text")).agg(
        F.coalesce(row, any_row).alias("_row"))
    return groups.select(*[
        F.when(~F.col("_row._no_text"), F.col("_text")).alias(c) if c == text_col
        else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
