"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the last returns
where every token piece lies. ``run`` applies all of them to a delivered folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from coppice.llm.exact_dedup import drop_exact_duplicates
from coppice.llm.language_id import UNKNOWN, identify_language, language_samples
from coppice.llm.minhash import near_duplicates
from coppice.llm.packing import pack_documents
from coppice.llm.queries import documents, vocabulary
from coppice.llm.substring_dedup import remove_repeated_passages
from coppice.session import checkpoint_dir


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with all columns but id and text renamed, so that none clashes with what a
    stage adds, and the names to give back."""
    names = {c: f"_column_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), {aside: c for c, aside in names.items()}


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets every document's language from its text; texts without a letter go."""
    aside, names = _set_aside(docs)
    lang = next(column for column, name in names.items() if name == "lang")
    named = identify_language(aside, language_samples(docs)).filter(F.col("lang_pred") != UNKNOWN)
    return named.withColumn(lang, F.col("lang_pred")).select(*aside.columns).withColumnsRenamed(names)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every class of nearly equal texts, the document with the smallest id stays."""
    return docs.join(near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that stand earlier in the corpus are cut out; documents left without words go.

    A text that loses nothing stays as it is, white space included.
    """
    aside, names = _set_aside(docs)
    cut = remove_repeated_passages(aside, keep_cols=aside.columns).filter("n_removed = 0 or n_removed < n_words")
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
            .select(*aside.columns).withColumnsRenamed(names)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their ids and places in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [("language ID", language_id), ("exact dedup", exact_dedup), ("MinHash near-dedup", near_dedup),
          ("substring dedup", substring_dedup), ("best-fit packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared checkpoint folder."""
    docs, work = documents(spark, folder), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
