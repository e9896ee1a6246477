"""Corpus jobs over a delivered folder: each reads whole tables and returns one row per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from coppice.llm.bpe import decode_documents, encode_documents
from coppice.llm.exact_dedup import exact_duplicates
from coppice.llm.language_id import held_out_fold, identify_language, language_samples
from coppice.llm.language_model import language_model_scores
from coppice.llm.minhash import near_duplicates
from coppice.llm.packing import pack_documents
from coppice.llm.page_text import extract_main_text
from coppice.llm.quality_classifier import quality_scores
from coppice.llm.quality_rules import quality_rules
from coppice.llm.substring_dedup import remove_repeated_passages
from coppice.llm.suffix_array import repeated_passages
from coppice.llm.whitening import whitened_embeddings


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and their own language and source's usual range."""
    return quality_rules(documents(spark, folder))


def exact_text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the largest id with the same text, which is the one to keep."""
    return exact_duplicates(documents(spark, folder), keep="largest")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    words = vocabulary("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(documents(spark, folder), words), words)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4096 tokens."""
    return pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    samples = language_samples(docs.filter(~held_out_fold()))
    return identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out_fold().alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learned from four fifths of them."""
    docs = documents(spark, folder)
    held_out = held_out_fold(fold=1)
    return language_model_scores(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out_fold())
    return quality_scores(documents(spark, folder), labels).select(
        "doc_id", held_out_fold().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a passage that occurs earlier, and what is left."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def passages_found_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that stands in the corpus more than once."""
    return repeated_passages(documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of nearly equal texts that every document belongs to."""
    return near_duplicates(documents(spark, folder))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's 16 leading principal components, at unit variance."""
    return whitened_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
