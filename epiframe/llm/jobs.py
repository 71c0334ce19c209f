"""Corpus jobs over the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from epiframe.llm import (bpe, centroids, divergence, embeddings, exact, minhash, mixing, packing, passages, suffixes,
                          tokens, toxicity)
from epiframe.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur twice or more."""
    return suffixes.remove_repeats(_documents(spark, data_dir))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return minhash.near_duplicates(_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact.exact_duplicates(_documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents have."""
    return passages.remove_passages(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words, with their texts."""
    return packing.sequences(_documents(spark, data_dir))


def token_store(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as Huffman-coded token ids, listed as read back from the files.

    ``tokenizer`` is a tokenizers file that drops white space; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return tokens.token_store(_documents(spark, data_dir), tokenizer or _default_tokenizer())


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus."""
    return mixing.mix_sources(_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier chain trained on the labelled ones of ``docs``."""
    return toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")), toxicity.default_categories())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier chain trained on the labels table."""
    docs = _documents(spark, data_dir)
    return toxicity.score(docs, toxicity_model(spark, docs, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from its language's and from other sources'."""
    return divergence.source_divergence(_documents(spark, data_dir))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of 64 components in 40 clusters, after five rounds of moving the centroids."""
    return centroids.centroid_clusters(spark.read.parquet(table_path(data_dir, "embeddings")))


def encoded_and_decoded(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of the text decoded from them."""
    texts = bpe.encode(_documents(spark, data_dir), tokenizer or _default_tokenizer(), decoded=True)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
