"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, sf_dir) over all documents that the
stage before kept. Its result is written as Parquet and read again, so a
later failure starts from finished files. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from epiframe.llm import exact, jobs, minhash, mixing, packing, toxicity
from epiframe.llm.common import running_total, stored
from epiframe.session import run_path
from epiframe.sources.tables import table_path


def _rows(docs: DataFrame) -> DataFrame:
    """Each input row as one column beside its id and digest, so that no column of the input can clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", exact.sha256(F.coalesce("text", F.lit(""))).alias("digest"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows with a number in the order of doc_id, so that rows with a shared doc_id or none stay apart."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("digest")]
    rows = running_total(_rows(docs).withColumn("one", F.lit(1)), order, "one", "number", "pipeline-rows")
    return rows.select("row", F.col("number").alias("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain calls toxic."""
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, one with a doc_id if there is any."""
    kept = stored(exact.exact_duplicates(docs).where("kept").select("doc_id", "digest"), "pipeline-kept")
    rows = _rows(docs)
    named = rows.join(kept, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    nameless = rows.where("doc_id is null").join(kept, "digest", "left_anti").dropDuplicates(["digest"])
    return named.select("row.*").union(nameless.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    rows = _numbered(docs)
    kept = minhash.near_duplicates(rows.select("doc_id", "row.text"), width=5).where("kept")
    return rows.join(kept.select("doc_id"), "doc_id", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources follow their target weights."""
    rows = _numbered(docs)
    copies = mixing.mix_sources(rows.select("doc_id", "row.source", "row.text")).where("copies > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.join(copies, "doc_id").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every piece of every document into a training sequence."""
    return packing.sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = run_path(spark, "corpus-pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
