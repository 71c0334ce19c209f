"""Exact deduplication as a stream over keyed state that never expires."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from epiframe.llm.common import stored
from epiframe.session import run_path

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise every state partition reserves 4 MB of disk, however small its state is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def track_digests(spark: SparkSession, arrivals: DataFrame, path: str, root: str,
                  files_per_batch: int = 1000) -> DataFrame:
    """Stream new files of (digest, doc_id, located_in) through the state; returns one row per digest.

    The state holds, per digest, the document that stays (the largest id), the
    file its content is in, and how many arrived. It lives in RocksDB on the
    executors' disks and in the checkpoint under ``root``; a restart with the
    same root goes on where the last run ended. Updates only ever grow, so
    reading them back takes the largest values and replayed batches do no harm.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    state = (spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(path).groupBy("digest")
             .agg(F.max(F.struct("doc_id", "located_in")).alias("keeper"), F.count("*").alias("group_size")))
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(write).trigger(availableNow=True).start()).awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    updates = spark.read.schema(state.schema).parquet(f"{root}/updates/batch=*")
    return updates.groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000,
                     root: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of a group stays.

    Returns doc_id, keep_id, group_size, kept, digest and located_in (the
    input file that holds the text that stays), one row per document. A hit in
    the state is only believed after the full texts were compared: documents
    whose digest agrees but whose text differs form groups of their own.

    With ``root``, a folder of the caller's, the state outlives the call: the
    next call with that folder takes only the documents that are new, and
    finds their copies among all that came before. ``earlier`` then holds the
    documents of the earlier calls, whose texts are read where a digest was
    seen before; documents missing from it are in no group. Results are those
    of the new documents; a document that comes again counts once.

    Null texts count as empty. Rows without a doc_id are left out. Repeated
    rows (same doc_id and text) count once; a repeated doc_id with another
    text is another document. Other columns are ignored. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    content = docs.where("doc_id is not null").select("doc_id", text.alias("text"), digest(text).alias("digest"))
    root = root or run_path(spark, "corpus", "exact")
    mine = f"{root}/arrivals/call={uuid.uuid4().hex}"
    arrivals = (docs.where("doc_id is not null")
                .select(digest(text).alias("digest"), "doc_id", F.input_file_name().alias("located_in"))
                .dropDuplicates(["digest", "doc_id"]))
    arrivals.write.parquet(mine)
    known = track_digests(spark, arrivals, f"{root}/arrivals/call=*", root, files_per_batch)

    seen = stored(spark.read.schema(arrivals.schema).parquet(mine).select("digest", "doc_id")
                  .join(known, "digest"), "exact-groups")
    hits = seen.where("group_size > 1").select("doc_id", "digest", F.col("keeper.doc_id").alias("keep_id"))
    texts = content.join(hits, ["doc_id", "digest"])
    if earlier is not None:
        before = earlier.where("doc_id is not null").select("doc_id", text.alias("text"), digest(text).alias("digest"))
        texts = texts.union(before.join(hits.select("digest", "keep_id").distinct(), "digest").select(texts.columns))
    texts = stored(texts, "exact-hits")
    keepers = (texts.where("doc_id = keep_id").dropDuplicates(["doc_id", "digest"])
               .select("keep_id", "digest", F.col("text").alias("kept_text")))
    # Null where the text is the keeper's; otherwise the text itself tells the group.
    compared = (texts.join(keepers, ["keep_id", "digest"], "left")
                .select("doc_id", "digest",
                        F.when(~F.col("text").eqNullSafe(F.col("kept_text")), F.col("text")).alias("other"))
                .dropDuplicates(["doc_id", "digest", "other"]))
    groups = compared.groupBy("digest", "other").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count("*").alias("group_size"))
    c, g = compared.alias("c"), groups.alias("g")
    grouped = (c.join(g, (F.col("c.digest") == F.col("g.digest")) & F.col("c.other").eqNullSafe(F.col("g.other")))
               .select("c.doc_id", "c.digest", "g.keep_id", "g.group_size"))
    if earlier is not None:
        grouped = grouped.join(hits.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi")
    located = known.where("group_size > 1").select("digest", "keeper.located_in")
    single = seen.where("group_size = 1").select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), "group_size", "keeper.located_in")
    return (grouped.join(located, "digest")
            .select("doc_id", "digest", "keep_id", "group_size", "located_in").union(single)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "digest", "located_in"))
