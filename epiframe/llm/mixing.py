"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from epiframe.llm.common import n_words, running_total, stored


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """How many words each source should give: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn. The
    budget is ``share`` of all words. No target passes ``repeats`` times the
    source's size; what a source cannot take is shared among the others by
    weight. The full level is found by filling sources in the order in which
    they reach their limit. One row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * repeats)
            .withColumn("limit_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everyone) * share
                                  - F.coalesce(F.sum("most").over(by_limit.rowsBetween(
                                      Window.unboundedPreceding, -1)), F.lit(0.0)))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))))
    level = F.max(F.when(F.col("level") < F.col("limit_at"), F.col("level"))).over(everyone)
    return rows.select("source", "source_size",
                       F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, seed: int = 17) -> DataFrame:
    """Choose how often each document enters a mix whose sources follow the weights.

    Every source queues its documents in a shuffled order fixed by ``seed``,
    again from the start after the last. A document's virtual finish time is
    the source's words up to its end divided by the source's target. Documents
    of all sources are sorted by finish time and taken until the budget is
    spent, so each source is near its target whatever the length of the mix.

    Returns doc_id, source, size (words), source_size, target, copies and
    taken (copies times size), one row per document. Null texts have size 0.
    Rows without a doc_id are left out; repeated rows of one doc_id count
    once. Other columns are ignored; an empty table gives an empty result.
    """
    sizes = stored(docs.where("doc_id is not null")
                   .select("doc_id", "source", n_words(F.col("text")).alias("size"))
                   .dropDuplicates(["doc_id"]).withColumn("turn", F.xxhash64("doc_id", F.lit(seed))), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, repeats), "mix-targets")
    # The first document of a source starts at the words of all sources before it.
    queued = running_total(sizes, ["source", "turn", "doc_id"], "size", "passed", "mix-queues")
    starts = queued.groupBy("source").agg(F.min("passed").alias("start"))
    t, s = targets.alias("t"), starts.alias("s")
    plan = t.join(s, F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s.start").alias("p")
    queue = (queued.alias("q").join(plan, F.col("q.source").eqNullSafe(F.col("p.source")))
             .select("doc_id", "q.source", "size", "source_size", "target",
                     (F.col("passed") - F.col("start") + F.col("size")).alias("end")))
    served = (queue.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("finish", F.when(F.col("target") > 0, (F.col("end") + F.col("round") * F.col("source_size"))
                                           / F.col("target")).otherwise(F.col("round") + 1.0)))
    budget = targets.agg(F.sum("target").alias("budget"))
    line = running_total(served, ["finish", "doc_id", "round"], "size", "spent", "mix-served")
    return (line.crossJoin(F.broadcast(budget))  # one row
            .groupBy("doc_id").agg(
                *[F.first(c).alias(c) for c in ("source", "size", "source_size", "target")],
                F.count(F.when(F.col("spent") + F.col("size") <= F.col("budget") + 0.5, True)).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
