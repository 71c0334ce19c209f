"""Best-fit packing of documents into training sequences, with conflicts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, stored, text_bytes


def best_fit(sizes: list[int], clusters: list[int], sources: list[int], capacity: int,
             max_sources: int) -> list[int]:
    """The bin of each piece; pieces should come largest first.

    Bins are kept by the room they have left. A piece looks at the tightest
    room that holds it and moves on to the next larger one until a bin is
    compatible: it has no piece of the same duplicate cluster, and its sources
    stay within ``max_sources``. Clusters and sources are small numbers; each
    bin carries a bitmap of both. Pieces like the one before them go on where
    its search ended, since everything tighter has already refused.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set when some bin has r left
    bin_sources: list[int] = []
    bin_clusters: list[int] = []
    placed, last, at, i = [], None, 0, 0
    for size, cluster, source in zip(sizes, clusters, sources):
        if (size, cluster, source) != last:
            last, at, i = (size, cluster, source), size, 0
        mine_cluster, mine_source = 1 << cluster, 1 << source
        found = -1
        while ahead := filled >> at:
            step = (ahead & -ahead).bit_length() - 1
            if step:
                at, i = at + step, 0
            room = rooms[at]
            while i < len(room):
                b = room[i]
                if not bin_clusters[b] & mine_cluster and (
                        bin_sources[b] & mine_source or bin_sources[b].bit_count() < max_sources):
                    found = b
                    break
                i += 1
            if found >= 0:
                room.pop(i)
                if not room:
                    filled ^= 1 << at
                break
            at, i = at + 1, 0
        if found < 0:
            found = len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
            left = capacity - size
        else:
            left = at - size
        bin_sources[found] |= mine_source
        bin_clusters[found] |= mine_cluster
        rooms[left].append(found)
        filled |= 1 << left
        placed.append(found)
    return placed


def _bins(size: pd.Series, cluster: pd.Series, source: pd.Series, capacity: int, max_sources: int) -> np.ndarray:
    """The bin of each piece, packed largest first."""
    clusters, sources = pd.factorize(cluster)[0], pd.factorize(source, use_na_sentinel=False)[0]
    order = np.lexsort((sources, clusters, -size.to_numpy()))
    bins = np.empty(len(order), np.int64)
    bins[order] = best_fit(*(x[order].tolist() for x in (size.to_numpy(), clusters, sources)), capacity, max_sources)
    return bins


def pack(items: DataFrame, capacity: int = 2048, max_sources: int = 4, per_task: int = 8000) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``items`` has doc_id, size, source and cluster. A document longer than a
    sequence is cut into full pieces and a rest; no text is lost. Two pieces
    of one duplicate cluster never share a sequence, nor do more than
    ``max_sources`` sources. Documents are dealt at random to groups of about
    ``per_task`` pieces and each group is packed on its own, which costs a
    partly filled sequence or two a group.

    Returns doc_id, piece (from 0), start and size (tokens of the document),
    source, cluster and bin_id, a row per piece. Null sources are a source of
    their own; a null cluster conflicts only with other pieces of its
    document. Rows of size 0 or null take no room and get one piece of size
    0. Repeated rows are packed each; they should share a cluster.
    """
    rows = items.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("total"), "source",
                        F.coalesce(F.col("cluster"), F.xxhash64("doc_id", F.lit("alone"))).alias("cluster"))
    pieces = (rows.withColumn("piece", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("total") / capacity) - 1).cast("int"))))
              .withColumn("start", F.col("piece").cast("long") * capacity)
              .withColumn("size", F.least(F.lit(capacity), F.col("total") - F.col("start")))
              .drop("total").withColumn("_draw", F.monotonically_increasing_id()))
    pieces = stored(pieces, "pack-pieces")
    groups = max(1, -(-pieces.count() // per_task))

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bins = _bins(pdf["size"], pdf["cluster"], pdf["source"], capacity, max_sources)
        pdf["bin_id"] = (int(key[0]) << 32) + bins
        pdf["doc_id"] = pdf["doc_id"].astype("Int64").where(pdf["_named"])
        return pdf[["doc_id", "piece", "start", "size", "source", "cluster", "bin_id"]]

    # pandas would turn a column of ids with a null into floats, which round large ids.
    pieces = pieces.withColumn("_named", F.col("doc_id").isNotNull()).fillna(0, ["doc_id"])
    return (pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "_draw"), F.lit(groups)).alias("_group"))
            .applyInPandas(run, "doc_id long, piece int, start long, size long, source string, "
                                "cluster long, bin_id long"))


_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int64()), ("source", pa.string()), ("text", pa.string())])


def sequences(docs: DataFrame, capacity: int = 2048, max_sources: int = 4, per_task: int = 8000) -> DataFrame:
    """Training sequences of at most ``capacity`` words, with their texts.

    Returns bin_id, size (words), doc_ids and pieces, a row per sequence. A
    piece has doc_id, piece (from 0), source and text; the texts of a
    document's pieces in order give the document, white space included. See
    ``pack`` for what shares a sequence and for odd rows; equal texts are one
    duplicate cluster, and a null text is empty. Texts are cut where they are
    read and travel once, to the task that packs them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"), F.xxhash64(text).alias("cluster"),
                       F.monotonically_increasing_id().alias("draw"))
    # A word takes two bytes with the space after it, so there are no more pieces than this.
    most = rows.agg(F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / (2 * capacity)).first()[0]
    groups = max(1, int(-(-most // per_task)))

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        row, piece, size, texts = [], [], [], []
        for i, data in enumerate(text_bytes(batch.column("text"))):
            words = rolling.word_spans(data)[0]
            starts = np.arange(0, max(len(words), 1), capacity)
            # A piece goes up to the next one's first word; the first and last take what is around the words.
            edges = [0, *words[starts[1:]].tolist(), len(data)]
            row += [i] * len(starts)
            piece += range(len(starts))
            size += np.minimum(len(words) - starts, capacity).tolist()
            texts += [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]
        kept = batch.select(["doc_id", "source", "cluster", "draw"]).take(pa.array(row, pa.int64()))
        return {**{c: kept.column(c) for c in kept.schema.names}, "piece": pa.array(piece, pa.int64()),
                "size": pa.array(size, pa.int64()), "text": pa.array(texts, pa.string())}

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        light = table.select(["size", "cluster", "source"]).to_pandas()
        bins = _bins(light["size"], light["cluster"], light["source"], capacity, max_sources)
        order = np.argsort(bins, kind="stable")
        table, bins = table.take(pa.array(order)).combine_chunks(), bins[order]
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        ends = pa.array(np.append(first, len(bins)).astype(np.int32))
        column = lambda c: table.column(c).combine_chunks()
        pieces = pa.StructArray.from_arrays([column(f.name) for f in _PIECE], fields=list(_PIECE))
        return pa.table({"bin_id": (key[0].as_py() << 32) + bins[first],
                         "size": np.add.reduceat(np.asarray(column("size")), first),
                         "doc_ids": pa.ListArray.from_arrays(ends, column("doc_id")),
                         "pieces": pa.ListArray.from_arrays(ends, pieces)})

    pieces = map_batches(rows, "doc_id long, source string, cluster long, draw long, piece long, size long, text string", cut)
    return pieces.groupBy(F.pmod(F.xxhash64("piece", "draw"), F.lit(groups)).alias("group")).applyInArrow(
        fill, "bin_id long, size long, doc_ids array<long>, "
              "pieces array<struct<doc_id: long, piece: long, source: string, text: string>>")
