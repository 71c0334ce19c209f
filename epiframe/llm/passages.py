"""Removal of passages that earlier documents have, with suffix trees over shared prefixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, partitions, stored, text_bytes
from epiframe.llm.repeats import DOC, by_document, covered, in_company, numbered_texts, segment_table

PREFIX = 8
_FOUND = "gram long, extent long, doc_id long, `from` long, `to` long"


def _word_sums(data: np.ndarray) -> np.ndarray:
    return rolling.prefix_sums(rolling.word_names(data))


def deep_nodes(symbols: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """The node of the suffix tree, at least ``depth`` symbols deep, that each suffix hangs under.

    The tree is held as its sorted suffixes and the length of the prefix each
    shares with the one before; a node is a run of suffixes whose shared
    prefixes are long enough. Returns a number for each suffix.
    """
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1]
    while 1 << (len(ranks) - 1) < depth:
        step, rank = 1 << (len(ranks) - 1), ranks[-1]
        pair = rank * (len(rank) + 2)
        pair[:len(rank) - step] += rank[step:]
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int64) + 1)
    order = np.argsort(ranks[-1][suffixes], kind="stable")
    before, after = suffixes[order[:-1]], suffixes[order[1:]]
    shared = np.zeros(len(before), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], 0)  # one past the end
        a, b = (np.minimum(x + shared, len(symbols)) for x in (before, after))
        shared += np.where((rank[a] == rank[b]) & (rank[a] > 0), 1 << level, 0)
    nodes = np.empty(len(suffixes), np.int64)
    nodes[order] = np.concatenate([[0], np.cumsum(shared < depth)])
    return nodes


def _older(pieces: list[dict], length: int) -> dict[str, object]:
    """Runs of each piece's windows that also start in a document with a smaller doc_id."""
    words = [rolling.word_names(np.frombuffer(p["piece"], np.uint8)) for p in pieces]
    # A symbol of its own ends each piece, so no shared prefix runs on into the next.
    ends = rolling.mix(np.arange(1, len(pieces) + 1, dtype=np.uint64))
    symbols = np.concatenate([x for w, e in zip(words, ends) for x in (w, [e])]).astype(np.uint64)
    sizes, windows = np.array([len(w) + 1 for w in words]), np.array([p["windows"] for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    doc = np.array([p["doc_id"] for p in pieces], np.int64)[owner]
    nodes = deep_nodes(symbols, (np.cumsum(sizes) - sizes)[owner] + within, length)
    oldest = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(oldest, nodes, doc)
    hit = np.flatnonzero(oldest[nodes] < doc)
    starts = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
    ends = np.append(starts[1:], len(hit))[:len(starts)] - 1
    who = [pieces[i] for i in owner[hit[starts]]]
    return {**{c: pa.array([p[c] for p in who], pa.int64()) for c in ("gram", "extent", "doc_id")},
            "from": pa.array(within[hit[starts]]), "to": pa.array(within[hit[ends]])}


def remove_passages(docs: DataFrame, length: int = 50, per_tree: int = 4096) -> DataFrame:
    """Remove every word covered by ``length`` words in a row that a document with a smaller doc_id also has.

    Suffixes are split by a shared prefix, the 8-word anchor of their segment
    (``rolling``). Segments repeated as a whole need no tree: all but the
    smallest document lose them. Where a prefix occurs in different
    surroundings, one piece of text for each of them goes to the prefix's
    group and a suffix tree over the group finds the repeats in its deep
    nodes. Groups of more than ``per_tree`` pieces would not fit a task; their
    prefixes are lengthened to the full ``length`` words, at which every
    suffix with the prefix is in the same node and a grouped minimum is left.

    Words are runs of characters other than ASCII white space, unchanged.
    Returns doc_id, n_words, n_removed and kept_sha256 (kept words joined by
    one space) for each row. Null texts have no words. Rows without a doc_id
    are left out; texts that share a doc_id, repeated rows among them, take
    nothing from each other. Other columns are ignored.
    """
    docs = numbered_texts(docs)
    rows = segment_table(docs, _word_sums, length, PREFIX, "passage-segments")
    classes = stored(rows.groupBy("gram", "extent").agg(
        F.min(F.struct(*DOC, "first", "last")).alias("at"), F.max("doc_id").alias("newest")), "passage-classes")
    copies = (rows.join(classes.where("newest > at.doc_id").select("gram", "extent", F.col("at.doc_id").alias("oldest")),
                        ["gram", "extent"]).where("doc_id > oldest").select(*DOC, "first", "last"))
    rest = in_company(classes).select("gram", "extent", "extents", "at.*")

    def cut_out(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in ("gram", "extent", "doc_id", "windows", "extents", "piece")}
        for doc_id, data, each in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                      batch.column("rows").to_pylist()):
            start, end = rolling.word_spans(data)
            for r in each:
                piece = data[start[r["first"]]:end[r["last"] + length - 1]].tobytes()
                for c, v in zip(out, (r["gram"], r["extent"], doc_id, r["last"] - r["first"] + 1, r["extents"], piece)):
                    out[c].append(v)
        return {c: pa.array(v, pa.binary() if c == "piece" else pa.int64()) for c, v in out.items()}

    pieces = stored(map_batches(by_document(docs, rest, ["gram", "extent", "extents", "first", "last"], "inner"),
                                "gram long, extent long, doc_id long, windows long, extents long, piece binary",
                                cut_out), "passage-pieces")

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            cut = len(held)
            while cut and held[cut - 1]["gram"] == held[-1]["gram"]:
                cut -= 1  # the last group may go on in the next batch
            if cut:
                yield pa.RecordBatch.from_pydict(_older(held[:cut], length))
                held = held[cut:]
        if held:
            yield pa.RecordBatch.from_pydict(_older(held, length))

    few = F.col("extents") <= per_tree
    in_trees = (pieces.where(few).drop("extents").repartition(partitions(docs), "gram").sortWithinPartitions("gram")
                .mapInArrow(trees, _FOUND))

    def lengthen(batch: pa.RecordBatch) -> dict[str, object]:
        windows = np.asarray(batch.column("windows"))
        names = [rolling.gram_names(_word_sums(np.frombuffer(p, np.uint8)), length)
                 for p in batch.column("piece").to_pylist()]
        return {**{c: pa.array(np.repeat(np.asarray(batch.column(c)), windows)) for c in ("gram", "extent", "doc_id")},
                "at": pa.array(np.concatenate([np.arange(w) for w in windows])),
                "prefix": pa.array(np.concatenate(names).view(np.int64))}

    long = map_batches(pieces.where(~few), "gram long, extent long, doc_id long, at long, prefix long", lengthen)
    long = stored(long, "passage-long-prefixes")
    oldest = long.groupBy("prefix").agg(F.min("doc_id").alias("oldest"), F.max("doc_id").alias("newest"))
    in_rows = (long.join(oldest.where("newest > oldest"), "prefix").where("doc_id > oldest")
               .select("gram", "extent", "doc_id", F.col("at").alias("from"), F.col("at").alias("to")))

    # What holds for a piece holds wherever the same document has the same segment.
    edges = (rows.join(in_trees.union(in_rows), ["gram", "extent", "doc_id"])
             .select(*DOC, (F.col("first") + F.col("from")).alias("first"),
                     (F.col("first") + F.col("to")).alias("last")))

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in ("n_words", "n_removed", "kept_sha256")}
        for data, each in zip(text_bytes(batch.column("text")), batch.column("rows").to_pylist()):
            start, end = rolling.word_spans(data)
            gone = covered(len(start), each, length) if each else np.zeros(len(start), bool)
            out["n_words"].append(len(start))
            out["n_removed"].append(int(gone.sum()))
            out["kept_sha256"].append(hashlib.sha256(_joined(data, start[~gone], end[~gone])).hexdigest())
        return {"doc_id": batch.column("doc_id"), **{c: pa.array(v) for c, v in out.items()}}

    return map_batches(by_document(docs, copies.union(edges), ["first", "last"], "left"),
                       "doc_id long, n_words long, n_removed long, kept_sha256 string", cut)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The given words with one space between them."""
    if not len(start):
        return data[:0]
    text = np.append(data, np.uint8(32))
    text[end] = 32  # the byte after a word becomes its space
    edges = np.zeros(len(text) + 2, np.int8)
    edges[start] += 1
    edges[end + 1] -= 1
    return text[np.cumsum(edges[:len(text)], dtype=np.int8) > 0][:-1]
