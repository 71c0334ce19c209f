"""Removal of repeated byte strings by prefix doubling over sampled positions."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, stored, text_bytes
from epiframe.llm.repeats import DOC, ROW, as_rows, by_document, covered, in_company, numbered_texts, segment_table

GRAM = 64
CELL = 16


_MORE = 3  # bytes that a symbol takes beyond its own


def _symbol_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums over symbols of four bytes, one from each position, so that n bytes are n - 3 symbols.

    Single bytes would give equal names to some long strings that repeat two
    characters in a regular pattern.
    """
    four = np.zeros(max(len(data) - _MORE, 0), np.uint64)
    for i in range(_MORE + 1):
        four = (four << np.uint64(8)) | data[i:len(data) - _MORE + i] if len(four) else four
    return rolling.prefix_sums(rolling.mix(four * np.uint64(0x9E3779B97F4A7C15)))


def _cells(sums: np.ndarray, shift: int, windows: int, length: int) -> tuple[np.ndarray, ...]:
    """A piece's windows in cells of 16 starts, counted from the anchor, so that equal windows share a cell.

    A cell's gram is what all its windows contain (``length`` - 15 symbols), its
    extent everything that those of this piece cover.
    """
    cell = np.arange(-shift // CELL, (windows - 1 - shift) // CELL + 1)
    start = cell * CELL + shift
    first, last = np.maximum(start, 0), np.minimum(start + CELL, windows) - 1
    return (first, last, np.zeros_like(first),
            rolling.names(sums, start + CELL - 1, start + length) + cell.astype(np.uint64),
            rolling.names(sums, first, last + length) + (first - shift).astype(np.uint64))


def _ranked(rows: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Spans whose every window is repeated, and one row of each class that needs a longer comparison."""
    classes = stored(rows.groupBy("gram", "extent").agg(
        F.count("*").alias("n"), F.min(F.struct(*DOC, "first", "last", "shift")).alias("at")), kind)
    repeated = rows.join(classes.where("n > 1").select("gram", "extent"), ["gram", "extent"])
    return repeated.select(*DOC, "first", "last", "shift"), in_company(classes).select("at.*")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Positions are ranked by the strings that start there, at growing lengths:
    64 bytes, then ``length`` - 15, then ``length``. A rank is the string's
    64-bit name, which follows from the names of its parts, so equal strings
    get equal ranks without a global sort. Positions with a rank of their own
    drop out after each round. Positions travel in segments (``rolling``): a
    segment that is repeated as a whole is settled in the first round, and
    only the edges of repeated passages go through all three.

    Texts count as UTF-8, null as empty. Matches stay within documents, may
    overlap and are judged on the input. Returns doc_id, n_bytes, n_removed,
    n_spans and kept_sha256 for each row. Rows without a doc_id are left out;
    a repeated row counts as another place, and texts that share a doc_id are
    documents of their own. Other columns are ignored.
    """
    docs = numbered_texts(docs)
    symbols = length - _MORE
    spans, rest = _ranked(segment_table(docs, _symbol_sums, symbols, GRAM - _MORE, "suffix-segments"), "suffix-classes")

    def cut_out(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in (*DOC, "base", "windows", "shift", "piece")}
        for doc_id, version, data, rows in zip(*(batch.column(c).to_pylist() for c in DOC), text_bytes(batch.column("text")),
                                               batch.column("rows").to_pylist()):
            for r in rows:
                for c, v in zip(out, (doc_id, version, r["first"], r["last"] - r["first"] + 1, r["shift"],
                                      data[r["first"]:r["last"] + length].tobytes())):
                    out[c].append(v)
        return {c: pa.array(v, pa.binary() if c == "piece" else pa.int64()) for c, v in out.items()}

    pieces = stored(map_batches(by_document(docs, rest, ["first", "last", "shift"], "inner"),
                                "doc_id long, version long, base long, windows long, shift long, piece binary", cut_out),
                    "suffix-pieces")

    def in_cells(batch: pa.RecordBatch) -> dict[str, object]:
        found = [_cells(_symbol_sums(np.frombuffer(p, np.uint8)), s, w, symbols) for p, s, w in zip(
            *(batch.column(c).to_pylist() for c in ("piece", "shift", "windows")))]
        # The place of a cell is (doc_id, base); first and last count from there.
        rows = as_rows(batch, found)
        rows["shift"] = pa.array(np.repeat(np.asarray(batch.column("base")), [len(f[0]) for f in found]))
        return rows

    cells = stored(map_batches(pieces, ROW, in_cells), "suffix-cells")
    more, rest = _ranked(cells, "suffix-cell-classes")
    more = more.select(*DOC, F.col("first") + F.col("shift"), F.col("last") + F.col("shift"))

    def in_full(batch: pa.RecordBatch) -> dict[str, object]:
        places, ranks = [], []
        for base, piece, rows in zip(*(batch.column(c).to_pylist() for c in ("base", "piece", "rows"))):
            sums = _symbol_sums(np.frombuffer(piece, np.uint8))
            at = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in rows]))
            places.append(at + base)
            ranks.append(rolling.names(sums, at, at + symbols))
        owner = {c: pa.array(np.repeat(np.asarray(batch.column(c)), list(map(len, places)))) for c in DOC}
        return {**owner, "first": pa.array(np.concatenate(places)),
                "rank": pa.array(np.concatenate(ranks).view(np.int64))}

    open_cells = rest.groupBy(*DOC, F.col("shift").alias("base")).agg(
        F.collect_list(F.struct("first", "last")).alias("rows"))
    full = stored(map_batches(pieces.join(open_cells, [*DOC, "base"]).select(*DOC, "base", "piece", "rows"),
                              "doc_id long, version long, first long, rank long", in_full), "suffix-full")
    twice = full.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    last = full.join(twice, "rank").select(*DOC, "first", F.col("first").alias("last"))

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")}
        for data, rows in zip(text_bytes(batch.column("text")), batch.column("rows").to_pylist()):
            gone = covered(len(data), rows, length) if rows else np.zeros(len(data), bool)
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept_sha256"].append(hashlib.sha256(data[~gone] if rows else data).hexdigest())
        return {"doc_id": batch.column("doc_id"), **{c: pa.array(v) for c, v in out.items()}}

    return map_batches(by_document(docs, spans.drop("shift").union(more).union(last), ["first", "last"], "left"),
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", cut)
