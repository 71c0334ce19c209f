"""Steps shared by the jobs that remove long repeats: segments, their texts, and cutting."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, stored, text_bytes

# A document is known by its doc_id and a hash of its text, since several texts may come with one doc_id.
DOC = ["doc_id", "version"]
ROW = "doc_id long, version long, first long, last long, shift long, gram long, extent long"


def numbered_texts(docs: DataFrame) -> DataFrame:
    """doc_id, version and text of the rows that have a doc_id."""
    return docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")


def as_rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> dict[str, object]:
    """Arrow columns of ROW from the segments of each row of a batch."""
    columns = [np.concatenate([np.zeros(0, np.int64), *(f[i].view(np.int64) for f in found)]) for i in range(5)]
    sizes = [len(f[0]) for f in found]
    owner = {c: pa.array(np.repeat(np.asarray(batch.column(c)), sizes)) for c in DOC}
    return owner | dict(zip(("first", "last", "shift", "gram", "extent"), map(pa.array, columns)))


def segment_table(docs: DataFrame, symbols: Callable[[np.ndarray], np.ndarray], window: int, gram: int,
                  kind: str) -> DataFrame:
    """Segments of all documents (see ``rolling.segments``); ``symbols`` gives a text's prefix sums."""
    def scan(batch: pa.RecordBatch) -> dict[str, object]:
        return as_rows(batch, [rolling.segments(symbols(t), window, gram) for t in text_bytes(batch.column("text"))])
    return stored(map_batches(docs, ROW, scan), kind)


def in_company(classes: DataFrame) -> DataFrame:
    """Classes whose gram also occurs with another extent; only these can share some windows but not all."""
    several = classes.groupBy("gram").agg(F.count("*").alias("extents")).where("extents > 1")
    return classes.join(several, "gram")


def by_document(docs: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Documents with their rows as one list; a document has at most a few rows per window length."""
    lists = rows.groupBy(*DOC).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return docs.join(lists, DOC, how)


def covered(n: int, spans: list[dict], window: int) -> np.ndarray:
    """Which of n places lie in a window that starts in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, [s["first"] for s in spans], 1)
    np.add.at(edges, [s["last"] + window for s in spans], -1)
    return np.cumsum(edges[:n]) > 0
