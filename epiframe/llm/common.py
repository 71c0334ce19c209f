"""Steps that several corpus jobs share: stored tables, texts in Arrow batches, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from epiframe.session import run_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and steps
    used twice are computed once.
    """
    path = run_path(df.sparkSession, "corpus", kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def n_words(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else []
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1], ends[1:]):
        yield data[start:end]


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    total = np.cumsum(sizes)
    return np.repeat(begins - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)


def map_batches(df: DataFrame, schema: str,
                work: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Turn each Arrow batch into a batch of other columns (a dict of arrays in schema order)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(batch))
    return df.mapInArrow(run, schema)


def running_total(df: DataFrame, order: list[str | Column], value: str, name: str, kind: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in a global order.

    The order must be total (end in a unique column). Rows are range-sorted,
    each partition sums its own rows, and one row per partition carries the
    sums across; no task sees more than its range.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType()),
                           T.StructField("_within", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = np.asarray(batch.column(value).fill_null(0)).astype(np.int64)
            sums = np.cumsum(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums - values + total)], [*batch.schema.names, "_within"])
            total += int(sums[-1]) if len(sums) else 0

    placed = (df.repartitionByRange(partitions(df), *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    placed = stored(placed.mapInArrow(add, schema), kind)
    before = (placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
              .select("_part", F.coalesce(F.sum("_sum").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    # One row per partition, so the broadcast side is bounded by the number of partitions.
    return (placed.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_within") + F.col("_before")).drop("_part", "_within", "_before"))
